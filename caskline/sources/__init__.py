"""Readers and writers: the versioned month table, the bookmark store, landed
JSON pages and the paged API source."""
