"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ...), vectors or archived pages; ``queries`` runs them over
a folder of tables.
"""
