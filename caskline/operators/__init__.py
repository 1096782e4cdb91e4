"""DataFrame -> DataFrame operators over raw records and the stored sales table."""
