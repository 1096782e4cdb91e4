"""Whole jobs composed from operators, and the named queries over stored tables.

Every named query is a function of ``(spark, tables_dir)``: it reads the
Parquet tables in ``tables_dir`` (``<name>.parquet``), runs one job or report
over the whole of them and returns a DataFrame.
"""
