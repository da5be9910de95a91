"""Readers and writers: Parquet tables, logger files, workbooks and CSV."""
