"""Readers and writers: Parquet tables, histogram text lines and image files."""
