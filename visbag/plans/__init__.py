"""End-to-end jobs. Each takes ``(spark, tables_dir)``, reads the named
Parquet tables it needs from ``tables_dir`` and returns a DataFrame."""
