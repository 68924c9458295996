"""End-to-end jobs: each reads a folder of help-desk tables and returns (or
writes) one result.  Every job takes ``(spark, tables_dir)``."""
