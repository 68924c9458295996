"""Table sources: fixed schemas, typed reads and feed ingestion."""
