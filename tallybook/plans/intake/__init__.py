"""Transaction file ingestion for the ledger: arrival tracking and data quality checks."""
