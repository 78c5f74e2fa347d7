"""Data quality checks for the ledger and the ETL runs that load it."""
