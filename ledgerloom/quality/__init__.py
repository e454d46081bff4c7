"""Data quality checks and profiling for the ledger, its exports and its star schemas."""
