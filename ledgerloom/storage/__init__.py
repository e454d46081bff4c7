"""Table storage: Parquet folders, versioned stores, scratch space and the warehouse."""
