"""Cash-ledger analytics on Spark: from raw exports to a star schema, a warehouse and reports."""

__version__ = "0.1.0"
