"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its tables and checkpoint under one path and can be restarted without data loss or
duplicates. No job uses a watermark: ledger corrections arrive months later, and late entries must
never be dropped.
"""
