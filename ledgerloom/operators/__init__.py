"""Shared DataFrame operators. None assumes that all rows for a key fit in a single task."""
