"""Audit checks on typed entries: duplicate payments, unmatched transfers and amount outliers."""
