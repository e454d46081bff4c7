"""Readers for input tables, object-store listings, and CSV, damaged and zipped exports."""
