"""Ledger models for anomaly detection, category prediction, forecasting and peer grouping."""
