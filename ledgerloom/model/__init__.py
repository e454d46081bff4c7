"""Dimensional ledger models: the cash-flow star schema, its wide variant and the movement model."""
