"""Cash-flow reports.

Most reports take typed entries from Silver (`add_typed_columns`) or from a stored star schema
(`Star.entries`). Amounts are exact, entries are not deduplicated, and undated entries are grouped
under a null period, so that every report reconciles with the ledger.
"""
