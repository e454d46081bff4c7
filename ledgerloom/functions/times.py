"""Date and timestamp arithmetic that is independent of the session time zone."""

# Use a file's creation time, falling back to its modification time if the store doesn't record one.
FILE_TIME = "coalesce(created_at, updated_at)"


def whole_days_between(start: str, end: str) -> str:
    """Return the number of whole 24-hour periods from `start` to `end`, rounded down."""
    days = f"datediff({end}, {start})"
    return (
        f"CAST({days} - IF({start} + make_dt_interval({days}) > {end}, 1, 0) AS BIGINT)"
    )


def descending_time_key(timestamp: str) -> str:
    """Return a sort key that reverses timestamp order, for mixing sort directions in one struct."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' - {timestamp})"


def month_index(date_expr: str) -> str:
    """Return an integer index that increases by one for each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"
