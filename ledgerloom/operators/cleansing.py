"""DataFrame-level cleansing of raw export values into the string columns stored in Silver."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgerloom.functions.parsing import parse_time
from ledgerloom.functions.sql import identifier, literal, literals, with_sql_columns
from ledgerloom.functions.text import cleanse, fill_missing, fold
from ledgerloom.ledger import DEFAULT_MEMBERS, NULL_TOKENS


def _transform_columns(
    df: DataFrame, columns: Iterable[str] | None, func: Callable[[str], str]
) -> DataFrame:
    """Apply a SQL expression builder to `columns`, or to all string columns by default."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return with_sql_columns(df, **{name: func(identifier(name)) for name in columns})


def normalize_nulls(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace empty strings and exact matches of `tokens` with null, without trimming first."""
    null_literals = literals(["", *tokens])
    return _transform_columns(
        df, columns, lambda column: f"IF({column} IN ({null_literals}), NULL, {column})"
    )


def fold_accents(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Fold text to ASCII so that accented and unaccented spellings match."""
    return _transform_columns(df, columns, fold)


def stringify(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Cast columns of any type to string, replacing null, 'nan' and 'None' with ''."""

    def cast_to_string(column: str) -> str:
        cast_expr = f"CAST({column} AS STRING)"
        return f"IF({cast_expr} NOT IN ('nan', 'None'), {cast_expr}, '')"

    return _transform_columns(
        df, df.columns if columns is None else columns, cast_to_string
    )


def cleanse_cells(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply `normalize_nulls`, `fold_accents` and `stringify` in one expression per string column."""
    return _transform_columns(df, columns, cleanse)


def fill_defaults(
    df: DataFrame,
    defaults: Mapping[str, str] = DEFAULT_MEMBERS,
    blank_is_missing: bool = True,
) -> DataFrame:
    """Fill missing values with each column's default member, ignoring columns not in `df`.

    With `blank_is_missing=False`, only nulls are filled and '' remains a distinct member.
    """

    def build_fill_expr(name: str) -> str:
        if blank_is_missing:
            return fill_missing(identifier(name), defaults[name])
        return f"coalesce({identifier(name)}, {literal(defaults[name])})"

    return with_sql_columns(
        df, **{name: build_fill_expr(name) for name in df.columns if name in defaults}
    )


def parse_dates(
    df: DataFrame, columns: Iterable[str], formats: Sequence[str] | None = None
) -> DataFrame:
    """Parse string columns into timestamps. Invalid values become null.

    By default, the ledger's day-first and ISO formats are accepted. Pass Spark datetime patterns
    as `formats` to try those in order instead; the format is never inferred from the data.
    """
    return _transform_columns(df, columns, lambda column: parse_time(column, formats))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
