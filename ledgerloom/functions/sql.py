"""Helpers to safely quote Spark SQL identifiers and literals, and to apply SQL to DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Value = str | bool | int | float | Decimal | date | datetime | None


def identifier(name: str) -> str:
    """Quote a column or table name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. Datetimes become TIMESTAMP_NTZ literals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark substitutes ${...} even inside string literals, so the brace is escaped too.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def literals(values: Iterable[Value]) -> str:
    """Format values as comma-separated SQL literals, for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to SQL expressions."""
    aliased_fields = ", ".join(f"{sql} AS {name}" for name, sql in fields.items())
    return f"struct({aliased_fields})"


def let(body: str, /, **bindings: str) -> str:
    """Wrap `body` in named bindings, each evaluated once. Later bindings may use earlier ones."""
    for name, sql in reversed(bindings.items()):
        body = f"transform(array({sql}), {name} -> {body})[0]"
    return body


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods that don't accept SQL strings."""
    return [F.expr(sql) for sql in expressions]


def with_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns from SQL expressions, replacing existing columns with the same name."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})
