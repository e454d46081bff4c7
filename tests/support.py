"""Test helpers for building small DataFrames and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa

from ledgerloom.plain_sql import load_plain_sql
from ledgerloom.sources.tables import SCHEMAS

RUN_TIME = datetime(2027, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def create_arrow_table(schema, records):
    """Create an Arrow table from tuples in column order or dicts. Missing columns are null."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    row_dicts = [r if isinstance(r, dict) else dict(zip(columns, r)) for r in records]
    return pa.Table.from_pylist(
        row_dicts, pa.schema({n: _ARROW_TYPES[t] for n, t in columns.items()})
    )


def create_df(spark, schema, records):
    """Create a DataFrame with a flat schema, given as DDL or as the name of an input table."""
    return spark.createDataFrame(create_arrow_table(schema, records))


def ledger(spark, *entries):
    """Create a ledger DataFrame from dicts, defaulting to sequential row_no and institution 'A'."""
    records = [
        {"row_no": n, "instituicao": "A", **entry} for n, entry in enumerate(entries, 1)
    ]
    return create_df(spark, "ledger_entries", records)


def export_files(spark, *contents, **shared_values):
    """Create an export_files DataFrame. Each item is file bytes or a dict of column overrides."""
    files = [
        {
            "file_id": n,
            "source_id": n,
            "file_name": "export.csv",
            "updated_at": RUN_TIME,
        }
        | shared_values
        | (content if isinstance(content, dict) else {"file_bytes": content})
        for n, content in enumerate(contents, 1)
    ]
    return create_df(spark, "export_files", files)


def sort_records(records):
    return sorted(
        records, key=lambda r: [(v is None, v) for v in r if not isinstance(v, float)]
    )


def rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    return sort_records(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    )


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_reference_sql(data_dir, query, name=None):
    """Run a query's reference SQL in DuckDB on the tables in data_dir and return sorted rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return sort_records(connection.sql(load_plain_sql(query, name)).fetchall())


def assert_rows_equal(actual, expected):
    """Assert that rows are equal and in the same order, within floating-point tolerance."""

    def values_equal(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def session_settings(spark, overrides):
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
