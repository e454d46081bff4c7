"""Star schema checks: null keys, referential integrity and reconciliation of totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.errors import MissingInputError
from ledgerloom.functions.money import INFLOW, OUTFLOW, to_money
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.text import is_present
from ledgerloom.ledger import DEFAULT_MEMBERS
from ledgerloom.model.dimensions import CATEGORY, STAR_DIMENSIONS, TIME
from ledgerloom.model.members import Dimension, DimensionMembers
from ledgerloom.model.star import Star, key_of
from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.quality.ledger_checks import status


def profile_null_keys(
    silver_df: DataFrame, dimensions: Sequence[Dimension] = STAR_DIMENSIONS
) -> DataFrame:
    """Count nulls and default members per foreign key of the fact table Silver would produce.

    An empty fact table raises `MissingInputError`; null keys only result in a WARN status.
    """
    members = DimensionMembers(silver_df, dimensions)
    if not members.entries:
        raise MissingInputError("The fact has no rows")
    keys = {d.key: (d.key, d.cells[0]) for d in dimensions}
    if CATEGORY in dimensions:
        keys["fk_categoria"] = (CATEGORY.member_column, CATEGORY.cells[0])
    count_exprs = (
        f"struct(count_if({key_column} IS NULL) AS null_keys, "
        f"count_if({source_column in DEFAULT_MEMBERS} AND NOT {is_present(source_column)}) AS default_keys) AS {name}"
        for name, (key_column, source_column) in keys.items()
    )
    return (
        members.lookup_keys(silver_df)
        .selectExpr("count(*) AS fact_rows", *count_exprs)
        .unpivot("fact_rows", list(keys), "column_name", "found")
        .selectExpr(
            "column_name",
            "fact_rows",
            "found.null_keys",
            "double(round(100.0 * found.null_keys / fact_rows, 1)) AS null_percent",
            "found.default_keys",
            "IF(found.null_keys > 0, 'WARN', 'OK') AS status",
        )
    )


def union_dimension_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union all dimensions into `column_name`, `sk` and `member` (the second column, as string)."""
    return union_by_name(
        dim_df.selectExpr(
            f"'{key_of(name)}' AS column_name",
            f"{key_of(name)} AS sk",
            f"string({dim_df.columns[1]}) AS member",
        )
        for name, dim_df in dimensions.items()
    )


def check_references(
    star: Star, expected_dims: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Check referential integrity by counting orphaned and mismatched fact rows per foreign key.

    Surrogate keys restart with every build, so after a partial load a key may exist but refer to
    the wrong member. To detect this, pass the dimensions the fact table was built with as
    `expected_dims`. The fact table is aggregated to its distinct keys in one scan, with no joins.
    """
    keys = [key_of(name) for name in star.dimensions]
    pairs = ", ".join(f"'{key}', {key}" for key in keys)
    key_dfs = [
        star.fact.selectExpr(
            f"stack({len(keys)}, {pairs}) AS (column_name, sk)", "true AS used"
        ),
        union_dimension_members(star.dimensions).selectExpr("*", "true AS listed"),
    ]
    if expected_dims is not None:
        key_dfs.append(union_dimension_members(expected_dims))
    per_member_df = (
        union_by_name(key_dfs)
        .groupBy("column_name", "sk", "member")
        .agg(
            *exprs(
                "count_if(used AND sk IS NOT NULL) AS uses",
                "count(listed) > 0 AS listed",
            )
        )
    )
    per_key_df = per_member_df.groupBy("column_name", "sk").agg(
        *exprs(
            "sum(uses) AS uses",
            "bool_or(listed) AS listed",
            "count(member) AS meanings",
        )
    )
    summary_df = per_key_df.groupBy("column_name").agg(
        *exprs(
            "sum(uses) AS checked_rows",
            "sum(IF(listed, 0, uses)) AS orphan_rows",
            "count_if(NOT listed AND uses > 0) AS orphan_keys",
            "sum(IF(listed AND meanings > 1, uses, 0)) AS wrong_member_rows",
        )
    )
    return summary_df.selectExpr("*", status("orphan_rows + wrong_member_rows = 0"))


def reconcile_totals(ledger_entries: DataFrame, fact_entries: DataFrame) -> DataFrame:
    """Reconcile fact row counts, inflow and outflow with the ledger, per institution and year."""
    sides = {"ledger": ledger_entries, "fact": fact_entries}
    totals_df = union_by_name(
        entries.groupBy("instituicao", *exprs("year(entry_date) AS ano")).agg(
            *exprs(
                f"count(*) AS {side}_rows",
                f"{INFLOW} AS {side}_inflow",
                f"{OUTFLOW} AS {side}_outflow",
            )
        )
        for side, entries in sides.items()
    )
    count_exprs = (f"coalesce(max({side}_rows), 0) AS {side}_rows" for side in sides)
    amount_exprs = (
        f"{to_money(f'max({side}_{flow})')} AS {side}_{flow}"
        for flow in ("inflow", "outflow")
        for side in sides
    )
    matches = " AND ".join(
        f"ledger_{name} = fact_{name}" for name in ("rows", "inflow", "outflow")
    )
    comparison_df = totals_df.groupBy("instituicao", "ano").agg(
        *exprs(*count_exprs, *amount_exprs)
    )
    return comparison_df.selectExpr("*", status(matches))


def check_date_range(ledger_entries: DataFrame, fact_entries: DataFrame) -> DataFrame:
    """Return one row with the ledger's date range and the number of fact rows dated outside it."""
    bounds_df = ledger_entries.selectExpr(
        "struct(min(entry_date) AS min_date, max(entry_date) AS max_date)"
    )
    daily_df = (
        fact_entries.groupBy("entry_date")
        .count()
        .withColumn("span", bounds_df.scalar())
    )
    in_range = (
        "entry_date IS NULL OR entry_date BETWEEN span.min_date AND span.max_date"
    )
    summary_df = daily_df.selectExpr(
        "min(span.min_date) AS min_date",
        "max(span.max_date) AS max_date",
        "coalesce(sum(IF(entry_date IS NULL, 0, count)), 0) AS checked_rows",
        f"coalesce(sum(IF({in_range}, 0, count)), 0) AS outside_rows",
    )
    return summary_df.selectExpr("*", status("outside_rows = 0"))


def check_time_keys(ledger_entries: DataFrame, star: Star) -> DataFrame:
    """Resolve a stored star schema's time keys to dates and run `check_date_range` on them."""
    dates_df = star.fact.select(TIME.key).join(star.dimensions[TIME.table], TIME.key)
    return check_date_range(
        ledger_entries, dates_df.selectExpr("date(data) AS entry_date")
    )
