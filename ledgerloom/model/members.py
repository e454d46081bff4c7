"""Build dimension tables and look up surrogate keys from declarative dimension definitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row

from ledgerloom import settings
from ledgerloom.functions.sql import exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows

# Hash table overhead per member, excluding its text: key, count, offsets and hash slot.
_MEMBER_OVERHEAD_BYTES = 56

# With at least this many dimensions too large to broadcast, look up their keys on a narrow projection.
_MIN_SHUFFLES_SAVED = 3


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension derived from the ledger.

    Attributes:
        name: Base name of the table `dim_<name>` and its surrogate key `sk_<name>`.
        cells: Source ledger columns. The first must not be used by another dimension in the star.
        member: SQL for the natural key, over the source columns; null if the entry has no member.
        attributes: SQL for the table's other columns, evaluated on the member's first entry.
    """

    name: str
    cells: tuple[str, ...]
    member: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"sk_{self.name}"

    @property
    def member_column(self) -> str:
        return f"member_{self.name}"


def _source_columns(dimensions: Sequence[Dimension]) -> list[str]:
    return list(
        dict.fromkeys(column for dimension in dimensions for column in dimension.cells)
    )


def get_first_entry_per_member(
    ledger: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the `entries` count, `first_row` and that row's source columns per dimension member.

    All dimensions share one scan, which only hash-aggregates the entries to distinct raw values.
    Default filling, parsing and first-entry selection then run once per distinct value.
    """
    columns = _source_columns(dimensions)
    when_clauses = " ".join(
        f"WHEN grouping({d.cells[0]}) = 0 THEN '{d.name}'" for d in dimensions
    )
    distinct_values = ledger.groupingSets(
        [list(d.cells) for d in dimensions], *columns
    ).agg(
        *exprs(
            f"CASE {when_clauses} END AS dimension",
            "min(row_no) AS row_no",
            "count(*) AS entries",
        )
    )
    natural_key_exprs = (
        f"IF(dimension = '{d.name}', {d.member}, NULL) AS {d.member_column}"
        for d in dimensions
    )
    members = distinct_values.groupBy("dimension", *exprs(*natural_key_exprs)).agg(
        *exprs(
            "sum(entries) AS entries",
            "min(row_no) AS first_row",
            f"min_by(struct({', '.join(columns)}), row_no) AS first_entry",
        )
    )
    return members.selectExpr("* EXCEPT (first_entry)", "first_entry.*")


def build_dimension(ledger: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table with surrogate keys 1..n in order of first appearance."""
    members = get_first_entry_per_member(ledger, [dimension]).filter(
        f"{dimension.member} IS NOT NULL"
    )
    numbered = number_rows(members, ["first_row"], dimension.key)
    return numbered.selectExpr(dimension.key, *dimension.attributes)


class DimensionMembers:
    """Members and surrogate keys of several dimensions, computed in one pass over the ledger."""

    def __init__(self, ledger: DataFrame, dimensions: Sequence[Dimension]) -> None:
        self.dimensions = tuple(dimensions)
        natural_key = (
            f"coalesce({', '.join(f'string({d.member_column})' for d in dimensions)})"
        )
        members = get_first_entry_per_member(ledger, dimensions).selectExpr(
            "*",
            f"{natural_key} IS NULL AS keyless",
            f"octet_length({natural_key}) AS width",
        )
        self._numbered = number_rows(
            members, ["dimension", "keyless", "first_row"], "position"
        )
        summaries = self._numbered.groupBy("dimension").agg(
            *exprs(
                "min(position) - 1 AS offset",
                "count_if(NOT keyless) AS members",
                "sum(entries) AS entries",
                "sum(IF(keyless, entries, 0)) AS keyless_entries",
                f"sum(coalesce(width, 0) + {_MEMBER_OVERHEAD_BYTES}) AS size",
            )
        )
        empty_summary = Row(offset=0, members=0, entries=0, keyless_entries=0, size=0)
        self._summary = {d.name: empty_summary for d in dimensions}
        self._summary.update({row.dimension: row for row in summaries.collect()})

    @property
    def entries(self) -> int:
        """The number of ledger entries."""
        return self._summary[self.dimensions[0].name].entries

    def count(self, dimension: Dimension) -> int:
        """Return the number of members in a dimension."""
        return self._summary[dimension.name].members

    def keyless_entries(self, dimension: Dimension) -> int:
        """Return the number of entries with no member in a dimension, and therefore a null key."""
        return self._summary[dimension.name].keyless_entries

    def table(self, dimension: Dimension) -> DataFrame:
        """Return the dimension table, identical to the output of `build_dimension`."""
        return self._keyed(dimension).selectExpr(dimension.key, *dimension.attributes)

    def lookup_keys(self, ledger: DataFrame) -> DataFrame:
        """Add each dimension's surrogate and natural key columns without dropping or adding rows."""
        entries = ledger.selectExpr(
            "*", *(f"{d.member} AS {d.member_column}" for d in self.dimensions)
        )
        broadcast_limit = settings.get_broadcast_limit_bytes(ledger.sparkSession)
        small_dims = [
            d for d in self.dimensions if self._summary[d.name].size <= broadcast_limit
        ]
        large_dims = [d for d in self.dimensions if d not in small_dims]
        if len(large_dims) < _MIN_SHUFFLES_SAVED:
            # Join small dimensions first so that their label columns are pruned before any shuffle.
            return reduce(self._add_key, small_dims + large_dims, entries)
        # The large joins shuffle only row numbers and labels; the wide rows are shuffled just once.
        keys = reduce(self._add_key, large_dims, entries).select(
            "row_no", *(d.key for d in large_dims)
        )
        return reduce(self._add_key, small_dims, entries).join(
            keys.hint("merge"), "row_no"
        )

    def _add_key(self, entries: DataFrame, dimension: Dimension) -> DataFrame:
        join_key = dimension.member_column
        size = self._summary[dimension.name].size
        keys = self._keyed(dimension).selectExpr(
            join_key, dimension.key, "entries AS _entries"
        )
        joined = lookup_join(
            entries, keys, [join_key], spread_by="row_no", weight="_entries", size=size
        )
        return joined.drop("_entries")

    def _keyed(self, dimension: Dimension) -> DataFrame:
        members = self._numbered.filter(
            f"dimension = '{dimension.name}' AND NOT keyless"
        )
        offset = self._summary[dimension.name].offset
        return members.selectExpr("*", f"position - {offset} AS {dimension.key}")
