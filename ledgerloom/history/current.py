"""SCD Type 1 dimensions: attributes are overwritten, keys are stable and no member is deleted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.parsing import parse_id
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.text import fill_missing, present_or_null
from ledgerloom.history.snapshots import (
    SNAPSHOT_KEYS,
    cleanse_snapshot_rows,
    update_latest_snapshots,
)
from ledgerloom.model.dimensions import id_or_name
from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.operators.ordering import number_rows
from ledgerloom.session import run_concurrently
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.versions import Version

MEMBERS = "members"
_ACTIVE_MEMBERS = "members_in_use"


@dataclass(frozen=True)
class Scd1Dimension:
    """The mapping from snapshot rows to an SCD Type 1 dimension.

    Attributes:
        cells: The source columns to read.
        member: SQL expression over the cleansed columns for the natural key; never null.
        attributes: SQL expressions over the cleansed columns for the attributes to overwrite.
        first_line_wins: Whether attributes come from a member's first line in a snapshot rather
            than its last.
    """

    cells: tuple[str, ...]
    member: str
    attributes: tuple[str, ...]
    first_line_wins: bool = False


def _define_counterparty_dimension(
    id_column: str, name_column: str, tax_id_column: str
) -> Scd1Dimension:
    return Scd1Dimension(
        (id_column, name_column, tax_id_column),
        id_or_name(id_column, name_column),
        (
            f"{parse_id(id_column)} AS member_id",
            f"{fill_missing(name_column)} AS nome",
            f"{present_or_null(tax_id_column)} AS documento",
        ),
    )


SUPPLIERS = _define_counterparty_dimension("id_fornecedor", "fornecedor", "cpf_cnpj")
PERSONS = _define_counterparty_dimension("id_pessoa", "pessoa", "cpf")
CATEGORIES = Scd1Dimension(
    ("codigo_item", "codigo_categoria", "categoria", "item"),
    fill_missing("codigo_item"),
    (
        f"{fill_missing('codigo_item')} AS codigo_item",
        f"{fill_missing('codigo_categoria')} AS codigo_categoria",
        f"{fill_missing('categoria')} AS descricao_categoria",
        f"{fill_missing('item')} AS descricao_item",
    ),
    first_line_wins=True,
)


def scd1_merge(rows: DataFrame, dimension: Scd1Dimension, path: str) -> DataFrame:
    """Merge snapshot rows into the dimension stored at `path`, and return the dimension.

    The result has the surrogate key `sk`, the attributes, `last_exported_at`, and `ativo`, which
    is true if the member is in any institution's latest snapshot. New members get keys above the
    current maximum, in order of first appearance. Each member stores the position of its source
    row, so reruns and late-arriving data can't overwrite newer values.
    """
    store = Version(rows.sparkSession, path)
    members = merge_members(
        store, "", rows, dimension, update_latest_snapshots(store, rows)
    )
    store.commit()
    return as_dimension(members)


def merge_members(
    store: Version,
    prefix: str,
    rows: DataFrame,
    dimension: Scd1Dimension,
    latest_snapshots: DataFrame,
) -> DataFrame:
    """Merge rows into the tables named with `prefix` without committing, and return the members.

    `latest_snapshots` has each institution's latest snapshot. Only the new members are sorted.
    """
    line_priority = "~line_no" if dimension.first_line_wins else "line_no"
    attributes = ", ".join(dimension.attributes)
    record_struct = (
        f"struct(exported_at, instituicao, {line_priority} AS line, {attributes})"
    )
    observations = stage(
        cleanse_snapshot_rows(rows, dimension.cells)
        .groupBy(*SNAPSHOT_KEYS, *exprs(f"{dimension.member} AS member"))
        .agg(*exprs("min(line_no) AS line_no", f"max({record_struct}) AS latest"))
    )
    existing = store.get(prefix + MEMBERS)

    def assign_new_member_keys() -> DataFrame:
        incoming = observations.groupBy("member").agg(
            *exprs("min(struct(exported_at, instituicao, line_no)) AS first_seen")
        )
        if existing is None:
            return number_rows(incoming, ["first_seen"], "sk")
        # Keys are contiguous, so the maximum equals the row count, available from Parquet footers.
        unmatched = incoming.join(existing, "member", "left_anti")
        return number_rows(unmatched, ["first_seen"], "sk", after=existing.count())

    def update_active_members() -> DataFrame:
        candidates = store.together_with(
            prefix + _ACTIVE_MEMBERS, observations.select(*SNAPSHOT_KEYS, "member")
        )
        return store.replace(
            prefix + _ACTIVE_MEMBERS,
            candidates.join(latest_snapshots, SNAPSHOT_KEYS, "left_semi").distinct(),
        )

    steps = {"new": assign_new_member_keys, "in_use": update_active_members}
    new_members, active_members = run_concurrently(store.spark, steps).values()
    merge_inputs = [
        observations,
        new_members,
        active_members.selectExpr("member", "true AS ativo"),
    ]
    if existing is not None:
        merge_inputs.append(existing.drop("ativo"))
    merged = (
        union_by_name(merge_inputs)
        .groupBy("member")
        .agg(
            *exprs(
                "max(sk) AS sk", "max(latest) AS latest", "count(ativo) > 0 AS ativo"
            )
        )
    )
    return store.replace(prefix + MEMBERS, merged)


def as_dimension(members: DataFrame) -> DataFrame:
    """Flatten stored members into `sk`, the attributes, `last_exported_at` and `ativo`."""
    flattened = members.selectExpr(
        "sk", "latest.*", "latest.exported_at AS last_exported_at", "ativo"
    )
    return flattened.drop(*SNAPSHOT_KEYS, "line")
