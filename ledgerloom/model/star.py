"""Cash-flow star schema: eight dimensions and a fact table with one row per ledger entry."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.parsing import Notation, entry_sign, parse_amount, parse_time
from ledgerloom.functions.sql import literal, with_sql_columns
from ledgerloom.ledger import DEFAULT_MEMBERS
from ledgerloom.model.dimensions import CATEGORY, ENTRY_TYPE, STAR_DIMENSIONS, TIME
from ledgerloom.model.members import Dimension, DimensionMembers
from ledgerloom.operators.entries import with_periods_and_signs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.layers import require_columns

FACT_TABLE = "fato_fluxo_caixa"

_FACT_SOURCE_COLUMNS = ("row_no", "valor", "historico", "numero_documento")

# Maps column names in the standard and wide star schemas to their typed ledger equivalents.
_LEDGER_COLUMN_NAMES = {
    "data": "entry_time",
    "tipo_lancamento": "tipo",
    "descricao_categoria": "categoria",
    "descricao_item": "item",
    "classificacao_categoria": "codigo_categoria",
    "classificacao_item": "codigo_item",
    **{f"nome_{column}": column for column in ("instituicao", *DEFAULT_MEMBERS)},
}


def key_of(table: str) -> str:
    """Return the name of a dimension table's surrogate key column."""
    return table.replace("dim_", "sk_", 1)


@dataclass
class Star:
    """A fact table and its dimensions, keyed by table name.

    A newly built star also has `row_counts` per table and `null_keys` counts per key column, so it
    can be validated before the fact is computed. A star loaded from storage has the in-memory
    `sizes` of its dimensions and `fact_by_day`: the fact with a persisted `entry_date` column that
    enables data skipping.
    """

    dimensions: Mapping[str, DataFrame]
    fact: DataFrame
    row_counts: Mapping[str, int] = field(default_factory=dict)
    null_keys: Mapping[str, int] = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)
    fact_by_day: DataFrame | None = field(default=None, init=False)

    @classmethod
    def of(
        cls,
        members: DimensionMembers,
        dimensions: Mapping[str, DataFrame],
        fact: DataFrame,
    ) -> "Star":
        """Create a star using the row and null-key counts already computed by `members`."""
        row_counts = {d.table: members.count(d) for d in members.dimensions}
        null_keys = {d.key: members.keyless_entries(d) for d in members.dimensions}
        return cls(
            dimensions, fact, row_counts | {FACT_TABLE: members.entries}, null_keys
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All tables keyed by name, with the fact table last."""
        return {**self.dimensions, FACT_TABLE: self.fact}

    def entries(self, *tables: str) -> DataFrame:
        """Denormalise the fact into typed entries so that any report can run on a stored star.

        The result includes the institution, the entry type and the labels of the dimension `tables`.
        """
        with_date = self.fact_by_day or with_sql_columns(
            self.fact, entry_date="date(data)"
        )
        denormalized = with_date.drop("fk_categoria")
        for table in dict.fromkeys((ENTRY_TYPE.table, "dim_instituicao", *tables)):
            dim = self.dimensions[table].drop("data")
            if table == ENTRY_TYPE.table:
                dim = with_sql_columns(dim, sinal=entry_sign(dim.columns[1]))
            denormalized = lookup_join(
                denormalized,
                dim,
                [key_of(table)],
                spread_by="data, valor",
                counted_in=self.fact,
                size=self.sizes.get(table),
            )
        parsed = denormalized.selectExpr(
            "* EXCEPT (valor)", "CAST(valor AS DECIMAL(18,2)) AS amount"
        )
        return with_periods_and_signs(parsed.withColumnsRenamed(_LEDGER_COLUMN_NAMES))


def build_star(
    silver: DataFrame,
    run_time: datetime,
    dimensions: Sequence[Dimension] = STAR_DIMENSIONS,
    notation: Notation = Notation(),
) -> Star:
    """Build the star schema from Silver, preserving duplicates and each amount's original sign.

    Pass a subset of `dimensions` to avoid computing those a job doesn't need.
    """
    required = [
        *_FACT_SOURCE_COLUMNS,
        *(column for dimension in dimensions for column in dimension.cells),
    ]
    require_columns(silver, required, "Silver")
    time_dim = replace(
        TIME, member=parse_time("data_lancamento", notation.date_formats)
    )
    members = DimensionMembers(
        silver, [time_dim if d == TIME else d for d in dimensions]
    )

    columns = ["row_no"]
    if TIME in dimensions:
        columns.append(f"{TIME.member_column} AS data")
    for dimension in dimensions:
        columns.append(dimension.key)
        if dimension == CATEGORY:
            columns.append(f"{CATEGORY.member_column} AS fk_categoria")
    fact = members.lookup_keys(silver.select(*required)).selectExpr(
        *columns,
        f"{parse_amount('valor', notation.decimal_mark)} AS valor",
        "historico",
        "numero_documento",
        f"{literal(run_time)} AS data_hora_coleta",
    )
    return Star.of(members, {d.table: members.table(d) for d in dimensions}, fact)
