"""Two-table model: an institution dimension and a movement fact with a sequential primary key."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.labels import normalized_name
from ledgerloom.functions.sql import literal
from ledgerloom.model.dimensions import INSTITUTION
from ledgerloom.model.members import DimensionMembers
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.ordering import with_dense_index

INSTITUTIONS_TABLE = "dim_instituicao"
MOVEMENTS_TABLE = "fato_movimento_financeiro"


def build_movement_model(silver: DataFrame, run_time: datetime) -> dict[str, DataFrame]:
    """Build both tables, keyed by name. Movements get ids 1..n in ledger order and signed amounts."""
    members = DimensionMembers(silver, [INSTITUTION])
    institutions = members.table(INSTITUTION).selectExpr(
        "sk_instituicao AS id_instituicao",
        "instituicao AS nome_instituicao",
        f"{normalized_name('instituicao')} AS nome_instituicao_normalizado",
    )
    entries = add_typed_columns(members.lookup_keys(silver)).selectExpr(
        "row_no",
        "sk_instituicao AS id_instituicao",
        "entry_date AS data",
        "signed_amount AS valor",
    )
    movements = with_dense_index(entries, "row_no", "id_movimento").selectExpr(
        "id_movimento", *entries.columns, f"{literal(run_time)} AS data_processamento"
    )
    return {INSTITUTIONS_TABLE: institutions, MOVEMENTS_TABLE: movements}
