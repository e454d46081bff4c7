"""Stream ledger entries into a fact table and a supplier dimension with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.money import INFLOW, OUTFLOW
from ledgerloom.functions.sql import exprs
from ledgerloom.functions.text import fill_missing
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.versions import Version
from ledgerloom.streaming.sink import start_updates

SUPPLIERS_TABLE = "dim_fornecedor"
FACT_TABLE = "fato_fluxo_caixa"

_LAST_SUPPLIER_KEY = "last_supplier_key"


def append_facts(
    ledger: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Assign sequential surrogate keys to new suppliers, then append entries to the fact table."""
    entries = ledger.selectExpr(
        "row_no",
        "instituicao",
        "data_lancamento",
        "tipo",
        "valor",
        f"{fill_missing('fornecedor')} AS fornecedor",
    )

    def process_batch(batch: DataFrame, store: Version) -> None:
        supplier_counts = batch.groupBy("fornecedor").agg(*exprs("count(*) AS entries"))
        if SUPPLIERS_TABLE in store:
            # An inner join lets the batch be the build side, which avoids shuffling the dimension.
            existing_keys = stage(
                store.read(SUPPLIERS_TABLE).join(supplier_counts, "fornecedor")
            )
            max_key = (
                store.notes.get(_LAST_SUPPLIER_KEY)
                or store.read(SUPPLIERS_TABLE).count()
            )
        else:
            existing_keys = supplier_counts.limit(0).selectExpr(
                "*", "0L AS sk_fornecedor"
            )
            max_key = 0
        new_suppliers = supplier_counts.join(existing_keys, "fornecedor", "left_anti")
        new_keys = number_rows(
            new_suppliers, ["fornecedor"], "sk_fornecedor", after=max_key
        )
        store.notes[_LAST_SUPPLIER_KEY] = (
            max_key + store.append(SUPPLIERS_TABLE, new_keys.drop("entries")).count()
        )

        supplier_keys = existing_keys.unionByName(new_keys)
        enriched = lookup_join(
            batch, supplier_keys, ["fornecedor"], spread_by="row_no", weight="entries"
        )
        facts = add_typed_columns(enriched).selectExpr(
            "row_no",
            "instituicao",
            "sk_fornecedor",
            "entry_date AS data",
            "signed_amount",
        )
        store.append(FACT_TABLE, facts)

    return start_updates(entries, path, process_batch, every)


def read_supplier_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return each supplier's surrogate key, entry count, inflow and outflow from the fact table."""
    store = Version(spark, path)
    totals = (
        store.read(FACT_TABLE)
        .groupBy("sk_fornecedor")
        .agg(
            *exprs(
                "count(*) AS entries", f"{INFLOW} AS inflow", f"{OUTFLOW} AS outflow"
            )
        )
    )
    return (
        store.read(SUPPLIERS_TABLE)
        .join(totals, "sk_fornecedor")
        .select("fornecedor", *totals.columns)
    )
