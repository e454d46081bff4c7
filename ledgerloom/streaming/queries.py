"""Backfill queries that replay an input table through a streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.history.snapshots import AMOUNT_COLUMNS, LINE_KEYS
from ledgerloom.sources.tables import read_ledger, read_table
from ledgerloom.storage.scratch import new_scratch_path
from ledgerloom.streaming import exports, facts, monitors, snapshots
from ledgerloom.streaming.replay import replay


def _read_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "snapshot_rows")
    return df.select(*LINE_KEYS, "received_at", "id_lancamento", *AMOUNT_COLUMNS)


def _read_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, data_dir).select(
        "row_no", "instituicao", "fornecedor", *AMOUNT_COLUMNS
    )


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay export files and return the Silver records from each source's latest export."""
    path = new_scratch_path(spark, "silver")
    sources = read_table(spark, data_dir, "institutions")
    job = partial(exports.ingest_new_exports, sources=sources, path=path)
    replay(read_table(spark, data_dir, "export_files"), "file_id", job)
    return exports.read_streamed_silver(spark, path)


def stream_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay full ledger snapshots and return the monthly cash flow per institution."""
    path = new_scratch_path(spark, "monthly")
    job = partial(snapshots.track_monthly_cash_flow, path=path)
    replay(_read_snapshot_rows(spark, data_dir), "received_at", job)
    return snapshots.read_monthly_cash_flow(spark, path)


def stream_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay full ledger snapshots and return their entries, deduplicated across snapshots."""
    path = new_scratch_path(spark, "new_entries")
    job = partial(snapshots.emit_new_entries, path=path)
    replay(_read_snapshot_rows(spark, data_dir), "received_at", job)
    return snapshots.read_new_entries(spark, path)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger into the fact and dimension tables and return totals per supplier."""
    path = new_scratch_path(spark, "fact")
    replay(
        _read_ledger_rows(spark, data_dir),
        "row_no",
        partial(facts.append_facts, path=path),
    )
    return facts.read_supplier_totals(spark, path)


def stream_export_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bucket listing and return each Bronze folder's delivery periods and outages."""
    path = new_scratch_path(spark, "deliveries")
    job = partial(monitors.track_delivery_periods, path=path)
    replay(read_table(spark, data_dir, "bucket_objects"), "updated_at", job)
    return monitors.read_delivery_periods(spark, path)


def stream_outflow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger and return each institution's seven-day net outflow alerts."""
    path = new_scratch_path(spark, "alerts")
    job = partial(monitors.track_outflow_alerts, path=path)
    replay(_read_ledger_rows(spark, data_dir), "row_no", job)
    return monitors.read_outflow_alerts(spark, path)
