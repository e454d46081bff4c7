"""Predefined pipeline jobs that run on a directory of input tables and return their output.

Output is written to the shared scratch directory unless `target` is given.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.money import NET
from ledgerloom.functions.sql import exprs, literal
from ledgerloom.history.snapshots import deduplicate_snapshot_lines
from ledgerloom.ledger import (
    DEFAULT_MEMBERS,
    DETAIL_COLUMNS,
    EXPORT_HEADERS,
    LEDGER_COLUMNS,
)
from ledgerloom.model.movements import (
    INSTITUTIONS_TABLE,
    MOVEMENTS_TABLE,
    build_movement_model,
)
from ledgerloom.model.star import Star
from ledgerloom.operators import cleansing, entries
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans import bronze, gold, publish, silver
from ledgerloom.plans.run import LedgerPipeline
from ledgerloom.reports.star import activity_by_type
from ledgerloom.session import create_summary_df
from ledgerloom.settings import AS_OF
from ledgerloom.sources.tables import read_ledger, read_rules, read_table, table_path
from ledgerloom.storage.layers import replace_table
from ledgerloom.storage.scratch import new_scratch_path
from ledgerloom.storage.warehouse import Warehouse


def land_bronze(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Ingest downloads into Bronze and return each file's provenance and SHA-256 checksum."""
    target = target or new_scratch_path(spark, "bronze")
    bronze.land_bronze(
        read_table(spark, data_dir, "export_files"),
        read_table(spark, data_dir, "institutions"),
        target,
        run_time,
    )
    return bronze.read_bronze(spark, target).selectExpr(
        "bronze_path",
        "file_id",
        "instituicao",
        "CAST(length(file_bytes) AS BIGINT) AS size_bytes",
        "sha2(file_bytes, 256) AS sha256",
        "camada",
        "data_upload",
        "origem",
    )


def bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Consolidate each source's latest CSV export into one cleansed, string-typed Silver table."""
    ledger = silver.consolidate(
        read_table(spark, data_dir, "export_files"),
        read_table(spark, data_dir, "institutions"),
    )
    silver_df = silver.write_silver(
        ledger, target or new_scratch_path(spark, "silver"), run_time
    )
    return silver_df.select("row_no", "instituicao", *EXPORT_HEADERS)


def read_workbook_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Consolidate each source's latest readable workbook or ZIP archive into a Silver table.

    Newer files that can't be opened are listed in `<target>/unreadable`.
    """
    target = target or new_scratch_path(spark, "silver")
    ledger, unreadable_df = silver.consolidate_packed(
        read_table(spark, data_dir, "packed_files"),
        read_table(spark, data_dir, "institutions"),
    )
    replace_table(unreadable_df, f"{target}/unreadable")
    silver_df = silver.write_silver(
        ledger, table_path(target, "ledger_entries"), run_time
    )
    return silver_df.select("row_no", "instituicao", *EXPORT_HEADERS)


def cleanse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshot rows, normalize null tokens and fold all values to ASCII."""
    return deduplicate_snapshot_lines(
        read_table(spark, data_dir, "snapshot_rows"), LEDGER_COLUMNS
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty strings and null tokens in raw snapshot rows to null, preserving accents."""
    return cleansing.normalize_nulls(
        read_table(spark, data_dir, "snapshot_rows"), LEDGER_COLUMNS
    )


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold raw snapshot values to ASCII, preserving nulls and null tokens."""
    return cleansing.fold_accents(
        read_table(spark, data_dir, "snapshot_rows"), LEDGER_COLUMNS
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's dimension labels, filling missing values with the default member."""
    return cleansing.fill_defaults(
        read_ledger(spark, data_dir).select("row_no", *DEFAULT_MEMBERS)
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's booking, creation, review, last-modified and due timestamps."""
    columns = [
        name for name in LEDGER_COLUMNS + DETAIL_COLUMNS if name.startswith("data_")
    ]
    return cleansing.parse_dates(
        read_ledger(spark, data_dir).select("row_no", *columns), columns
    )


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table statistics: first row number and row count per institution."""
    return silver.institution_stats(read_ledger(spark, data_dir))


def filter_period(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Return the entries within a date range for institutions with a configured folder."""
    configured_df = read_table(spark, data_dir, "institutions").filter(
        "folder IS NOT NULL"
    )
    period_df = entries.filter_period(
        read_ledger(spark, data_dir), start, end, configured_df
    )
    return period_df.selectExpr(
        "row_no", "instituicao", "entry_time AS data", "tipo", "valor", "historico"
    )


def typed_ledger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write entries with parsed dates and signed amounts, and quarantine unparseable rows."""
    target = target or new_scratch_path(spark, "typed")
    ledger = read_ledger(spark, data_dir)
    return silver.write_typed_ledger(
        ledger, f"{target}/entries", f"{target}/quarantine"
    )


def dedupe_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries, keeping the first with an occurrence count and a conflict flag."""
    output_columns = ["id_lancamento", "data_lancamento", "valor", "historico"]
    return entries.dedupe_entries(read_ledger(spark, data_dir), output_columns)


def silver_dated_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write Silver partitioned by export date, reprocess the latest date and return a summary."""
    target = target or new_scratch_path(spark, "silver_by_date")
    snapshots = read_table(spark, data_dir, "snapshot_rows")
    silver.write_daily_snapshots(snapshots, target)
    (latest_date,) = snapshots.selectExpr("string(date(max(exported_at)))").first()
    silver.write_daily_snapshots(snapshots, target, only_date=latest_date)
    typed_df = entries.add_typed_columns(silver.read_daily_snapshots(spark, target))
    return typed_df.groupBy("instituicao", "export_date", "exported_at").agg(
        *exprs(
            "count(*) AS stored_rows", "max(line_no) AS last_line_no", f"{NET} AS net"
        )
    )


def silver_to_gold(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Build, validate and write the eight-dimension star schema, and return its fact table."""
    target = target or new_scratch_path(spark, "gold")
    return gold.silver_to_gold(
        spark, table_path(data_dir, "ledger_entries"), target, run_time
    ).fact


def star_manifest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Write the star schema and return its manifest: each table's row count and columns."""
    target = target or new_scratch_path(spark, "gold")
    silver_to_gold(spark, data_dir, target, run_time)
    return gold.read_manifest(spark, target)


def extended_star_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Build, validate and write the nine-dimension wide star schema, and return its fact table."""
    target = target or new_scratch_path(spark, "wide_gold")
    ledger = read_ledger(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return gold.write_wide_gold(ledger, rules, target, run_time).fact


def movement_model_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
    load_time: datetime = AS_OF + timedelta(hours=1),
) -> DataFrame:
    """Write and load the two-table model, and return the movements joined to their institutions."""
    tables = build_movement_model(read_ledger(spark, data_dir), run_time)
    written = gold.write_dated_tables(
        tables, target or new_scratch_path(spark, "gold"), run_time
    )
    warehouse = Warehouse.in_scratch(spark)
    publish.load_movement_model(warehouse, written, load_time)
    movements = warehouse.read(MOVEMENTS_TABLE)
    institutions = warehouse.read(INSTITUTIONS_TABLE)
    return lookup_join(
        movements, institutions, ["id_instituicao"], spread_by="row_no"
    ).selectExpr(
        "id_movimento",
        "row_no",
        "id_instituicao",
        "nome_instituicao",
        "nome_instituicao_normalizado",
        "CAST(data AS DATE) AS data",
        "CAST(valor AS DECIMAL(18,2)) AS valor",
        "data_processamento",
        "data_carga",
    )


def full_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Run the pipeline end to end and summarize the published star schema."""
    pipeline = LedgerPipeline(
        target or new_scratch_path(spark, "lake"),
        Warehouse.in_scratch(spark),
        run_time,
        sources=read_table(spark, data_dir, "institutions"),
        downloads=read_table(spark, data_dir, "export_files"),
    )
    pipeline.run("full")
    return activity_by_type(publish.read_published_star(pipeline.warehouse))


def backfill_run_dates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_dates: Sequence[str] = ("2026-10-31", "2026-11-30", "2026-12-31"),
    publish_date: str = "2026-11-30",
) -> DataFrame:
    """Backfill the star schema as of each run date, publish one date and summarize all builds."""
    pipeline = LedgerPipeline(
        target or new_scratch_path(spark, "lake"),
        Warehouse.in_scratch(spark),
        AS_OF,
        sources=read_table(spark, data_dir, "institutions"),
        export_files=read_table(spark, data_dir, "export_files"),
    )
    schema = """run_date date, instituicao string, sk_instituicao bigint, entries bigint,
                undated bigint, suppliers bigint, total_valor decimal(28,2),
                warehouse_entries bigint"""
    summaries = [create_summary_df(spark, [], schema)]
    for run_date, report in pipeline.backfill(run_dates).items():
        if report.error:
            continue
        dated_pipeline = replace(pipeline, run_date=run_date)
        if run_date == publish_date:
            dated_pipeline.run("etl")
        summary_df = _summarize_by_institution(
            gold.read_gold(spark, dated_pipeline.gold_folder)
        )
        if run_date == publish_date:
            loaded_df = _summarize_by_institution(
                publish.read_published_star(pipeline.warehouse)
            )
            counts_df = loaded_df.selectExpr(
                "instituicao", "entries AS warehouse_entries"
            )
            summary_df = summary_df.join(counts_df, "instituicao", "left")
        summaries.append(
            summary_df.selectExpr("*", f"date({literal(run_date)}) AS run_date")
        )
    return cleansing.union_by_name(summaries)


def _summarize_by_institution(star: Star) -> DataFrame:
    totals_df = star.fact.groupBy("sk_instituicao").agg(
        *exprs(
            "count(*) AS entries",
            "count_if(sk_tempo IS NULL) AS undated",
            "count(DISTINCT sk_fornecedor) AS suppliers",
            "sum(valor) AS total_valor",
        )
    )
    return totals_df.join(star.dimensions["dim_instituicao"], "sk_instituicao")
