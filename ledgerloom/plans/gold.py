"""Gold: validated star schemas stored as Parquet tables and a manifest, replaced atomically."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import MissingInputError
from ledgerloom.functions.parsing import Notation
from ledgerloom.model.star import FACT_TABLE, Star, build_star
from ledgerloom.model.wide import build_wide_star
from ledgerloom.operators.rules import RuleSet
from ledgerloom.quality.validation import validate_wide_star
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inventory import STALE_AFTER_DAYS
from ledgerloom.storage import files
from ledgerloom.storage.layers import (
    resolve_current_folder,
    write_table_metadata,
    new_generation,
    read_layer,
    replace_table,
    write_table,
    get_write_time,
)
from ledgerloom.storage.scratch import estimate_memory_size

log = logging.getLogger(__name__)

MANIFEST_FILE = "metadata.json"
VALIDATION_REPORT_FILE = "validation.json"

_DATE_COLUMN = "entry_date"

_MANIFEST_SCHEMA = """
    data_processamento timestamp_ntz,
    dimensoes map<string, struct<num_linhas bigint, colunas array<string>>>,
    fato struct<nome string, num_linhas bigint, colunas array<string>>
"""


def silver_to_gold(
    spark: SparkSession,
    silver_path: str,
    folder: str,
    run_time: datetime,
    ledger_format: Notation = Notation(),
) -> Star:
    """Build the star schema from the Silver table and write it. Stale data only logs a warning."""
    silver_df = read_layer(spark, silver_path)
    age_days = (run_time - get_write_time(spark, silver_path)).days
    if age_days > STALE_AFTER_DAYS:
        log.warning("Silver at %s is %d days old", silver_path, age_days)
    return write_gold(
        build_star(silver_df, run_time, notation=ledger_format), folder, run_time
    )


def write_wide_gold(
    silver_df: DataFrame, rules: RuleSet, folder: str, run_time: datetime
) -> Star:
    """Build and write the wide star schema and its validation report. Failed checks drop no rows."""
    with new_generation(silver_df.sparkSession, folder) as generation:
        stored_star = write_star(
            build_wide_star(silver_df, rules, run_time), generation, run_time
        )
        write_validation_report(silver_df, stored_star, generation, run_time)
    return stored_star


def write_validation_report(
    silver_df: DataFrame, star: Star, folder: str, run_time: datetime
) -> str:
    """Validate a wide star schema, write only the report to `folder`, and return its path."""
    report = validate_wide_star(silver_df, star, run_time)
    path = f"{folder}/{VALIDATION_REPORT_FILE}"
    for name, check in report["checks"].items():
        if check["violations"]:
            log.warning(
                "Check '%s' failed with %d violations", name, check["violations"]
            )
    files.write_json(silver_df.sparkSession, path, report)
    return path


def write_gold(star: Star, folder: str, run_time: datetime) -> Star:
    """Replace a Gold folder's star schema. Readers see the old one until `write_star` completes."""
    with new_generation(star.fact.sparkSession, folder) as generation:
        return write_star(star, generation, run_time)


def write_star(
    star: Star, folder: str, run_time: datetime, name_template: str = "{}.parquet"
) -> Star:
    """Write a newly built star schema's dimensions, then its fact table, then the manifest.

    An empty fact table raises before anything is written; null keys only log a warning.
    `name_template` formats a table name into its folder name, for example to add a timestamp
    prefix. The returned star schema reads from the written files.
    """
    spark = star.fact.sparkSession
    fact_count = star.row_counts[FACT_TABLE]
    if not fact_count:
        raise MissingInputError("The fact has no rows; Gold was left as it was")
    for key, null_count in star.null_keys.items():
        if null_count:
            log.warning(
                "%s is null in %d fact rows (%.1f%%)",
                key,
                null_count,
                100 * null_count / fact_count,
            )

    def write_star_table(name: str) -> DataFrame:
        path = f"{folder}/{name_template.format(name)}"
        df = _sort_by_date(star.fact) if name == FACT_TABLE else star.dimensions[name]
        stored_df = write_table(df, path, hidden=[_DATE_COLUMN])
        write_table_metadata(stored_df, path, run_time, star.row_counts[name])
        return stored_df

    def summarize_table(name: str) -> dict[str, object]:
        return {
            "arquivo": name_template.format(name),
            "num_linhas": star.row_counts[name],
            "colunas": star.tables[name].columns,
        }

    dimensions = run_concurrently(
        spark, {name: partial(write_star_table, name) for name in star.dimensions}
    )
    fact_df = write_star_table(FACT_TABLE)
    manifest = {
        "data_processamento": run_time.isoformat(),
        "caminho_base": folder,
        "dimensoes": {name: summarize_table(name) for name in dimensions},
        "fato": {
            "nome": FACT_TABLE,
            **summarize_table(FACT_TABLE),
            "ordenado_por_dia": "data" in fact_df.columns,
        },
    }
    files.write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)
    sizes = {
        name: estimate_memory_size(spark, f"{folder}/{name_template.format(name)}")
        for name in dimensions
    }
    stored_star = Star(dimensions, fact_df, star.row_counts, star.null_keys, sizes)
    return _attach_stored_date(
        stored_star, f"{folder}/{name_template.format(FACT_TABLE)}", manifest
    )


def _sort_by_date(fact_df: DataFrame) -> DataFrame:
    """Sort each partition by a hidden date column, as Spark skips Parquet pages by date, not timestamp."""
    if "data" not in fact_df.columns:
        return fact_df
    return fact_df.selectExpr(
        "*", f"date(data) AS {_DATE_COLUMN}"
    ).sortWithinPartitions(_DATE_COLUMN)


def _attach_stored_date(star: Star, fact_path: str, manifest: dict) -> Star:
    """Expose the hidden date column through `star.fact_by_day`, if the stored fact table has one."""
    if manifest["fato"].get("ordenado_por_dia"):
        reader = star.fact.sparkSession.read.schema(
            f"{star.fact.schema.toDDL()}, {_DATE_COLUMN} date"
        )
        star.fact_by_day = reader.parquet(fact_path)
    return star


def star_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a Gold folder contains a fully written star schema."""
    return files.exists(
        spark, f"{resolve_current_folder(spark, folder)}/{MANIFEST_FILE}"
    )


def read_gold(spark: SparkSession, folder: str) -> Star:
    """Read the star schema described by a Gold folder's manifest."""
    if not star_exists(spark, folder):
        raise MissingInputError(f"{folder} holds no finished star")
    folder = resolve_current_folder(spark, folder)
    manifest = files.read_json(spark, f"{folder}/{MANIFEST_FILE}")
    manifest_entries = {**manifest["dimensoes"], FACT_TABLE: manifest["fato"]}
    paths = {
        name: f"{folder}/{entry['arquivo']}" for name, entry in manifest_entries.items()
    }
    tables = {name: read_layer(spark, path) for name, path in paths.items()}
    fact_df = tables.pop(FACT_TABLE)
    row_counts = {name: entry["num_linhas"] for name, entry in manifest_entries.items()}
    sizes = {name: estimate_memory_size(spark, paths[name]) for name in tables}
    return _attach_stored_date(
        Star(tables, fact_df, row_counts, sizes=sizes), paths[FACT_TABLE], manifest
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Gold folder's manifest as one row per table."""
    path = f"{resolve_current_folder(spark, folder)}/{MANIFEST_FILE}"
    manifest_df = spark.read.json(path, _MANIFEST_SCHEMA, multiLine=True)
    tables_df = manifest_df.selectExpr(
        "data_processamento",
        "fato.nome AS fact_name",
        "explode(map_concat(dimensoes, map(fato.nome, struct(fato.num_linhas, fato.colunas)))) "
        "AS (table_name, summary)",
    )
    return tables_df.selectExpr(
        "table_name",
        "IF(table_name = fact_name, 'fato', 'dimensoes') AS section",
        "summary.num_linhas",
        "size(summary.colunas) AS num_colunas",
        "array_join(summary.colunas, ',') AS colunas",
        "data_processamento",
    )


def write_dated_tables(
    tables: Mapping[str, DataFrame], folder: str, run_time: datetime
) -> dict[str, DataFrame]:
    """Write tables to `<folder>/<table>/<run date>`, preserving snapshots from earlier dates."""
    write_tasks = {
        name: partial(replace_table, df, f"{folder}/{name}/{run_time:%Y-%m-%d}")
        for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)
