"""Silver layer: the cleansed, string-typed ledger and its typed and date-partitioned tables."""

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import MissingInputError
from ledgerloom.functions.sql import exprs, literal
from ledgerloom.history.snapshots import (
    LINE_KEYS,
    SNAPSHOT_KEYS,
    build_snapshot_calendar,
    deduplicate_snapshot_lines,
)
from ledgerloom.ledger import EXPORT_HEADERS, LEDGER_COLUMNS
from ledgerloom.operators.cleansing import cleanse_cells, union_by_name
from ledgerloom.operators.entries import add_typed_columns, with_rejection_reason
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import run_concurrently, observe_row_count
from ledgerloom.sources.downloads import fetch_downloads, list_downloads
from ledgerloom.sources.exports import (
    ParsedExports,
    choose_exports,
    column_names,
    split_into_blocks,
    decode_exports,
    latest_file_per_source,
    extract_columns,
)
from ledgerloom.sources.large_files import read_in_blocks
from ledgerloom.sources.workbooks import get_newest_readable_exports
from ledgerloom.storage.files import qualify_path
from ledgerloom.storage.layers import (
    resolve_current_folder,
    write_table_metadata,
    new_generation,
    replace_table,
    write_table,
)
from ledgerloom.storage.scratch import stage

# Export files in storage that exceed this size are split across tasks.
SPLIT_BYTES = 2**27

# Table inside the Silver directory that lists its institutions in first-seen order.
INSTITUTION_LIST_PATH = "_notes/instituicoes"

# Snapshots are repartitioned in chunks of this many lines: large enough for adjacent rows to
# compress well, but much smaller than a task, so that a very large snapshot doesn't cause skew.
_PART_LINES = 256

_SOURCE_COLUMNS = ["source_id", "instituicao"]
_RESERVED_COLUMNS = ("row_no", "instituicao", "header", "fields", *EXPORT_HEADERS)


def consolidate(
    files: DataFrame, sources: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Union each source's latest CSV export by header name into one cleansed table.

    `row_no` runs 1..n, ordered by source and then by position in the file. Values remain strings
    to preserve formatting such as '007' and '1.10'. Headers outside the ledger schema become extra
    columns. If `listing` is given, only the files in it are considered.
    """
    latest_df = latest_file_per_source(files, sources, listing)
    return _as_silver(ParsedExports.of_files(latest_df, _SOURCE_COLUMNS))


def consolidate_packed(
    files: DataFrame, sources: DataFrame, listing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Like `consolidate`, but also consider workbooks and ZIP archives.

    Returns the ledger and the files that would have been selected but could not be opened.
    """
    readable_df, unreadable_df = get_newest_readable_exports(files, sources, listing)
    return (
        _as_silver(ParsedExports.of_files(readable_df, _SOURCE_COLUMNS)),
        unreadable_df,
    )


def consolidate_folder(
    root: str, sources: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like `consolidate`, but read exports of any size directly from `<root>/<folder>/...`.

    Files are selected from the listing, so older exports are never opened. The job fails if a
    selected file is unreadable, or if it exceeds 2 GB and a stray quote prevents splitting it.
    """
    spark = sources.sparkSession
    prefix = literal(qualify_path(spark, root).rstrip("/"))
    latest_df = stage(
        choose_exports(list_downloads(root, sources), sources).selectExpr(
            "* EXCEPT (file_id)",
            f"concat_ws('/', {prefix}, folder, file_name) AS file_id",
        )
    )
    # Safe to collect: each file is at least one input split, and the driver tracks those anyway.
    large_files = (
        latest_df.filter(f"size_bytes > {split_bytes}").select("file_id").collect()
    )
    block_dfs, unsplit_df = [], latest_df
    if large_files:
        split_df = read_in_blocks(spark, [file.file_id for file in large_files])
        file_sources_df = latest_df.select("file_id", *_SOURCE_COLUMNS)
        block_dfs.append(
            lookup_join(split_df, file_sources_df, ["file_id"], spread_by="block_no")
        )
        unsplit_df = latest_df.join(
            split_df.filter("block_no = 0"), "file_id", "left_anti"
        )
    fetched_df = fetch_downloads(root, unsplit_df).selectExpr(
        "file_id",
        *_SOURCE_COLUMNS,
        "coalesce(file_bytes, raise_error('Could not read ' || file_id)) AS file_bytes",
    )
    block_dfs.append(split_into_blocks(decode_exports(fetched_df), _SOURCE_COLUMNS))
    return _as_silver(ParsedExports(union_by_name(block_dfs), _SOURCE_COLUMNS))


def map_extra_columns(header_names: Iterable[str]) -> dict[str, str]:
    """Map Silver column names to header names for headers outside the ledger schema."""
    return column_names(
        set(header_names) - set(EXPORT_HEADERS.values()), _RESERVED_COLUMNS
    )


def _as_silver(parsed: ParsedExports) -> DataFrame:
    jobs = {
        "names": parsed.header_names,
        "records": lambda: parsed.numbered_across(["source_id"], "row_no"),
    }
    header_names, records = run_concurrently(parsed.blocks.sparkSession, jobs).values()
    if not header_names and parsed.blocks.isEmpty():
        raise MissingInputError("No source has a usable export")
    headers = EXPORT_HEADERS | map_extra_columns(header_names)
    return cleanse_cells(
        extract_columns(records.drop("file_id", "source_id"), headers), headers
    )


def institution_stats(silver_df: DataFrame) -> DataFrame:
    """Return the first row number and the row count for each institution."""
    return silver_df.groupBy("instituicao").agg(
        *exprs("min(row_no) AS first_row_no", "count(*) AS num_linhas")
    )


def write_silver(silver_df: DataFrame, path: str, run_time: datetime) -> DataFrame:
    """Overwrite the Silver table, record its metadata and return the written table."""
    observed_df, get_count = observe_row_count(silver_df)
    with new_generation(silver_df.sparkSession, path) as folder:
        df = write_table(observed_df, folder)
        # The institution list grows with the data, so store it in a table, not in the metadata.
        stats_df = institution_stats(df).orderBy("first_row_no")
        stats_df.write.parquet(f"{folder}/{INSTITUTION_LIST_PATH}")
        write_table_metadata(
            df, folder, run_time, get_count(), instituicoes=INSTITUTION_LIST_PATH
        )
    return df


def read_institution_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the `institution_stats` stored with the Silver table at `path`."""
    reader = spark.read.schema(
        "instituicao string, first_row_no bigint, num_linhas bigint"
    )
    return reader.parquet(
        f"{resolve_current_folder(spark, path)}/{INSTITUTION_LIST_PATH}"
    )


def write_by_date(ledger: DataFrame, path: str) -> DataFrame:
    """Write the typed ledger sorted by date to enable data skipping in `filter_period`."""
    order = ["entry_date", "instituicao", "row_no"]
    entries = (
        add_typed_columns(ledger)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    return replace_table(entries, path)


def write_typed_ledger(ledger: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write the typed ledger, and copy invalid entries with their raw values to quarantine."""
    entries = with_rejection_reason(add_typed_columns(ledger))
    typed_df = entries.selectExpr(
        "row_no", "entry_time AS data", "amount", "sinal", "signed_amount", "problem"
    )
    invalid_df = entries.filter("problem IS NOT NULL").select(
        "problem", *ledger.columns
    )
    written = run_concurrently(
        ledger.sparkSession,
        {
            "typed": lambda: replace_table(typed_df, path),
            "quarantine": lambda: replace_table(invalid_df, quarantine_path),
        },
    )
    return written["typed"]


def parse_run_date(text: str) -> date:
    """Parse a yyyy-MM-dd date, raising `ValueError` for any other format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"Give the date as yyyy-MM-dd, not {text!r}")
    return date.fromisoformat(text)


def write_daily_snapshots(
    snapshots: DataFrame, path: str, only_date: str | None = None
) -> None:
    """Write each institution's latest snapshot per day, partitioned by export date.

    Uses dynamic partition overwrite; `only_date` limits the write to one partition. Rows in each
    partition are sorted by institution, which enables data skipping without partitioning by it.
    """
    if only_date is not None:
        snapshots = snapshots.filter(
            f"date(exported_at) = {literal(parse_run_date(only_date))}"
        )
    # Same-day snapshots are rare, so a lookup of those to exclude is much smaller.
    superseded_df = (
        build_snapshot_calendar(snapshots)
        .filter("date(next_exported_at) = date(exported_at)")
        .selectExpr(*SNAPSHOT_KEYS, "true AS superseded")
    )
    repartitioned_df = (
        lookup_join(snapshots, superseded_df, SNAPSHOT_KEYS, spread_by="line_no")
        .filter("superseded IS NULL")
        .selectExpr(
            *LINE_KEYS,
            *LEDGER_COLUMNS,
            "date(exported_at) AS export_date",
            f"line_no DIV {_PART_LINES} AS part",
        )
        .repartition("export_date", "instituicao", "part")
    )
    # Duplicates of a line are co-located in the write task, so deduplication can reuse its sort.
    order = ["export_date", "instituicao", "line_no"]
    (
        deduplicate_snapshot_lines(
            repartitioned_df, LEDGER_COLUMNS, sort_by=[*order, "part"]
        )
        .drop("part")
        .sortWithinPartitions(*order)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy="export_date")
    )


def read_daily_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_daily_snapshots`. Date and institution filters are pushed down."""
    ledger_ddl = ", ".join(f"{column} string" for column in LEDGER_COLUMNS)
    schema = (
        f"instituicao string, exported_at timestamp_ntz, line_no bigint, {ledger_ddl}"
    )
    return spark.read.schema(f"{schema}, export_date date").parquet(path)
