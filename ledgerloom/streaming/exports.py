"""Incrementally update the Silver layer from a stream of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.sql import exprs, identifier, literal, literals
from ledgerloom.ledger import EXPORT_HEADERS
from ledgerloom.operators.cleansing import cleanse_cells, union_by_name
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import with_running_offsets
from ledgerloom.plans.silver import map_extra_columns
from ledgerloom.sources.exports import (
    FILE_COLUMNS,
    ParsedExports,
    choose_exports,
    list_files,
    get_newest_per_source,
    extract_columns,
    with_file_bytes,
)
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.versions import Version
from ledgerloom.streaming.sink import start_updates

_ACTIVE_FILES_TABLE = "files_in_force"
_RECORDS_TABLE = "records"
_COLUMNS = ["source_id", "record_no", "file_id", "instituicao", *EXPORT_HEADERS]

# Map of header to raw value for columns outside the ledger schema.
_EXTRA_COLUMNS_EXPR = (
    f"map_from_entries(transform(array_except(header, array({literals(EXPORT_HEADERS.values())})), "
    "name -> (name, get(fields, int(array_position(header, name)) - 1)))) AS further"
)


def ingest_new_exports(
    files: DataFrame, sources: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Apply `update_silver` to each micro-batch of a stream of files."""
    return start_updates(
        files, path, lambda batch, store: update_silver(batch, sources, store), every
    )


def update_silver(files: DataFrame, sources: DataFrame, store: Version) -> None:
    """Replace each source's Silver records if `files` contains a newer CSV export for it.

    Only the latest file per source is parsed and written. Replacement is a pointer swap in the
    small active files table, so it is atomic, leaves other sources untouched and also works for
    empty exports. The records table is compacted once most of its rows are superseded.
    """
    listing = stage(list_files(files))
    # Active files are ranked with a null institution, so those still the latest aren't parsed again.
    latest_files = choose_exports(listing, sources)
    if _ACTIVE_FILES_TABLE in store:
        active_files = store.read(_ACTIVE_FILES_TABLE).select(*FILE_COLUMNS)
        new_files = latest_files.join(
            active_files, ["source_id", "file_id"], "left_anti"
        )
        latest_files = get_newest_per_source(union_by_name([new_files, active_files]))
    to_parse = with_file_bytes(latest_files.filter("instituicao IS NOT NULL"), files)
    (has_duplicates,) = listing.selectExpr("count(*) > count(DISTINCT file_id)").first()
    if has_duplicates:
        to_parse = to_parse.dropDuplicates(["file_id"])
    passthrough_columns = [
        "instituicao",
        *(name for name in FILE_COLUMNS if name != "file_id"),
    ]
    parsed = ParsedExports.of_files(to_parse, passthrough_columns)

    records = parsed.numbered_per_file("record_no").selectExpr("*", _EXTRA_COLUMNS_EXPR)
    extracted = extract_columns(records, EXPORT_HEADERS)
    store.append(
        _RECORDS_TABLE,
        cleanse_cells(extracted, EXPORT_HEADERS).select(*_COLUMNS, "further"),
    )
    ingested_files = parsed.blocks.groupBy(*FILE_COLUMNS, "header").agg(
        *exprs("sum(kept) AS records")
    )
    active_files = store.replace(
        _ACTIVE_FILES_TABLE,
        get_newest_per_source(store.together_with(_ACTIVE_FILES_TABLE, ingested_files)),
    )
    if store.read(_RECORDS_TABLE).count() > 2 * (
        active_files.agg(F.sum("records")).first()[0] or 0
    ):
        store.replace(
            _RECORDS_TABLE,
            _read_file_records(store, active_files).select(*_COLUMNS, "further"),
        )


def _read_file_records(
    store: Version, files: DataFrame, *file_columns: str
) -> DataFrame:
    records = store.read(_RECORDS_TABLE)
    file_lookup = files.select("file_id", "records", *file_columns)
    return lookup_join(
        records,
        file_lookup,
        ["file_id"],
        spread_by="record_no",
        weight="records",
        how="inner",
    )


def read_streamed_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of each source's active file, numbered within that file."""
    store = Version(spark, path)
    return _read_file_records(store, store.read(_ACTIVE_FILES_TABLE)).select(_COLUMNS)


def read_streamed_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger used to build Gold, equivalent to `consolidate` over all files so far."""
    store = Version(spark, path)
    active_files = store.read(_ACTIVE_FILES_TABLE)
    headers = active_files.selectExpr("explode(header)").distinct().collect()
    extra_columns = map_extra_columns(name for (name,) in headers)
    file_offsets = with_running_offsets(active_files, ["source_id"], "records", "skip")
    entries = _read_file_records(store, file_offsets, "skip").selectExpr(
        "skip + record_no AS row_no",
        "instituicao",
        *EXPORT_HEADERS,
        *(
            f"further[{literal(name)}] AS {identifier(column)}"
            for column, name in extra_columns.items()
        ),
    )
    return cleanse_cells(entries, extra_columns)
