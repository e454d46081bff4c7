"""Ingest downloaded files once their size and modification time are stable.

Stability is based only on polled observations: each poll (`poll_no`) records every file's
`source_id`, `file_name`, `size_bytes` and `updated_at`. A download is a run of consecutive
observations of one file name with the same size and modification time. File names can therefore be
reused, and a file's age doesn't matter.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.sources.downloads import fetch_downloads, list_downloads
from ledgerloom.sources.exports import IS_UNFINISHED
from ledgerloom.storage.scratch import scratch_scope, stage
from ledgerloom.storage.versions import Version
from ledgerloom.streaming.exports import update_silver
from ledgerloom.streaming.sink import start_updates

Fetch = Callable[[DataFrame], DataFrame]

# Consecutive identical polls required before a file is considered stable. Empty files need more,
# since their download most likely hasn't started yet.
STABLE_POLLS_REQUIRED = 2
STABLE_POLLS_REQUIRED_EMPTY = 10

_FILE_KEY = ["source_id", "file_name"]
_PARTITION_BY_FILE = "PARTITION BY source_id, file_name"

_WATCHED_FILES_TABLE = "watched_names"
_DOWNLOADS_TABLE = "downloads"
_UNREADABLE_DOWNLOADS_TABLE = "unreadable_downloads"


def ingest_stable_downloads(
    observations: DataFrame, fetch: Fetch, path: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each stable download once from a stream of observations. Polls must arrive in order.

    `fetch` adds a `file_bytes` column, which is null for unreadable files. Those files are reported
    and retried in the next batch.
    """
    return start_updates(
        observations,
        path,
        lambda batch, store: _ingest_downloads(batch, fetch, store),
        every,
    )


def poll_downloads(root: str, sources: DataFrame, path: str) -> None:
    """Poll the source folders once, ingest stable downloads and update Silver."""
    store = Version(sources.sparkSession, path)
    with scratch_scope(store.spark):
        observations = list_downloads(root, sources).selectExpr(
            "*", f"{store.number + 1}L AS poll_no"
        )
        ingested = _ingest_downloads(
            observations.drop("file_id"), partial(fetch_downloads, root), store
        )
        if store.number == 0 or not ingested.isEmpty():
            name_hash = "shiftrightunsigned(xxhash64(source_id, file_name), 2)"
            file_id_expr = f"{name_hash} + version_no AS file_id"
            update_silver(ingested.selectExpr("*", file_id_expr), sources, store)
    store.commit()


def read_landed_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read all ingested downloads, numbered by `version_no` per source and file name."""
    return Version(spark, path).read(_DOWNLOADS_TABLE)


def read_unreadable_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Return the stable files that could not be read on the last attempt."""
    return Version(spark, path).read(_UNREADABLE_DOWNLOADS_TABLE)


def _ingest_downloads(
    observations: DataFrame, fetch: Fetch, store: Version
) -> DataFrame:
    runs = stage(
        _summarize_poll_runs(
            observations.filter(f"NOT {IS_UNFINISHED}"), store.get(_WATCHED_FILES_TABLE)
        )
    )
    required_polls = (
        f"IF(size_bytes = 0, {STABLE_POLLS_REQUIRED_EMPTY}, {STABLE_POLLS_REQUIRED})"
    )
    to_fetch = runs.filter(f"is_current AND NOT taken AND polls >= {required_polls}")
    fetched = stage(
        fetch(to_fetch.select(*observations.columns)).selectExpr(
            "*", "length(file_bytes) <=> size_bytes AS is_whole"
        )
    )
    store.replace(
        _UNREADABLE_DOWNLOADS_TABLE,
        fetched.filter("NOT is_whole").select(*observations.columns),
    )

    join_keys = [*_FILE_KEY, "poll_no"]
    complete_files = fetched.filter("is_whole")
    versioned_runs = runs.join(
        complete_files.select(*join_keys, "is_whole"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "size_bytes",
        "updated_at",
        "polls",
        "taken OR is_whole IS TRUE AS taken",
        f"version_no + count(is_whole) OVER ({_PARTITION_BY_FILE} ORDER BY poll_no) AS version_no",
        f"poll_no = max(poll_no) OVER ({_PARTITION_BY_FILE}) AS is_last",
    )
    store.replace(
        _WATCHED_FILES_TABLE, versioned_runs.filter("is_last").drop("is_last")
    )
    versions = versioned_runs.select(*join_keys, "version_no")
    return store.append(
        _DOWNLOADS_TABLE, complete_files.drop("is_whole").join(versions, join_keys)
    )


def _summarize_poll_runs(
    observations: DataFrame, previous_state: DataFrame | None
) -> DataFrame:
    """Return each run's last observation, with its poll count and already-ingested flag (`taken`).

    Each window partition covers one file's polls in the current batch. State from earlier batches
    is carried over as one extra leading row per file.
    """
    history = observations.selectExpr(
        "*", "1L AS polls", "false AS taken", "0L AS version_no", "true AS is_current"
    )
    if previous_state is not None:
        history = union_by_name(
            [history, previous_state.selectExpr("*", "false AS is_current")]
        )
    over_clause = f"OVER ({_PARTITION_BY_FILE} ORDER BY poll_no)"
    file_signature = "struct(size_bytes, updated_at)"
    return (
        history.selectExpr(
            "*",
            f"lag({file_signature}) {over_clause} IS DISTINCT FROM {file_signature} AS starts_run",
            f"lead({file_signature}) {over_clause} IS DISTINCT FROM {file_signature} AS ends_run",
        )
        .selectExpr("*", f"count_if(starts_run) {over_clause} AS run")
        .selectExpr(
            *observations.columns,
            "is_current",
            "ends_run",
            f"sum(polls) OVER ({_PARTITION_BY_FILE}, run) AS polls",
            f"any(taken) OVER ({_PARTITION_BY_FILE}, run) AS taken",
            f"max(version_no) OVER ({_PARTITION_BY_FILE}) AS version_no",
        )
        .filter("ends_run")
    )
