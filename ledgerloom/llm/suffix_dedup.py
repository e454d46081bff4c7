"""Exact substring deduplication using incrementally built suffix arrays.

Each batch gets a sparse suffix array (see `suffixes`). Its buckets are sorted by each suffix's
first eight bytes and then by a fingerprint of its first `depth` bytes, so long matches are
adjacent. The array is merge-joined against the existing levels, which are read without a shuffle,
and then compacted with any level in the same size tier (see `levels`).

Suffixes with identical contexts, as in duplicate documents, are resolved by context hash. Text is
fetched only for matches whose contexts differ, to find the byte at which they diverge.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, let
from ledgerloom.llm.arrays import ranges_to_mask, flatten, find_true_runs
from ledgerloom.llm.corpus import (
    ROW_KEY,
    Columns,
    fetch_texts,
    select_keyed_texts,
    map_partitions,
    map_texts,
    rebatch,
    rebatch_by_key,
)
from ledgerloom.llm.levels import LevelFamily
from ledgerloom.llm.suffixes import (
    WindowShape,
    uint64_view,
    unique_window_runs,
    merge_ranges,
    sample_suffixes,
)
from ledgerloom.operators.joins import lookup_join, with_group_totals
from ledgerloom.storage.scratch import new_scratch_path, scratch_scope, stage
from ledgerloom.storage.versions import Version

_PREFIX_KEYS = ["head", "fingerprint"]

# If a prefix has more suffixes than this in one batch, they are stored outside the levels to avoid
# bucket skew. They are already known to match, so later scans don't need to find them.
FREQUENT_COPIES = 128

# A run is a sequence of consecutive windows in one document, beginning at byte offset `start`.
_RUN_COLUMNS = [*ROW_KEY, "start", "windows"]
_RUN_SCHEMA = "row_id bigint, row_variant int, start int, windows int"


class SuffixIndex:
    """Incremental suffix array index stored under `root`. Supports one writer at a time.

    Args:
        min_bytes: Minimum length of a repeated substring. An existing index keeps its stored value.
        contexts_per_task: Maximum number of contexts per prefix to compare in a single task.
            Prefixes above this limit fall back to a distributed count of individual windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_bytes: int = 400,
        contexts_per_task: int = 2**15,
    ) -> None:
        self._spark = spark
        self._root = root
        self._contexts_per_task = contexts_per_task
        self._shape = WindowShape(
            Version(spark, root).notes.get("min_bytes", min_bytes)
        )

    @property
    def level_sizes(self) -> list[int]:
        """Number of suffixes in each level, in ascending order."""
        return LevelFamily(Version(self._spark, self._root), _PREFIX_KEYS).sizes

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record matches within it and against all earlier batches."""
        version = Version(self._spark, self._root)
        levels = LevelFamily(version, _PREFIX_KEYS)
        with scratch_scope(self._spark):
            sampled = stage(_sample_suffixes(docs, self._shape))
            version.append(
                "repeats", sampled.filter("fingerprint IS NULL").select(_RUN_COLUMNS)
            )
            suffixes = sampled.filter("fingerprint IS NOT NULL")
            prefix_counts = stage(
                suffixes.groupBy(_PREFIX_KEYS).agg(F.expr("count(*) AS copies"))
            )
            version.append("matches", _merge_scan(prefix_counts, levels.read()))

            frequent = prefix_counts.filter(f"copies > {FREQUENT_COPIES}")
            if not frequent.isEmpty():
                joined = lookup_join(
                    suffixes,
                    frequent,
                    _PREFIX_KEYS,
                    spread_by="row_id",
                    weight="copies",
                )
                version.append(
                    "frequent", joined.filter("copies IS NOT NULL").drop("copies")
                )
                suffixes = joined.filter("copies IS NULL").drop("copies")
            levels.add(suffixes)
        version.notes["min_bytes"] = self._shape.length
        version.commit()

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove every repeated window from `docs`, which must contain all indexed documents.

        All occurrences are removed, including the first. Returns `doc_id`, `n_bytes`, `removed`
        (maximal byte ranges, `end` exclusive) and `remainder` (binary, because a removal may split
        a multi-byte character) for each row.
        """
        version = Version(self._spark, self._root)
        matched = stage(_find_matching_suffixes(version))
        candidates = matched.select(_RUN_COLUMNS).union(version.read("repeats"))
        runs = (
            candidates.withColumn("lone", F.lit(False))
            .union(self._lone_runs(docs, matched).withColumn("lone", F.lit(True)))
            .groupBy(ROW_KEY)
            .agg(
                F.expr("collect_set(array(start, start + windows, int(lone))) AS runs")
            )
        )
        docs_with_runs = select_keyed_texts(docs).join(
            runs.hint("shuffle_hash"), ROW_KEY, "left"
        )
        return _remove_marked_spans(
            docs_with_runs.select("doc_id", "text", "runs"), self._shape
        )

    def _lone_runs(self, docs: DataFrame, matched: DataFrame) -> DataFrame:
        """Find false positives: runs of windows that have a matched suffix but occur only once."""
        distinct_contexts = matched.groupBy("fingerprint", "context").agg(
            F.min(F.struct(*_RUN_COLUMNS, "lead")).alias("first"),
            F.expr("count(*) = 1 AND NOT any(repeated) AS single"),
        )
        unresolved = stage(
            with_group_totals(
                distinct_contexts.select("fingerprint", "single", "first.*"),
                ["fingerprint"],
                [
                    "any(single) AS open",
                    f"count(*) > {self._contexts_per_task} AS crowded",
                ],
                spread_by="row_id",
            ).filter("open")
        )
        regular = unresolved.filter("NOT crowded")
        skewed = unresolved.filter("crowded")
        unique = _compare_in_tasks(
            _fetch_context_bytes(docs, regular, self._shape), self._shape
        )
        if skewed.isEmpty():
            return unique
        return unique.union(
            _count_windows(_fetch_context_bytes(docs, skewed, self._shape), self._shape)
        )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, batches: int = 3
) -> DataFrame:
    """Index all documents in the given number of `batches` and run `SuffixIndex.remove_repeats`.

    A byte is removed if it lies in a substring of length `min_bytes` that also occurs at another
    position, in the same document or a different one. The result doesn't depend on `batches`. Null
    texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Each row is a
    separate document regardless of its id, so duplicate rows count as repeats of each other. Empty
    input returns no rows, and extra columns are ignored.
    """
    index = SuffixIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "suffixes"), min_bytes
    )
    for batch_id in range(batches):
        index.add(docs.filter(f"pmod(xxhash64(doc_id), {batches}) = {batch_id}"))
    return index.remove_repeats(docs)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(np.int64)


def _sample_suffixes(docs: DataFrame, shape: WindowShape) -> DataFrame:
    """Return the sampled suffixes, plus known repeated runs as rows with a null `fingerprint`.

    A context that occurs several times in a record batch is indexed once and flagged `repeated`.
    Periodic text therefore adds only a few rows, even though it has an anchor in every period.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch(batches):
            data, offsets = flatten(batch["text"])
            anchors, starts, windows = sample_suffixes(data, offsets, shape)
            context_hashes = _hashes(data, starts, starts + windows + shape.length - 1)
            _, first_idx, inverse, counts = np.unique_all(context_hashes)
            is_repeated = counts[inverse] > 1
            first_idx = np.sort(first_idx)
            suffix_columns = {
                "head": uint64_view(data, ">i8")[anchors[first_idx]]
                ^ np.int64(-(2**63)),
                "fingerprint": _hashes(
                    data, anchors[first_idx], anchors[first_idx] + shape.depth
                ),
                "context": context_hashes[first_idx],
                "lead": (anchors - starts)[first_idx],
                "repeated": is_repeated[first_idx],
            }
            yield _as_runs(
                batch, offsets, starts[first_idx], windows[first_idx]
            ) | suffix_columns
            starts, ends = merge_ranges(
                starts[is_repeated], (starts + windows)[is_repeated]
            )
            null_columns = dict.fromkeys(suffix_columns, [None] * len(starts))
            yield _as_runs(batch, offsets, starts, ends - starts) | null_columns

    schema = f"{_RUN_SCHEMA}, head bigint, fingerprint bigint, context bigint, lead int"
    return map_partitions(
        select_keyed_texts(docs), sample_batches, f"{schema}, repeated boolean"
    )


def _as_runs(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, windows: np.ndarray
) -> dict:
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    keys = {name: batch[name].take(row_idx) for name in ROW_KEY}
    return {**keys, "start": starts - offsets[row_idx], "windows": windows}


def _merge_scan(prefixes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the batch's prefixes that occur more than once in it or already exist in a level."""
    singletons = prefixes.filter("copies = 1")
    matches = (
        singletons.join(level.hint("merge"), _PREFIX_KEYS, "left_semi")
        for level in levels
    )
    return reduce(DataFrame.unionByName, matches, prefixes.filter("copies > 1")).select(
        _PREFIX_KEYS
    )


def _find_matching_suffixes(version: Version) -> DataFrame:
    """Return every indexed suffix that shares its prefix with another suffix."""
    matches = version.read("matches").hint("merge")
    levels = LevelFamily(version, _PREFIX_KEYS).read()
    matched_dfs = [level.join(matches, _PREFIX_KEYS, "left_semi") for level in levels]
    if "frequent" in version:
        matched_dfs.append(version.read("frequent"))
    return reduce(DataFrame.unionByName, matched_dfs).drop("head")


def _fetch_context_bytes(
    docs: DataFrame, contexts: DataFrame, shape: WindowShape
) -> DataFrame:
    fields = ("fingerprint", "single", "start", "windows", "lead")
    requests = contexts.groupBy(ROW_KEY).agg(
        F.collect_list(F.struct(*fields)).alias("wanted")
    )
    fields_sql = ", ".join(f"c.{name} AS {name}" for name in fields)
    bytes_sql = (
        f"substring(whole, c.start + 1, c.windows + {shape.length - 1}) AS bytes"
    )
    structs = let(
        f"transform(wanted, c -> struct({fields_sql}, {bytes_sql}))",
        whole="binary(text)",
    )
    return fetch_texts(docs, requests).selectExpr(*ROW_KEY, f"inline({structs})")


def _compare_in_tasks(contexts: DataFrame, shape: WindowShape) -> DataFrame:
    def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "fingerprint"):
            row_idx, offsets, windows = unique_window_runs(
                batch["bytes"], batch["lead"].to_numpy(), shape
            )
            context_columns = {
                name: batch[name].take(row_idx) for name in (*ROW_KEY, "single")
            }
            starts = batch["start"].to_numpy()[row_idx] + offsets
            yield {**context_columns, "start": starts, "windows": windows}

    by_prefix = contexts.repartition("fingerprint").sortWithinPartitions("fingerprint")
    runs = map_partitions(by_prefix, compare_contexts, f"{_RUN_SCHEMA}, single boolean")
    return runs.filter("single").select(_RUN_COLUMNS)


def _count_windows(contexts: DataFrame, shape: WindowShape) -> DataFrame:
    key_aggs = (f"min({name}) AS {name}" for name in ROW_KEY)
    return (
        contexts.selectExpr("*", "explode(sequence(0, windows - 1)) AS skipped")
        .groupBy(
            F.expr(f"unhex(sha2(substring(bytes, skipped + 1, {shape.length}), 256))")
        )
        .agg(
            *exprs(
                *key_aggs,
                "min(start + skipped) AS start",
                "sum(IF(single, 1, 2)) AS seen",
            )
        )
        .filter("seen = 1")
        .selectExpr(*ROW_KEY, "start", "1 AS windows")
    )


def _remove_marked_spans(docs_with_runs: DataFrame, shape: WindowShape) -> DataFrame:
    def find_repeated_spans(size: int, runs: np.ndarray) -> list[tuple[int, int]]:
        starts, ends, is_unique = runs[:, 0], runs[:, 1], runs[:, 2] == 1
        candidate, unique = (
            ranges_to_mask(starts[mask], ends[mask], size)
            for mask in (~is_unique, is_unique)
        )
        starts, ends = find_true_runs(candidate & ~unique)
        starts, ends = merge_ranges(starts, ends + shape.length - 1)
        return list(zip(starts.tolist(), ends.tolist()))

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        removed, remainders = [], []
        for text, runs in zip(texts, batch["runs"]):
            spans = []
            if runs.is_valid:
                spans = find_repeated_spans(
                    len(text), runs.values.flatten().to_numpy().reshape(-1, 3)
                )
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            removed.append(spans)
            remainders.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, texts)),
            "removed": removed,
            "remainder": remainders,
        }

    spans_type = "array<struct<start: bigint, end: bigint>>"
    schema = f"doc_id bigint, n_bytes bigint, removed {spans_type}, remainder binary"
    return map_texts(docs_with_runs, remove_spans, schema)
