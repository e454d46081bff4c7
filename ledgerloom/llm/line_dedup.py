"""Deduplicates lines across documents, using an index that supports inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased; the index stores its
128-bit digest. The index has three tables, which are committed together:

- `references` has exact reference counts per document and key. A delete appends negative counts,
  so each change writes only its own rows.
- `shared` has the keys found in two or more documents, each with its owner (the smallest id).
- `filters` has sharded cuckoo filters over all indexed keys and over the shared keys. Only keys
  that pass the filters are looked up in the exact tables, which remain the source of truth.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, let, with_sql_columns
from ledgerloom.llm.corpus import (
    ROW_KEY,
    Columns,
    join_results,
    select_keyed_texts,
    map_texts,
)
from ledgerloom.llm.cuckoo import ShardedFilter
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import new_scratch_path, scratch_scope, stage
from ledgerloom.storage.versions import Version

# Document count thresholds. The filters store one item for each threshold that a key has reached.
_HELD, _SHARED = 1, 2
_EACH_LEVEL = f"explode(array({_HELD}, {_SHARED})) AS level"


class LineIndex:
    """An incremental index of a corpus's lines, stored under `root`. Supports one writer at a time.

    Rows with the same id count as one document. So do all rows with a null id, which sorts last.
    Keys shorter than `min_chars` code points are not deduplicated. An existing index keeps the
    `min_chars` it was created with.
    """

    def __init__(self, spark: SparkSession, root: str, min_chars: int = 10) -> None:
        self._spark, self._root = spark, root
        self._min_chars = Version(spark, root).notes.get("min_chars", min_chars)

    def insert(self, docs: DataFrame) -> None:
        """Add documents. To replace one, delete its id first."""
        lines = _extract_line_keys(docs, self._min_chars)
        references = lines.selectExpr("key", "doc_id", "1L AS uses")
        self._apply(Version(self._spark, self._root), references)

    def delete(self, ids: DataFrame) -> None:
        """Remove each `doc_id`, as if it had never been inserted. Unknown ids are ignored."""
        version = Version(self._spark, self._root)
        if "references" in version:
            deleted_ids = ids.selectExpr("doc_id AS gone").distinct()
            references = version.read("references").join(
                deleted_ids, F.expr("doc_id <=> gone"), "left_semi"
            )
            self._apply(
                version,
                _sum_reference_counts(references).withColumn("uses", -F.col("uses")),
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove from each row the shared lines that another document currently owns.

        Source documents are never modified, so after a delete a line reappears in its next owner.
        `text` is replaced, and `n_lines`, `n_dropped` and `dropped_lines` (zero-based) are added.
        A null text counts as one empty line and stays null. Extra columns pass through unless their
        names collide with an output column.
        """
        version = Version(self._spark, self._root)
        shared = version.read("shared")
        lines = stage(_extract_line_keys(docs, self._min_chars))
        owners = shared.join(
            _probe_filters(version, lines, _SHARED), "key", "left_semi"
        )
        dropped_lines = (
            lookup_join(
                lines,
                owners,
                ["key"],
                spread_by="row_id",
                weight="holders",
                how="inner",
            )
            .filter("NOT doc_id <=> owner")
            .groupBy(ROW_KEY)
            .agg(F.expr("sort_array(flatten(collect_set(lines))) AS dropped_lines"))
        )
        retained_slices = (
            "zip_with(array_prepend(dropped_lines, -1), array_append(dropped_lines, size(lines)), "
            "(above, below) -> slice(lines, above + 2, below - above - 1))"
        )
        deduplicated_text = let(
            f"array_join(flatten({retained_slices}), '\\n')", lines="split(text, '\\n')"
        )
        return with_sql_columns(
            join_results(docs, dropped_lines),
            text=f"IF(dropped_lines IS NULL, text, {deduplicated_text})",
            n_lines="bigint(size(split(coalesce(text, ''), '\\n')))",
            n_dropped="bigint(coalesce(array_size(dropped_lines), 0))",
            dropped_lines="coalesce(dropped_lines, array())",
        )

    def _apply(self, version: Version, changes: DataFrame) -> None:
        """Apply and commit changes, rebuilding the index once accumulated changes exceed its size."""
        with scratch_scope(self._spark):
            history = version.get("references")
            changes = version.append("references", changes)
            version.notes["headroom"] = (
                version.notes.get("headroom", -1) - changes.count()
            )
            if version.notes["headroom"] >= 0:
                _update_filters(version, history, changes)
            else:
                if history is not None:
                    version.replace(
                        "references", _sum_reference_counts(version.read("references"))
                    )
                _rebuild_filters(version)
            version.notes["min_chars"] = self._min_chars
            version.commit()


def deduplicate_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Deduplicate lines across documents, using a temporary index in a scratch folder.

    See `LineIndex` and `LineIndex.deduplicate` for the handling of null and duplicate ids, null
    texts and extra columns. An empty input returns no rows.
    """
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "lines"), min_chars
    )
    index.insert(docs)
    return index.deduplicate(docs)


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per input row and `key`, with the matching line numbers in `lines`."""

    def hash_lines(batch: pa.RecordBatch) -> Columns:
        row_indices, keys, line_numbers = [], [], []
        for row_index, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            lines_by_digest: dict[bytes, list[int]] = {}
            for line_number, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                    lines_by_digest.setdefault(xxhash.xxh3_128_digest(key), []).append(
                        line_number
                    )
            row_indices += [row_index] * len(lines_by_digest)
            keys += lines_by_digest.keys()
            line_numbers += lines_by_digest.values()
        id_batch = batch.drop_columns("text").take(pa.array(row_indices, pa.int32()))
        return {
            **dict(zip(id_batch.column_names, id_batch.columns)),
            "key": keys,
            "lines": line_numbers,
        }

    schema = (
        "doc_id bigint, row_id bigint, row_variant int, key binary, lines array<int>"
    )
    return map_texts(select_keyed_texts(docs), hash_lines, schema)


def _sum_reference_counts(references: DataFrame) -> DataFrame:
    return (
        references.groupBy("key", "doc_id")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 0")
    )


def _load_filters(version: Version) -> ShardedFilter:
    return ShardedFilter(version.read("filters"), version.notes["shards"])


def _probe_filters(
    version: Version, materialized_rows: DataFrame, min_docs: int
) -> DataFrame:
    """Return the distinct input keys that may occur in at least `min_docs` documents."""
    keys = (
        materialized_rows.select("key")
        .distinct()
        .selectExpr("key", f"xxhash64(key, {min_docs}) AS item")
    )
    return _load_filters(version).probe(keys, materialized_rows.count())


def _rebuild_filters(version: Version) -> None:
    counts = stage(
        _sum_reference_counts(version.read("references"))
        .groupBy("key")
        .agg(*exprs("count(*) AS holders", "min(doc_id) AS owner"))
    )
    shared = version.replace("shared", counts.filter(f"holders >= {_SHARED}"))
    n_items = counts.count() + shared.count()
    thresholds_met = counts.selectExpr("*", _EACH_LEVEL).filter("holders >= level")
    filters = ShardedFilter.build(
        thresholds_met.selectExpr("xxhash64(key, level) AS item"), n_items
    )
    version.replace("filters", filters.shards)
    version.notes.update(shards=filters.n_shards, headroom=n_items)


def _update_filters(version: Version, history: DataFrame, changes: DataFrame) -> None:
    """Recount the changed keys and update the `shared` and `filters` tables.

    Keys absent from the filters are new, so they need no lookup in `history`.
    """
    candidate_keys = _probe_filters(version, changes, _HELD).select("key")
    previous_references = lookup_join(
        history, candidate_keys, ["key"], spread_by="doc_id", how="inner"
    )
    counts = stage(
        previous_references.withColumn("earlier_uses", F.col("uses"))
        .unionByName(changes, allowMissingColumns=True)
        .groupBy("key", "doc_id")
        .agg(*exprs("sum(earlier_uses) > 0 AS held", "sum(uses) > 0 AS holds"))
        .groupBy("key")
        .agg(
            *exprs(
                "count_if(held) AS earlier_holders",
                "count_if(holds) AS holders",
                "min(doc_id) FILTER (WHERE holds) AS owner",
            )
        )
    )
    unchanged_shared = version.read("shared").join(counts, "key", "left_anti")
    updated_shared = counts.filter(f"holders >= {_SHARED}").select(
        unchanged_shared.columns
    )
    version.replace("shared", unchanged_shared.union(updated_shared))
    filter_updates = (
        counts.selectExpr("*", _EACH_LEVEL)
        .filter("(holders >= level) <> (earlier_holders >= level)")
        .selectExpr("xxhash64(key, level) AS item", "holders >= level AS arrives")
    )
    version.replace("filters", _load_filters(version).changed(filter_updates).shards)
