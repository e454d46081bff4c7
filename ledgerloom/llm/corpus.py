"""What all corpus operators share: how rows are identified, batched and put in order."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import identifier
from ledgerloom.operators.ordering import with_running_offsets
from ledgerloom.shipping import ship_library
from ledgerloom.storage.scratch import scratch_scope, stage

Columns = Mapping[str, Any]

# Finds a row again although ids may be null or repeated. Rows share it only if they have the same
# id and text.
ROW_KEY = ["row_id", "row_variant"]
_ROW_KEY_SQL = {
    "row_id": "coalesce(CAST(doc_id AS bigint), xxhash64(coalesce(text, '')))",
    "row_variant": "hash(coalesce(text, ''))",
}

# Array code needs tens of bytes per byte of text, so tasks work through this much at a time.
BATCH_BYTES = 2**20

MAX_SHARDS = 2**16


def select_texts(docs: DataFrame) -> DataFrame:
    """Just `doc_id` and `text`, with a null text as an empty one."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """`texts_of` with the columns of `ROW_KEY`."""
    return select_texts(docs).withColumns(
        {name: F.expr(sql) for name, sql in _ROW_KEY_SQL.items()}
    )


def get_passthrough_columns(docs: DataFrame, replaced: Iterable[str]) -> list[str]:
    """The quoted names of the columns that results of the given names don't replace."""
    taken = {name.lower() for name in replaced}
    return [identifier(name) for name in docs.columns if name.lower() not in taken]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    names = enumerate(map(str.lower, docs.columns))
    return docs.toDF(
        *(name if name in ("doc_id", "text") else f"carried_{n}" for n, name in names)
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and return just the given columns, even those named like its results."""
    renamed = _alias_passthrough_columns(docs)
    return operator(renamed).select(renamed.columns).toDF(*docs.columns)


def join_results(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings, at most one per `ROW_KEY`, to documents; they replace columns of their name.

    The findings are hashed and the texts streamed past them, so no text is sorted.
    """
    added = [name for name in findings.columns if name not in ROW_KEY]
    rows = docs.select(get_passthrough_columns(docs, added)).alias("document")
    same_row = " AND ".join(
        f"{sql} = finding.{name}" for name, sql in _ROW_KEY_SQL.items()
    )
    joined = rows.join(
        findings.alias("finding").hint("shuffle_hash"), F.expr(same_row), how
    )
    return joined.select("document.*", *(f"finding.{name}" for name in added))


def fetch_texts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `doc_id` and `text` to requests, at most one per `ROW_KEY`; repeated rows answer once."""
    answered = select_keyed_texts(docs).join(requests.hint("shuffle_hash"), ROW_KEY)
    return answered.dropDuplicates([*ROW_KEY, "doc_id"])


def _sampling_hash(rows: DataFrame) -> Column:
    return F.xxhash64(*map(identifier, rows.columns))


def sample_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """About `size` rows, chosen where they lie by a hash of their content."""
    return rows.where(F.pmod(_sampling_hash(rows), F.lit(max(rows.count(), 1))) < size)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most `size` rows, and always the same ones."""
    # Thinning first keeps the final selection from gathering `size` rows of every partition.
    return sample_by_hash(rows, 2 * size).orderBy(_sampling_hash(rows)).limit(size)


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end with the row at which `text` reaches `size` bytes.

    The groups depend only on the order of the rows, not on the batches in which they came.
    """
    held, held_bytes = [], 0
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, dtype=int
        )
        first, used = 0, 0
        while (last := int(np.searchsorted(ends, used + size - held_bytes))) < len(
            ends
        ):
            yield pa.concat_batches([*held, batch.slice(first, last + 1 - first)])
            held = []
            held_bytes = 0
            first = last + 1
            used = ends[last]
        if first < len(ends):
            held.append(batch.slice(first))
            held_bytes += ends[-1] - used
    if held:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by an integer `key`, so that none ends inside a group."""
    held = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `work` on each partition's batches; it yields columns by name, in any array type."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run `work` on batches that hold about `BATCH_BYTES` of `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return map(work, rebatch(batches))

    run.__name__ = work.__name__
    return map_partitions(rows, run, schema)


def with_text_columns(
    docs: DataFrame, measure: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `measure` gives for each text, replacing any of the same name."""
    ship_library(docs.sparkSession)
    added = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added)
    carried = docs.select(get_passthrough_columns(docs, added.names))
    rows = _alias_passthrough_columns(carried)

    def measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            new = pa.RecordBatch.from_pydict(
                measure(batch["text"].fill_null("")), arrow_schema
            )
            yield pa.record_batch(
                batch.columns + new.columns, batch.schema.names + added.names
            )

    measured = rows.mapInArrow(
        measure_texts, StructType(rows.schema.fields + added.fields)
    )
    return measured.toDF(*carried.columns, *added.names)


def build_ordered_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """`doc_id`, `text` and `shard`, with each shard in one partition and all in order of id.

    Shards are consecutive and hold about `shard_bytes` of text, or more if there would otherwise be
    over `MAX_SHARDS`. Their borders come from exact sizes and not from a sample, so equal input
    gives equal shards. Null ids come last, and rows with one id are ordered by a hash of the text.
    """
    rows = select_texts(docs).withColumn(
        "place",
        F.expr(
            f"concat(coalesce(lpad(hex(doc_id ^ {-(2**63)}L), 16, '0'), 'Z'), hex(xxhash64(text)))"
        ),
    )
    with scratch_scope(docs.sparkSession):
        sizes = stage(rows.selectExpr("place", "octet_length(text) + 1L AS size"))
        width = max(
            shard_bytes, (sizes.agg(F.sum("size")).first()[0] or 0) // MAX_SHARDS + 1
        )
        firsts = (
            with_running_offsets(sizes, ["place"], "size", "before")
            .groupBy(F.expr(f"before DIV {width}"))
            .agg(F.min("place").alias("place"))
        )
        borders = np.array(
            sorted({row.place for row in firsts.collect()})[1:], dtype="S32"
        )

    @F.arrow_udf("int")
    def shard_of(places: pa.Array) -> pa.Array:
        keys = places.to_numpy(zero_copy_only=False).astype("S32")
        return pa.array(np.searchsorted(borders, keys, side="right"), pa.int32())

    return (
        rows.withColumn("shard", shard_of("place"))
        .repartitionById(len(borders) + 1, "shard")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "place")
        .select("doc_id", "text", "shard")
    )
