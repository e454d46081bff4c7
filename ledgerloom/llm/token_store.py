"""Store a corpus as a single entropy-coded stream of token ids, ordered by `doc_id`.

The stream is split into segments at document boundaries. Each segment has one static frequency
table, built from all of its ids and shared by its independently decodable blocks (see `rans`).
Segments are stored as rows in uncompressed Parquet files, so Spark can commit them safely on any
file system and readers can skip segments outside a `doc_id` range. The `_store.json` manifest is
written last and records each shard's start offset in the stream.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import MissingInputError
from ledgerloom.llm.arrays import to_binary_array, lengths_to_offsets
from ledgerloom.llm.corpus import Columns, map_partitions, build_ordered_shards, rebatch
from ledgerloom.llm.rans import FrequencyTable, decode_block, encode_block
from ledgerloom.llm.tokenizing import encode_documents
from ledgerloom.storage import files

MANIFEST_FILE = "_store.json"

_SEGMENTS_SCHEMA = (
    "shard int, start_in_shard bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, frequencies binary, blocks array<binary>"
)

# Tuned for a few large rows (segments) whose blocks are already compressed.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int,
    shard_bytes: int = 2**24,
    segment_bytes: int = 2**23,
    block_tokens: int = 2**19,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to `path`, which must not exist.

    Texts are shuffled and tokenized once. A null or empty text produces only `end_id`. Each row is
    a separate document: null ids sort last, and rows with the same id are stored consecutively in a
    deterministic order. Empty input produces an empty store, and extra columns are ignored.

    Args:
        tokenizer: Path to a tokenizer file.
        shard_bytes: Bytes of text that one task encodes into one file.
        segment_bytes: Bytes of text that share a frequency table and are held in memory at once.
        block_tokens: Number of token ids per block. A long document can span several blocks.
    """

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start_in_shard = 0
        for segment in rebatch(batches, segment_bytes):
            ids, offsets = encode_documents(tokenizer, segment, end_id)
            table = FrequencyTable.of(ids)
            block_starts = range(0, len(ids), block_tokens)
            yield {
                "shard": segment["shard"][:1],
                "start_in_shard": [start_in_shard],
                "n_tokens": [len(ids)],
                "first_doc_id": segment["doc_id"][:1],
                "last_doc_id": [pc.max(segment["doc_id"]).as_py()],
                "doc_ids": [segment["doc_id"].to_pylist()],
                "doc_tokens": [np.diff(offsets)],
                "frequencies": [table.to_bytes()],
                "blocks": [
                    [
                        encode_block(ids[i : i + block_tokens], table)
                        for i in block_starts
                    ]
                ],
            }
            start_in_shard += len(ids)

    spark = docs.sparkSession
    segments = map_partitions(
        build_ordered_shards(docs, shard_bytes), encode_segments, _SEGMENTS_SCHEMA
    )
    segments.write.options(**_FILE_OPTIONS).parquet(path)
    tokens_by_shard = dict(
        _read_segments(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    sizes = (
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    )
    *shard_starts, n_tokens = accumulate(sizes, initial=0)
    manifest = {"end_id": end_id, "n_tokens": n_tokens, "shard_starts": shard_starts}
    files.write_json(spark, f"{path}/{MANIFEST_FILE}", manifest)


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a token store in parallel and verify each block. A corrupt block fails the job.

    Returns `doc_id`, `start` (token offset in the stream), `n_tokens` and `ids` (little-endian
    uint32) for each document. If an inclusive `id_range` of document ids is given, only the
    segments that overlap it are decoded.
    """
    if not files.exists(spark, f"{path}/{MANIFEST_FILE}"):
        raise MissingInputError(f"There is no finished token store at {path}")
    shard_starts = files.read_json(spark, f"{path}/{MANIFEST_FILE}")["shard_starts"]

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            table = FrequencyTable.from_bytes(segment["frequencies"])
            ids = np.concatenate(
                [decode_block(block, table) for block in segment["blocks"]]
            )
            offsets = lengths_to_offsets(segment["doc_tokens"])
            yield {
                "doc_id": segment["doc_ids"],
                "start": shard_starts[segment["shard"]]
                + segment["start_in_shard"]
                + offsets[:-1],
                "n_tokens": segment["doc_tokens"],
                "ids": to_binary_array(ids, offsets),
            }

    segments = _read_segments(spark, path)
    doc_filter = F.lit(True)
    if id_range:
        low, high = id_range
        segments = segments.filter(
            (F.col("first_doc_id") <= high) & (F.col("last_doc_id") >= low)
        )
        doc_filter = F.col("doc_id").between(low, high)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(segments, decode_segments, schema).filter(doc_filter)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(path)
