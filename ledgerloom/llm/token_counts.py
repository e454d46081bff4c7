"""Exact token counts, with large documents split across tasks.

A large text is split into overlapping chunks, each tokenized independently with offsets. Tokens
near a chunk's edges may be wrong, so adjacent chunks are merged at a stable boundary found in both:
the position between a word and a following space or line feed. If no token in the vocabulary spans
such a position (this is checked), the two sides tokenize independently. If an overlap has no stable
boundary, the text is retried with larger overlaps until, in the worst case, it fits in a single
chunk.
"""

import re
from bisect import bisect_left
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs
from ledgerloom.llm.corpus import Columns, map_texts, select_texts
from ledgerloom.llm.tokenizing import load_tokenizer
from ledgerloom.storage.scratch import stage

OVERLAP_GROWTH_FACTOR = 8

_WORD_END = re.compile(r"(?<=\S)[ \n]")

# `head` and `tail` map each stable boundary in an overlap to the chunk's token count before it.
_ENCODED_CHUNKS_SCHEMA = "row bigint, chunk int, n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    chunk_chars: int = 2**15,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_chunks` for each row.

    Counts match the tokenizer library's result for the full text. Null texts are treated as empty,
    and rows with null or duplicate ids are counted normally. Empty input returns no rows, and extra
    columns are ignored.

    Args:
        tokenizer: Path to a tokenizer file.
        chunk_chars: Stride between chunks, in code points. Texts of at most this many bytes are
            counted in their input partition, without a shuffle.
        overlap_chars: Initial overlap between adjacent chunks, in code points.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        _, offsets = load_tokenizer(tokenizer).encode(batch["text"])
        sizes = pc.binary_length(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "n_tokens": np.diff(offsets),
        }

    texts = select_texts(docs)
    is_large = F.octet_length("text") > chunk_chars
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    counts = map_texts(texts.filter(~is_large), count_batch, schema).selectExpr(
        "*", "1L AS n_chunks"
    )
    pending = stage(
        texts.filter(is_large).selectExpr(
            "*",
            "bigint(octet_length(text)) AS n_bytes",
            "monotonically_increasing_id() AS row",
        )
    )
    while True:
        merged = stage(
            _merge_chunk_counts(
                _encode_chunks(pending, tokenizer, chunk_chars, overlap_chars)
            )
        )
        aligned = pending.join(merged.filter("aligned"), "row")
        counts = counts.unionByName(aligned.select(counts.columns))
        unaligned = merged.filter("NOT aligned")
        if unaligned.isEmpty():
            return counts
        pending = stage(pending.join(unaligned, "row", "left_semi"))
        overlap_chars = max(overlap_chars, 1) * OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _encode_chunks(
    texts: DataFrame, tokenizer: str, stride: int, overlap: int
) -> DataFrame:
    def split_into_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = [
            (row_id, chunk_idx, text[start : start + stride + overlap])
            for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
            for chunk_idx, start in enumerate(
                range(0, max(len(text) - overlap, 1), stride)
            )
        ]
        return dict(zip(("row", "chunk", "text"), zip(*chunks)))

    def encode_chunks(batch: pa.RecordBatch) -> Columns:
        columns = {"n_tokens": [], "head": [], "tail": []}
        for chunk_idx, text in zip(
            batch["chunk"].to_pylist(), batch["text"].to_pylist()
        ):
            ids, offsets = load_tokenizer(tokenizer).encode_with_offsets(text)
            columns["n_tokens"].append(len(ids))
            for side, start in (("head", 0), ("tail", stride)):
                boundaries = _stable_boundaries(
                    tokenizer, text, offsets, start, start + overlap
                )
                columns[side].append(
                    [(chunk_idx * stride + pos, count) for pos, count in boundaries]
                )
        return {"row": batch["row"], "chunk": batch["chunk"], **columns}

    schema = "row bigint, chunk int, text string"
    chunks = map_texts(texts.select("row", "text"), split_into_chunks, schema)
    # Encoding with offsets is expensive per byte, so fix the partition count to stop AQE coalescing.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_texts(
        chunks.repartition(n_partitions, "row", "chunk"),
        encode_chunks,
        _ENCODED_CHUNKS_SCHEMA,
    )


@cache
def _respects_word_ends(tokenizer: str) -> bool:
    return not any(map(_WORD_END.search, load_tokenizer(tokenizer).spellings()))


def _stable_boundaries(
    tokenizer: str, text: str, offsets: list[tuple[int, int]], start: int, end: int
) -> list[tuple[int, int]]:
    """Return (position, preceding token count) where a word and token end in `text[start:end]`."""
    if not _respects_word_ends(tokenizer):
        return []
    word_ends = (match.start() for match in _WORD_END.finditer(text, start + 1, end))
    candidates = ((pos, bisect_left(offsets, (pos,))) for pos in word_ends)
    return [
        (pos, count)
        for pos, count in candidates
        if count and offsets[count - 1][1] == pos
    ]


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum token counts per `row` and flag whether every chunk is `aligned` with the next.

    To avoid double counting, each chunk contributes its tokens before the shared boundary (`seam`)
    minus the next chunk's tokens before that boundary.
    """
    net_tokens_sql = "IF(next_head IS NULL, n_tokens, tail[seam] - next_head[seam])"
    return (
        chunks.selectExpr(
            "*", "lead(head) OVER (PARTITION BY row ORDER BY chunk) AS next_head"
        )
        .selectExpr(
            "*",
            "array_min(array_intersect(map_keys(tail), map_keys(next_head))) AS seam",
        )
        .groupBy("row")
        .agg(
            *exprs(
                f"sum({net_tokens_sql}) AS n_tokens",
                "count(*) AS n_chunks",
                "every(next_head IS NULL OR seam IS NOT NULL) AS aligned",
            )
        )
    )
