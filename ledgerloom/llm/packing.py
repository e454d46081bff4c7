"""Packs documents into training sequences without changing their order.

The token ids of all documents form one stream. Dynamic programming chooses the cut positions that
minimize padding plus the penalties for cutting inside documents. A cut's best predecessor is a
sliding-window minimum over earlier cuts, which a monotonic queue provides in constant time.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import to_binary_array, concat_ranges
from ledgerloom.llm.corpus import Columns, map_partitions, build_ordered_shards, rebatch
from ledgerloom.llm.tokenizing import encode_documents, load_tokenizer

_SENTENCE_END = re.compile(r"""([.!?…。！？]["')\]”’»]*|\n)\Z""")

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


@dataclass(frozen=True)
class CutCosts:
    """Penalties for cutting inside a document, in padding tokens. Cuts between documents are free.

    Attributes:
        after_sentence: Penalty for a cut at a sentence or line boundary.
        inside_sentence: Penalty for any other cut.
        stride: Token interval between candidate cuts in sentences longer than this.
    """

    after_sentence: int = 32
    inside_sentence: int = 256
    stride: int = 64


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the minimum-cost subset of `positions` with no gap larger than `capacity`.

    The first and last positions are always included. Each selected position costs its penalty, and
    each gap costs the padding needed to reach `capacity`. `positions` must be ascending, with
    adjacent values at most `capacity` apart. Ties are resolved by taking the latest predecessor.
    """
    predecessors = [0] * len(positions)
    # Entries are (cumulative cost + position, index), ascending in both fields.
    queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        window_start = positions[index] - capacity
        while positions[queue[0][1]] < window_start:
            queue.popleft()
        min_cost, predecessors[index] = queue[0]
        cost = min_cost + capacity + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    costs: CutCosts = CutCosts(),
    shard_bytes: int = 2**24,
    run_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the ids into sequences of up to `capacity`.

    Returns one row per piece (the part of one document in one sequence): `doc_id`, `start` (token
    offset in the document), `length`, `doc_tokens`, `sequence_id`, `offset` (in the sequence) and
    `ids` (little-endian uint32). Sequence ids increase with `doc_id`, with gaps between shards.
    The output is deterministic regardless of input partitioning.

    Null or empty text produces only the end id, and long text spans multiple sequences. Each row
    is treated as a document: null ids sort last, and rows sharing an id are consecutive and in a
    deterministic order. Empty input returns no pieces, and extra columns are ignored.

    Args:
        tokenizer_path: Path to a tokenizer file.
        shard_bytes: Bytes of text packed per task.
        run_bytes: Bytes of text that a task buffers and packs optimally at a time. Each run closes
            its last sequence, which adds half a sequence of padding on average.
    """

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_count = 0
        for run in rebatch(batches, run_bytes):
            token_ids, doc_offsets = encode_documents(tokenizer_path, run, end_id)
            sentence_ends = (
                np.flatnonzero(_ends_sentence(tokenizer_path)[token_ids]) + 1
            )
            positions, penalties = _find_candidate_cuts(
                doc_offsets, sentence_ends, costs, capacity
            )
            cuts = np.array(
                choose_cuts(positions.tolist(), penalties.tolist(), capacity)
            )
            boundaries = np.union1d(cuts, doc_offsets)
            starts = boundaries[:-1]
            doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
            sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
            yield {
                "doc_id": run["doc_id"].take(doc_indices),
                "start": starts - doc_offsets[doc_indices],
                "length": np.diff(boundaries),
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "sequence_id": (run["shard"][0].as_py() << 32)
                + sequence_count
                + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "ids": to_binary_array(token_ids, boundaries),
            }
            sequence_count += len(cuts) - 1

    return map_partitions(
        build_ordered_shards(docs, shard_bytes), pack_runs, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `n_tokens` and `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    pad_length_sql = f"IF(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens)"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        )
        .withColumn(
            "ids",
            F.expr(
                f"concat(ids, unhex(repeat('{pad_hex}', CAST({pad_length_sql} AS int))))"
            ),
        )
    )


@cache
def _ends_sentence(tokenizer_path: str) -> np.ndarray:
    token_strings = load_tokenizer(tokenizer_path).spellings()
    return np.array(
        [_SENTENCE_END.search(token) is not None for token in token_strings]
    )


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, costs: CutCosts, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions in a run and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, dtype=np.int32)
    penalties[sentence_ends] = costs.after_sentence
    # Treat the end id as part of the document's last sentence.
    penalties[doc_offsets[1:] - 1] = -1
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(costs.stride, capacity)
    n_extra_cuts = (np.diff(boundaries) - 1) // stride
    mid_sentence_cuts = np.repeat(
        boundaries[:-1], n_extra_cuts
    ) + stride * concat_ranges(np.ones_like(n_extra_cuts), n_extra_cuts)
    penalties[mid_sentence_cuts] = costs.inside_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
