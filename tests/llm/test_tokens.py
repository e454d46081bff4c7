"""Tests for tokenization, token counts, the token store and sequence packing."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerloom.errors import MissingInputError
from ledgerloom.llm import tokenizing
from ledgerloom.llm.packing import assemble_sequences, choose_cuts, pack_documents
from ledgerloom.llm.queries import TOKENIZER
from ledgerloom.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.token_store import read_token_store, write_token_store
from ledgerloom.llm.tokenizing import load_tokenizer, get_tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import rows

FRAGMENTS = [*"   \n\n\t\r.,'<1aZé😀  　\x85\x1c\x00", "'s", "word", "<|endoftext|>"]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def generate_shuffled_documents(count):
    rng = random.Random(count)
    return [
        (n, generate_text(rng, rng.randint(1, 9)))
        for n in rng.sample(range(-50, 500), count)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_cached_tokenization_matches_reference_tokenizer(texts):
    ids, offsets = load_tokenizer(get_tokenizer_path(TOKENIZER)).encode(
        pa.array(texts, pa.string())
    )
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(token_ids, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    tokenizer = tokenizing.JsonTokenizer(get_tokenizer_path(TOKENIZER))
    for _, text in generate_shuffled_documents(20) * 2:
        assert tokenizer.encode(pa.array([text]))[0].tolist() == token_ids(text)


@pytest.mark.parametrize(
    "name", [TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    path = get_tokenizer_path(name)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=400)) for _ in range(60)]
    texts += [
        generate_text(rng, 8),
        "x" * 300 + generate_text(rng, 8),
        "a" * 900,
        " " * 700 + "end",
    ]
    if name.endswith(".model"):
        expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        expected = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )

    counts_df = count_tokens(
        create_corpus_df(spark, enumerate(texts)),
        path,
        chunk_chars=100,
        overlap_chars=30,
    )
    _, n_tokens, n_chunks = zip(*rows(counts_df, "doc_id", "n_tokens", "n_chunks"))
    assert list(n_tokens) == list(map(len, expected))
    n_chunks_aligned, n_chunks_widened, n_chunks_unsplittable = n_chunks[60:63]
    assert n_chunks_aligned > n_chunks_widened > n_chunks_unsplittable == 1


@pytest.mark.parametrize("size", [1, 2, 511, 1025, 70_001])
def test_blocks_round_trip(size):
    rng = np.random.default_rng(size)
    for ids in (rng.zipf(1.3, size) % 200_000, np.full(size, 7), rng.permutation(size)):
        table = FrequencyTable.of(ids)
        deserialized_table = FrequencyTable.from_bytes(table.to_bytes())
        assert (
            decode_block(encode_block(ids, table), deserialized_table).tolist()
            == ids.tolist()
        )


def test_encoded_block_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 400_000) % 50_000
    counts = np.unique_counts(ids).counts
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(encode_block(ids, FrequencyTable.of(ids))) < 1.03 * entropy_bytes


def test_decode_rejects_corrupt_blocks():
    ids = np.random.default_rng(0).zipf(1.5, 3000) % 1000
    table = FrequencyTable.of(ids)
    block = encode_block(ids, table)
    bit_flipped = [
        block[:n] + bytes([block[n] ^ 4]) + block[n + 1 :] for n in (0, 4, 8, 13, 500)
    ]
    for corrupt_block in [*bit_flipped, block[:-4], block[:5], block + b"more"]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)


def test_token_store_with_multiple_shards_segments_and_blocks(spark, tmp_path):
    records = generate_shuffled_documents(60)
    path = tmp_path / "store"
    sizes = {"shard_bytes": 15_000, "segment_bytes": 4000, "block_tokens": 300}
    with pytest.raises(MissingInputError):
        read_token_store(spark, str(path))
    docs_df = create_corpus_df(spark, records)
    write_token_store(
        docs_df, str(path), get_tokenizer_path(TOKENIZER), end_id=0, **sizes
    )

    expected, start = [], 0
    for doc_id, text in sorted(records):
        expected.append((doc_id, start, [*token_ids(text), 0]))
        start += len(token_ids(text)) + 1

    def read_store(id_range=None):
        stored = rows(read_token_store(spark, str(path), id_range))
        return [
            (doc_id, start, unpack_token_ids(ids)) for doc_id, start, _, ids in stored
        ]

    assert read_store() == expected
    assert read_store((100, 200)) == [row for row in expected if 100 <= row[0] <= 200]

    shards = sorted(path.glob("*.parquet"))
    assert len(shards) > 2
    segments = pq.read_table(shards[0])
    # Write a deliberately corrupted copy of the first segment.
    corrupt_segment = segments.to_pylist()[0]
    corrupt_segment["blocks"][0] = corrupt_segment["blocks"][0][:-4] + bytes(4)
    pq.write_table(
        pa.Table.from_pylist([corrupt_segment], segments.schema),
        path / "damaged.parquet",
    )
    assert read_store((400, 500)) == [row for row in expected if row[0] >= 400]
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_store()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_choose_cuts_minimizes_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        fits = all(b - a <= 10 for a, b in pairwise(cuts))
        return (
            sum(10 - (b - a) + penalties[b] for a, b in pairwise(cuts))
            if fits
            else np.inf
        )

    candidates = (
        c for n in range(len(positions)) for c in combinations(positions[1:-1], n)
    )
    chosen_cuts = choose_cuts(positions, list(penalties.values()), 10)
    assert (chosen_cuts[0], chosen_cuts[-1]) == (0, positions[-1])
    assert compute_cost(chosen_cuts) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_packing_splits_at_sentence_boundaries_and_is_partition_independent(spark):
    records = generate_shuffled_documents(50)
    options = {"end_id": 1, "capacity": 512, "shard_bytes": 20_000, "run_bytes": 9000}
    pieces_df = pack_documents(
        create_corpus_df(spark, records), get_tokenizer_path(TOKENIZER), **options
    )
    reordered_df = create_corpus_df(spark, records[::-1]).repartition(5)
    assert rows(pieces_df) == rows(
        pack_documents(reordered_df, get_tokenizer_path(TOKENIZER), **options)
    )
    last_ids = [unpack_token_ids(ids)[-1] for (ids,) in rows(pieces_df, "ids")]
    boundary_ids = {1, *token_ids("."), *token_ids("\n")}
    assert sum(last_id in boundary_ids for last_id in last_ids) > 0.95 * len(last_ids)

    token_stream = []
    for _, n_tokens, ids in rows(
        assemble_sequences(pieces_df, pad_id=50256, capacity=512)
    ):
        padding = 0 if n_tokens.bit_count() == 1 else 512 - n_tokens
        assert unpack_token_ids(ids)[n_tokens:] == [50256] * padding
        token_stream += unpack_token_ids(ids)[:n_tokens]
    assert token_stream == [
        n for _, text in sorted(records) for n in (*token_ids(text), 1)
    ]
