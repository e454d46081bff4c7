"""Predefined corpus jobs over a directory with the `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import literals
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.line_dedup import deduplicate_lines
from ledgerloom.llm.line_quality import assess_document_quality
from ledgerloom.llm.near_duplicates import find_near_duplicate_groups
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.pii import find_personal_data
from ledgerloom.llm.pii_candidates import FIXED_RULES, KINDS
from ledgerloom.llm.quality_scores import score_quality
from ledgerloom.llm.suffix_dedup import remove_repeated_passages
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.token_store import read_token_store, write_token_store
from ledgerloom.llm.tokenizing import get_tokenizer_path
from ledgerloom.sources.tables import table_path
from ledgerloom.storage.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_END_ID = 1
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.3

# Selects the 20% of documents whose labels are held out to evaluate the classifier.
IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "crc32(ids) AS ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels` or `benchmark`."""
    return spark.read.parquet(table_path(data_dir, name))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as encoded token ids and read back each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_store(docs, path, get_tokenizer_path(TOKENIZER), end_id=STORE_END_ID)
    stored_tokens = read_token_store(spark, path)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the held-out labels."""
    training_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {IS_HELD_OUT}"
    )
    return score_quality(
        read_corpus_table(spark, data_dir), training_labels
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    return assess_document_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text", "line_is_content")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate passages of 400+ bytes and hash the remaining text."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of a lower-id document's; hash the rest."""
    return deduplicate_lines(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 1,024-token context."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), get_tokenizer_path(TOKENIZER)
    )
    over_limit = f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, data_dir)
    pieces = pack_documents(docs, get_tokenizer_path(TOKENIZER), end_id=PACKING_END_ID)
    return pieces.selectExpr(*PIECE_COLUMNS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark passages and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""
    docs_with_spans = find_personal_data(read_corpus_table(spark, data_dir))
    count_exprs = (
        f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in FIXED_RULES
    )
    return docs_with_spans.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({_format_spans('s.by_rule')}, 256) AS base_sha256",
        f"{_format_spans('true')} AS spans",
    )


def _format_spans(condition: str) -> str:
    matching_spans = f"filter(spans, s -> s.kind = listed AND {condition})"
    spans_by_kind = (
        f"flatten(transform(array({literals(KINDS)}), listed -> {matching_spans}))"
    )
    return f"array_join(transform({spans_by_kind}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
