"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage reads the full output of
the previous stage, and all but the last preserve their input columns. Every stage handles null and
duplicate ids, null text, extra columns and empty tables; see each operator's docstring for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.corpus import apply_preserving_columns
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.line_dedup import deduplicate_lines
from ledgerloom.llm.line_quality import assess_document_quality
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.tokenizing import get_tokenizer_path
from ledgerloom.session import build_session
from ledgerloom.storage.scratch import new_scratch_path, scratch_scope


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or mostly boilerplate."""
    return apply_preserving_columns(
        docs, lambda df: assess_document_quality(df).filter("kept")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    No rows are dropped. `n_chars`, if present, is recomputed from the new text.
    """
    deduplicated = apply_preserving_columns(docs, deduplicate_lines)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, data_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece with its token `ids`."""
    tokenizer_path = get_tokenizer_path(queries.TOKENIZER)
    pieces = pack_documents(docs, tokenizer_path, end_id=queries.PACKING_END_ID)
    return pieces.selectExpr(*queries.PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", keep_content),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared scratch folder."""
    docs = queries.read_corpus_table(spark, data_dir)
    for name, transform in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            transform(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
