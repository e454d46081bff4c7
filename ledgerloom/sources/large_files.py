"""Read CSV exports of any size in parallel, directly from storage.

Spark splits text files on line breaks, but quoted fields can also contain line breaks, so its
multi-line CSV reader uses a single task per file. Here each task reads its input split in chunks of
lines. An odd number of preceding quotes means a chunk starts inside a quoted field, in which case
its leading lines are appended to the previous chunk. This is only correct if every quote opens a
field, closes one or is escaped by doubling, so each chunk is validated. Files with malformed quoting
are left to the whole-file reader. Both readers produce the same records.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import with_running_totals
from ledgerloom.operators.selection import first_per_key
from ledgerloom.sources import csv_text
from ledgerloom.sources.exports import RECORDS_PER_BLOCK
from ledgerloom.storage.scratch import stage

_POSITION_COLUMNS = ["split_start", "chunk_no"]
_CHUNK_KEYS = ["file_id", *_POSITION_COLUMNS]

# Starting inside a quoted field, match through the first unquoted newline, or all text if there is none.
_REST_OF_RECORD = r"""r'(?s)\A(?:[^"]*+"(?:[^"\n]++|"[^"]*+")*+\n|.*)'"""


def read_in_blocks(
    spark: SparkSession, paths: Sequence[str], lines_per_chunk: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Read files as blocks of complete records, like `split_into_blocks`; `file_id` is the full path.

    Files with malformed quoting or no header are skipped.
    """
    chunks = stage(
        _split_at_record_boundaries(_read_chunks(spark, paths, lines_per_chunk))
    )
    malformed_files = chunks.filter("NOT sound").select("file_id").distinct()
    valid_chunks = chunks.join(malformed_files, "file_id", "left_anti")
    block_starts = valid_chunks.selectExpr(*_CHUNK_KEYS, "bigint(body <> '') AS starts")
    offsets = with_running_totals(
        block_starts, ["file_id"], _POSITION_COLUMNS, "starts", "started", "blocks"
    )
    sorted_fragments = "sort_array(collect_list(struct(split_start, chunk_no, text)))"
    blocks = (
        valid_chunks.join(offsets, _CHUNK_KEYS, "left")
        .selectExpr(
            *_CHUNK_KEYS,
            "stack(2, started - 1, handed, started, body) AS (block_no, text)",
        )
        .filter("text <> ''")
        .groupBy("file_id", "block_no")
        .agg(*exprs(f"array_join({sorted_fragments}.text, '') AS block"))
    )
    return _split_off_headers(stage(blocks))


def _read_chunks(
    spark: SparkSession, paths: Sequence[str], lines_per_chunk: int
) -> DataFrame:
    """Read chunks of consecutive lines as raw bytes, each with its quote count and encoding."""
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_id",
        "_metadata.file_size",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS line_no",
        r"concat(value, '\n') AS line",
    )
    chunks = lines.groupBy(
        "file_id",
        "file_size",
        "split_start",
        *exprs(f"line_no DIV {lines_per_chunk} AS chunk_no"),
    ).agg(
        *exprs(
            "array_join(sort_array(collect_list(struct(line_no, line))).line, '') AS text"
        )
    )
    return stage(
        chunks.selectExpr(
            *_CHUNK_KEYS,
            "file_size",
            "binary(text) AS content",
            """octet_length(text) - octet_length(replace(text, '"', '')) AS quotes""",
            f"{csv_text.encoding('text')} AS encoding",
        )
    )


def _split_at_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Validate each chunk's quoting (`sound`) and split it at the first record boundary.

    `handed` holds any continuation of the previous chunk's last record, and `body` holds the rest.
    """
    quote_counts = with_running_totals(
        chunks.select(*_CHUNK_KEYS, "quotes"),
        ["file_id"],
        _POSITION_COLUMNS,
        "quotes",
        "quotes_before",
        "in_file",
    )
    # 'ISO-8859-1' sorts before 'UTF-8', so a single non-UTF-8 chunk sets the encoding for its file.
    file_stats = chunks.groupBy("file_id").agg(
        *exprs(
            "min(encoding) AS file_encoding",
            "count(*) AS chunks",
            "max(struct(split_start, chunk_no)) AS last_chunk",
            "int(sum(length(content)) - max(file_size)) AS surplus",
        )
    )
    # A newline was appended to every line, so trim the last one if the file didn't end with one.
    extra_bytes = "IF(struct(split_start, chunk_no) = last_chunk, surplus, 0)"
    content = f"substring(content, 1, length(content) - {extra_bytes})"
    open_quote, close_quote = (
        f"""repeat('"', int({col} % 2))""" for col in ("quotes_before", "quotes_after")
    )
    is_well_quoted = csv_text.is_well_quoted(
        f"concat({open_quote}, text, {close_quote})"
    )
    with_quote_counts = chunks.join(
        quote_counts.select(*_CHUNK_KEYS, "quotes_before"), _CHUNK_KEYS, "left"
    )
    return (
        lookup_join(
            with_quote_counts,
            file_stats,
            ["file_id"],
            spread_by="chunk_no",
            weight="chunks",
        )
        .selectExpr("*", f"{csv_text.decode_bytes(content, 'file_encoding')} AS text")
        .selectExpr(
            "*",
            f"IF(quotes_before % 2 = 1, regexp_extract(text, {_REST_OF_RECORD}, 0), '') AS handed",
            "quotes_before + quotes AS quotes_after",
        )
        .selectExpr(
            *_CHUNK_KEYS,
            "handed",
            "substring(text, length(handed) + 1) AS body",
            f"{is_well_quoted} AS sound",
        )
    )


def _split_off_headers(blocks: DataFrame) -> DataFrame:
    first_records = blocks.selectExpr(
        "file_id",
        "block_no AS header_block",
        f"{csv_text.first_record('block')} AS record",
    )
    headers = first_per_key(
        first_records.filter("record <> ''"),
        ["file_id"],
        ["header_block"],
        ["count(*) AS blocks"],
    ).selectExpr("* EXCEPT (record)", f"{csv_text.fields('record')} AS header")
    return lookup_join(
        blocks, headers, ["file_id"], spread_by="block_no", weight="blocks", how="inner"
    ).selectExpr(
        "file_id",
        "header",
        "block_no - header_block AS block_no",
        f"IF(block_no = header_block, {csv_text.strip_header_record('block')}, block) AS block",
    )
