"""Recover entries from exports that are truncated or have stray or unclosed quotes."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literals
from ledgerloom.ledger import EXPORT_HEADERS
from ledgerloom.operators.cleansing import cleanse_cells
from ledgerloom.sources import csv_text
from ledgerloom.sources.exports import (
    IS_UNFINISHED,
    RECORDS_PER_BLOCK,
    split_into_blocks,
    decode_exports,
    extract_columns,
)

# Unicode noncharacter appended to truncated text as a sentinel; it stays in the last record's block.
_TRUNCATION_MARKER = "decode(X'EFBFBF', 'UTF-8')"


def salvage_entries(files: DataFrame) -> DataFrame:
    """Recover entries from incomplete downloads and CSV exports with malformed quoting.

    No line is discarded. Each row has its `record_no` in the file, a 1-based `part_no` for when an
    unclosed quote merged several lines into that record, the cleansed cells, and `damage`:

    - null: the record is well-formed;
    - 'torn': the file is truncated here; the last field is blanked, as '1.2' may be '1.250,00' cut off;
    - 'quotes': a quote is misplaced, and the parse matching the header's field count was used;
    - 'short' or 'long': no parse matches the header's field count, so cells may be shifted.

    Damaged rows also keep their `raw_record` for manual review.
    """
    lines = _explode_records(
        split_into_blocks(_decode_damaged_exports(files), ["source_id"])
    )
    candidate_parses = (
        f"array({csv_text.fields('line')}, {csv_text.split_fields_lenient('line')}, "
        """split(replace(line, '"', ''), ';'))"""
    )
    best_parse = (
        "IF(sound, readings[0], "
        "coalesce(get(filter(readings, r -> size(r) = size(header)), 0), readings[0]))"
    )
    has_unclosed_quote = (
        """NOT sound AND startswith(field, '"') AND regexp_count(field, '"') % 2 = 1"""
    )
    repaired_fields = f"transform(best, field -> IF({has_unclosed_quote}, substring(field, 2), field))"
    records = (
        lines.selectExpr(
            "*",
            f"{candidate_parses} AS readings",
            f"{csv_text.is_well_quoted('line')} AS sound",
        )
        .selectExpr("*", f"{best_parse} AS best")
        .selectExpr(
            "file_id",
            "source_id",
            "record_no",
            "part_no",
            """CASE WHEN torn THEN 'torn'
                    WHEN size(best) > size(header) THEN 'long'
                    WHEN size(best) < size(header) THEN 'short'
                    WHEN NOT sound THEN 'quotes' END AS damage""",
            "raw_record",
            "header",
            f"{repaired_fields} AS fields",
        )
    )
    entries = cleanse_cells(extract_columns(records, EXPORT_HEADERS), EXPORT_HEADERS)
    return entries.selectExpr(
        "* EXCEPT (raw_record)", "IF(damage IS NULL, NULL, raw_record) AS raw_record"
    )


def _decode_damaged_exports(files: DataFrame) -> DataFrame:
    """Decode the damaged ledger exports and append a marker to those truncated mid-record."""
    # Truncation inside a multi-byte character must not make a UTF-8 file look like Latin-1.
    prefixes = (
        f"substring(file_bytes, 1, length(file_bytes) - {n_bytes})"
        for n_bytes in range(4)
    )
    utf8_prefixes = (
        f"IF({csv_text.encoding(prefix)} = 'UTF-8', {prefix}, NULL)"
        for prefix in prefixes
    )
    candidates = files.filter(
        f"endswith(file_name, '.csv') OR {IS_UNFINISHED}"
    ).selectExpr(
        "file_id",
        "source_id",
        f"{IS_UNFINISHED} AS unfinished",
        f"IF({IS_UNFINISHED}, coalesce({', '.join(utf8_prefixes)}, file_bytes), file_bytes) AS file_bytes",
    )
    has_unclosed_quote = (
        r"""substring_index(text, '\n', -1) RLIKE r'(?:\A|;)"(?:[^"]++|"")*+\z'"""
    )
    is_truncated = rf"NOT endswith(text, '\n') AND (unfinished OR {has_unclosed_quote})"
    return (
        decode_exports(candidates)
        .filter(f"arrays_overlap(header, array({literals(EXPORT_HEADERS.values())}))")
        .filter(f"unfinished OR NOT {csv_text.is_well_quoted('text')}")
        .selectExpr(
            "* EXCEPT (text)",
            f"IF({is_truncated}, concat(text, {_TRUNCATION_MARKER}), text) AS text",
        )
    )


def _explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks to one row per record, or per line if a record has several complete entries."""
    records = blocks.selectExpr(
        "* EXCEPT (block)",
        f"posexplode({csv_text.records('block')}) AS (position, record)",
    )
    physical_lines = r"regexp_extract_all(record, r'[^\r\n]+', 0)"
    complete_lines = (
        f"filter({physical_lines}, l -> size(split(l, ';')) >= size(header))"
    )
    parts = records.selectExpr(
        "*",
        f"posexplode(IF(size({complete_lines}) > 1, {physical_lines}, array(record))) AS (part, marked)",
    )
    complete_fields = r"""r'\A(?:(?:"(?:[^"]++|"")*+"|(?!")[^;]*+);)*+'"""
    return parts.selectExpr(
        "file_id",
        "source_id",
        "header",
        f"block_no * {RECORDS_PER_BLOCK}L + position + 1 AS record_no",
        "part + 1 AS part_no",
        f"endswith(marked, {_TRUNCATION_MARKER}) AS torn",
        f"replace(marked, {_TRUNCATION_MARKER}, '') AS raw_record",
        f"IF(endswith(marked, {_TRUNCATION_MARKER}), regexp_extract(marked, {complete_fields}, 0), marked) "
        "AS line",
    )
