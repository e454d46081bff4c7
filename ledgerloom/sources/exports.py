"""Select and parse CSV exports from a DataFrame with one row per file.

The input has `file_id`, `source_id`, `file_name`, `created_at`, `updated_at` and `file_bytes`.
File sizes can be heavily skewed, with one file holding a large share of all entries. The task that
loads a file therefore only splits it into blocks of complete records. The blocks are shuffled so
that field parsing and cleansing, which is most of the work, is distributed across the cluster.
"""

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import exprs, identifier, literal, literals
from ledgerloom.functions.times import FILE_TIME, descending_time_key
from ledgerloom.ledger import REQUIRED_HEADERS
from ledgerloom.operators.joins import prefiltered_join
from ledgerloom.operators.ordering import (
    with_running_offsets,
    with_running_totals,
    with_previous_row,
)
from ledgerloom.operators.selection import first_per_key
from ledgerloom.sources import csv_text
from ledgerloom.storage.scratch import stage

RECORDS_PER_BLOCK = 200

FILE_COLUMNS = ("file_id", "source_id", "file_name", "created_at", "updated_at")

IS_CSV = "endswith(file_name, '.csv')"
IS_CSV_EXPORT = f"{IS_CSV} AND length(file_bytes) > 0"
IS_UNFINISHED = "(endswith(file_name, '.tmp') OR endswith(file_name, '.crdownload'))"

_BLOCK_KEYS = ["file_id", "block_no"]


def get_newest_per_source(files: DataFrame) -> DataFrame:
    """Return the latest file per source, breaking ties by name ascending, then by latest upload."""
    return first_per_key(
        files, ["source_id"], [descending_time_key(FILE_TIME), "file_name", "~file_id"]
    )


def tag_source(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Set `instituicao` to each file's source name, dropping files from unknown sources."""
    return files.drop("instituicao").join(
        sources.select("source_id", "instituicao"), "source_id"
    )


def list_files(files: DataFrame) -> DataFrame:
    """Return file metadata with `size_bytes`, reading the contents only if no size is stored."""
    size_expr = (
        "size_bytes" if "size_bytes" in files.columns else "bigint(length(file_bytes))"
    )
    landing_cols = ["landing"] if "landing" in files.columns else []
    return files.selectExpr(*FILE_COLUMNS, f"{size_expr} AS size_bytes", *landing_cols)


def choose_exports(
    listing: DataFrame, sources: DataFrame, file_filter: str = IS_CSV
) -> DataFrame:
    """Select the latest non-empty file matching `file_filter` for each source.

    Each export is a full snapshot of the ledger, so older files aren't needed.
    """
    return tag_source(
        get_newest_per_source(listing.filter(f"({file_filter}) AND size_bytes > 0")),
        sources,
    )


def with_file_bytes(selected: DataFrame, files: DataFrame) -> DataFrame:
    """Add `file_bytes` to the selected files, scanning only the archive landings that contain them."""
    join_keys = ["file_id"]
    if "landing" in selected.columns and "landing" in files.columns:
        landings = [
            row.landing for row in selected.select("landing").distinct().collect()
        ]
        files = files.filter(files["landing"].isin(landings))
        join_keys.append("landing")
    return prefiltered_join(files.select(*join_keys, "file_bytes"), selected, join_keys)


def latest_file_per_source(
    files: DataFrame, sources: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Return the latest CSV file per source, selected from `listing` if given, else from `files`.

    Selection uses only metadata, so the contents of the other files are never shuffled.
    """
    listing = list_files(files if listing is None else listing)
    return with_file_bytes(choose_exports(listing, sources), files)


def detect_encoding(files: DataFrame) -> DataFrame:
    """Add each file's `encoding`."""
    return files.selectExpr("*", f"{csv_text.encoding('file_bytes')} AS encoding")


def decode_exports(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `encoding`, `text` and the array of `header` names."""
    decoded = detect_encoding(files).selectExpr(
        "* EXCEPT (file_bytes)",
        f"{csv_text.decode_bytes('file_bytes', 'encoding')} AS text",
    )
    return decoded.selectExpr(
        "*", f"{csv_text.first_record('text')} AS _first"
    ).selectExpr(
        "* EXCEPT (_first)",
        f"IF(_first = '', array(), {csv_text.fields('_first')}) AS header",
    )


def split_into_blocks(
    decoded: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode files into one row per `block` of records and repartition by block.

    A file with no records produces one row with a null block.
    """
    blocks_expr = csv_text.split_data_blocks("text", RECORDS_PER_BLOCK)
    return decoded.selectExpr(
        "file_id",
        *passthrough_cols,
        "header",
        f"posexplode_outer({blocks_expr}) AS (block_no, block)",
    ).repartition(*_BLOCK_KEYS)


class ParsedExports:
    """Data records from a set of files, parsed once and staged for reuse.

    Records with more fields than their header are dropped, and shorter ones are padded. The
    file-level columns in `passthrough_cols` are copied to each record.
    """

    def __init__(self, blocks: DataFrame, passthrough_cols: Sequence[str] = ()) -> None:
        self.carried = list(passthrough_cols)
        records_expr = f"transform({csv_text.records('block')}, record -> {csv_text.fields('record')})"
        parsed_blocks = blocks.selectExpr(
            *_BLOCK_KEYS,
            *passthrough_cols,
            "header",
            f"filter(coalesce({records_expr}, array()), cells -> size(cells) <= size(header)) AS records",
        )
        self.blocks = stage(parsed_blocks.selectExpr("*", "size(records) AS kept"))

    @classmethod
    def of_files(
        cls, files: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> "ParsedExports":
        """Parse the files in a DataFrame that has a `file_bytes` column."""
        return cls(
            split_into_blocks(decode_exports(files), passthrough_cols), passthrough_cols
        )

    def header_names(self) -> list[str]:
        """Return the distinct header names across all files."""
        first_blocks = self.blocks.filter("coalesce(block_no, 0) = 0")
        return [
            name
            for (name,) in first_blocks.selectExpr("explode(header)")
            .distinct()
            .collect()
        ]

    def numbered_across(self, file_order: Sequence[str], output_col: str) -> DataFrame:
        """Return records with `header` and `fields`, numbered 1..n by `file_order`, then position."""
        counts = self.blocks.filter("kept > 0").select(
            *_BLOCK_KEYS, *file_order, "kept"
        )
        return self._numbered(
            with_running_offsets(counts, [*file_order, *_BLOCK_KEYS], "kept", "skip"),
            output_col,
        )

    def numbered_per_file(self, output_col: str) -> DataFrame:
        """Return records with `header` and `fields`, numbered from 1 within each file."""
        counts = self.blocks.filter("kept > 0").select(*_BLOCK_KEYS, "kept")
        offsets = with_running_totals(
            counts, ["file_id"], ["block_no"], "kept", "skip", "in_file"
        )
        return self._numbered(offsets, output_col)

    def _numbered(self, offsets: DataFrame, output_col: str) -> DataFrame:
        with_offsets = self.blocks.join(
            offsets.select(*_BLOCK_KEYS, "skip"), _BLOCK_KEYS, "left"
        )
        return with_offsets.selectExpr(
            "*", "posexplode(records) AS (position, fields)"
        ).selectExpr(
            f"skip + position + 1 AS {output_col}",
            "file_id",
            *self.carried,
            "header",
            "fields",
        )


def extract_columns(records: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Replace `header` and `fields` with one column per entry of `headers` (column to header name).

    A value is null if the file lacks the header or the record is too short. Duplicate header
    names resolve to the first occurrence.
    """
    column_exprs = (
        f"get(fields, CAST(array_position(header, {literal(header)}) AS INT) - 1) "
        f"AS {identifier(column)}"
        for column, header in headers.items()
    )
    return records.selectExpr("* EXCEPT (header, fields)", *column_exprs)


def column_names(
    headers: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map unique ASCII snake_case column names to headers, e.g. `id_lancamento` to 'Id Lançamento'."""
    used_names, columns = set(reserved_names), {}
    for header in sorted(headers):
        ascii_header = (
            unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
        )
        base_name = (
            "_".join(re.findall("[a-z0-9]+", ascii_header.lower())) or "sem_nome"
        )
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        columns[name] = header
    return columns


def audit_parsing(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return record counts per CSV export, and the records dropped for having too many fields."""
    blocks = split_into_blocks(
        decode_exports(files.filter(IS_CSV_EXPORT)), ["encoding"]
    )
    record_struct = (
        f"named_struct('record_no', block_no * {RECORDS_PER_BLOCK}L + position + 1, "
        f"'field_count', size({csv_text.fields('record')}), 'record', record)"
    )
    with_field_counts = blocks.selectExpr(
        "file_id",
        "encoding",
        "size(header) AS header_fields",
        f"transform(coalesce({csv_text.records('block')}, array()), "
        f"(record, position) -> {record_struct}) AS records",
    )
    block_stats = stage(
        with_field_counts.selectExpr(
            "* EXCEPT (records)",
            "size(filter(records, r -> r.field_count = header_fields)) AS full_records",
            "size(filter(records, r -> r.field_count < header_fields)) AS short_records",
            "filter(records, r -> r.field_count > header_fields) AS dropped",
        )
    )
    file_stats = block_stats.groupBy("file_id", "encoding", "header_fields").agg(
        *exprs(
            "sum(full_records) AS full_records",
            "sum(short_records) AS short_records",
            "sum(size(dropped)) AS long_records",
            "min(array_min(dropped.record_no)) AS first_long_record",
        )
    )
    return file_stats, block_stats.selectExpr(
        "file_id", "header_fields", "inline(dropped)"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each CSV export's missing required headers and drift from its source's previous export."""
    headers = decode_exports(files.filter(IS_CSV_EXPORT)).selectExpr(
        "file_id",
        "source_id",
        f"{FILE_TIME} AS file_time",
        "array_distinct(header) AS names",
    )
    # Stage the headers first so the sort's sampling pass doesn't read every file a second time.
    with_previous = with_previous_row(
        stage(headers), ["source_id"], ["file_time", "file_id"], ["file_id", "names"]
    )

    def difference_expr(left: str, right: str) -> str:
        return f"array_join(sort_array(array_except({left}, {right})), ';')"

    required = f"array({literals(REQUIRED_HEADERS.values())})"
    return with_previous.selectExpr(
        "file_id",
        "source_id",
        "previous.file_id AS previous_file_id",
        f"{difference_expr(required, 'names')} AS lacking",
        f"{difference_expr('names', 'previous.names')} AS added",
        f"{difference_expr('previous.names', 'names')} AS removed",
        "array_intersect(names, previous.names) <> array_intersect(previous.names, names) "
        "AS reordered",
    )
