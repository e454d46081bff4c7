"""Executor-side extraction of tables from ZIP archives and spreadsheets as CSV bytes."""

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import chain
from xml.etree import ElementTree

import pyarrow as pa

UNPACKED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member": pa.string(),
        "file_bytes": pa.binary(),
        "problem": pa.string(),
    }
)

# The number formats that the spreadsheet standard (ECMA-376) reserves for dates.
_BUILT_IN_DATE_FORMATS = {str(format_id) for format_id in (14, 15, 16, 17, 22)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*\]|\\.')

_UNREADABLE_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per table in each file, or one row with the error in `problem` on failure."""
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["file_bytes"]):
            try:
                members = tables(content.as_py())
                rows = [{"member": name, "file_bytes": data} for name, data in members]
            except _UNREADABLE_FILE_ERRORS as error:
                rows = [{"problem": f"{type(error).__name__}: {error}"}]
            for row in rows or [{"problem": "no CSV file or worksheet inside"}]:
                yield pa.RecordBatch.from_pylist(
                    [{"archive_id": file_id.as_py(), **row}], UNPACKED_SCHEMA
                )


def tables(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Yield (name, CSV bytes) for a workbook, or for an archive's CSVs and workbooks in name order.

    Only the first sheet of each workbook is read.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    if "xl/workbook.xml" in archive.namelist():
        yield "", _WorkbookConverter(archive).first_sheet()
        return
    for name in sorted(set(archive.namelist())):
        if name.lower().endswith(".csv"):
            yield name, archive.read(name)
        elif name.lower().endswith(".xlsx"):
            yield name, _WorkbookConverter(
                zipfile.ZipFile(io.BytesIO(archive.read(name)))
            ).first_sheet()


class _WorkbookConverter:
    """Convert worksheets to the CSV export format, with day-first dates and decimal commas."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        self.strings = [
            _extract_text(item) for item in self._find("xl/sharedStrings.xml", "{*}si")
        ]
        date_formats = _BUILT_IN_DATE_FORMATS | {
            item.get("numFmtId")
            for item in self._find("xl/styles.xml", "{*}numFmts/{*}numFmt")
            if re.search("[dDyY]", _FORMAT_LITERALS.sub("", item.get("formatCode", "")))
        }
        styles = enumerate(self._find("xl/styles.xml", "{*}cellXfs/{*}xf"))
        self.date_styles = {
            str(i) for i, style in styles if style.get("numFmtId") in date_formats
        }
        properties = self._find("xl/workbook.xml", "{*}workbookPr")
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true") for item in properties
        )
        self.day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def first_sheet(self) -> bytes:
        sheet = self._find("xl/workbook.xml", "{*}sheets/{*}sheet")[0]
        (relationship_id,) = (
            value for name, value in sheet.items() if name.endswith("}id")
        )
        relationships = self._find("xl/_rels/workbook.xml.rels", "{*}Relationship")
        target = {item.get("Id"): item.attrib["Target"] for item in relationships}[
            relationship_id
        ]
        rows = filter(
            None, self._rows(target[1:] if target.startswith("/") else f"xl/{target}")
        )
        header, buffer = next(rows, []), io.StringIO()
        records = (row[: len(header)] for row in chain([header], rows))
        csv.writer(buffer, delimiter=";").writerows(records)
        return buffer.getvalue().encode()

    def _find(self, part: str, path: str) -> list[ElementTree.Element]:
        if part not in self.archive.namelist():
            return []
        return ElementTree.fromstring(self.archive.read(part)).findall(path)

    def _rows(self, part: str) -> Iterator[list[str]]:
        for _, element in ElementTree.iterparse(self.archive.open(part)):
            if element.tag.endswith("}row"):
                cells = {
                    _column_index(cell, i): self._value(cell)
                    for i, cell in enumerate(element)
                }
                width = max(
                    (column + 1 for column, value in cells.items() if value), default=0
                )
                yield [cells.get(column, "") for column in range(width)]
                element.clear()

    def _value(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v") or ""
        if cell_type == "inlineStr":
            return _extract_text(cell)
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b" and value:
            return "TRUE" if value == "1" else "FALSE"
        if cell_type != "n" or not value:
            return value
        if cell.get("s") in self.date_styles:
            timestamp = self.day_zero + timedelta(seconds=round(float(value) * 86400))
            return f"{timestamp:%d/%m/%Y %H:%M:%S}".removesuffix(" 00:00:00")
        return f"{Decimal(repr(float(value))).normalize():f}".replace(".", ",")


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(run.text or "" for run in element.iterfind(".//{*}t"))


def _column_index(cell: ElementTree.Element, position: int) -> int:
    """Return the 0-based column index from a cell reference like 'AB7', or `position` if it has none."""
    column_number = 0
    for letter in cell.get("r", "").rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1 if column_number else position
