"""Strict parsers for ledger cells. Malformed input returns null instead of failing the job."""

from collections.abc import Sequence
from dataclasses import dataclass

from ledgerloom.functions.sql import literal
from ledgerloom.functions.text import map_folded_text

_YEAR = r"(?:19|20)\d\d"
_TIMESTAMP_PATTERN = (
    rf"\A(?:\d\d?/\d\d?/{_YEAR}|{_YEAR}-\d\d-\d\d)(?: \d\d:\d\d(?::\d\d)?)?\z"
)
_COMMON_TIMESTAMP_PATTERN = r"\A\d\d/\d\d/20\d\d(?: \d\d:\d\d:\d\d)?+\z"


@dataclass(frozen=True)
class Notation:
    """Date formats (see `parse_time`) and decimal separator used by a ledger."""

    date_formats: tuple[str, ...] = ()
    decimal_mark: str = ","


def parse_time(cell: str, formats: Sequence[str] | None = None) -> str:
    """Parse `d/M/yyyy` or `yyyy-MM-dd` (years 1900 to 2099), with an optional `HH:mm[:ss]`.

    If given, `formats` lists Spark datetime patterns to try in order instead. The result is a
    TIMESTAMP_NTZ, so it is independent of the session time zone.
    """
    if formats:
        when_clauses = " ".join(
            f"WHEN try_to_timestamp({cell}, {pattern}) IS NOT NULL "
            f"THEN to_timestamp_ntz({cell}, {pattern})"
            for pattern in map(literal, formats)
        )
        return f"CASE {when_clauses} END"
    trimmed = f"trim({cell})"
    year_first = rf"regexp_replace({trimmed}, r'\A(\d+)/(\d+)/(\d+)', '$3-$2-$1')"
    # Fast path: about 90% of cells use the fixed-width format, which is much cheaper to reorder.
    fixed_width_iso = (
        f"concat(substr({cell}, 7, 4), '-', substr({cell}, 4, 2), '-', substr({cell}, 1, 2), "
        f"substr({cell}, 11))"
    )
    return (
        f"try_cast(CASE WHEN {cell} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN {fixed_width_iso} "
        f"WHEN {trimmed} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {year_first} END AS TIMESTAMP_NTZ)"
    )


def parse_date(cell: str) -> str:
    """Parse a cell with `parse_time` and cast the result to a date."""
    return f"CAST({parse_time(cell)} AS DATE)"


def parse_id(cell: str) -> str:
    """Parse 1 to 18 digits as a BIGINT id. Values such as '123.0' and ' 7' return null."""
    return rf"CAST(IF({cell} RLIKE r'\A\d{{1,18}}\z', {cell}, NULL) AS BIGINT)"


def parse_amount(cell: str, decimal_mark: str = ",") -> str:
    """Parse a signed amount such as '-1.234,565', rounding half away from zero to cents."""
    if decimal_mark not in (",", "."):
        raise ValueError(f"The decimal mark must be ',' or '.', not {decimal_mark!r}")
    thousands_sep = "." if decimal_mark == "," else ","
    integer_pattern = rf"(?:\d{{1,15}}|\d{{1,3}}(?:[{thousands_sep}]\d{{3}}){{1,4}})"
    amount_pattern = literal(rf"\A-?{integer_pattern}(?:[{decimal_mark}]\d+)?\z")
    trimmed = f"trim({cell})"
    normalized = (
        f"replace(replace({trimmed}, '{thousands_sep}', ''), '{decimal_mark}', '.')"
    )
    return f"CAST(IF({trimmed} RLIKE {amount_pattern}, {normalized}, NULL) AS DECIMAL(18,2))"


def entry_sign(entry_type: str) -> str:
    """Return +1 for 'Entrada' and -1 for 'Saída', ignoring case, accents and surrounding spaces."""
    # Fast path: nearly every entry uses one of the two common spellings and skips ASCII folding.
    return (
        f"CASE {entry_type} WHEN 'Entrada' THEN 1 WHEN 'Saida' THEN -1 "
        f"ELSE {map_folded_text(entry_type, {'ENTRADA': 1, 'SAIDA': -1})} END"
    )


def apply_sign(amount: str, sign: str) -> str:
    """Make inflows positive and outflows negative. Without a sign, return the amount unchanged."""
    return f"CASE {sign} WHEN 1 THEN abs({amount}) WHEN -1 THEN -abs({amount}) ELSE {amount} END"
