"""SQL expressions for parsing CSV exports: ';' delimiter, optional '"' quoting, LF or CRLF.

Spark's CSV reader supports one encoding and one header per scan and can't distinguish records with
too many fields from those with too few. Each export has its own encoding and header, so the text
is split with regular expressions, which handles any number of files in one scan. All quantifiers
are possessive: they never backtrack or grow the stack, regardless of field length.

A field is quoted only if it starts with a quote and the closing quote is followed by a delimiter
or line end. Any other quote is treated as a literal, so it can't consume the rest of the file.
"""

from ledgerloom.functions.sql import literal

_LINE_END = r"(?:\r?\n)"
_QUOTED = rf'"(?:[^"]++|"")*+"(?=;|{_LINE_END}|\z)'
_FIELD = rf"(?:{_QUOTED}|(?:[^;\r\n]++|\r(?!\n))*+)"

# Equivalent to fields joined by ';', but several times faster because it only stops at quotes.
_PLAIN_RUN = r'[^"\r\n]*+'
_RECORD = rf'(?!\z){_PLAIN_RUN}(?:(?:(?<![^;\n]){_QUOTED}|"|\r(?!\n)){_PLAIN_RUN})*+'

_WELL_QUOTED = rf'\A(?:(?:{_QUOTED}|[^";\n]*+)(?:;|{_LINE_END}|\z))*+\z'


def encoding(content: str) -> str:
    """Detect the encoding: 'UTF-8' if all the bytes are valid UTF-8, otherwise 'ISO-8859-1'."""
    return f"IF(is_valid_utf8(CAST({content} AS STRING)), 'UTF-8', 'ISO-8859-1')"


def decode_bytes(content: str, charset: str) -> str:
    """Decode the bytes using the detected `charset`, stripping any UTF-8 byte order mark (BOM)."""
    without_bom = (
        f"substring({content}, IF(substring({content}, 1, 3) = X'EFBBBF', 4, 1))"
    )
    return f"IF({charset} = 'UTF-8', CAST({without_bom} AS STRING), decode({content}, 'ISO-8859-1'))"


def first_record(text: str) -> str:
    """Extract the header record, or '' if the text has no records."""
    pattern = literal(rf"\A{_LINE_END}*+({_RECORD})")
    return f"regexp_extract({text}, {pattern})"


def strip_header_record(text: str) -> str:
    """Remove the header record from the text."""
    pattern = literal(rf"\A{_LINE_END}*+{_RECORD}")
    return f"regexp_replace({text}, {pattern}, '')"


def split_data_blocks(text: str, records_per_block: int) -> str:
    """Split the text after the header into an array of blocks on record boundaries."""
    header = rf"\A{_LINE_END}*+{_RECORD}"
    block = rf"(?:{_LINE_END}++{_RECORD}){{1,{records_per_block}}}+"
    pattern = literal(rf"\G(?:{header})?+({block})")
    return f"regexp_extract_all({text}, {pattern})"


def records(block: str) -> str:
    """Split a block into an array of records, skipping empty lines."""
    pattern = literal(rf"\G{_LINE_END}*+({_RECORD})")
    return f"regexp_extract_all({block}, {pattern})"


def _split_fields(record: str, field_pattern: str) -> str:
    is_quoted = "startswith(field, '\"') AND endswith(field, '\"') AND field <> '\"'"
    unquoted = "replace(substring(field, 2, length(field) - 2), '\"\"', '\"')"
    raw_fields = (
        f"regexp_extract_all(concat(';', {record}), {literal(f';({field_pattern})')})"
    )
    return f"transform({raw_fields}, field -> IF({is_quoted}, {unquoted}, field))"


def fields(record: str) -> str:
    """Split a record into an array of unquoted fields."""
    return f"""IF(contains({record}, '"'), {_split_fields(record, _FIELD)}, split({record}, ';'))"""


def split_fields_lenient(record: str) -> str:
    """Split a record like `fields`, but allow unescaped quotes inside quoted fields."""
    return _split_fields(record, r'"(?:[^"]++|"(?!;|\z))*+"|[^;]*+')


def is_well_quoted(text: str) -> str:
    """Check that every quote in a record or full text opens a field, closes one or is escaped."""
    return f"({text} RLIKE {literal(_WELL_QUOTED)})"
