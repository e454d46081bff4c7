"""Plain DuckDB SQL equivalents of the built-in queries, used to verify results independently.

Each statement is stored in the `sql` folder of its query's package and named after the query. It
runs against views named after the input tables, and may reference the tables in `terms.sql` and
call the macros below as `$macro(column)`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from ledgerloom.ledger import NULL_TOKENS

# DuckDB lacks NFKD normalization, so map the compatibility characters common in ledgers explicitly.
_FOLD_ACCENTS_SQL = (
    "regexp_replace(strip_accents(translate("
    "replace(replace(replace(CELL, '…', '...'), '½', '12'), 'ﬁ', 'fi'), "
    r"'ºª¹²³ＯＫ' || chr(160), 'oa123OK ')), '[^\x00-\x7F]', '', 'g')"
)
_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)

_SQL_MACROS = {
    "fold": _FOLD_ACCENTS_SQL,
    "plain": f"regexp_replace(upper({_FOLD_ACCENTS_SQL}), '[^A-Z0-9]', '', 'g')",
    "cleanse": (
        f"CASE WHEN CELL IS NULL OR CELL IN ({_NULL_TOKENS_SQL}) THEN '' "
        f"ELSE regexp_replace({_FOLD_ACCENTS_SQL}, '^(nan|None)$', '') END"
    ),
    "meaningful": f"CASE WHEN CELL NOT IN ('', {_NULL_TOKENS_SQL}) THEN CELL END",
    "present": "nullif(nullif(CELL, ''), 'nan')",
    "id": "CAST(CASE WHEN regexp_full_match(CELL, '[0-9]{1,18}') THEN CELL END AS BIGINT)",
    "time": (
        r"CASE WHEN regexp_full_match(trim(CELL, ' '), '(\d\d?/\d\d?/(19|20)\d\d|"
        r"(19|20)\d\d-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?') "
        "THEN try_strptime(trim(CELL, ' '), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', "
        "'%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END"
    ),
    "amount": (
        r"CAST(CASE WHEN regexp_full_match(trim(CELL, ' '), "
        r"'-?(\d{1,15}|\d{1,3}(\.\d{3}){1,4})(,\d+)?') "
        "THEN replace(replace(trim(CELL, ' '), '.', ''), ',', '.') END AS DECIMAL(18,2))"
    ),
    "sign": f"CASE upper(trim({_FOLD_ACCENTS_SQL}, ' ')) WHEN 'ENTRADA' THEN 1 WHEN 'SAIDA' THEN -1 END",
    "account": (
        "CASE WHEN regexp_full_match(CELL, '(?s).+ [A-Z]{2} [0-9][0-9.-]*') THEN regexp_extract("
        "CELL, '(?s)^(.+) ([A-Z]{2}) ([0-9][0-9.-]*)$', ['bank', 'code', 'number']) END"
    ),
}

# Matches `$macro(argument)`, with up to two levels of nested parentheses in the argument.
_MACRO_CALL_PATTERN = re.compile(r"\$(\w+)\(((?:[^()]|\((?:[^()]|\([^()]*\))*\))+)\)")


def _sql_file(query: Callable, name: str | None = None) -> Path:
    return (
        Path(inspect.getfile(query)).with_name("sql") / f"{name or query.__name__}.sql"
    )


def has_plain_sql(query: Callable) -> bool:
    """Return whether the query has a SQL equivalent. Estimates and models do not."""
    return _sql_file(query).exists()


def load_plain_sql(query: Callable, name: str | None = None) -> str:
    """Load the SQL equivalent of a built-in query and expand its macros.

    If `name` is given, load that statement from the query's package instead. Such statements
    compute exact reference values for validating results that have no SQL equivalent.
    """
    terms_sql = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    query_sql = _sql_file(query, name).read_text(encoding="utf-8")
    return _MACRO_CALL_PATTERN.sub(
        lambda match: "(" + _SQL_MACROS[match[1]].replace("CELL", match[2]) + ")",
        f"{terms_sql}SELECT * FROM (\n{query_sql})",
    )
