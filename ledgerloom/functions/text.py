"""ASCII folding, text cleansing and missing value handling."""

import string
import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import chain, groupby

from ledgerloom.functions.sql import Value, literal, literals
from ledgerloom.ledger import DEFAULT_MEMBERS, NULL_TOKENS


def _is_ascii(text: str) -> str:
    return f"octet_length({text}) = length({text})"


def _decompose_to_ascii(text: str) -> str:
    # Spark has no Unicode normalization function, but it bundles ICU for collations. Calling ICU keeps
    # the work in the JVM and, unlike a translation table, is exact for all of Unicode.
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {text}, true)"
    return rf"regexp_replace({decomposed}, r'[^\x00-\x7F]+', '')"


def fold(text: str) -> str:
    """Apply Unicode NFKD and drop non-ASCII characters: 'Saída' gives 'Saida' and '½' gives '12'.

    Spark treats Java reflection calls as non-deterministic. Select the result as a column before
    using it in a join condition or inside an aggregate function.
    """
    return f"IF(NOT {_is_ascii(text)}, {_decompose_to_ascii(text)}, {text})"


def fold_upper(text: str) -> str:
    """Fold text to uppercase ASCII, the form used to match labels."""
    return f"translate({fold(text)}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


@cache
def _build_ascii_fold_map() -> dict[str, str]:
    """Map each non-ASCII character with a non-empty ASCII folding to its replacement.

    All such characters are in the first two Unicode planes.
    """
    composed = filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    decomposed = {c: unicodedata.normalize("NFKD", c) for c in composed}
    fold_map = {
        c: nfkd.encode("ascii", "ignore").decode() for c, nfkd in decomposed.items()
    }
    return {char: replacement for char, replacement in fold_map.items() if replacement}


@cache
def _build_dropped_chars_pattern() -> str:
    """Build a regex matching the characters that ASCII folding removes."""
    runs = groupby(
        enumerate(_build_ascii_fold_map()), lambda pair: ord(pair[1]) - pair[0]
    )
    ranges = ([char for _, char in run] for _, run in runs)
    return rf"[^\x00-\x7F{''.join(f'{run[0]}-{run[-1]}' for run in ranges)}]+"


def map_folded_text(text: str, mapping: Mapping[str, Value]) -> str:
    """Look up the ASCII-folded, trimmed, uppercased text in `mapping`; null if there is no match.

    Unlike `fold`, this is deterministic, so it doesn't block predicate pushdown. It is still exact
    because only characters that are removed or could be part of a mapping key need to be folded.
    """
    fold_map = {
        char: replacement.upper()
        for char, replacement in _build_ascii_fold_map().items()
    }
    relevant_folds = {
        c: replacement
        for c, replacement in fold_map.items()
        if replacement.strip(" ") in " ".join(mapping)
    }
    folded = f"regexp_replace({text}, {literal(_build_dropped_chars_pattern())}, '')"
    translations = dict(zip(string.ascii_lowercase, string.ascii_uppercase))
    for char, replacement in relevant_folds.items():
        if len(replacement) == 1:
            translations[char] = replacement
        else:
            folded = f"replace({folded}, '{char}', '{replacement}')"
    folded = f"translate({folded}, '{''.join(translations)}', '{''.join(translations.values())}')"
    return f"map({literals(chain.from_iterable(mapping.items()))})[trim({folded})]"


def lower_case(text: str) -> str:
    """Lowercase text like `lower`, with a fast path for Latin-1.

    The fast path avoids the Unicode tables used by `lower`, which take seconds to load per JVM.
    """
    uppercase_chars = "".join(
        char for char in map(chr, range(256)) if char != char.lower()
    )
    latin1_lower = (
        f"translate({text}, '{uppercase_chars}', '{uppercase_chars.lower()}')"
    )
    return rf"IF({text} RLIKE r'[^\x00-\xFF]', lower({text}), {latin1_lower})"


def normalize_name(text: str) -> str:
    """Normalize a name to A-Z and 0-9 so that matching ignores case, accents and punctuation."""
    return f"regexp_replace({fold_upper(text)}, '[^A-Z0-9]+', '')"


def cleanse(cell: str) -> str:
    """Cleanse a raw cell for Silver: fold to ASCII and replace nulls and null tokens with ''."""
    return (
        f"CASE WHEN {cell} IS NULL OR {cell} IN ({literals(NULL_TOKENS)}) THEN '' "
        f"WHEN {_is_ascii(cell)} THEN {cell} "
        rf"ELSE regexp_replace({_decompose_to_ascii(cell)}, r'\A(?:nan|None)\z', '') END"
    )


def is_present(cell: str) -> str:
    """Check that a cell is not missing (null, '' or 'nan'). Whitespace counts as present."""
    return f"({cell} IS NOT NULL AND {cell} NOT IN ('', 'nan'))"


def present_or_null(cell: str) -> str:
    """Return the cell value, or null if it is missing."""
    return f"IF({is_present(cell)}, {cell}, NULL)"


def fill_missing(cell: str, default: str | None = None) -> str:
    """Replace a missing cell with `default`, or the ledger column's default member if omitted."""
    fill_value = DEFAULT_MEMBERS[cell] if default is None else default
    return f"IF({is_present(cell)}, {cell}, {literal(fill_value)})"
