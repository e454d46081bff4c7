"""SQL expressions that find candidate PII spans in `text` and extract their classifier features.

The patterns use possessive or bounded quantifiers and start only where a match can begin, so they
run in linear time and don't overflow the stack on long runs of digits or letters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from ledgerloom.functions.sql import let, literal

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")

_CONTEXT_CHARS = 32
_SUM_BLOCK = 256


def _rlike(value: str, pattern: str) -> str:
    return f"({value} RLIKE {literal(pattern)})"


def _count_matches(pattern: str) -> str:
    return f"regexp_count(span.value, {literal(pattern)})"


_DIGITS = _count_matches("[0-9]")
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_IS_IPV4 = _rlike("span.value", rf"^{_OCTET}(?:\[?\.\]?{_OCTET}){{3}}$")
_PASSES_LUHN = let(
    "IF(length(digits) BETWEEN 13 AND 19, aggregate(transform(split(reverse(digits), ''), "
    "(digit, place) -> int(digit) * (1 + place % 2)), 0, "
    "(total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0, false)",
    digits="regexp_replace(span.value, '[^0-9]', '')",
)
_PASSES_MOD_97 = let(
    "aggregate(split(substring(compact, 5) || left(compact, 4), ''), 0, (rest, sign) -> "
    "IF(sign <= '9', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97) = 1",
    compact="replace(span.value, ' ', '')",
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Defines candidate spans as the leftmost non-overlapping matches of a pattern.

    Attributes:
        needs: Cheap SQL prefilter that is true for every text containing a match.
        valid: SQL predicate on `span.value` that a fixed rule's match must satisfy.
        cue: Regex of context keywords that often precede this kind of PII.
    """

    kind: str
    pattern: str
    needs: str = "has_digit"
    valid: str = "true"
    cue: str = ""


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"

# Valid matches of these rules are always treated as PII and bypass the classifier.
FIXED_RULES = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        needs="contains(text, '@')",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", valid=_IS_IPV4),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", valid=_PASSES_LUHN),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", valid=f"{_DIGITS} BETWEEN 9 AND 15"
    ),
)

# High-recall patterns whose matches may overlap; the classifier filters them.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+(?: ?[\[(]at[\])] ?| at | @ )"
        rf"{_LABEL}{{1,63}}+(?:(?:\.| ?[\[(]dot[\])] ?| dot ){_LABEL}{{2,63}}+){{1,4}}",
        needs=" OR ".join(
            f"contains(text, '{marker}')" for marker in ("at]", "at)", " at ", " @ ")
        ),
        cue="mail|write|contact|reach",
    ),
    CandidateGenerator(
        "ip",
        _with_word_boundaries(
            r"(?:[0-9]{1,3}(?:\.|\[\.\])){3}[0-9]{1,3}|(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"
        ),
        cue="ip|host|client|server|address|login",
    ),
    CandidateGenerator(
        "card",
        _with_word_boundaries(
            "[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5}"
        ),
        cue="card|visa|amex|karte|carte|tarjeta|cartão",
    ),
    CandidateGenerator(
        "phone",
        _with_word_boundaries("[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"),
        cue="phone|tel|call|mobil|cell|fax|whatsapp|handy|tél|móvil|celular",
    ),
    CandidateGenerator(
        "national_id",
        _with_word_boundaries(
            r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}"
        ),
        cue="ssn|social security|cpf|tax|passport|national id",
    ),
    CandidateGenerator(
        "iban",
        _with_word_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
        ),
        cue="iban|account|konto|compte|cuenta|conta|transfer",
    ),
)

# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_CUE_PATTERN = "order|invoice|isbn|sku|serial|tracking|version|build|ticket|total|price|pages|date|ref"
_UNIT_PATTERN = "%|€|eur|usd|km|kg|bytes|units|people"

_KIND_CUE_CASES = " ".join(
    f"WHEN '{generator.kind}' THEN "
    + _rlike("span.before", rf"(?i)\b(?:{generator.cue})")
    for generator in CANDIDATE_GENERATORS
)

FEATURES = {
    **{f"is_{kind}": f"span.kind = '{kind}'" for kind in KINDS},
    "length": "length(span.value)",
    "digits": _DIGITS,
    "digit_groups": _count_matches("[0-9]+"),
    "letters": _count_matches("[A-Za-z]"),
    "spaces": _count_matches(" "),
    "dots": _count_matches(r"\."),
    "dashes": _count_matches("-"),
    "colons": _count_matches(":"),
    "brackets": _count_matches(r"[\[(]"),
    "last_group": "length(regexp_extract(span.value, '[0-9]*$', 0))",
    "dialling_prefix": _rlike("span.value", r"^\(?[+0]"),
    "spelled_dot": _rlike("span.value", r"\bdot\b"),
    "like_date": _rlike(
        "span.value", r"(?<![0-9])(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}$"
    ),
    "like_thousands": _rlike("span.value", "^[1-9][0-9]{0,2}(?:[ .][0-9]{3})+$"),
    "like_ipv6": _rlike("span.value", "::|[0-9A-Fa-f]{3}:"),
    "valid_ipv4": _IS_IPV4,
    "passes_luhn": _PASSES_LUHN,
    "passes_mod_97": f"span.kind = 'iban' AND {_PASSES_MOD_97}",
    "own_cue": f"CASE span.kind {_KIND_CUE_CASES} END",
    "thing_before": _rlike(
        "span.before", rf"(?i)(?:\b(?:{_NON_PII_CUE_PATTERN})\b.{{0,12}}|[$€#])$"
    ),
    "unit_after": _rlike("span.after", f"(?i)^ ?(?:{_UNIT_PATTERN})(?![a-z])"),
}


def feature_array() -> str:
    """Build SQL for the `FEATURES` vector of a `span` returned by `matches`."""
    return f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})"


def matches(generators: Sequence[CandidateGenerator]) -> str:
    """Build SQL for all matches in `text`: `kind`, `start`, `end`, `value`, `before` and `after`.

    Spark's functions return the matches and the gaps between them, so offsets are computed as
    cumulative sums of their lengths.
    """
    search_exprs = []
    for generator in generators:
        pattern = literal(generator.pattern)
        search_exprs.append(
            f"IF(({generator.needs}) AND text RLIKE {pattern}, struct('{generator.kind}' AS kind, "
            f"regexp_extract_all(text, {pattern}, 0) AS found, "
            f"split(text, {pattern}) AS gaps), NULL)"
        )
    spans = let(
        "transform(search.found, (value, n) -> struct(search.kind AS kind, "
        "ends[n] - length(value) AS start, ends[n] AS end, value AS value, "
        f"right(search.gaps[n], {_CONTEXT_CHARS}) AS before, "
        f"left(search.gaps[n + 1], {_CONTEXT_CHARS}) AS after))",
        steps="transform(search.found, (value, n) -> length(search.gaps[n]) + length(value))",
        ends=_running_sums("steps"),
    )
    matched_searches = let(
        f"filter(array({', '.join(search_exprs)}), search -> search IS NOT NULL)",
        has_digit=_rlike("text", "[0-9]"),
    )
    return f"flatten(transform({matched_searches}, search -> {spans}))"


def _running_sums(array_sql: str) -> str:
    """Build SQL for a non-empty array's running sums, in blocks since appends copy the array."""

    def scan(values: str, initial_value: str) -> str:
        append_sql = "array_append(sums, element_at(sums, -1) + term)"
        return (
            f"aggregate({values}, array({initial_value}), (sums, term) -> {append_sql})"
        )

    return let(
        "flatten(transform(blocks, "
        f"(block, n) -> slice({scan('block', 'bases[n]')}, 2, {_SUM_BLOCK})))",
        blocks=(
            f"transform(sequence(1, size({array_sql}), {_SUM_BLOCK}), "
            f"place -> slice({array_sql}, place, {_SUM_BLOCK}))"
        ),
        bases=scan(
            "transform(blocks, block -> aggregate(block, 0, (a, b) -> a + b))", "0"
        ),
    )
