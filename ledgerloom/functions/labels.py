"""Parsing and formatting of account labels, category codes, tax numbers and folder names."""

from ledgerloom.functions.text import fill_missing, lower_case

_ACCOUNT_PATTERN = r"(?s)\A(.+) ([A-Z]{2}) (\d[\d.-]*)\z"
_ACCOUNT_PARTS = {"bank": 1, "code": 2, "number": 3}


def extract_account_part(label: str, part: str) -> str:
    """The 'bank', 'code' or 'number' of a label shaped like 'ALFA CC 100.000-1', else null."""
    return f"get(regexp_extract_all({label}, r'{_ACCOUNT_PATTERN}', {_ACCOUNT_PARTS[part]}), 0)"


def account_key(label: str = fill_missing("conta")) -> str:
    """Return a key that is stable across bank changes: the account number, or else the full label."""
    return f"coalesce({extract_account_part(label, 'number')}, {label})"


def truncate_category_code(code: str, depth: int) -> str:
    """Return the first `depth` segments of a dot-separated code, or null if it has fewer."""
    dot_count = f"length({code}) - length(replace({code}, '.', ''))"
    return (
        f"IF({dot_count} >= {depth - 1}, substring_index({code}, '.', {depth}), NULL)"
    )


def digits(text: str) -> str:
    """Remove all characters except 0-9."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def format_cpf(text: str) -> str:
    """Format a personal tax number as 'ddd.ddd.ddd-dd'; null unless it has 11 digits."""
    formatted = f"regexp_replace({digits(text)}, '(...)(...)(...)(..)', '$1.$2.$3-$4')"
    return f"IF(length({digits(text)}) = 11, {formatted}, NULL)"


def format_cnpj(text: str) -> str:
    """Format a company tax number as 'dd.ddd.ddd/dddd-dd'; null unless it has 14 digits."""
    formatted = (
        f"regexp_replace({digits(text)}, '(..)(...)(...)(....)(..)', '$1.$2.$3/$4-$5')"
    )
    return f"IF(length({digits(text)}) = 14, {formatted}, NULL)"


def classify_tax_number(text: str) -> str:
    """Return 'CPF' for 11 digits, 'CNPJ' for 14 digits and null otherwise."""
    return f"CASE length({digits(text)}) WHEN 11 THEN 'CPF' WHEN 14 THEN 'CNPJ' END"


def normalized_name(name: str) -> str:
    """Lowercase an institution name and replace spaces and hyphens with '_', preserving accents."""
    return f"translate({lower_case(name)}, ' -', '__')"


def resolve_folder_name(name: str, configured_folder: str) -> str:
    """Return an institution's configured folder, falling back to one derived from its name."""
    return f"coalesce(nullif({configured_folder}, ''), translate({lower_case(name)}, ' ãáé', '_aae'))"
