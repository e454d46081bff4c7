"""Brute-force checks for audits that SQL cannot express, or cannot run efficiently."""

import random
from datetime import date, timedelta
from itertools import combinations

from ledgerloom import settings
from ledgerloom.audit.queries import amount_outliers, match_internal_transfers
from ledgerloom.audit.suppliers import resolve_supplier_identities, find_similar_names
from ledgerloom.audit.transfers import match_transfers
from ledgerloom.operators.entries import add_typed_columns
from tests.support import assert_rows_equal, ledger, rows, run_reference_sql

PAIRING_COLUMNS = ("row_no", "partner_row_no", "days_in_transit")


def pair_transfers_brute_force(transfers):
    """Return partners and days in transit, given (day, row_no, institution, amount, is_receipt)."""
    partners = {row_no: (None, None) for _, row_no, *_ in transfers}
    unmatched_receipts = sorted(t for t in transfers if t[4])
    for day, row_no, *match_key, _ in sorted(t for t in transfers if not t[4]):
        candidates = [
            t
            for t in unmatched_receipts
            if list(t[2:4]) == match_key and 0 <= (t[0] - day).days <= 3
        ]
        if candidates:
            unmatched_receipts.remove(receipt := candidates[0])
            partners[row_no] = (receipt[1], (receipt[0] - day).days)
            partners[receipt[1]] = (row_no, (receipt[0] - day).days)
    return sorted((row_no, *partner) for row_no, partner in partners.items())


def test_ambiguous_transfers_are_matched_in_fifo_order(spark, as_if_large):
    rng = random.Random(3)
    transfers = [
        (date(2025, 1, 1) + timedelta(rng.randrange(40)), row_no, rng.choice("AAAB"))
        + (rng.choice([5, 5, 5, 7]), rng.choice([True, False]))
        for row_no in range(1, 401)
    ]
    records = [
        {
            "instituicao": institution,
            "codigo_categoria": "4.1",
            "data_lancamento": str(day),
        }
        | {"valor": str(amount), "tipo": "Entrada" if is_receipt else "Saida"}
        for day, _, institution, amount, is_receipt in transfers
    ]
    ignored_cases = (
        {"codigo_categoria": "41"},
        {"data_lancamento": ""},
        {"valor": "0"},
        {"valor": "x"},
    )
    entries_df = add_typed_columns(
        ledger(spark, *records, *(records[0] | override for override in ignored_cases))
    )
    assert rows(
        match_transfers(entries_df), *PAIRING_COLUMNS
    ) == pair_transfers_brute_force(transfers)


def test_full_ledger_transfers_match_brute_force(spark, data_dir):
    transfers = run_reference_sql(
        data_dir, match_internal_transfers, "transfer_entries"
    )
    assert rows(
        match_internal_transfers(spark, data_dir), *PAIRING_COLUMNS
    ) == pair_transfers_brute_force(transfers)


def test_outliers_match_reference_sql_when_groups_are_split(
    spark, awkward_dir, as_if_large
):
    expected = run_reference_sql(awkward_dir, amount_outliers)
    group_sizes = [group_entries for *_, group_entries, _, _, _ in expected]
    assert min(group_sizes) <= settings.get_rows_per_task(spark) < max(group_sizes)
    assert_rows_equal(rows(amount_outliers(spark, awkward_dir)), expected)


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_finds_all_name_pairs_with_edit_distance_one(spark, as_if_large):
    rng = random.Random(4)
    names = sorted(
        {"".join(rng.choices("AB", k=rng.randint(7, 10))) for _ in range(300)}
    )
    names += ["X" * 3000, "X" * 2999 + "Y"]
    result_df = find_similar_names(
        ledger(spark, *({"fornecedor": name.lower()} for name in names), {})
    )
    eligible_names = [name for name in names if len(name) >= 8]
    expected = [
        pair for pair in combinations(eligible_names, 2) if is_one_edit_apart(*pair)
    ]
    assert rows(result_df, "name_a", "name_b") == expected


def test_suppliers_link_transitively_by_name_and_tax_id_ignoring_placeholders(
    spark, as_if_large
):
    # The tax IDs are synthetic.
    registrations = [
        ("3", "Alfa Ltda.", "00000000000"),
        ("2", "ÁLFA LTDA", "000.000.001-00"),
        ("9", "Outro nome", "00000000100"),
        ("5", "---", "00000000000"),
        ("6", "???", "123"),
        ("7", "nan", "123"),
        ("8.0", "Alfa Ltda", None),
    ]
    records = (
        {
            "id_fornecedor": supplier_id,
            "fornecedor": name,
            "cpf_cnpj": tax_id,
            "valor": "-1",
        }
        for supplier_id, name, tax_id in registrations
    )
    groups_df = resolve_supplier_identities(add_typed_columns(ledger(spark, *records)))
    expected = [(2, 2, 3), (3, 2, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1), (9, 2, 3)]
    assert rows(groups_df, "id_fornecedor", "group_id", "group_outflow") == expected
