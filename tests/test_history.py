"""Tests for SCD merges and incremental loads under reruns, late-arriving data and failures."""

from datetime import date, datetime

import pytest

from ledgerloom.history import accounts, current, star, upsert
from ledgerloom.operators import ordering
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.rules import RuleSet
from ledgerloom.storage.versions import Version
from tests.support import RUN_TIME, create_df, ledger, rows


def create_snapshot_df(spark, month, *records):
    defaults = {"instituicao": "A", "exported_at": datetime(2025, month, 1, 5)}
    snapshot_rows = [
        defaults | {"line_no": n, **record} for n, record in enumerate(records, 1)
    ]
    return create_df(spark, "snapshot_rows", snapshot_rows)


def create_supplier_record(supplier_id, name):
    return {"id_fornecedor": supplier_id, "fornecedor": name}


def test_scd1_surrogate_keys_are_stable_across_reruns_and_late_data(spark, tmp_path):
    def merge(snapshot_df):
        merged_df = current.scd1_merge(snapshot_df, current.SUPPLIERS, str(tmp_path))
        return rows(merged_df, "sk", "member_id", "nome", "ativo")

    merge(
        create_snapshot_df(
            spark,
            2,
            create_supplier_record("9", "Old name"),
            create_supplier_record(None, "9"),
        )
    )
    march_df = create_snapshot_df(
        spark,
        3,
        create_supplier_record("1", "Newcomer"),
        create_supplier_record("09", "New name"),
    )
    expected = [
        (1, 9, "New name", True),
        (2, None, "9", False),
        (3, 1, "Newcomer", True),
    ]
    assert merge(march_df) == expected
    assert merge(march_df) == expected
    late_df = create_snapshot_df(
        spark,
        1,
        create_supplier_record("9", "Oldest name"),
        create_supplier_record("5", "Long gone"),
    )
    assert merge(late_df) == [*expected, (4, 5, "Long gone", False)]


def test_scd2_opens_new_version_on_change_date(spark, tmp_path):
    def merge(month, account_label):
        return accounts.scd2_merge(
            create_snapshot_df(spark, month, {"conta": account_label}), str(tmp_path)
        )

    def collect_versions(history_df):
        return rows(
            history_df, "sk_conta", "banco", "string(valido_de)", "string(valido_ate)"
        )

    merge(1, "ALFA CC 100.000-1")
    expected = [
        (1, "ALFA", "1900-01-01", "2025-03-01"),
        (2, "BETA", "2025-03-01", None),
    ]
    assert collect_versions(merge(3, "BETA CC 100.000-1")) == expected
    history_df = merge(3, "BETA CC 100.000-1")
    assert collect_versions(history_df) == expected

    entry_dates = ("28/02/2025", "01/03/2025", "")
    entries_df = ledger(
        spark, *({"conta": "X CC 100.000-1", "data_lancamento": d} for d in entry_dates)
    )
    joined_df = accounts.lookup_as_of(add_typed_columns(entries_df), history_df)
    assert rows(joined_df, "row_no", "sk_conta") == [(1, 1), (2, 2), (3, None)]

    assert collect_versions(merge(2, "GAMA CC 100.000-1")) == [
        (1, "ALFA", "1900-01-01", "2025-02-01"),
        (2, "BETA", "2025-03-01", None),
        (3, "GAMA", "2025-02-01", "2025-03-01"),
    ]


def test_upserts_are_order_independent_and_atomic(spark, tmp_path, monkeypatch):
    def create_entry(entry_id, day):
        return {"id_lancamento": entry_id, "data_lancamento": f"{day}/1/2025"}

    def read_stored_rows():
        return rows(
            upsert.read_entries(spark, path), "id_lancamento", "data", "is_deleted"
        )

    def fail_commit(self):
        raise OSError("the run dies just before its commit")

    path = str(tmp_path)
    older_df = create_snapshot_df(spark, 1, create_entry("1", 1), create_entry("2", 2))
    for snapshot_df in (
        create_snapshot_df(spark, 2, create_entry("1", 9), create_entry("1", 8)),
        older_df,
        older_df,
    ):
        upsert.upsert_entries(snapshot_df, path)
    expected = [("1", date(2025, 1, 9), False), ("2", date(2025, 1, 2), True)]
    assert read_stored_rows() == expected

    monkeypatch.setattr(Version, "commit", fail_commit)
    with pytest.raises(OSError):
        upsert.upsert_entries(create_snapshot_df(spark, 3, create_entry("3", 3)), path)
    assert read_stored_rows() == expected


def test_scd2_surrogate_keys_are_stable_when_late_data_shifts_valid_from(
    spark, tmp_path
):
    for month, bank in ((2, "ALFA"), (4, "BETA"), (3, "BETA"), (1, "GAMA")):
        snapshot_df = create_snapshot_df(
            spark, month, {"conta": f"{bank} CC 100.000-1"}
        )
        history_df = accounts.scd2_merge(snapshot_df, str(tmp_path))
    assert rows(history_df, "sk_conta", "banco", "string(valido_de)") == [
        (1, "ALFA", "2025-02-01"),
        (2, "BETA", "2025-03-01"),
        (3, "GAMA", "1900-01-01"),
    ]


def test_scd1_sorts_only_new_dimension_members(spark, tmp_path, monkeypatch):
    def spy_number_rows(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return ordering.number_rows(df, *args, **kwargs)

    sorted_row_counts = []
    existing_suppliers = [create_supplier_record(str(n), "Known") for n in range(5)]
    monkeypatch.setattr(current, "number_rows", spy_number_rows)
    for month, records in (
        (1, existing_suppliers),
        (2, [*existing_suppliers, create_supplier_record("9", "New")]),
    ):
        current.scd1_merge(
            create_snapshot_df(spark, month, *records), current.SUPPLIERS, str(tmp_path)
        )
    assert sorted_row_counts == [5, 1]


def test_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    def upsert_and_list_files(month, institutions):
        records = ({"instituicao": name, "id_lancamento": "1"} for name in institutions)
        upsert.upsert_entries(create_snapshot_df(spark, month, *records), str(tmp_path))
        return set(Version(spark, str(tmp_path)).read("entries").inputFiles())

    before = upsert_and_list_files(1, "ABCDEFGH")
    after = upsert_and_list_files(2, "A")
    assert len(before) > 4 and len(before - after) == len(after - before) == 1
    assert upsert.read_entries(spark, str(tmp_path)).count() == 8


def test_star_load_applies_new_exports_idempotently_and_atomically(
    spark, tmp_path, monkeypatch
):
    def load(month, *records):
        star.load_star(
            create_snapshot_df(spark, month, *records),
            levels_df,
            RuleSet(),
            str(tmp_path),
            RUN_TIME,
        )
        return read_stored_rows()

    def read_stored_rows():
        entries_df = star.read_star(spark, str(tmp_path)).entries("dim_fornecedor")
        return rows(
            entries_df,
            "instituicao",
            "month(exported_at)",
            "sk_fornecedor",
            "fornecedor",
        )

    def fail_commit(self):
        raise OSError("the run dies just before its commit")

    levels_df = create_df(
        spark, "instituicao_centro string, centro_custo string, nivel int", []
    )
    load(
        1,
        create_supplier_record("1", "Gone"),
        create_supplier_record("2", "Old name") | {"instituicao": "B"},
    )
    expected = [("A", 2, 2, "New name"), ("B", 1, 2, "New name")]
    assert (
        load(2, create_supplier_record("2", "New name"))
        == load(2, create_supplier_record("2", "New name"))
        == expected
    )
    monkeypatch.setattr(Version, "commit", fail_commit)
    with pytest.raises(OSError):
        load(3, create_supplier_record("2", "Never seen"))
    assert read_stored_rows() == expected
