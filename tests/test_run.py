"""End-to-end pipeline tests, including failure handling in each stage."""

import json
import logging
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerloom import cli
from ledgerloom.errors import LoadRefusedError, MissingInputError
from ledgerloom.functions.parsing import Notation
from ledgerloom.model.dimensions import SUPPLIER
from ledgerloom.model.star import build_star
from ledgerloom.plans import bronze, gold, publish, silver
from ledgerloom.plans.run import LedgerPipeline
from ledgerloom.reports import star as star_reports
from ledgerloom.sources.downloads import fetch_downloads, list_downloads, read_downloads
from ledgerloom.sources.tables import read_ledger
from ledgerloom.storage.layers import (
    resolve_current_folder,
    read_layer,
    read_table_metadata,
)
from ledgerloom.storage.scratch import stage
from ledgerloom.storage.warehouse import Warehouse
from tests.support import RUN_TIME, export_files, create_df, ledger, rows

# Synthetic data. The third entry has an invalid date, the fourth has too many fields and the
# fifth has too few. The second export is Latin-1 encoded and has a different header.
FIRST_EXPORT = """\
Data;Tipo;Classficação Categoria;Categoria;Classficação Item;Item;Conta;Fornecedor;Valor;Histórico
13/01/2025;Entrada;1.1.01;Doações;1.1.01.001;Dízimo;ALFA CC 100.000-1;;1.500,00;"Oferta; culto"
02/02/2025;Saída;2.1.01;Manutenção;2.1.01.001;Água;ALFA CC 100.000-1;Águas Ltda;200,50;007
31/02/2025;Saída;2.9.99;Outra;2.1.01.001;Luz;BETA CP 200.000-2;Aguas Ltda;99,50;Recibo nº 3
03/02/2025;Saída;2.1.01;Manutenção;2.1.01.001;Água;ALFA CC 100.000-1;Extra;1,00;long;surplus
13/01/2025;Entrada
""".encode()
SECOND_EXPORT = (
    "Tipo;Data;Valor;Fornecedor\nSaída;02/02/2025;50,00;Gráfica Sul\n".encode("latin-1")
)


def get_modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("run")
    for folder, content in (("junta", FIRST_EXPORT), ("igreja_da_fe", SECOND_EXPORT)):
        (root / "downloads" / folder).mkdir(parents=True)
        (root / "downloads" / folder / "export.csv").write_bytes(content)
    source_rows = [
        (2, "IGREJA DA FÉ", None),
        (1, "JUNTA", "junta"),
        (3, "SEM ARQUIVOS", None),
    ]
    sources = create_df(spark, "institutions", source_rows)
    downloads = read_downloads(str(root / "downloads"), sources)
    pipeline = LedgerPipeline(
        str(root / "lake"), Warehouse.in_scratch(spark), RUN_TIME, sources, downloads
    )
    return pipeline, pipeline.run("full")


def test_published_fact_has_surrogate_keys_in_first_seen_order(finished):
    star = publish.read_published_star(finished[0].warehouse)
    keys = [
        "sk_instituicao",
        "sk_tipo_lancamento",
        "sk_categoria",
        "sk_conta",
        "sk_fornecedor",
    ]
    assert rows(star.fact, "row_no", *keys, "sk_tempo", "valor", "historico") == [
        (1, 1, 1, 1, 1, 1, 1, Decimal("1500.00"), "Oferta; culto"),
        (2, 1, 2, 2, 1, 2, 2, Decimal("200.50"), "007"),
        (3, 1, 2, 2, 2, 2, None, Decimal("99.50"), "Recibo no 3"),
        (4, 1, 1, 3, 3, 1, 1, None, ""),
        (5, 2, 2, 3, 3, 3, 2, Decimal("50.00"), ""),
    ]
    assert rows(star_reports.top_suppliers(star)) == [
        (1, "Não Informado", Decimal("1500.00")),
        (2, "Aguas Ltda", Decimal("300.00")),
        (3, "Grafica Sul", Decimal("50.00")),
    ]


def test_each_layer_records_summary_and_metadata(spark, finished):
    pipeline, report = finished
    assert report.summaries == {
        "bronze": {
            "offered_files": 2,
            "landed_files": 2,
            "institutions": 2,
            "files": 2,
        },
        "silver": {"tables": 1, "rows": 5, "sources_without_entries": 1},
        "gold": {"tables": 9, "institutions": 2, "rows": 5},
        "load": {"tables": 9},
    }
    institutions_df = silver.read_institution_list(spark, pipeline.silver_path)
    assert rows(institutions_df, "first_row_no", "instituicao") == [
        (1, "JUNTA"),
        (5, "IGREJA DA FÉ"),
    ]
    assert read_ledger(spark, f"{pipeline.lake}/silver").count() == 5
    metadata = read_table_metadata(
        spark,
        f"{resolve_current_folder(spark, pipeline.gold_folder)}/dim_conta.parquet",
    )
    assert metadata == {
        "data_processamento": "2027-01-01T00:00:00",
        "num_linhas": 3,
        "num_colunas": 2,
    }
    stored_star = gold.read_gold(spark, pipeline.gold_folder)
    assert (
        stored_star.dimensions["dim_tempo"].count()
        == stored_star.row_counts["dim_tempo"]
        == 2
    )
    assert all(
        pipeline.warehouse.description(name + "_rpa") for name in stored_star.tables
    )


def test_resume_skips_upstream_stages_and_is_idempotent(finished):
    pipeline, _ = finished
    mtimes_before = get_modification_times(pipeline.lake)
    report = pipeline.resume_from("load")
    assert list(report.statuses.values()) == ["skipped", "skipped", "skipped", "done"]
    assert get_modification_times(pipeline.lake) == mtimes_before
    assert pipeline.warehouse.read("fato_fluxo_caixa_rpa").count() == 5


def test_failed_stage_stops_pipeline(spark, tmp_path):
    pipeline = LedgerPipeline(str(tmp_path), Warehouse.in_scratch(spark), RUN_TIME)
    report = pipeline.resume_from("gold")
    assert list(report.statuses.values()) == ["skipped", "skipped", "failed", "not_run"]
    with pytest.raises(MissingInputError):
        pipeline.run("load")
    with pytest.raises(ValueError):
        pipeline.resume_from("platinum")


def test_bronze_ingestion_is_idempotent_and_isolates_file_failures(spark, tmp_path):
    sources = create_df(spark, "institutions", [(1, "A", "a")])
    path = str(tmp_path)
    invalid_files = (
        {"file_name": "unreadable.csv"},
        {"file_name": "b.tmp", "file_bytes": b"x"},
    )
    first_batch = export_files(spark, b"old", *invalid_files, source_id=1)
    second_batch = export_files(
        spark, b"old", *invalid_files, b"\xff\x00new", source_id=1
    )
    bronze.land_bronze(first_batch, sources, path, datetime(2026, 1, 1))
    bronze.land_bronze(second_batch, sources, path, datetime(2026, 1, 2))
    report = bronze.land_bronze(second_batch, sources, path, datetime(2026, 1, 3))
    assert (
        rows(report)
        == rows(bronze.read_landing_report(spark, path))
        == [("A", 4, 1, 1, 1)]
    )
    assert rows(
        bronze.read_bronze(spark, path), "bronze_path", "file_bytes", "data_upload"
    ) == [("bronze/a/export.csv", b"\xff\x00new", datetime(2026, 1, 2))]


def test_empty_fact_table_raises_before_any_write(spark, tmp_path):
    with pytest.raises(MissingInputError):
        gold.write_gold(
            build_star(ledger(spark), RUN_TIME, [SUPPLIER]), str(tmp_path), RUN_TIME
        )
    assert not list(tmp_path.iterdir())


def test_error_message_lists_missing_columns(spark):
    with pytest.raises(MissingInputError, match="valor, conta"):
        build_star(ledger(spark, {}).drop("valor", "conta"), RUN_TIME)


def test_stale_silver_and_null_keys_warn_without_failing(
    spark, finished, tmp_path, caplog
):
    later_run_time = RUN_TIME + timedelta(days=8)
    with caplog.at_level(logging.WARNING, "ledgerloom"):
        gold.silver_to_gold(
            spark, finished[0].silver_path, str(tmp_path), later_run_time
        )
    assert "is 8 days old" in caplog.text
    assert "sk_tempo is null in 1 fact rows (20.0%)" in caplog.text
    output_paths = Path(resolve_current_folder(spark, str(tmp_path))).glob("[!.]*")
    latest_path = max(output_paths, key=lambda path: path.stat().st_mtime_ns)
    assert latest_path.name == gold.MANIFEST_FILE


def test_failed_gold_rebuild_preserves_previous_star(spark, tmp_path):
    def collect_gold_rows():
        star = gold.read_gold(spark, str(tmp_path))
        return list(
            map(rows, [*star.tables.values(), gold.read_manifest(spark, str(tmp_path))])
        )

    old, new = (
        build_star(ledger(spark, {"fornecedor": n}), RUN_TIME, [SUPPLIER]) for n in "ab"
    )
    gold.write_gold(old, str(tmp_path), RUN_TIME)
    rows_before = collect_gold_rows()
    failing_star = replace(
        new, fact=new.fact.selectExpr("string(raise_error('lost')) AS row_no")
    )
    with pytest.raises(PySparkException):
        gold.write_gold(failing_star, str(tmp_path), RUN_TIME + timedelta(days=1))
    assert collect_gold_rows() == rows_before
    gold.write_gold(new, str(tmp_path), RUN_TIME)
    assert collect_gold_rows()[0] == [(1, "b")]


def test_each_listed_file_is_ingested_or_reported_as_failed(spark, tmp_path):
    root = tmp_path / "downloads"
    sources = create_df(spark, "institutions", [(1, "A", "a")])
    (root / "a").mkdir(parents=True)
    contents = {
        "_u.csv": b"x",
        "a.csv.gz": b"not gzip",
        "empty.csv": b"",
        "gone.csv": b"y",
    }
    for name, content in contents.items():
        (root / "a" / name).write_bytes(content)
    listing_df = stage(list_downloads(str(root), sources))
    (root / "a" / "gone.csv").unlink()

    path = str(tmp_path / "bronze")
    report = bronze.land_bronze(
        fetch_downloads(str(root), listing_df), sources, path, RUN_TIME
    )
    assert rows(report) == [("A", 4, 3, 0, 1)]
    ingested_files = rows(bronze.read_bronze(spark, path), "file_name", "file_bytes")
    assert ingested_files == list(contents.items())[:3]


def test_dated_run_uses_configured_format_and_load_modes(spark, tmp_path):
    def create_export(month, *amounts):
        lines = ["Data;Valor", *(f"12/31/2025;{amount}" for amount in amounts)]
        return {
            "created_at": datetime(2026, month, 1, 23),
            "file_bytes": "\n".join(lines).encode(),
        }

    sources = create_df(spark, "institutions", [(1, "A", "a")])
    ledger_format = Notation(("MM/dd/yyyy",), decimal_mark=".")
    warehouse = Warehouse.in_scratch(spark)
    pipeline = LedgerPipeline(
        str(tmp_path), warehouse, RUN_TIME, sources, notation=ledger_format
    )
    files = [create_export(2, "1,000.50"), create_export(3, "1", "2")]
    for batch in (files[:1], files):
        replace(pipeline, downloads=export_files(spark, *batch, source_id=1)).land()
    reports = pipeline.backfill(["2026-01-31", "2026-02-01", "2026-03-01"])
    assert [report.statuses["gold"] for report in reports.values()] == [
        "not_run",
        "done",
        "done",
    ]
    assert not list(tmp_path.rglob("*2026-01-31*"))

    february_pipeline = replace(pipeline, run_date="2026-02-01", write="append")
    with pytest.raises(LoadRefusedError):
        replace(february_pipeline, create="never").run("load")
    february_pipeline.run("load")
    february_pipeline.run("load")
    fact_df = publish.read_published_star(pipeline.warehouse).fact
    assert (
        rows(fact_df, "data", "valor")
        == [(datetime(2025, 12, 31), Decimal("1000.50"))] * 2
    )
    with pytest.raises(ValueError):
        replace(pipeline, run_date="01/02/2026")


def test_loads_latest_complete_version_and_continues_after_failures(spark, tmp_path):
    for name, count in (
        ("20270101_000000_t", 1),
        ("20260101000000_t_rpa", 2),
        ("20280101_t", 3),
    ):
        spark.range(count).write.parquet(str(tmp_path / f"{name}.parquet"))
    (tmp_path / "20280101_t.parquet" / "_SUCCESS").unlink()
    (tmp_path / "broken.parquet").write_text("made up for the test: not Parquet")
    results = {
        r.table: r
        for r in publish.load_latest(Warehouse.in_scratch(spark), str(tmp_path))
    }
    assert (results["t_rpa"].version, results["t_rpa"].rows) == (
        "20270101_000000_t.parquet",
        1,
    )
    assert results["broken_rpa"].error and results["broken_rpa"].rows is None
    assert (
        publish.load_latest(Warehouse.in_scratch(spark), str(tmp_path / "absent")) == []
    )


def test_full_refresh_changes_no_tables_if_one_fails(spark, tmp_path):
    warehouse = Warehouse.in_scratch(spark)
    for name in "abc":
        spark.range(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    warehouse.load(spark.range(7, 8), "a_rpa")
    warehouse.load(create_df(spark, "id string", []), "b_rpa")
    with pytest.raises(LoadRefusedError):
        publish.full_refresh(warehouse, str(tmp_path))
    assert rows(warehouse.read("a_rpa")) == [(7,)] and not warehouse.has("c_rpa")


def test_invalid_entries_are_quarantined_with_raw_values(spark, tmp_path):
    valid_entry = {"data_lancamento": "1/2/2025", "tipo": "Saída", "valor": "1.234,565"}
    raw_df = ledger(spark, valid_entry, valid_entry | {"valor": "R$ 5"})
    typed_df = silver.write_typed_ledger(
        raw_df, str(tmp_path / "typed"), str(tmp_path / "aside")
    )
    assert rows(typed_df, "signed_amount") == [(Decimal("-1234.57"),), (None,)]
    quarantine_df = read_layer(spark, str(tmp_path / "aside"))
    assert rows(quarantine_df, "row_no", "problem", "valor") == [
        (2, "bad_amount", "R$ 5")
    ]


def test_reprocessing_overwrites_only_target_date_partition(spark, tmp_path):
    def create_snapshots(amount):
        record = {"instituicao": "Fé/D'Oeste=1%", "line_no": 1, "valor": amount}
        daily_records = [
            record | {"exported_at": datetime(2026, 1, day, 23)} for day in (1, 2)
        ]
        return create_df(spark, "snapshot_rows", daily_records)

    silver.write_daily_snapshots(create_snapshots("old"), str(tmp_path))
    mtimes_before = get_modification_times(tmp_path / "export_date=2026-01-01")
    silver.write_daily_snapshots(
        create_snapshots("new"), str(tmp_path), only_date="2026-01-02"
    )
    assert get_modification_times(tmp_path / "export_date=2026-01-01") == mtimes_before
    stored_df = silver.read_daily_snapshots(spark, str(tmp_path))
    assert rows(stored_df, "day(export_date)", "valor") == [(1, "old"), (2, "new")]


def test_daily_snapshots_drop_only_exact_duplicates_and_superseded_rows(
    spark, tmp_path, any_size
):
    def create_record(institution, hour, line_no, amount, **extra):
        position = {
            "exported_at": hour and datetime(2026, 1, 1, hour),
            "line_no": line_no,
        }
        return (
            {"instituicao": institution, "valor": amount, "id_lancamento": "7"}
            | position
            | extra
        )

    records = [
        create_record("A", 8, 1, "superseded"),
        create_record("A", 9, 1, "1"),
        create_record("A", 9, 1, "1", received_at=RUN_TIME),
        create_record("A", 9, 2, "Fé"),
        create_record("A", 9, 2, "Fe"),
        create_record("A", 9, 10**6, None),
        create_record("A", 9, None, "NULL"),
        create_record("A", None, 1, "untimed"),
        create_record(None, 8, 1, "early"),
        create_record(None, 9, 1, "late"),
    ]
    input_df = create_df(spark, "snapshot_rows", records * 2).repartition(3)
    input_df = input_df.withColumn(
        "exported_at", input_df.exported_at.cast("timestamp_ntz")
    )
    silver.write_daily_snapshots(input_df, str(tmp_path))
    silver.write_daily_snapshots(input_df.limit(0), str(tmp_path))
    stored_df = silver.read_daily_snapshots(spark, str(tmp_path))
    assert rows(stored_df, "instituicao", "hour(exported_at)", "line_no", "valor") == [
        ("A", 9, 1, "1"),
        ("A", 9, 2, "Fe"),
        ("A", 9, 2, "Fe"),
        ("A", 9, 10**6, ""),
        ("A", 9, None, ""),
        ("A", None, 1, "untimed"),
        (None, 8, 1, "early"),
        (None, 9, 1, "late"),
    ]


@pytest.mark.parametrize(
    "text", ["20260102", "2026-1-2", "02/01/2026", "2026-02-30", ""]
)
def test_parse_run_date_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        silver.parse_run_date(text)


def test_cli_lists_queries_writes_results_and_reports_failure(
    spark, awkward_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["list"]) == 0
    assert "top_suppliers" in capsys.readouterr().out
    output = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "source_partitions", "--data", awkward_dir, "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 10
    assert (
        cli.main(["run", "--lake", str(tmp_path / "lake"), "--from-stage", "gold"]) == 1
    )
    assert json.loads(capsys.readouterr().out)["stages"]["gold"] == "failed"


def test_cli_loads_gold_folder(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    spark.range(3).write.parquet(str(tmp_path / "20270101_t.parquet"))
    command = ["load", "--gold", str(tmp_path), "--namespace", "from_the_command_line"]
    for options, expected_count in (([], 3), ([], 3), (["--write", "append"], 6)):
        assert cli.main(command + options) == 0
        assert json.loads(capsys.readouterr().out)[0]["rows"] == expected_count
