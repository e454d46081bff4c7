"""Tests for streaming jobs under restarts, crashes, and late or out-of-order data."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import cli, settings
from ledgerloom.model.star import build_star
from ledgerloom.plans.silver import consolidate
from ledgerloom.storage.versions import Version
from ledgerloom.streaming import downloads, exports, facts, monitors, queries, snapshots
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.sink import start_updates
from tests.support import (
    RUN_TIME,
    export_files,
    create_df,
    sort_records,
    ledger,
    rows,
    session_settings,
    run_reference_sql,
)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path, path):
    """Return a helper that appends a batch to the input folder and runs a new query on it."""

    def run_batch(job, batch_df):
        input_dir = str(tmp_path / "inbox")
        batch_df.coalesce(1).write.parquet(input_dir, mode="append")
        query = job(spark.readStream.schema(batch_df.schema).parquet(input_dir), path)
        query.awaitTermination()
        return query

    return run_batch


def test_emits_exactly_one_source_row_per_entry(spark, awkward_dir):
    emitted = rows(queries.stream_new_entries(spark, awkward_dir))
    candidates = run_reference_sql(
        awkward_dir, queries.stream_new_entries, "rows_with_an_entry_id"
    )
    assert [row[:2] for row in emitted] == sorted({row[:2] for row in candidates})
    assert set(emitted) <= set(candidates)


def test_streamed_fact_has_correct_totals_and_contiguous_keys(
    spark, awkward_dir, as_if_large
):
    totals = rows(queries.stream_fact_append(spark, awkward_dir))
    expected = run_reference_sql(
        awkward_dir, queries.stream_fact_append, "totals_per_supplier"
    )
    assert [(name, *measures) for name, _, *measures in totals] == expected
    assert sorted(row[1] for row in totals) == list(range(1, len(totals) + 1))


def test_replay_delivers_rows_exactly_once_and_sizes_shuffle_partitions(spark, path):
    observed_configs = []

    def start_job(stream_df):
        conf = stream_df.sparkSession.conf
        observed_configs.append(
            (int(conf.get(SHUFFLE_PARTITIONS)), conf.get(settings.ROWS_PER_TASK))
        )
        return start_updates(
            stream_df, path, lambda batch, store: store.append("rows", batch)
        )

    source_df = create_df(spark, "arrival bigint", [(n,) for n in (*range(9), 4, None)])
    with session_settings(
        spark, {SHUFFLE_PARTITIONS: "5000", settings.ROWS_PER_TASK: "77"}
    ):
        replay(source_df, "arrival", start_job)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "5000"
    assert observed_configs == [(spark.sparkContext.defaultParallelism, "77")] * 3
    assert rows(Version(spark, path).read("rows")) == rows(source_df)


def test_supplier_surrogate_key_is_stable_across_batches(spark, path, deliver):
    deliver(facts.append_facts, ledger(spark, {"fornecedor": "Zeta"}))
    deliver(
        facts.append_facts,
        ledger(spark, {"fornecedor": "Alfa"}, {"fornecedor": "Zeta"}),
    )
    totals = rows(
        facts.read_supplier_totals(spark, path),
        "sk_fornecedor",
        "fornecedor",
        "entries",
    )
    assert totals == [(1, "Zeta", 2), (2, "Alfa", 1)]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_crash_recovery_emits_entries_exactly_once(
    spark, path, deliver, monkeypatch, committed
):
    def create_snapshot(day, *ids):
        metadata = {"instituicao": "A", "exported_at": datetime(2026, 1, day)}
        records = [
            metadata | {"line_no": n, "id_lancamento": id_} for n, id_ in enumerate(ids)
        ]
        return create_df(spark, "snapshot_rows", records)

    original_commit = Version.commit

    def crash_on_commit(store, batch_id):
        if committed:
            original_commit(store, batch_id)
        raise OSError("the job dies before Spark has noted the batch as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Version, "commit", crash_on_commit)
        deliver(snapshots.emit_new_entries, create_snapshot(1, "a", "b"))
    deliver(snapshots.emit_new_entries, create_snapshot(2, "b", "c"))
    emitted_df = snapshots.read_new_entries(spark, path)
    assert rows(emitted_df, "id_lancamento", "day(exported_at)") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_late_inflow_retracts_alert(spark, path, deliver):
    def get_alert_start_days():
        alerts_df = monitors.read_outflow_alerts(spark, path)
        return sorted(alert.window_start.day for alert in alerts_df.collect())

    job = partial(monitors.track_outflow_alerts, limit=100)
    deliver(
        job, ledger(spark, {"data_lancamento": "10/01/2025 23:59", "valor": "-150"})
    )
    assert get_alert_start_days() == [4, 5, 6, 7, 8, 9, 10]
    deliver(job, ledger(spark, {"data_lancamento": "08/01/2025", "valor": "50"}))
    assert get_alert_start_days() == [9, 10]


def test_outflow_state_stores_one_row_per_week(spark, deliver):
    daily_entries = [
        {"data_lancamento": f"{day}/2/2025", "valor": "-1"} for day in range(1, 29)
    ]
    query = deliver(monitors.track_outflow_alerts, ledger(spark, *daily_entries))
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 6


def test_only_windows_with_gross_outflow_over_limit_reach_sink(
    spark, path, monkeypatch
):
    monkeypatch.setattr(monitors, "start_updates", lambda df, *_: df)
    entries_df = ledger(
        spark,
        {"data_lancamento": "10/01/2025", "valor": "-100"},
        {"data_lancamento": "10/02/2025", "valor": "-101"},
        {"data_lancamento": "10/02/2025", "valor": "500"},
    )
    windows_df = monitors.track_outflow_alerts(entries_df, path, limit=100)
    assert rows(windows_df, "inflow", "outflow") == [(500, 101)] * 7


@pytest.mark.parametrize("days, limit", [(7, 100), (1, 100), (10, 100), (7, -50)])
def test_alerts_match_brute_force_window_totals(
    spark, path, deliver, as_if_large, days, limit
):
    # Synthetic data with a null institution, duplicates, and unparseable dates and amounts.
    entries = [
        *(
            ("A", date(2024, 12, 20) + timedelta(n * 5 % 23), n * 53 % 200 - 130)
            for n in range(30)
        ),
        *[("B", date(1969, 12, 31), -60)] * 2,
        (None, date(2025, 1, 1), -120),
        ("B", date(2018, 11, 4), -(10**14)),
        ("B", date(2024, 2, 29), 20),
        ("B", date(2024, 6, 1), 0),
        ("B", date(2024, 7, 1), None),
        ("B", None, -500),
    ]
    raw_records = [
        {
            "row_no": 1,
            "instituicao": name,
            "data_lancamento": f"{day} 23:59",
            "valor": str(amount),
        }
        for name, day, amount in entries
    ]
    job = partial(monitors.track_outflow_alerts, limit=limit, days=days)
    for batch in (raw_records[::2], [], [*raw_records[1::2], {}]):
        deliver(job, ledger(spark, *batch))

    windows = defaultdict(list)
    for name, day, amount in entries:
        for offset in range(days if day and amount else 0):
            windows[
                name, day - timedelta(offset), day + timedelta(days - offset)
            ].append(amount)
    expected = []
    for window, amounts in windows.items():
        total_inflow = sum(amount for amount in amounts if amount > 0)
        outflows = [-amount for amount in amounts if amount < 0]
        if sum(outflows) - total_inflow > limit:
            expected.append(
                (*window, total_inflow, sum(outflows), len(outflows), -min(amounts))
            )
    assert rows(monitors.read_outflow_alerts(spark, path)) == sort_records(expected)


def test_alert_with_null_institution_is_stored_once_per_update(spark, path, deliver):
    job = partial(monitors.track_outflow_alerts, limit=100)
    for day, amount in (("10/01/2025", "-150"), ("11/01/2025", "-10")):
        deliver(
            job,
            ledger(
                spark, {"instituicao": None, "data_lancamento": day, "valor": amount}
            ),
        )
    alerts = rows(
        monitors.read_outflow_alerts(spark, path), "outflow", "day(window_start)"
    )
    assert alerts == [(150, day) for day in range(4, 11)] + [
        (160, day) for day in range(5, 11)
    ]


def test_late_file_merges_adjacent_delivery_periods(spark, path, deliver):
    def deliver_files(*days):
        objects = [
            (f"bronze/a/{day}.csv", 1, None, datetime(2026, 1, day)) for day in days
        ]
        deliver(
            monitors.track_delivery_periods, create_df(spark, "bucket_objects", objects)
        )
        return rows(monitors.read_delivery_periods(spark, path), "files", "outage_days")

    assert deliver_files(1, 9) == [(1, 8), (1, None)]
    assert deliver_files(5) == [(3, None)]


def test_polling_ingests_all_complete_exports_and_skips_partial_files(
    spark, tmp_path, path
):
    sources = create_df(
        spark, "institutions", [(n, name, name) for n, name in enumerate("abcde")]
    )
    now = 100 * 86400

    def write_and_poll(files):
        for name, (mtime, content) in files.items():
            file = tmp_path / "downloads" / name
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(content)
            os.utime(file, (mtime, mtime))
        downloads.poll_downloads(str(tmp_path / "downloads"), sources, path)
        return rows(exports.read_streamed_silver(spark, path), "instituicao", "valor")

    assert (
        write_and_poll({f"{folder}/1.csv": (now, "Valor\nfirst") for folder in "abc"})
        == []
    )
    initial_rows = [(name, "first") for name in "abc"]
    assert write_and_poll({"e/growing.csv": (now, "Valor\n1")}) == initial_rows
    file_updates = {
        "a/1.csv": (now + 1, "Valor\nagain"),
        "b/older.csv": (now - 1, "Valor\nlate"),
        "b/newer.csv.crdownload": (now + 1, "Valor\ntorn"),
        "b/not_begun.csv": (now + 1, ""),
        "c/emptied.csv": (now + 1, "Valor\n"),
        "d/old.csv": (now - 40 * 86400, "Valor\nonly"),
        "e/growing.csv": (now, "Valor\n1.250,00"),
    }
    assert write_and_poll(file_updates) == initial_rows
    assert write_and_poll({}) == [
        ("a", "again"),
        ("b", "first"),
        ("d", "only"),
        ("e", "1.250,00"),
    ]
    versions_df = downloads.read_landed_downloads(spark, path).filter("folder = 'a'")
    assert rows(versions_df, "version_no", "file_bytes") == [
        (1, b"Valor\nfirst"),
        (2, b"Valor\nagain"),
    ]


def test_reports_unreadable_downloads_and_defers_empty_files(spark, path, deliver):
    def run_polls(polls, locked_file):
        def fetch_content(requested_df):
            expr = f"IF(file_name = '{locked_file}', NULL, binary(repeat('x', int(size_bytes))))"
            return requested_df.selectExpr("*", f"{expr} AS file_bytes")

        sizes = {"empty": 0, "locked": 1, "sound": 2}
        records = [
            (poll, 1, name, size, RUN_TIME)
            for poll in polls
            for name, size in sizes.items()
        ]
        schema = "poll_no bigint, source_id bigint, file_name string, size_bytes bigint"
        listing_df = create_df(spark, f"{schema}, updated_at timestamp_ntz", records)
        deliver(
            lambda df, dest: downloads.ingest_stable_downloads(df, fetch_content, dest),
            listing_df,
        )
        readers = (downloads.read_landed_downloads, downloads.read_unreadable_downloads)
        return [
            [name for (name,) in rows(read(spark, path), "file_name")]
            for read in readers
        ]

    assert run_polls(range(1, 10), locked_file="locked") == [["sound"], ["locked"]]
    assert run_polls([10], locked_file=None) == [["empty", "locked", "sound"], []]


def test_cli_watch_ingests_downloads(spark, tmp_path, path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "export.csv").write_text("Valor\n5")
    (tmp_path / "sources.csv").write_text("source_id,instituicao,folder\n1,A,a")
    input_args = [
        "--downloads",
        str(tmp_path),
        "--sources",
        str(tmp_path / "sources.csv"),
    ]
    assert (
        cli.main(["watch", *input_args, "--silver", path, "--once", "--every", "0"])
        == 0
    )
    assert rows(exports.read_streamed_silver(spark, path), "valor") == [("5",)]


def test_streamed_silver_matches_batch_and_drops_superseded_ledgers(
    spark, path, deliver
):
    sources = create_df(spark, "institutions", [(1, "A", "a"), (2, "B", "b")])
    newer_export = {"source_id": 1, "file_bytes": "Obs;Valor\nSaída;2\nN/A;3".encode()}
    files = export_files(
        spark, b"Valor;Gone" + b"\n1" * 50, b"Tipo\nEntrada", newer_export
    )
    for batch_filter in ("file_id < 3", "file_id >= 2"):
        input_df = files.union(files.filter("file_id = 3")).filter(batch_filter)
        deliver(
            lambda df, dest: exports.ingest_new_exports(df, sources, dest), input_df
        )
    streamed_df = exports.read_streamed_ledger(spark, path)
    batch_df = consolidate(files, sources)
    assert streamed_df.columns == batch_df.columns and rows(streamed_df) == rows(
        batch_df
    )
    assert build_star(streamed_df, RUN_TIME).fact.count() == 3
    assert Version(spark, path).read("records").count() == 3
