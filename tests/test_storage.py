"""Tests for warehouse load modes, the versioned store and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgerloom.errors import (
    ConcurrentUpdateError,
    ConfigurationError,
    LoadRefusedError,
    MissingInputError,
)
from ledgerloom.session import run_concurrently
from ledgerloom.storage import files, scratch
from ledgerloom.storage.buckets import read_bucketed, write_bucketed
from ledgerloom.storage.layers import read_layer, replace_table
from ledgerloom.storage.versions import MAX_SMALL_FOLDERS, Version
from ledgerloom.storage.warehouse import Warehouse, conform_types
from tests.support import create_df, get_query_plan, rows


@pytest.fixture
def warehouse(spark):
    return Warehouse.in_scratch(spark)


@pytest.mark.parametrize(
    ("before", "write", "after"),
    [(None, "append", 2), (3, "append", 5), (3, "truncate", 2), (0, "if_empty", 2)],
)
def test_write_modes(spark, warehouse, before, write, after):
    if before is not None:
        warehouse.load(spark.range(before), "t")
    assert warehouse.load(spark.range(2), "t", write) == after


def test_rejected_loads_leave_warehouse_unchanged(spark, warehouse):
    with pytest.raises(LoadRefusedError):
        warehouse.load(spark.range(2), "t", create="never")
    assert not warehouse.has("t")

    warehouse.load(spark.range(1), "t")
    with pytest.raises(LoadRefusedError):
        warehouse.load(spark.range(2), "t", "if_empty")
    with pytest.raises(LoadRefusedError):
        warehouse.load(
            create_df(spark, "new int, id string", [(1, "1")]), "t", "truncate"
        )
    with pytest.raises(ValueError):
        warehouse.load(spark.range(2), "t", "upsert")
    assert rows(warehouse.read("t")) == [(0,)]


def test_schema_evolution_matches_columns_by_name(spark, warehouse):
    warehouse.load(
        create_df(spark, "a int, b string", [(1, "")]), "t", description="it's a table"
    )
    warehouse.load(create_df(spark, "c string, A int", [("x", 2)]), "t")
    assert rows(warehouse.read("t"), "a", "b", "c") == [(1, "", None), (2, None, "x")]
    assert warehouse.description("t") == "it's a table"


def test_recovers_tables_missing_from_catalog(spark, warehouse):
    warehouse.load(create_df(spark, "a int", [(1,)]), "t")
    warehouse.load(create_df(spark, "b int", [(2,)]), "t")
    reopened = Warehouse(spark, warehouse.namespace + "_again", warehouse.location)
    assert reopened.load(create_df(spark, "b int, a int", [(4, 3)]), "t") == 3
    assert rows(reopened.read("t"), "a", "b") == [(1, None), (3, 4), (None, 2)]


def test_conform_types_casts_to_supported_types_and_is_idempotent(spark):
    values = "1Y, float(0.5), true, DATE '2025-01-02', -1234.50, array('1', NULL), map('k', 1)"
    conformed_df = conform_types(spark.sql(f"SELECT {values}").toDF(*"abcdefg"))
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in conformed_df.dtypes] == expected_types
    assert rows(conformed_df)[0][4:] == ("-1234.50", '["1",null]', '{"k":1}')
    assert rows(conform_types(conformed_df)) == rows(conformed_df)


def test_changes_are_invisible_until_committed(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(MissingInputError):
        Version(spark, path).read("t")
    first_version = Version(spark, path)
    first_version.replace("t", spark.range(1))
    first_version.commit()

    uncommitted_version = Version(spark, path)
    uncommitted_version.replace("t", spark.range(5))
    assert rows(Version(spark, path).read("t")) == [(0,)]

    second_version = Version(spark, path)
    second_version.append("t", spark.range(7, 8))
    second_version.commit()
    with pytest.raises(ConcurrentUpdateError):
        uncommitted_version.commit()
    assert rows(Version(spark, path).read("t")) == [(0,), (7,)]
    (orphaned_folder,) = Version(spark, path).superseded_folders()
    assert spark.read.parquet(orphaned_folder).count() == 5

    second_version.replace("t", second_version.read("t"))
    assert len(Version(spark, path).superseded_folders()) == 1
    second_version.commit()
    assert len(Version(spark, path).superseded_folders()) == 3


def test_version_resolves_latest_commit(spark, tmp_path):
    for version_number in range(12):
        version = Version(spark, str(tmp_path))
        assert version.number == version_number
        version.commit()


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "x"
        )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.stage(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_df = run_concurrently(
            spark, {"t": lambda: scratch.stage(spark.range(2))}
        )["t"]
        scoped_files = scoped_df.inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert rows(unscoped_df) == [(0,)]


def test_replace_table_overwrites_only_table_folders(spark, tmp_path):
    table_path = str(tmp_path / "table")
    replace_table(spark.range(5), table_path)
    assert rows(replace_table(spark.range(1), table_path)) == [(0,)]
    with pytest.raises(ConfigurationError):
        replace_table(spark.range(1), str(tmp_path))
    assert rows(read_layer(spark, table_path)) == [(0,)]


def test_failed_write_preserves_previous_table(spark, warehouse, tmp_path):
    source_df = spark.range(99, numPartitions=3)
    failing_df = source_df.selectExpr(
        "IF(id = 98, raise_error('lost'), id) AS id", "1 AS added"
    )
    path = str(tmp_path)
    with pytest.raises(PySparkException):
        replace_table(failing_df, path)
    with pytest.raises(MissingInputError):
        read_layer(spark, path)

    replace_table(spark.range(2), path)
    warehouse.load(spark.range(2), "t")
    with pytest.raises(PySparkException):
        replace_table(failing_df, path)
    with pytest.raises(PySparkException):
        warehouse.load(failing_df, "t", "truncate")
    assert rows(read_layer(spark, path)) == rows(warehouse.read("t")) == [(0,), (1,)]
    warehouse.load(warehouse.read("t").filter("id = 1"), "t", "truncate")
    assert rows(warehouse.read("t")) == [(1,)]


def test_folder_count_stays_bounded_across_appends(spark, tmp_path):
    for i in range(50):
        version = Version(spark, str(tmp_path))
        version.append("t", spark.range(i, i + 1, 1, 1))
        version.commit()
        assert len(version.folders("t")) <= MAX_SMALL_FOLDERS
    assert rows(Version(spark, str(tmp_path)).read("t")) == rows(spark.range(50))


@pytest.mark.parametrize("size", [0, 100])
def test_join_does_not_shuffle_bucketed_side(spark, as_if_large, tmp_path, size):
    source_df = spark.range(size).selectExpr("id", "-id AS other")
    folder = str(tmp_path / "a b")
    tables_before = spark.catalog.listTables()
    write_bucketed(source_df, folder, ["id"], 5)
    bucketed_df = read_bucketed(spark, folder, source_df.schema, ["id"], 5)
    joined_df = bucketed_df.join(spark.range(50, 150), "id")
    assert get_query_plan(joined_df).count("hashpartitioning(") == 1
    assert rows(joined_df) == [(n, -n) for n in range(50, size)]
    assert spark.catalog.listTables() == tables_before
