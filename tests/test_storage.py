"""Tests for Parquet sources, keyed Parquet tables and temporary storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from hiremarts.names import UnsafeNameError, is_safe_name
from hiremarts.session import create_small_dataframe
from hiremarts.sinks import AbsentTableError
from hiremarts.sources import SharedFolder, TenantFolders, land_by_tenant
from hiremarts.sources.schemas import PARENT_LINKS, SchemaMismatchError
from hiremarts.storage import (
    StoragePath,
    materialize,
    get_checkpoint_folder,
    temporary_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import APPLICATION, ONE_TENANT, OPENING, arrow_table, write_tables

TABLE_SCHEMA = "k bigint, v string"
UNSAFE_NAMES = [None, "", "a;b", "../up", "Acme", "1st", "a" * 64, "acme\n", "é"]


@pytest.fixture
def table(warehouse):
    return warehouse.table("acme", "things", StructType.fromDDL(TABLE_SCHEMA), ["k"])


def test_safe_names():
    assert all(map(is_safe_name, ["a", "_", "tenant_01", "a" * 63]))
    assert not any(map(is_safe_name, UNSAFE_NAMES))


@pytest.mark.parametrize("name", UNSAFE_NAMES)
def test_unsafe_names_are_rejected_before_reading(spark, warehouse, tmp_path, name):
    for sources in (
        SharedFolder(spark, tmp_path / "absent"),
        TenantFolders(spark, tmp_path / "absent"),
    ):
        with pytest.raises(UnsafeNameError):
            sources.source(name)
    with pytest.raises(UnsafeNameError):
        warehouse.table(name, "things", StructType(), [])


def test_missing_column_or_table_raises(spark, tmp_path):
    pq.write_table(
        arrow_table("employee", []).drop_columns("last_name"),
        tmp_path / "employee.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="last_name"):
        SharedFolder(spark, tmp_path)["employee"]
    with pytest.raises(FileNotFoundError):
        SharedFolder(spark, tmp_path)["opening"]


def test_landing_partitions_by_tenant_and_quarantines_rows_without_valid_tenant(
    spark, tmp_path
):
    tenant_by_opening = {10: "acme", 11: "null", 12: "Not/Safe", 13: "idle"}
    shared_tables = ONE_TENANT | {
        "opening": [
            OPENING | {"opening_id": key, "tenant": tenant}
            for key, tenant in tenant_by_opening.items()
        ],
        "application": [
            APPLICATION | {"app_id": key, "opening_id": opening}
            for key, opening in enumerate([10, 11, 12, 99, None], start=1000)
        ],
    }
    source = write_tables(tmp_path / "shared", shared_tables)
    root = tmp_path / "landed"
    folders = land_by_tenant(
        spark,
        source,
        root,
        ["application", "evaluation", "applicant_attributes", "status"],
    )

    assert folders.tenants() == ["acme", "idle", "null"]
    assert collect_sorted_rows(
        folders.read_all("application").select("tenant", "app_id")
    ) == [("acme", 1000), ("null", 1001)]
    assert collect_sorted_rows(folders.read_all("applicant_attributes")) == [
        ("acme", 1, None),
        ("null", 1, None),
    ]
    assert (
        collect_sorted_rows(folders.source("acme")["evaluation"])
        == ONE_TENANT["evaluation"]
    )
    assert collect_sorted_rows(folders.source("idle")["application"]) == []
    assert (
        collect_sorted_rows(folders.source("idle").code_table("status"))
        == ONE_TENANT["status"]
    )
    assert sorted(
        pq.read_table(root / "set-aside" / "application.parquet")["app_id"].to_pylist()
    ) == [1002, 1003, 1004]
    with pytest.raises(FileExistsError):
        land_by_tenant(spark, source, root, ["application"])


def test_shared_folder_filtered_by_tenant_matches_landed_tables(
    spark, messy_folder, tmp_path
):
    table_names = ["opening", *PARENT_LINKS]
    landed_source = land_by_tenant(spark, messy_folder, tmp_path, table_names).source(
        "south"
    )
    shared_source = SharedFolder(spark, messy_folder)
    for name in table_names:
        tenant_rows = collect_sorted_rows(shared_source.source("south")[name])
        assert_same_rows(tenant_rows, collect_sorted_rows(landed_source[name]))
        assert 0 < len(tenant_rows) < shared_source[name].count()


def test_upsert_inserts_updates_and_retains_rows(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.upsert(create_small_dataframe(spark, [(1, "a"), (2, "b")], TABLE_SCHEMA))
    snapshot_df = table.read()
    for batch in ([(2, None), (3, "c")], [(2, None), (3, "c")], []):
        assert table.upsert(create_small_dataframe(spark, batch, TABLE_SCHEMA)) == len(
            batch
        )
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
    assert len(table.version().folders) == 1
    assert len(table.unused_folders()) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse, table):
    rng = random.Random(0)
    expected = dict.fromkeys(range(2000), "first")
    table.upsert(create_small_dataframe(spark, list(expected.items()), TABLE_SCHEMA))
    (base_folder,) = table.version().folders
    for batch_id, batch_size in enumerate([60, 10, 1, 1, 2, 30, 1]):
        batch = dict.fromkeys(
            rng.sample(range(1950, 2050), batch_size), f"batch {batch_id}"
        )
        table.upsert(create_small_dataframe(spark, list(batch.items()), TABLE_SCHEMA))
        expected |= batch
        assert (
            base_folder in table.version().folders and len(table.version().folders) <= 4
        )
        assert collect_sorted_rows(table.read()) == sorted(expected.items())

    warehouse.table("other", "things", table.columns, ["k"]).upsert(
        create_small_dataframe(spark, [(1999, "own")], TABLE_SCHEMA)
    )
    with pytest.raises(AbsentTableError, match="absent"):
        warehouse.read_by_schema(
            "schema", ["acme", "absent", "other"], "things", table.columns, ["k"]
        )
    combined_df = warehouse.read_by_schema(
        "schema", ["acme", "other"], "things", table.columns, ["k"]
    )
    assert collect_sorted_rows(combined_df) == [
        ("acme", *row) for row in sorted(expected.items())
    ] + [("other", 1999, "own")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(
        create_small_dataframe(spark, [(1, "a")], TABLE_SCHEMA), note={"position": 1}
    )
    failing_df = spark.range(100).selectExpr(
        "id AS k", "if(id = 99, raise_error('boom'), 'x') AS v"
    )
    with pytest.raises(PySparkException, match="boom"):
        table.upsert(failing_df, note={"position": 2})
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert table.version().note == {"position": 1}
    assert table.unused_folders() == []


def test_concurrent_write_fails_instead_of_overwriting_earlier_commit(spark, table):
    def write_after_concurrent_commit(folder):
        table.upsert(create_small_dataframe(spark, [(1, "fast")], TABLE_SCHEMA))
        create_small_dataframe(spark, [(2, "slow")], TABLE_SCHEMA).write.parquet(
            str(folder)
        )
        return 1

    with pytest.raises(FileExistsError):
        table.upsert_files(write_after_concurrent_commit)
    assert collect_sorted_rows(table.read()) == [(1, "fast")]


def test_temporary_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    with temporary_tables():
        file, *_ = materialize(spark.range(3)).inputFiles()
        assert Path(str(get_checkpoint_folder(spark))).name in file
        assert StoragePath(spark, file).exists()
    assert not StoragePath(spark, file).exists()


def test_cluster_without_checkpoint_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
