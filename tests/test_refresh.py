"""End-to-end refresh jobs: idempotency, failure handling, tenant isolation, requests and restarts."""

import json
import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hiremarts import plans, reports
from hiremarts.audits import confidential_rows
from hiremarts.marts import CORE_MARTS, NPS, REJECTED_APLS, Field, Mart
from hiremarts.names import UnsafeNameError
from hiremarts.plain_sql import load_job_sql
from hiremarts.session import create_small_dataframe
from hiremarts.sinks import AbsentTableError, ParquetTable
from hiremarts.sources import SharedFolder, Source
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import (
    APPLICATION,
    ONE_TENANT,
    OPENING,
    SingleTenantSource,
    at,
    write_tables,
)

FAILING_NPS = replace(
    NPS,
    extracts=[
        lambda spark, tables: NPS.merged(spark, tables).withColumn(
            "nps", F.raise_error("boom").cast("long")
        )
    ],
)


@pytest.fixture
def three_tenants(tmp_path) -> str:
    """Tenants ``a`` and ``c`` have one rated, rejected application each; ``b`` has none."""
    tenant_by_opening = {1: "a", 2: "b", 3: "c", 4: "Unsafe Name"}
    tables = {
        "opening": [
            OPENING | {"opening_id": key, "tenant": tenant}
            for key, tenant in tenant_by_opening.items()
        ],
        "application": [
            APPLICATION | {"app_id": key, "opening_id": key} for key in (1, 3, 4)
        ],
        "evaluation": [(key, key, 702, 9001, 9, None, None) for key in (1, 3, 4)],
        "application_exit": [(key, 702, "X1", "fit") for key in (1, 3, 4)],
    }
    return write_tables(tmp_path / "source", ONE_TENANT | tables)


def test_rerun_or_refresh_without_eligible_keys_leaves_mart_unchanged(spark, warehouse):
    initial_rows = collect_sorted_rows(
        plans.refresh_nps(spark, SingleTenantSource(spark), warehouse)
    )
    assert (
        collect_sorted_rows(
            plans.refresh_nps(spark, SingleTenantSource(spark), warehouse)
        )
        == initial_rows
        != []
    )

    ineligible_source = SingleTenantSource(
        spark, opening=[OPENING | {"confidential": None}]
    )
    assert plans.refresh_mart(
        spark, NPS, ineligible_source, warehouse, "marts"
    ) == plans.RefreshResult(rows_loaded=0)
    stored_df = NPS.table(warehouse, "marts").read()
    assert collect_sorted_rows(stored_df) == initial_rows
    retained = [("nps", 1, 10, "acme", None), ("nps", 2, 10, "acme", None)]
    assert (
        collect_sorted_rows(
            confidential_rows(spark, ineligible_source.with_stored_marts(nps=stored_df))
        )
        == retained
    )


def test_failed_refresh_raises_and_preserves_existing_mart(spark, warehouse):
    initial_rows = collect_sorted_rows(
        plans.refresh_nps(spark, SingleTenantSource(spark), warehouse)
    )
    with pytest.raises(PySparkException, match="boom"):
        plans.refresh_mart(
            spark, FAILING_NPS, SingleTenantSource(spark), warehouse, "marts"
        )
    assert collect_sorted_rows(NPS.table(warehouse, "marts").read()) == initial_rows


@pytest.mark.parametrize("job", [plans.refresh_position, plans.refresh_changed_keys])
def test_target_name_is_validated_before_reading_source(spark, warehouse, job):
    with pytest.raises(UnsafeNameError):
        job(spark, Source(), warehouse, "a;b")


def test_incremental_refresh_updates_only_changed_keys(spark, warehouse):
    applications = [APPLICATION, APPLICATION | {"app_id": 1001}]
    plans.refresh_qualified_apls(
        spark, SingleTenantSource(spark, application=applications), warehouse
    )
    updated_source = SingleTenantSource(
        spark,
        application=applications,
        applicant_attributes=[(1, "new")],
        application_state_history=[
            (1001, 701, 702, at("2024-01-02")),
            (1001, 702, 703, at("2024-06-01")),
        ],
    )
    stored_df = plans.refresh_changed_keys(
        spark, updated_source, warehouse, last_run=at("2024-06-01")
    )
    assert collect_sorted_rows(stored_df.select("apl_id", "gender", "ttq")) == [
        (1000, None, 345_600_000),
        (1001, "new", 86_400_000),
    ]


def test_refreshes_custom_mart(spark, warehouse):
    arrivals = Mart(
        name="arrivals",
        anchor="app_id",
        fields=[
            Field("app_id", "int"),
            Field("created_date", "date"),
            Field("exit_code", "str", "none"),
        ],
        keys=lambda spark, tables: tables["application"]
        .filter("status_id = 13")
        .select("app_id"),
        extracts=[
            lambda spark, tables: tables["application"].select(
                "app_id", "created_date"
            ),
            lambda spark, tables: tables["application_exit"].selectExpr(
                "application_id AS app_id", "exit_code"
            ),
        ],
    )
    applications = [
        APPLICATION,
        APPLICATION | {"app_id": 1001},
        APPLICATION | {"app_id": 1002, "status_id": 12},
    ]
    plans.refresh_mart(
        spark,
        arrivals,
        SingleTenantSource(spark, application=applications),
        warehouse,
        "acme",
    )
    expected = [(1000, date(2024, 1, 1), "X1"), (1001, date(2024, 1, 1), "none")]
    assert collect_sorted_rows(arrivals.table(warehouse, "acme").read()) == expected


def test_deduplicates_on_normalized_anchor_key(spark):
    extract_df = create_small_dataframe(
        spark,
        [(1, "7", "old"), (2, " +7", "new"), (3, "x", "")],
        "no int, k string, v string",
    )
    keys_df = spark.range(10)
    mart = Mart(
        "spelled",
        "k",
        [Field("k", "int"), Field("v", "str")],
        lambda *_: keys_df,
        [lambda *_: extract_df],
        ["no"],
    )
    assert collect_sorted_rows(mart.build(spark, Source())) == [(7, "new")]


def test_every_tenant_gets_only_its_own_rows(spark, warehouse, three_tenants):
    report = collect_sorted_rows(
        plans.refresh_all_tenants(spark, three_tenants, warehouse)
    )
    assert [row for row in report if row[1] == "nps"] == [
        ("a", "nps", 1, 1, 1, 1),
        ("b", "nps", 0, 0, None, None),
        ("c", "nps", 1, 1, 3, 3),
    ]
    assert collect_sorted_rows(
        REJECTED_APLS.table(warehouse, "c").read().select("apl_id")
    ) == [(3,)]
    assert (
        collect_sorted_rows(plans.refresh_all_tenants(spark, three_tenants, warehouse))
        == report
    )


def test_refresh_can_be_limited_to_one_tenant(spark, three_tenants):
    assert collect_sorted_rows(
        plans.refresh_qualified_apls(spark, three_tenants, tenant="c").select("apl_id")
    ) == [(3,)]
    with pytest.raises(UnsafeNameError):
        plans.refresh_qualified_apls(spark, three_tenants, tenant="")


def test_multi_partition_upsert_writes_one_file_per_tenant(spark, warehouse):
    tenants = [f"tenant_{index}" for index in range(40)]
    input_df = spark.range(0, 400, numPartitions=4).selectExpr(
        "concat('tenant_', id % 40) AS target", "id"
    )
    rows_loaded = {}
    warehouse.upsert_by_schema(
        input_df, "target", tenants, "things", ["id"], rows_loaded.__setitem__
    )
    stored_df = warehouse.read_by_schema(
        "target", tenants, "things", input_df.drop("target").schema, ["id"]
    )
    assert (
        rows_loaded,
        collect_sorted_rows(stored_df),
        len(stored_df.inputFiles()),
    ) == (dict.fromkeys(tenants, 10), collect_sorted_rows(input_df), 40)


def test_interrupted_run_resumes_and_skips_completed_tenants(
    spark, warehouse, three_tenants, monkeypatch
):
    original_publish = ParquetTable._publish

    def fail_on_last_tenant(table, version):
        if "/c/" in str(table.path):
            raise InterruptedError
        original_publish(table, version)

    def read_stored_rows(tenants="abc"):
        return collect_sorted_rows(
            plans.read_tenant_marts(NPS, warehouse, list(tenants)).select(
                "tenant", "eval_id"
            )
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_publish", fail_on_last_tenant)
        plans.refresh_tenants(spark, [NPS], three_tenants, warehouse, "night")
    assert read_stored_rows("ab") == [("a", 1)]
    with pytest.raises(AbsentTableError):
        read_stored_rows()
    assert len(NPS.table(warehouse, "c").unused_folders()) == 1

    for _ in range(2):
        plans.refresh_tenants(spark, [NPS], three_tenants, warehouse, "night")
        assert read_stored_rows() == [("a", 1), ("c", 3)]
        assert plans.RunLedger(warehouse, "night").finished(NPS) == {
            "a": 1,
            "b": 1,
            "c": 2,
        }
        assert [NPS.table(warehouse, tenant).version().number for tenant in "abc"] == [
            1,
            1,
            1,
        ]


def test_failed_request_is_isolated_and_writes_nothing(spark, warehouse, three_tenants):
    requests = [
        {"clientId": "first", "scrSchemaName": "a", "dstSchemaName": "both"},
        {"clientId": "idle", "scrSchemaName": "b", "dstSchemaName": "idle"},
        {"clientId": "no target", "scrSchemaName": "a"},
        {"clientId": "second", "scrSchemaName": "c", "dstSchemaName": "both"},
        {"clientId": "unsafe", "scrSchemaName": "a;b", "dstSchemaName": "never"},
    ]
    replies_df = plans.RefreshService(
        spark, SharedFolder(spark, three_tenants), warehouse
    ).serve_all("nps", requests)
    summary_df = replies_df.selectExpr(
        "client_id", "job_status", "rows_loaded", "error IS NULL", "time_taken >= 0"
    )
    assert collect_sorted_rows(summary_df) == [
        ("first", "Success", 1, True, True),
        ("idle", "Success", 0, True, True),
        ("no target", "Failed", None, False, None),
        ("second", "Success", 1, True, True),
        ("unsafe", "Failed", None, False, None),
    ]
    assert warehouse.root.child_names() == ["both", "idle"]
    assert collect_sorted_rows(
        NPS.table(warehouse, "both").read().select("eval_id")
    ) == [(1,), (3,)]


def test_all_requests_report_failure_when_shared_build_fails(
    spark, warehouse, tmp_path
):
    requests = [
        {"clientId": tenant, "scrSchemaName": tenant, "dstSchemaName": tenant}
        for tenant in "ab"
    ]
    replies_df = plans.RefreshService(
        spark, SharedFolder(spark, tmp_path / "gone"), warehouse
    ).serve_all("nps", requests)
    assert collect_sorted_rows(replies_df.select("client_id", "job_status")) == [
        ("a", "Failed"),
        ("b", "Failed"),
    ]
    assert warehouse.root.child_names() == []


@pytest.mark.parametrize("job", ["failing", "unknown"])
def test_failing_or_unknown_job_returns_failed_status(
    spark, warehouse, three_tenants, job
):
    service = plans.RefreshService(
        spark, SharedFolder(spark, three_tenants), warehouse, {"failing": FAILING_NPS}
    )
    message = service.serve(
        job, {"clientId": "x", "scrSchemaName": "a", "dstSchemaName": "out"}
    ).as_message()
    assert (message["jobStatus"], message["clientId"], message["schemaName"]) == (
        "Failed",
        "x",
        "a",
    )
    assert message["error"] and "timeTaken" not in message


def test_reports_read_stored_marts_without_detail_tables(
    spark, warehouse, sample_folder
):
    plans.refresh_tenants(spark, CORE_MARTS.values(), sample_folder, warehouse)
    mart_source = plans.with_tenant_marts(
        Source(opening=SharedFolder(spark, sample_folder)["opening"]), warehouse
    )
    for report in (
        reports.opening_scorecard,
        reports.gender_selection_rates,
        reports.rejection_audit_sample,
    ):
        assert_matches_sql(
            report(spark, mart_source), sample_folder, load_job_sql(report)
        )
    assert NPS.rows(spark, mart_source).columns == NPS.schema.names


def test_successful_reply_includes_status_per_batch_of_eligible_keys(
    spark, warehouse, tmp_path
):
    step_by_eval_id = {9: 702, 3: 702, 5: 799, 10: 799, 20: 799}
    tables = {
        "opening": [OPENING, OPENING | {"opening_id": 11, "tenant": "idle"}],
        "evaluation": [
            (key, 1000, step, 9001, 9, None, None)
            for key, step in step_by_eval_id.items()
        ],
    }
    source = SharedFolder(spark, write_tables(tmp_path / "source", ONE_TENANT | tables))
    service = plans.RefreshService(spark, source, warehouse, batch_size=2)
    requests = [
        {"clientId": name, "scrSchemaName": name, "dstSchemaName": name}
        for name in ("acme", "idle", "a;b")
    ]
    expected_batches = [
        (1, "Success", 2, 3, 5, 1),
        (2, "Success", 2, 9, 10, 1),
        (3, "Success", 1, 20, 20, 0),
    ]
    messages = dict(
        service.serve_all("nps", requests).select("client_id", "message").collect()
    )
    assert messages == {
        "acme": expected_batches,
        "idle": [(1, "Success", 0, None, None, 0)],
        "a;b": None,
    }
    assert [
        tuple(entry.values())
        for entry in service.serve("nps", requests[0]).as_message()["message"]
    ] == expected_batches


def test_batch_statuses_are_readable_without_collect_list(
    unfriendly_session, warehouse, tmp_path, capsys
):
    tables = {
        "opening": [OPENING, OPENING | {"opening_id": 11, "tenant": "idle"}],
        "evaluation": [(key, 1000, 702, 9001, 9, None, None) for key in range(1, 41)],
    }
    source = SharedFolder(
        unfriendly_session, write_tables(tmp_path / "source", ONE_TENANT | tables)
    )
    requests = [
        {"clientId": name, "scrSchemaName": name, "dstSchemaName": name}
        for name in ("acme", "idle", "a;b")
    ]
    results = plans.RefreshService(
        unfriendly_session, source, warehouse, batch_size=1
    ).answer_all("nps", requests)
    expected = [(0, "acme", key, "Success", 1, key, key, 1) for key in range(1, 41)]
    expected.append((1, "idle", 1, "Success", 0, None, None, 0))
    assert sorted(results.batches.collect()) == expected
    assert sorted(
        results.replies.select("client_id", F.inline("message")).collect()
    ) == [row[1:] for row in expected]
    results.batches.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "collect_list" not in plan


def test_time_taken_includes_shared_build(spark, warehouse, three_tenants, monkeypatch):
    original_monotonic = time.monotonic
    original_build = Mart.build

    def simulate_slow_build(*args):
        monkeypatch.setattr(time, "monotonic", lambda: original_monotonic() + 3600)
        return original_build(*args)

    monkeypatch.setattr(Mart, "build", simulate_slow_build)
    requests = [
        {"clientId": tenant, "scrSchemaName": tenant, "dstSchemaName": tenant}
        for tenant in "ac"
    ]
    replies_df = plans.RefreshService(
        spark, SharedFolder(spark, three_tenants), warehouse
    ).serve_all("nps", requests)
    assert collect_sorted_rows(replies_df.selectExpr("time_taken > 3600")) == [
        (True,),
        (True,),
    ]
