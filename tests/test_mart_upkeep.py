"""Tests for maintenance jobs on stored marts, and for SQL-defined marts."""

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from hiremarts import audits, plans
from hiremarts.marts import CORE_MARTS, NPS, POSITION, Field, Mart
from hiremarts.names import UnsafeNameError
from hiremarts.session import create_small_dataframe
from hiremarts.sinks import AbsentTableError
from hiremarts.sources import SharedFolder, Source, TenantFolders
from tests.compare import collect_sorted_rows
from tests.tables import APPLICATION, OPENING, SingleTenantSource, at, table

LAST_RUN = at("2024-06-01")
BEFORE_LAST_RUN = at("2024-05-31 23:59:59.999999")

VISITS_MART = Mart(
    name="visits",
    anchor="guest",
    fields=[Field("guest", "int"), Field("stays", "int", 0), Field("note", "str", "")],
    tables={"visit": "guest bigint, kind string"},
    keys="SELECT guest FROM visit WHERE kind = 'on site';",
    extracts=[
        "WITH seen AS (SELECT guest, count(*) AS stays FROM Visit GROUP BY 1) SELECT *, '{x}' note FROM seen"
    ],
)


@pytest.fixture
def visit_folders(spark, tmp_path) -> TenantFolders:
    for tenant, guests in {"acme": [1, 1, 2], "other": [7, 7, 7]}.items():
        (tmp_path / tenant).mkdir()
        visits = pa.table({"guest": guests, "kind": ["on site", "call", "call"]})
        pq.write_table(visits, tmp_path / tenant / "visit.parquet")
    return TenantFolders(spark, tmp_path)


def test_reports_raise_when_mart_tables_are_missing(spark, warehouse):
    with pytest.raises(AbsentTableError):
        plans.with_tenant_marts(SingleTenantSource(spark), warehouse)
    with pytest.raises(AbsentTableError):
        audits.stale_rows(spark, SingleTenantSource(spark))


def test_change_detection_ignores_orphaned_and_null_application_ids(spark):
    source = SingleTenantSource(
        spark,
        application_state_history=[
            (key, 701, 702, LAST_RUN) for key in (1000, 999, None)
        ],
    )
    assert collect_sorted_rows(plans.touched_applications(spark, source, LAST_RUN)) == [
        (1000,)
    ]


def test_incremental_refresh_rebuilds_only_changed_positions(spark, warehouse):
    owners = {3: {"hiring_manager_emp_id": 3}, 4: {"coordinator_employee_id": 3}}
    tables = {
        "opening": [
            OPENING | {"opening_id": key} | owners.get(key, {}) for key in range(1, 8)
        ],
        "employee": [(key, "A", "B") for key in (1, 2, 3)],
        "open_state_hist": [
            (5, 99, None, LAST_RUN),
            (5, 5, 3, at("2020-01-01")),
            (6, 0, 3, BEFORE_LAST_RUN),
            (6, 0, 3, None),
        ],
    }
    old_rows, new_rows = (
        [(key, key, 1, 3, reason, None) for key in range(1, 8)]
        for reason in ("old", "new")
    )
    plans.refresh_position(
        spark, SingleTenantSource(spark, req_positions=old_rows, **tables), warehouse
    )

    updates = [
        (1, LAST_RUN, 2, 1, None, None),
        (2, LAST_RUN, None, 7, 3, None),
        (3, BEFORE_LAST_RUN, 6, 6, 1, None),
        (4, None, 6, None, None, None),
    ]
    updated_source = SingleTenantSource(
        spark,
        req_positions=[*new_rows[:-1], (7, 7, None, 3, "new", None)],
        row_updates=updates,
        **tables
    )
    stored = plans.refresh_touched_positions(
        spark, updated_source, warehouse, last_run=LAST_RUN
    )
    expected = [
        *((key, "new", True) for key in range(1, 6)),
        (6, "old", False),
        (7, "old", False),
    ]
    assert (
        collect_sorted_rows(stored.select("pid", "closure_reason", "refreshed"))
        == expected
    )
    assert stored.filter("pid = 5").first().pos_approved_on == date(2020, 1, 1)

    version = POSITION.table(warehouse, "marts").version()
    noop_result = plans.refresh_touched_positions(
        spark, updated_source, warehouse, last_run=at("2030-01-01")
    )
    assert noop_result.filter("refreshed").isEmpty()
    assert POSITION.table(warehouse, "marts").version() == version


@pytest.mark.parametrize(
    "whole, incremental, value",
    [
        (plans.refresh_nps, plans.refresh_touched_feedback, "nps"),
        (
            plans.refresh_rejected_apls,
            plans.refresh_touched_rejections,
            "int(rejection_code)",
        ),
    ],
)
def test_incremental_refresh_rebuilds_only_changed_apps_and_openings(
    spark, warehouse, whole, incremental, value
):
    def make_source(
        field_value: int, changed_at, confidential: bool, updates: list
    ) -> Source:
        app_overrides = {
            1: {"last_status_change_date": changed_at},
            2: {},
            3: {"opening_id": 11},
        }
        return SingleTenantSource(
            spark,
            opening=[
                OPENING,
                OPENING | {"opening_id": 11, "confidential": confidential},
            ],
            application=[
                APPLICATION | {"app_id": key} | columns
                for key, columns in app_overrides.items()
            ],
            evaluation=[
                (key, key, 702, 9002, field_value, BEFORE_LAST_RUN, BEFORE_LAST_RUN)
                for key in app_overrides
            ],
            application_exit=[
                (key, 702, str(field_value), None) for key in app_overrides
            ],
            row_updates=updates,
        )

    whole(spark, make_source(5, BEFORE_LAST_RUN, True, []), warehouse)
    updates = [
        (1, LAST_RUN, 11, None, None, None),
        (2, BEFORE_LAST_RUN, 10, None, None, None),
        (3, LAST_RUN, None, 10, 1, 1),
    ]
    stored = incremental(
        spark, make_source(9, LAST_RUN, False, updates), warehouse, last_run=LAST_RUN
    )
    assert collect_sorted_rows(stored.selectExpr("apl_id", value)) == [
        (1, 9),
        (2, 5),
        (3, 9),
    ]


def test_dry_run_reports_changed_rows_and_columns(spark):
    stored = {
        name: mart.build(spark, SingleTenantSource(spark))
        for name, mart in CORE_MARTS.items()
    }
    updated_source = SingleTenantSource(
        spark,
        applicant_attributes=[(1, "")],
        evaluation=[
            (1, 1000, 702, 9001, 0, at("2024-01-04"), at("2024-01-06 10:00")),
            (3, 1000, 702, 9003, 0, at("2024-01-02"), at("2024-01-07")),
        ],
    )
    assert collect_sorted_rows(
        audits.stale_rows(spark, updated_source.with_stored_marts(**stored))
    ) == [
        ("nps", 1, "updated", "nps,filled,submitted_on"),
        ("nps", 2, "retained", None),
        ("nps", 3, "inserted", None),
        ("qualified_apls", 1000, "updated", "gender"),
    ]


def test_row_history_adds_version_only_when_conformed_value_changes(spark, warehouse):
    notices = {1: "30", 2: " +30", 3: "a month", 5: None, 6: "30"}
    base_row = {
        "extract_no": 1,
        "apl_id": APPLICATION["app_id"],
        "annual_pay": float("nan"),
    }
    extract_rows = [
        base_row | {"row_no": run, "run_no": run, "notice_days": text}
        for run, text in notices.items()
    ]
    for _ in range(2):
        versions = plans.mart_row_history(
            spark, SingleTenantSource(spark, offer_extracts=extract_rows), warehouse
        )
        actual = versions.select(
            "version_no", "valid_from_run", "valid_to_run", "notice_days"
        )
        assert collect_sorted_rows(actual) == [
            (1, 1, 5, 30),
            (2, 5, 6, 0),
            (3, 6, None, 30),
        ]


def test_sql_defined_mart_reads_tenant_scoped_table(spark, warehouse, visit_folders):
    plans.refresh_tenant(spark, VISITS_MART, visit_folders, "acme", warehouse, "acme")
    assert collect_sorted_rows(VISITS_MART.stored(warehouse, "acme")) == [(1, 2, "{x}")]
    in_memory_source = Source(
        visit=create_small_dataframe(
            spark, [(5, "on site")], VISITS_MART.tables["visit"]
        )
    )
    assert collect_sorted_rows(VISITS_MART.build(spark, in_memory_source)) == [
        (5, 1, "{x}")
    ]


@pytest.mark.parametrize(
    "query",
    [
        "SELECT id FROM elsewhere",
        "SELECT guest FROM visit WHERE guest IN (SELECT id FROM elsewhere)",
        "SELECT id FROM IDENTIFIER('else' || 'where')",
        "SELECT id FROM elsewhere WHERE EXISTS (WITH elsewhere AS (SELECT 1) SELECT * FROM elsewhere)",
        "SELECT guest FROM parquet.`ROOT/other/visit.parquet`",
        "SELECT unknown FROM visit",
        "DROP VIEW elsewhere",
    ],
)
def test_mart_sql_cannot_access_data_outside_its_source(spark, visit_folders, query):
    spark.range(3).createOrReplaceTempView("elsewhere")
    mart = replace(VISITS_MART, keys=query.replace("ROOT", str(visit_folders.root)))
    with pytest.raises((ValueError, AnalysisException)):
        mart.build(spark, visit_folders.source("acme"))
    assert spark.catalog.dropTempView("elsewhere")


def test_declared_tables_require_safe_names_all_columns_and_tenant_scope(
    spark, visit_folders
):
    with pytest.raises(UnsafeNameError):
        replace(VISITS_MART, tables={"../other/visit": "guest bigint"})
    extra_column_mart = replace(
        VISITS_MART, tables={"visit": "guest bigint, kind string, room int"}
    )
    with pytest.raises(ValueError, match="lacks the declared columns"):
        extra_column_mart.build(spark, visit_folders.source("acme"))
    with pytest.raises(ValueError, match="needs a tenant column"):
        VISITS_MART.build(
            spark, SharedFolder(spark, visit_folders.root / "acme").source("acme")
        )
