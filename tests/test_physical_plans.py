"""Test query plans for table scans, predicate pushdown, column pruning and unwanted operators."""

import re

import pytest

from hiremarts import marts, plans, reports, storage
from hiremarts.marts import tracing
from hiremarts.session import session_settings
from hiremarts.sources import open_source
from tests.compare import plan_nodes


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(job) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            job(spark, sample_folder).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"/(\w+)\.parquet\]", plan))


def test_qualified_apls_mart_scans_each_large_table_once_and_parses_json_once(plan_of):
    plan = plan_of(marts.qualified_apls_mart)
    large_tables = [
        name
        for name in get_scanned_tables(plan)
        if name not in ("lookups", "status_codes")
    ]
    assert len(large_tables) == len(set(large_tables)) == 7
    assert plan.count("StructField(lastStepReached,VariantType") == 1


def test_filters_are_pushed_down_to_scans(plan_of):
    plan = plan_of(marts.qualified_apls_mart)
    opening_filters = "In(status_id, [3,4,5])", "Not(EqualTo(confidential,true))"
    for pushed_filter in (
        *opening_filters,
        "EqualTo(to_step,702)",
        "EqualTo(position_id,0)",
    ):
        assert pushed_filter in plan


def test_metadata_column_is_pruned_when_unused(plan_of):
    assert "app_meta_data" not in plan_of(marts.nps_mart) + plan_of(
        marts.rejected_apls_mart
    )


def test_unused_milestone_tables_are_not_scanned(plan_of):
    assert get_scanned_tables(plan_of(tracing.offer_to_acceptance)) == ["application"]
    assert not {"application_state_history", "evaluation"} & set(
        get_scanned_tables(plan_of(reports.top_sources_per_opening))
    )


def test_only_lookup_tables_are_explicitly_broadcast(plan_of, unfriendly_session):
    assert plan_of(marts.qualified_apls_mart).count("BroadcastExchange") == 4


def test_incremental_refresh_filters_every_table_before_aggregation(
    unfriendly_session, sample_folder
):
    tables = open_source(unfriendly_session, sample_folder)
    changed_applications = plans.touched_applications(unfriendly_session, tables)
    filtered_source = plans.incremental.filter_source_by_applications(
        tables, changed_applications
    )
    plan = (
        marts.QUALIFIED_APLS.build(unfriendly_session, filtered_source)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    prefiltered_tables = set()
    for join in (
        node
        for node in plan_nodes(plan)
        if node.simpleString(1).startswith("Join LeftSemi")
    ):
        *operators, scan = plan_nodes(join.left())
        assert {operator.nodeName() for operator in operators} <= {"Project", "Filter"}
        prefiltered_tables.add(
            scan.relation()
            .location()
            .rootPaths()
            .head()
            .getName()
            .removesuffix(".parquet")
        )
    assert prefiltered_tables == marts.QUALIFIED_APLS.needs(tables.codes).keys()


def test_scorecard_scans_applications_once(plan_of, monkeypatch):
    monkeypatch.setattr(
        marts.qualified_apls,
        "materialize",
        lambda df: df.explain() or storage.materialize(df),
    )
    assert (
        get_scanned_tables(plan_of(reports.opening_scorecard)).count("application") == 1
    )
