"""Test the four core marts against hand-computed results for one tenant and variations of its data."""

from dataclasses import replace
from datetime import date

import pytest

from hiremarts.audits import dropped_key_audit
from hiremarts.codes import Codes
from hiremarts.marts import (
    CORE_MARTS,
    NPS,
    POSITION,
    QUALIFIED_APLS,
    REJECTED_APLS,
    last_step_reached,
)
from tests.compare import collect_sorted_rows
from tests.tables import APPLICATION, ONE_TENANT, OPENING, SingleTenantSource, at

MILLIS_PER_DAY = 86_400_000
JANUARY_2 = date(2024, 1, 2)

EXPECTED = {
    "nps": [
        (1, 10, 1000, "Qualified", 9, True, date(2024, 1, 6)),
        (2, 10, 1000, "Qualified", 0, False, None),
    ],
    "position": [
        (100, 10, "Eng", "EU", "Berlin", "FT", "L3", "IC", "", "Ada Ng", "Sam ")
        + (JANUARY_2, JANUARY_2, "Open", "Approved", None)
    ],
    "qualified_apls": [
        (
            10,
            100,
            1000,
            "Staff",
            "Referral",
            "Applied",
            "Qualified",
            None,
            2 * MILLIS_PER_DAY,
            4 * MILLIS_PER_DAY,
            MILLIS_PER_DAY,
            3 * MILLIS_PER_DAY,
            2,
            0,
            None,
        )
    ],
    "rejected_apls": [(10, 1000, "Qualified", "X1", "", date(2024, 2, 5))],
}


def values(spark, mart, *columns, **overrides):
    return collect_sorted_rows(
        mart.build(spark, SingleTenantSource(spark, **overrides)).select(*columns)
    )


@pytest.mark.parametrize("name", CORE_MARTS)
def test_mart_matches_expected_schema_and_rows(spark, name):
    mart_df = CORE_MARTS[name].build(spark, SingleTenantSource(spark))
    assert mart_df.schema.toNullable() == CORE_MARTS[name].schema
    assert collect_sorted_rows(mart_df) == EXPECTED[name]


@pytest.mark.parametrize(
    "change, filled",
    [
        ({"confidential": True}, "position"),
        ({"confidential": None}, "position"),
        ({"status_id": 6}, "rejected_apls"),
    ],
)
def test_each_mart_applies_its_own_eligibility_filter(spark, change, filled):
    source = SingleTenantSource(spark, opening=[OPENING | change])
    assert [
        name
        for name, mart in CORE_MARTS.items()
        if not mart.build(spark, source).isEmpty()
    ] == [filled]


def test_status_codes_are_configurable(spark):
    assert values(spark, NPS, "eval_id", codes=Codes(active_statuses=(5,))) == []
    assert values(
        spark, POSITION, "req_approved_on", codes=Codes(approved_status=2)
    ) == [(date(2023, 12, 20),)]


def test_unmatched_rows_are_dropped_and_reported_by_audit(spark):
    overrides = {
        "employee": [(1, "Ada", "Ng")],
        "applicant_attributes": [],
        "application_exit": [(1000, 999, "X", "")],
    }
    for mart in (POSITION, QUALIFIED_APLS, REJECTED_APLS):
        assert values(spark, mart, mart.anchor, **overrides) == []
    assert collect_sorted_rows(
        dropped_key_audit(spark, SingleTenantSource(spark, **overrides))
    ) == [
        ("position", 100, "coordinator"),
        ("qualified_apls", 1000, "attributes"),
        ("rejected_apls", 1000, "exit_step"),
    ]


def test_large_table_audit_plan_has_no_exchanges_for_marts_to_reuse(
    unfriendly_session, capsys
):
    exits = [
        (1, 702, "X", ""),
        (1, 999, "X", ""),
        (2, None, "X", ""),
        (None, 702, "X", ""),
        (9, 999, "X", ""),
    ]
    applications = [APPLICATION | {"app_id": app_id} for app_id in (1, 2, 3, 3)]
    source = SingleTenantSource(
        unfriendly_session, application=applications, application_exit=exits
    )
    audit_df = dropped_key_audit(unfriendly_session, source)
    audit_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_rows(audit_df) == [
        ("rejected_apls", 2, "exit_step"),
        *[("rejected_apls", 3, "exit")] * 2,
    ]


def test_matched_rows_with_null_names_are_kept(spark):
    null_names = {
        "employee": [(1, None, None), (2, None, None)],
        "job_level": [(1, None)],
    }
    assert values(spark, POSITION, "ta_spoc_name", "jl_name", **null_names) == [
        (" ", "")
    ]


def test_missing_approvals_give_null_dates_and_zero_duration(spark):
    assert values(
        spark, POSITION, "req_approved_on", "pos_approved_on", open_state_hist=[]
    ) == [(None, None)]
    assert values(spark, QUALIFIED_APLS, "tts", open_state_hist=[]) == [(0,)]


def test_negative_durations_are_clamped_to_zero(spark):
    late_applications = [APPLICATION | {"created_date": at("2024-01-20")}]
    assert values(
        spark, QUALIFIED_APLS, "tts", "ttq", application=late_applications
    ) == [(0, 0)]


def test_selects_latest_transition_and_max_position_id_and_gender(spark):
    overrides = {
        "application_state_history": [
            (1000, 701, 702, at(day)) for day in ("2024-01-06", "2024-01-05")
        ],
        "req_positions": [
            (position_id, 10, 1, 3, None, 1000) for position_id in (101, 100)
        ],
        "applicant_attributes": [(1, "f"), (1, None), (1, "M")],
    }
    assert values(
        spark, QUALIFIED_APLS, "ttq", "tte", "pid", "gender", **overrides
    ) == [(5 * MILLIS_PER_DAY, 2 * MILLIS_PER_DAY, 101, "f")]


@pytest.mark.parametrize("step", [701, 999, None])
def test_exit_with_lower_or_unknown_step_is_ignored(spark, step):
    exits = [*ONE_TENANT["application_exit"], (1000, step, "X9", "late")]
    assert (
        values(spark, REJECTED_APLS, "*", application_exit=exits)
        == EXPECTED["rejected_apls"]
    )


def test_invalid_metadata_drops_only_the_affected_application(spark):
    # Synthetic JSON documents, most of them deliberately invalid.
    expected_outcomes = {
        '{"lastStepReached": 999, "lastStepReached": 701.5}': "ok",
        None: "no_metadata",
        "": "invalid",
        '{"lastStepReached": 701}}': "invalid",
        '[{"lastStepReached": 701}]': "missing",
        '{"draft": {"lastStepReached": 701}}': "missing",
        "null": "missing",
        '{"lastStepReached": "701"}': "not_number",
        '{"lastStepReached": 701, "lastStepReached": null}': "not_number",
        '{"lastStepReached": {"a": 1, "a": 2}}': "not_number",
        '{"lastStepReached": 1e400}': "unknown_step",
    }
    applications = [
        APPLICATION | {"app_id": app_id, "app_meta_data": text}
        for app_id, text in enumerate(expected_outcomes)
    ]
    last_step_df = last_step_reached(
        spark, SingleTenantSource(spark, application=applications)
    )
    assert collect_sorted_rows(last_step_df.select("app_id", "outcome")) == list(
        enumerate(expected_outcomes.values())
    )
    assert values(
        spark, QUALIFIED_APLS, "apl_id", "last_step_name", application=applications
    ) == [(0, "Qualified")]
