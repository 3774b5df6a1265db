"""Report and audit edge cases checked against hand-computed results: ties, nulls and boundaries."""

from datetime import date, timedelta

import pytest

from hiremarts import audits, history, marts, reports
from hiremarts.marts import tracing
from tests.compare import collect_sorted_rows
from tests.tables import APPLICATION, OPENING, SingleTenantSource, at

ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset: float):
    return at("2024-01-01") + timedelta(days=offset)


def application(key: int, **changed) -> dict:
    return APPLICATION | {"app_id": key} | changed


def test_funnel_counts_only_stages_reached_in_order(spark):
    changes = {
        1: [(702, 0), (707, 0), (708, 0), (709, 0), (709, 0)],
        2: [(702, 5), (707, 4), (708, 6)],
        3: [(702, -1), (707, 3)],
        4: [(707, 1), (702, 2), (707, 3), (709, 4)],
    }
    source = SingleTenantSource(
        spark,
        application=[
            *map(application, changes),
            application(5, created_date=at("2024-02-01")),
            application(6, created_date=None),
            application(7, opening_id=99),
        ],
        application_state_history=[
            (key, None, step, day(n))
            for key, steps in changes.items()
            for step, n in steps
        ]
        + [(5, 701, 702, None)],
    )
    assert collect_sorted_rows(reports.funnel_step_conversion(spark, source)) == [
        ("acme", date(2024, 1, 1), 4, 3, 2, 1, 1, 0.25),
        ("acme", date(2024, 2, 1), 1, 0, 0, 0, 0, 0.0),
    ]


def test_backlog_forward_fills_inactive_days_and_breaks_ties_by_highest_step(spark):
    changes = [
        (1, None, 701, day(0)),
        (1, None, 701, day(0)),
        (2, None, 701, day(1) - ONE_MICROSECOND),
        (None, 1, 701, day(9)),
    ]
    changes += [
        (1, 701, 702, day(2)),
        (1, 701, 703, day(2)),
        (2, 701, None, day(2)),
        (3, None, 701, None),
    ]
    assert collect_sorted_rows(
        history.daily_step_backlog(
            spark, SingleTenantSource(spark, application_state_history=changes)
        )
    ) == [
        (date(2024, 1, 1), 701, 2, 2),
        (date(2024, 1, 2), 701, 2, 0),
        (date(2024, 1, 3), 701, 1, -1),
        (date(2024, 1, 3), 703, 1, 1),
    ]


def test_positions_age_from_first_approval_to_first_terminal_state(spark):
    state_history = [
        (10, 1, 3, at("2024-01-02")),
        (10, 1, 6, at("2024-01-01")),
        (10, 1, 8, at("2024-03-01")),
        (10, 1, 3, at("2024-06-01")),
        (10, 2, 3, at("2024-01-01")),
        (10, 2, 7, at("2024-03-01") - ONE_MICROSECOND),
        (10, 3, 3, at("2024-02-01")),
        (10, 3, 6, at("2024-03-02")),
        (11, 4, 3, at("2024-01-01")),
        (10, 4, 3, None),
    ]
    positions = [(position_id, 10, 1, 3, None, None) for position_id in range(1, 5)]
    source = SingleTenantSource(
        spark, req_positions=positions, open_state_hist=state_history
    )
    assert collect_sorted_rows(reports.open_position_aging(spark, source)) == [
        ("acme", date(2024, 2, 1), "0-30", 1, 1, 30.0),
        ("acme", date(2024, 2, 1), "31-90", 1, 1, 31.0),
        ("acme", date(2024, 3, 1), "0-30", 1, 1, 29.0),
        ("acme", date(2024, 3, 1), "31-90", 1, 1, 59.0),
    ]


def test_180_day_reapplication_window_excludes_start_and_includes_end(spark):
    rejection_dates = {"created_date": day(-1), "last_status_change_date": day(0)}
    applications = [
        application(1, **rejection_dates),
        application(2, opening_id=11, **rejection_dates),
    ]
    for key, created_at in {
        3: day(0),
        4: day(0) + ONE_MICROSECOND,
        5: day(180),
        6: day(180) + ONE_MICROSECOND,
        7: None,
    }.items():
        applications.append(
            application(
                key,
                status_id=12,
                created_date=created_at,
                opening_id=11 if key == 5 else None,
            )
        )
    applications.append(application(8, applicant_id=None, **rejection_dates))
    applications.append(application(9, applicant_id=None, created_date=day(1)))
    reapplications_df = history.reapplications_after_rejection(
        spark, SingleTenantSource(spark, application=applications)
    )
    assert collect_sorted_rows(reapplications_df) == [
        (4, 1, 2, 2, 0, False),
        (5, 1, 2, 2, 180, True),
    ]


def test_adjacent_evaluations_do_not_overlap_and_earliest_peak_is_reported(spark):
    def at_hour(offset):
        return None if offset is None else day(offset / 24)

    intervals = [
        (0, 3),
        (3, 6),
        (9, 12),
        (9, 12),
        (15, 21),
        (18, 24),
        (0, 0),
        (6, 3),
        (0, None),
    ]
    evaluations = [
        (key, 1000, None, 9001, None, at_hour(start), at_hour(end))
        for key, (start, end) in enumerate(intervals)
    ]
    evaluations.append((99, 1000, None, 9003, None, at_hour(0), at_hour(24)))
    assert collect_sorted_rows(
        history.evaluation_peak_load(
            spark, SingleTenantSource(spark, evaluation=evaluations)
        )
    ) == [(1, 6, 2, at_hour(9), 18.0)]


def test_decision_curve_counts_applications_as_at_risk_on_censoring_day(spark):
    applications = [
        application(1, last_status_change_date=day(1) - ONE_MICROSECOND),
        application(2, status_id=15, last_status_change_date=day(2)),
        application(3, status_id=None, created_date=at("2025-12-30")),
        application(4, status_id=14, last_status_change_date=day(5)),
        application(5, last_status_change_date=day(-1)),
        application(6, last_status_change_date=None),
        application(7, status_id=12, created_date=at("2026-01-01")),
    ]
    assert collect_sorted_rows(
        reports.time_to_decision_curve(
            spark, SingleTenantSource(spark, application=applications)
        )
    ) == [
        ("acme", 0, 4, 1, 0, pytest.approx(0.75)),
        ("acme", 2, 3, 1, 1, pytest.approx(0.5)),
        ("acme", 5, 1, 1, 0, 0.0),
    ]


def test_time_to_fill_falls_back_to_opening_approval_and_skips_negative_durations(
    spark,
):
    joined_dates = {1: day(14), 2: day(7), 3: day(9), 4: None}
    source = SingleTenantSource(
        spark,
        opening=[OPENING, OPENING | {"opening_id": 11, "coordinator_employee_id": 3}],
        employee=[(1, "Ada", "Ng"), (2, "Sam", None), (3, "Sam", None)],
        application=[
            application(key, joined_date=joined_date)
            for key, joined_date in joined_dates.items()
        ],
        req_positions=[
            *((key, 10, 1, 3, None, key) for key in joined_dates),
            (5, 11, 1, 3, None, None),
        ],
        open_state_hist=[(10, 0, 3, day(0)), (10, 1, 3, day(10)), (10, 3, 3, day(10))],
    )
    assert collect_sorted_rows(reports.time_to_fill(spark, source)) == [
        (2, "Sam ", 4, 1, 3, 2, 5.5, 5.5, 7),
        (3, "Sam ", 1, 1, 0, 0, None, None, None),
    ]


def test_source_freshness_reports_stale_and_empty_feeds(spark):
    source = SingleTenantSource(
        spark,
        opening=[OPENING, OPENING | {"opening_id": 11, "tenant": "new"}],
        application_state_history=[
            (1000, 701, 702, day(4)),
            (1000, 702, 703, day(900)),
        ],
    )
    assert collect_sorted_rows(
        audits.source_freshness(spark, source, as_of=day(369))
    ) == [
        ("acme", "application", day(0), 369.0),
        ("acme", "application_state_history", day(4), 365.0),
        ("acme", "evaluation", day(3), 366.0),
        ("acme", "open_state_hist", day(8), 361.0),
        ("new", "application", None, None),
        ("new", "application_state_history", None, None),
        ("new", "evaluation", None, None),
        ("new", "open_state_hist", None, None),
    ]


def test_integer_conversion_distinguishes_invalid_from_null(spark):
    extract_rows = [
        {"row_no": row_no, "apl_id": 7, "notice_days": text}
        for row_no, text in enumerate([" +30", None, "a month"])
    ]
    converted_df = tracing.convert_offer_integers(
        spark, SingleTenantSource(spark, offer_extracts=extract_rows)
    )
    assert collect_sorted_rows(converted_df) == [
        (0, 7, 0, 30, None),
        (1, 7, 0, 0, None),
        (2, None, None, None, "notice_days"),
    ]


def test_last_step_reached_handles_adversarial_json(spark):
    # These synthetic JSON documents are crafted to mislead the parser.
    expected_by_json = {
        '{"lastStepReached":702,"lastStepReached":{"a":1,"a":2}}': ("not_number", None),
        '{"lastStepReached":{"a":1,"a":2},"lastStepReached":702}': ("ok", 702),
        '{"lastStepReached":702},{"_end_of_document":true}]}': ("invalid", None),
        '{"lastStepReached":701.49999999999999999999}': ("ok", 701),
    }
    source = SingleTenantSource(
        spark,
        application=[
            application(key, app_meta_data=text)
            for key, text in enumerate(expected_by_json)
        ],
    )
    assert [
        row[1:3] for row in collect_sorted_rows(marts.last_step_reached(spark, source))
    ] == list(expected_by_json.values())


def test_scorecard_counts_default_to_zero_for_openings_missing_from_mart(spark):
    source = SingleTenantSource(
        spark,
        opening=[OPENING, OPENING | {"opening_id": 11, "status_id": 6}],
        application=[
            APPLICATION,
            application(1, opening_id=11),
            application(2, opening_id=11),
        ],
        application_exit=[
            (1000, 702, "X", None),
            (1, 702, "X", None),
            (2, 701, "X", None),
        ],
    )
    assert collect_sorted_rows(reports.opening_scorecard(spark, source)) == [
        (10, 1, date(2024, 1, 2), 1, 0, 1, "Qualified", 1, 9.0),
        (11, 0, None, 0, 0, 2, "Applied", 0, None),
    ]
