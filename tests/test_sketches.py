"""Check that sketch-based estimates are within tolerance of the exact results."""

from collections import defaultdict
from math import ceil, floor

from hiremarts import history, reports
from hiremarts.plain_sql import load_job_sql
from hiremarts.sources import SharedFolder
from tests.compare import sort_rows, collect_sorted_rows, fetch_sql_rows


def assert_close_counts(estimated, exact):
    """Assert that the last column is within max(2, 5%) of the exact count and all other columns match."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact] != []
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_applicant_reach(spark, folder):
    exact_sql = """
        SELECT CASE WHEN tenant IS NULL THEN 'total' WHEN source_id IS NULL THEN 'tenant' ELSE 'source' END,
            tenant, source_id, count(*), count(DISTINCT applicant_id)
        FROM application JOIN opening USING (opening_id)
        WHERE applicant_id IS NOT NULL AND source_id IS NOT NULL
        GROUP BY ROLLUP (tenant, source_id)
    """
    assert_close_counts(
        collect_sorted_rows(reports.approx_applicant_reach(spark, folder)),
        sort_rows(fetch_sql_rows(folder, exact_sql)),
    )


def test_rolling_applicants_merges_sketches_stored_in_two_runs(spark, folder, tmp_path):
    exact_sql = """
        SELECT DISTINCT tenant, month, count(*) OVER year, count(DISTINCT applicant_id) OVER year
        FROM (SELECT *, date_trunc('month', created_date)::DATE AS month FROM application)
        JOIN opening USING (opening_id)
        WHERE applicant_id IS NOT NULL AND month IS NOT NULL
        WINDOW year AS (PARTITION BY tenant ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
    """
    tables = SharedFolder(spark, folder)
    for date_filter in ("year(created_date) < 2025", "year(created_date) >= 2025"):
        filtered_source = tables.replacing(
            application=tables["application"].filter(date_filter)
        )
        estimated_df = reports.approx_rolling_applicants(
            spark, filtered_source, str(tmp_path)
        )
    assert_close_counts(
        collect_sorted_rows(estimated_df), sort_rows(fetch_sql_rows(folder, exact_sql))
    )


def test_step_dwell_quantiles(spark, folder):
    dwell_times = defaultdict(list)
    for _, _, step, _, left_at, dwell_ms in fetch_sql_rows(
        folder, load_job_sql(history.application_step_intervals)
    ):
        if left_at:
            dwell_times[step].append(dwell_ms)
    estimated = collect_sorted_rows(history.approx_step_dwell_quantiles(spark, folder))
    assert [(step, count) for step, count, *_ in estimated] == sorted(
        (step, len(dwell_times[step])) for step in dwell_times
    )
    for step, count, *quantiles in estimated:
        sorted_dwell_times = sorted(dwell_times[step])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(floor((probability - 0.005) * count) - 1, 1)
            max_rank = min(ceil((probability + 0.005) * count) + 1, count)
            assert (
                sorted_dwell_times[min_rank - 1]
                <= estimate
                <= sorted_dwell_times[max_rank - 1]
            )
