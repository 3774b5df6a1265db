"""Micro-batch tests for streaming tables. The query stops after each input batch, so restarts are also covered."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from hiremarts import streaming
from hiremarts.session import session_settings
from hiremarts.sinks import ParquetTable
from hiremarts.storage import materialize
from tests.compare import plan_nodes, collect_sorted_rows
from tests.tables import SingleTenantSource, arrow_table, at
from tests.tables import table as source_table

START = at("2024-03-04")
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset: float):
    return START + timedelta(days=offset)


def at_minute(offset: float):
    return START + timedelta(minutes=offset)


class FileStreamFeed:
    def __init__(self, spark, root, table):
        self.table = table
        self.folder = root / table
        self.folder.mkdir()
        self.stream = streaming.read_feed(spark, self.folder, table)

    def deliver(self, *rows):
        pq.write_table(
            arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def changes(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path, "application_state_history")


@pytest.fixture
def evaluations(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path, "evaluation")


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Return a runner that fails a query after a batch is published but before Spark commits it to the checkpoint."""
    original_publish = ParquetTable._publish

    def run(live):
        def publish_and_fail(table, version):
            original_publish(table, version)
            if table is live.table:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(ParquetTable, "_publish", publish_and_fail)
            live.catch_up()

    return run


def test_corrected_evaluation_replaces_existing_row(spark, warehouse, evaluations):
    live = streaming.live_nps(
        evaluations.stream, SingleTenantSource(spark), warehouse, "live"
    )
    evaluations.deliver(
        (1, 1000, 702, 9001, None, None, None), (2, 1000, 999, 9001, 5, None, None)
    )
    assert collect_sorted_rows(live.catch_up()) == [
        (1, 10, 1000, "Qualified", 0, False, None)
    ]
    evaluations.deliver(*[(1, 1000, 702, 9002, 8, None, day(0))] * 2)
    assert collect_sorted_rows(live.catch_up()) == [
        (1, 10, 1000, "Qualified", 8, True, START.date())
    ]


def test_lower_ranked_exit_does_not_overwrite_stored_rejection(
    spark, warehouse, tmp_path
):
    exits = FileStreamFeed(spark, tmp_path, "application_exit")
    live = streaming.live_rejections(
        exits.stream, SingleTenantSource(spark), warehouse, "live"
    )
    for incoming_exit, expected_code in [
        ((702, "B"), "B"),
        ((701, "Z"), "B"),
        ((702, "C"), "C"),
    ]:
        exits.deliver((1000, *incoming_exit, None), (1000, 999, "unknown step", None))
        assert collect_sorted_rows(
            live.catch_up().select("from_step", "rejection_code")
        ) == [("Qualified", expected_code)]


def test_late_arriving_earlier_approval_updates_all_positions(
    spark, warehouse, tmp_path
):
    state_history = FileStreamFeed(spark, tmp_path, "open_state_hist")
    live = streaming.live_position_approvals(state_history.stream, warehouse, "live")
    state_history.deliver(
        (10, 100, 3, day(5)), (10, 0, 3, day(6)), (10, 101, 4, day(0))
    )
    assert collect_sorted_rows(live.catch_up()) == [
        (10, 0, day(6).date(), day(5).date()),
        (10, 100, day(5).date(), day(5).date()),
    ]
    state_history.deliver((10, None, 3, day(1)), (10, 100, 3, day(9)))
    assert collect_sorted_rows(live.catch_up()) == [
        (10, 0, day(6).date(), day(1).date()),
        (10, 100, day(5).date(), day(1).date()),
    ]


def test_out_of_order_change_does_not_overwrite_current_step(warehouse, changes):
    live = streaming.live_current_steps(changes.stream, warehouse, "live")
    changes.deliver(
        (1, 702, 703, day(3)), (1, 702, 704, day(3)), (1, 704, None, day(4))
    )
    assert collect_sorted_rows(live.catch_up()) == [(1, 704, day(3), day(3), None)]
    changes.deliver((1, 701, 702, day(-400)))
    assert collect_sorted_rows(live.catch_up()) == [
        (1, 704, day(3), day(-400), day(-400))
    ]


def test_changes_are_counted_exactly_once_despite_duplicates_and_crash(
    warehouse, changes, crash_after_publishing
):
    live = streaming.live_daily_transitions(changes.stream, warehouse, "live")
    changes.deliver((1, None, 702, day(0)), (2, 701, 702, day(0)))
    crash_after_publishing(live)
    changes.deliver((1, None, 702, day(0)), (3, 701, 702, day(0.5)))
    assert collect_sorted_rows(live.catch_up()) == [(START.date(), 702, 3, 2)]


def test_response_falls_in_four_monday_aligned_sliding_windows(
    spark, warehouse, evaluations
):
    live = streaming.live_sliding_nps(
        evaluations.stream, SingleTenantSource(spark), warehouse, "live"
    )
    evaluations.deliver(
        (1, 1000, None, None, 10, None, START), (2, 1000, None, None, 11, None, START)
    )
    live.catch_up()
    evaluations.deliver(
        (3, 1000, None, None, 3, None, START - ONE_MICROSECOND),
        (4, 1000, None, None, 3, None, None),
    )
    assert collect_sorted_rows(
        live.catch_up().select("window_start", "responses", "score")
    ) == [
        (date(2024, 2, 5), 1, -100.0),
        (date(2024, 2, 12), 2, 0.0),
        (date(2024, 2, 19), 2, 0.0),
        (date(2024, 2, 26), 2, 0.0),
        (date(2024, 3, 4), 1, 100.0),
    ]


def test_late_change_merges_sessions_exactly_once_despite_crash(
    spark, warehouse, changes, crash_after_publishing
):
    live = streaming.live_opening_sessions(
        changes.stream, SingleTenantSource(spark), warehouse, "live"
    )
    isolated_ts = at_minute(90) + ONE_MICROSECOND
    changes.deliver(
        (1000, 701, 710, at_minute(0)),
        (1000, 701, 702, at_minute(60)),
        (1000, None, None, isolated_ts),
    )
    assert len(collect_sorted_rows(live.catch_up())) == 3
    changes.deliver((1000, 701, 710, at_minute(30)), (1000, 701, 710, at_minute(-30)))
    crash_after_publishing(live)
    assert collect_sorted_rows(live.catch_up()) == [
        (10, at_minute(-30), at_minute(60), 4, 3),
        (10, isolated_ts, isolated_ts, 1, 0),
    ]


def test_stall_alerts_fire_on_event_time_and_are_retracted_by_late_data(
    warehouse, changes, crash_after_publishing
):
    live = streaming.live_stalled_applications(changes.stream, warehouse, "live")
    changes.deliver(
        (1, None, 701, day(0)),
        (2, None, 701, day(0)),
        (2, 701, 710, day(0)),
        (3, None, 701, day(14)),
    )
    assert collect_sorted_rows(live.catch_up()) == []
    changes.deliver((3, 701, 709, day(14) + ONE_MICROSECOND))
    assert collect_sorted_rows(live.catch_up()) == [(1, day(0), 701, None)]
    changes.deliver((1, 702, 711, day(20)), (3, None, 701, day(-1)))
    crash_after_publishing(live)
    assert collect_sorted_rows(live.catch_up()) == [
        (1, day(0), 701, day(20)),
        (3, day(-1), 701, day(14)),
    ]
    changes.deliver((1, 701, 702, day(10)))
    assert collect_sorted_rows(live.catch_up()) == [(3, day(-1), 701, day(14))]


def test_follow_up_join_handles_either_stream_arriving_first(
    warehouse, changes, evaluations
):
    def make_evaluation(eval_id, start):
        return eval_id, 1, None, 9001, None, start, None

    live = streaming.live_follow_ups(
        changes.stream, evaluations.stream, warehouse, "live"
    )
    evaluations.deliver(
        make_evaluation(7, day(7)),
        make_evaluation(8, day(7) + ONE_MICROSECOND),
        make_evaluation(9, day(0) - ONE_MICROSECOND),
    )
    assert collect_sorted_rows(live.catch_up()) == []
    changes.deliver(
        (1, 701, 702, day(0)), (1, 701, 702, day(0)), (1, 701, 702, day(30))
    )
    assert collect_sorted_rows(live.catch_up()) == [
        (1, day(0), 1, 7, day(7)),
        (1, day(30), 0, None, None),
    ]
    evaluations.deliver(
        make_evaluation(6, day(0)),
        make_evaluation(5, day(0)),
        make_evaluation(7, day(7)),
        make_evaluation(4, day(37)),
    )
    assert collect_sorted_rows(live.catch_up()) == [
        (1, day(0), 3, 5, day(0)),
        (1, day(30), 1, 4, day(37)),
    ]


LARGE_ROW_COUNT = 300_000


@pytest.fixture
def cost_of(unfriendly_session, monkeypatch):
    """Return a runner that applies a batch and counts the rows scanned and shuffled across all of its writes."""
    original_write = DataFrameWriter.parquet
    totals = Counter()

    def write_with_metrics(writer, path):
        execution = writer._df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        for node in plan_nodes(execution.executedPlan()):
            if node.nodeName().startswith("Scan parquet"):
                totals["read"] += node.metrics().apply("numOutputRows").value()
            elif node.nodeName() == "Exchange":
                totals["shuffled"] += (
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
        original_write(writer, path)

    def run(live, batch_df) -> Counter:
        aqe_disabled = session_settings(
            unfriendly_session, {"spark.sql.adaptive.enabled": False}
        )
        with monkeypatch.context() as patch, aqe_disabled:
            patch.setattr(DataFrameWriter, "parquet", write_with_metrics)
            live.apply(batch_df, 1)
        return totals

    return run


@pytest.fixture(scope="module")
def many_applications(spark):
    base_source = SingleTenantSource(spark)
    applications_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id AS app_id",
        "id AS opening_id",
        "13L AS status_id",
        "timestamp_ntz'2024-01-01' AS last_status_change_date",
    )
    openings_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id opening_id", "4L status_id", "false confidential", "'acme' tenant"
    )
    return base_source.replacing(
        application=materialize(applications_df), opening=materialize(openings_df)
    )


@pytest.mark.parametrize("define", [streaming.live_nps, streaming.live_sliding_nps])
def test_small_batch_scans_and_shuffles_few_static_rows(
    spark, warehouse, evaluations, many_applications, cost_of, define
):
    live = define(evaluations.stream, many_applications, warehouse, "live")
    batch_df = source_table(
        spark,
        "evaluation",
        [(key, key, 702, 9001, 9, None, START) for key in (5, LARGE_ROW_COUNT - 5)],
    )
    metrics = cost_of(live, batch_df)
    assert (
        live.read().count() in (2, 4)
        and metrics["shuffled"] < 100
        and metrics["read"] < LARGE_ROW_COUNT / 2
    )


def test_skewed_application_key_is_preaggregated_before_shuffle(
    spark, warehouse, evaluations, many_applications, cost_of
):
    live = streaming.live_sliding_nps(
        evaluations.stream, many_applications, warehouse, "live"
    )
    batch_df = source_table(
        spark,
        "evaluation",
        [(key, 5, 702, 9001, 9, None, START) for key in range(5000)],
    )
    assert cost_of(live, batch_df)["shuffled"] < 100
    assert collect_sorted_rows(live.read().select("responses")) == [(5000,)] * 4


@pytest.mark.parametrize(
    "applications, minutes_apart, shuffles", [(500, 60, 3.5), (1, 1, 1.5)]
)
def test_sessionization_shuffle_volume_is_bounded(
    spark,
    warehouse,
    changes,
    many_applications,
    cost_of,
    applications,
    minutes_apart,
    shuffles,
):
    batch_size = 20_000
    timestamp_expr = f"timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, id DIV {applications} * {minutes_apart})"
    step_expr = "if(id % 4 = 0, 710L, NULL) AS to_step"
    batch_df = spark.range(batch_size).selectExpr(
        f"id % {applications} AS app_id",
        step_expr,
        f"{timestamp_expr} AS state_change_date",
    )
    live = streaming.live_opening_sessions(
        changes.stream, many_applications, warehouse, "live"
    )
    assert cost_of(live, batch_df)["shuffled"] < shuffles * batch_size
    totals_df = live.read().selectExpr("count(*)", "sum(changes)", "sum(rejections)")
    assert collect_sorted_rows(totals_df) == [
        (
            batch_size if minutes_apart > 30 else applications,
            batch_size,
            batch_size // 4,
        )
    ]


@pytest.mark.parametrize("kind", ["sessions", "stalls", "follow_ups"])
def test_small_batch_avoids_full_scan_of_stored_history(
    spark, warehouse, changes, evaluations, many_applications, cost_of, kind
):
    timestamp_expr = "timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, id * 5)"
    columns = [
        "id AS app_id",
        "701L AS from_step",
        "702L AS to_step",
        f"{timestamp_expr} AS state_change_date",
    ]
    if kind == "sessions":
        live = streaming.live_opening_sessions(
            changes.stream, many_applications, warehouse, "live"
        )
    elif kind == "stalls":
        live = streaming.live_stalled_applications(changes.stream, warehouse, "live")
    else:
        live = streaming.live_follow_ups(
            changes.stream, evaluations.stream, warehouse, "live"
        )
        columns = [
            "id AS app_id",
            f"{timestamp_expr} AS at",
            "false AS is_evaluation",
            "0L AS eval_id",
        ]
    live.apply(spark.range(LARGE_ROW_COUNT - 3).selectExpr(*columns), 0)
    metrics = cost_of(
        live, spark.range(LARGE_ROW_COUNT - 5, LARGE_ROW_COUNT).selectExpr(*columns)
    )
    assert (
        live.table.read().count() == LARGE_ROW_COUNT
        and metrics["shuffled"] < 1000
        and metrics["read"] < LARGE_ROW_COUNT / 2
    )
