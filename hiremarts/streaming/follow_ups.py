"""Match qualified applications to their follow-up evaluations across two streams.

A stream-stream outer join would require a watermark and drop late rows. Instead, both sides are stored,
sorted by month and application, and each micro-batch reads and recomputes only the qualifications it can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.codes import Codes
from hiremarts.functions.times import month_no
from hiremarts.marts.milestones import is_qualifying, is_started_evaluation
from hiremarts.operators.keyed import drop_null_rows, union_by_name
from hiremarts.operators.ordered import (
    NextValue,
    RunningTotal,
    with_window_measures,
    slice_hot_groups,
)
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sinks import ParquetWarehouse
from hiremarts.storage import materialize
from hiremarts.streaming.live import LiveTable, read_affected_rows

# Evaluations and qualifications share a table. Qualifications use a placeholder ``eval_id`` of 0 to complete the key.
_KEY_COLUMNS = ("app_id", "at", "is_evaluation", "eval_id")
_STATE_SCHEMA = (
    "app_id bigint, at timestamp_ntz, is_evaluation boolean, eval_id bigint, "
    "evaluations bigint, first_eval_id bigint, first_eval_at timestamp_ntz"
)


def live_follow_ups(
    changes: DataFrame,
    evaluations: DataFrame,
    warehouse: ParquetWarehouse,
    schema: str,
    within: timedelta = timedelta(days=7),
    codes: Codes = Codes(),
) -> LiveTable:
    """For each qualification, count the evaluations starting at most ``within`` after it and record the first.

    Either stream may deliver its events first, arbitrarily late, or more than once.
    """
    qualified_df = changes.filter(is_qualifying(codes)).selectExpr(
        "app_id", "state_change_date", "false", "0L"
    )
    started_df = evaluations.filter(is_started_evaluation(codes))
    started_df = started_df.selectExpr(
        "application_id", "eval_start_time", "true", "eval_id"
    )
    events_df = drop_null_rows(
        qualified_df.toDF(*_KEY_COLUMNS).union(started_df), *_KEY_COLUMNS
    )
    table = warehouse.table(
        schema,
        "follow_ups",
        StructType.fromDDL(_STATE_SCHEMA),
        _KEY_COLUMNS,
        order=[month_no("at"), *_KEY_COLUMNS],
    )

    def is_in_recompute_range(earliest: Column, latest: Column) -> Column:
        within_upper_bound = (F.col("at") <= latest) | (
            F.col("is_evaluation") & (F.col("at") <= latest + within)
        )
        return (F.col("at") >= earliest - within) & within_upper_bound

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        affected_df = read_affected_rows(
            table, incoming_df, is_in_recompute_range
        ).select(*_KEY_COLUMNS)
        table.upsert(
            union_by_name(
                [
                    _match_follow_ups(
                        incoming_df.union(affected_df).distinct(), within
                    ),
                    incoming_df.filter("is_evaluation"),
                ]
            )
        )

    def select_qualifications(stored_df: DataFrame) -> DataFrame:
        qualifications_df = stored_df.filter("NOT is_evaluation").drop(
            "is_evaluation", "eval_id"
        )
        return qualifications_df.withColumnRenamed("at", "qualified_at")

    return LiveTable(table, events_df, upsert_batch, select_qualifications)


def _match_follow_ups(events_df: DataFrame, within: timedelta) -> DataFrame:
    """Match each evaluation to qualifications in ``[start - within, start]`` using a sweep line per application."""

    def build_sweep_point(timestamp: Column, phase: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(phase).alias("phase"))

    event_time = F.col("at")
    sweep_points = F.when(
        F.col("is_evaluation"),
        F.array(
            build_sweep_point(event_time - within, -1), build_sweep_point(event_time, 1)
        ),
    ).otherwise(F.array(build_sweep_point(event_time, 0)))
    timeline_df = materialize_if_large(events_df).select(
        "app_id", "is_evaluation", "eval_id", F.inline(sweep_points)
    )
    timeline_df = timeline_df.withColumn(
        "start", F.when(F.col("phase") == 1, F.struct("eval_id", "at"))
    )
    order_cols = ["at", "phase", "eval_id"]
    sliced_df = slice_hot_groups(timeline_df, "app_id", order_cols)
    windowed_df = with_window_measures(
        sliced_df,
        ["app_id"],
        order_cols,
        evaluations=RunningTotal(-F.col("phase")),
        next_start=NextValue("start"),
    )
    first_eval = F.when(F.col("evaluations") > 0, F.col("next_start"))
    return windowed_df.filter("phase = 0").select(
        *_KEY_COLUMNS,
        "evaluations",
        first_eval["eval_id"].alias("first_eval_id"),
        first_eval["at"].alias("first_eval_at")
    )
