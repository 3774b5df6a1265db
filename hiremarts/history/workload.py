"""Concurrent evaluation workload per hiring manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.numbers import sum_if
from hiremarts.functions.times import MICROS_PER_HOUR, micros_between
from hiremarts.marts.eligibility import evaluations_for_applications, known_applications
from hiremarts.marts.milestones import is_started_evaluation
from hiremarts.operators.ordered import (
    NextValue,
    RunningTotal,
    with_window_measures,
    slice_hot_groups,
)
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sources import SourceLike, open_source

_MANAGER_COL = "hiring_manager_emp_id"


def evaluation_peak_load(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each hiring manager's peak concurrent evaluations, when the peak first occurred, and busy hours.

    A sweep line over start and end events avoids a self-join of overlapping evaluations. Intervals are
    half-open, so an evaluation that ends exactly when another starts does not overlap it.
    """
    tables = open_source(spark, source)
    events = materialize_if_large(
        evaluations_for_applications(
            tables, known_applications(tables).filter(F.isnotnull(_MANAGER_COL))
        )
        .filter(
            is_started_evaluation(tables.codes)
            & (F.col("eval_by_time") > F.col("eval_start_time"))
        )
        .selectExpr(
            _MANAGER_COL,
            "stack(2, eval_start_time, 1, eval_by_time, -1) AS (at, change)",
        )
        .groupBy(_MANAGER_COL, "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    sliced = slice_hot_groups(events, _MANAGER_COL, ["at"])
    concurrency = with_window_measures(
        sliced,
        [_MANAGER_COL],
        ["at"],
        level=RunningTotal("change"),
        until=NextValue("at"),
    )
    return concurrency.groupBy(_MANAGER_COL).agg(
        F.sum("starts").alias("evaluations"),
        F.max("level").alias("peak"),
        F.min(F.struct(-F.col("level"), "at"))["at"].alias("peak_at"),
        (
            sum_if(F.col("level") > 0, micros_between("at", "until")) / MICROS_PER_HOUR
        ).alias("busy_hours"),
    )
