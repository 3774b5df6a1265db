"""Step intervals and dwell times, derived from application step changes.

A faulty connector can heavily skew the changes towards one application, so nothing here sorts or
collects an application's raw history in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.numbers import divide_truncate
from hiremarts.functions.times import day_of, days_between, date_range, micros_between
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.operators.ordered import (
    NextValue,
    WindowMeasure,
    RunningTotal,
    with_window_measures,
    slice_and_deduplicate,
)
from hiremarts.sources import Source, SourceLike, open_source
from hiremarts.storage import materialize

CHANGE_ORDER = ("state_change_date", "to_step", "from_step")
DWELL_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def valid_step_changes(changes: DataFrame) -> DataFrame:
    """Drop step changes with a null application id, target step or timestamp. Duplicates are not removed."""
    return drop_null_rows(changes, "app_id", "to_step", "state_change_date")


def changes_with_measures(tables: Source, **measures: WindowMeasure) -> DataFrame:
    """Deduplicate step changes and compute window measures over each application's history."""
    changes = slice_and_deduplicate(
        valid_step_changes(tables["application_state_history"]), "app_id", CHANGE_ORDER
    )
    return with_window_measures(changes, ["app_id"], CHANGE_ORDER, **measures)


def application_step_intervals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application's numbered, contiguous step intervals. The last interval is open-ended."""
    intervals = changes_with_measures(
        open_source(spark, source),
        stay_no=RunningTotal(F.lit(1)),
        left_at=NextValue("state_change_date"),
    )
    return intervals.select(
        "app_id",
        "stay_no",
        F.col("to_step").alias("step_id"),
        F.col("state_change_date").alias("entered_at"),
        "left_at",
        divide_truncate(
            micros_between("state_change_date", "left_at") + 500, 1000
        ).alias("dwell_ms"),
    )


def approx_step_dwell_quantiles(
    spark: SparkSession, source: SourceLike, rank_error: float = 0.001
) -> DataFrame:
    """Estimate dwell time quantiles of closed intervals per step, using sketches merged on the map side."""
    closed_intervals = application_step_intervals(spark, source).filter(
        F.isnotnull("left_at")
    )
    approx_quantiles = F.percentile_approx(
        "dwell_ms", list(DWELL_QUANTILES.values()), int(1 / rank_error)
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DWELL_QUANTILES)
    )
    per_step = closed_intervals.groupBy("step_id").agg(
        F.count("*").alias("stays"), approx_quantiles.alias("quantiles")
    )
    return per_step.select("step_id", "stays", *quantile_cols)


def daily_step_backlog(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the applications at each step at the end of each day.

    Only step entries and exits are aggregated, and days without changes are forward-filled last. Both windows
    run over one row per day, so their partition size is bounded by the date range.
    """
    history = valid_step_changes(
        open_source(spark, source)["application_state_history"]
    )
    end_of_day_steps = (
        history.groupBy("app_id", day_of("state_change_date").alias("day"))
        .agg(
            F.max(F.struct("state_change_date", "to_step"))["to_step"].alias(
                "arrived_at"
            )
        )
        .withColumn(
            "departed_from",
            F.lag("arrived_at").over(Window.partitionBy("app_id").orderBy("day")),
        )
    )
    daily_deltas = (
        end_of_day_steps.selectExpr(
            "day", "stack(2, arrived_at, 1, departed_from, -1) AS (step_id, change)"
        )
        .filter(F.isnotnull("step_id"))
        .groupBy("step_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    last_day = history.select(day_of(F.max("state_change_date"))).scalar()
    step_window = Window.partitionBy("step_id").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "applications": F.sum("change").over(step_window),
            "until": F.coalesce(F.lead("day").over(step_window) - 1, last_day),
        }
    )
    net_change = F.when(F.col("on_day") == F.col("day"), F.col("change")).otherwise(0)
    backlog = running_totals.filter("applications > 0").withColumn(
        "on_day", F.explode(date_range("day", "until"))
    )
    return backlog.select(
        "on_day", "step_id", "applications", net_change.alias("net_change")
    )


def hiring_path_variants(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the distinct step paths, such as ``701>702>710``, with their frequency and mean duration.

    A path lists each step once, in order of first entry, so its length is bounded by the number of step codes.
    ``with_rework`` counts applications that re-entered a step.
    """
    changes = valid_step_changes(
        open_source(spark, source)["application_state_history"]
    )
    step_visits = changes.groupBy("app_id", "to_step").agg(
        F.min("state_change_date").alias("first_at"),
        F.max("state_change_date").alias("last_at"),
    )
    ordered_steps = F.sort_array(F.collect_list(F.struct("first_at", "to_step")))[
        "to_step"
    ]
    paths = step_visits.groupBy("app_id").agg(
        F.array_join(ordered_steps.cast("array<string>"), ">").alias("path"),
        F.bool_or(F.col("first_at") < F.col("last_at")).alias("reworked"),
        days_between(F.min("first_at"), F.max("last_at")).alias("days"),
    )
    variants = materialize(
        paths.groupBy("path").agg(
            F.count("*").alias("applications"),
            F.count_if("reworked").alias("with_rework"),
            F.avg("days").alias("mean_days"),
        )
    )
    share = F.col("applications") / variants.select(F.sum("applications")).scalar()
    return variants.select(
        "path", "applications", share.alias("share"), "with_rework", "mean_days"
    )
