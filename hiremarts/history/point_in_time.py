"""Point-in-time (as-of) lookups at each application's creation time.

Joining on the key and then filtering by time would pair every application with every event for that key.
Instead, applications and events share one timeline per key, and running values are read at the application rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.numbers import divide_truncate
from hiremarts.functions.times import MICROS_PER_DAY, micros_between
from hiremarts.operators.keyed import drop_null_rows, union_by_name
from hiremarts.operators.ordered import (
    PreviousValue,
    RunningTotal,
    with_window_measures,
    slice_hot_groups,
)
from hiremarts.sources import SourceLike, open_source


def opening_status_at_application(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the opening's status as of each application's creation time, and when that status took effect.

    ``was_active`` is false for applications created before approval or after closing, and null if unknown.
    """
    tables = open_source(spark, source)
    status_events = (
        drop_null_rows(
            tables["open_state_hist"], "opening_id", "status_id", "state_enter_date"
        )
        .filter(F.col("position_id") == tables.codes.whole_opening_position)
        .groupBy("opening_id", F.col("state_enter_date").alias("at"))
        .agg(F.max("status_id").alias("status_id"))
        .select("opening_id", "at", F.struct("status_id", "at").alias("entered"))
    )
    applications = tables["application"].select(
        "app_id", "opening_id", F.col("created_date").alias("at")
    )
    has_keys = F.isnotnull("opening_id") & F.isnotnull("at")

    # Status events have a null app_id and sort first, so a status with the same timestamp as an application applies.
    order_cols = ["at", "app_id"]
    timeline = slice_hot_groups(
        union_by_name([status_events, applications.filter(has_keys)]),
        "opening_id",
        order_cols,
    )
    with_status = with_window_measures(
        timeline, ["opening_id"], order_cols, state=PreviousValue("entered")
    ).filter(F.isnotnull("app_id"))
    return union_by_name([with_status, applications.filter(~has_keys)]).select(
        "app_id",
        "opening_id",
        F.col("state.status_id").alias("status_then"),
        F.col("state.at").alias("status_since"),
        F.col("state.status_id")
        .isin(*tables.codes.active_statuses)
        .alias("was_active"),
    )


def reapplications_after_rejection(
    spark: SparkSession,
    source: SourceLike,
    cooling_off: timedelta = timedelta(days=180),
) -> DataFrame:
    """Return applications made within ``cooling_off`` after the applicant was rejected, with the latest rejection."""
    tables = open_source(spark, source)
    rejected_at = F.when(
        F.col("status_id") == tables.codes.rejected_status,
        F.col("last_status_change_date"),
    )
    created_at = F.col("created_date")

    # The cooling-off period excludes its start and includes its end, so applications sort first on ties.
    events = F.array(
        F.struct(created_at.alias("at"), F.lit(0).alias("change")),
        F.struct(rejected_at.alias("at"), F.lit(1).alias("change")),
        F.struct((rejected_at + cooling_off).alias("at"), F.lit(-1).alias("change")),
    )
    # A rejection dated before its own application was created must not count against that application.
    is_self_match = F.coalesce(
        (rejected_at < created_at) & (created_at <= rejected_at + cooling_off),
        F.lit(False),
    )
    timeline = (
        drop_null_rows(tables["application"], "applicant_id")
        .select(
            "app_id",
            "applicant_id",
            "opening_id",
            is_self_match.alias("counts_itself"),
            F.inline(events),
        )
        .filter(F.isnotnull("at"))
        .withColumn("after_arrivals", F.col("change") != 0)
        .withColumn(
            "rejection",
            F.when(F.col("change") == 1, F.struct("app_id", "opening_id", "at")),
        )
    )

    key_cols = ["applicant_id"]
    order_cols = ["at", "after_arrivals", "app_id"]
    sliced = slice_hot_groups(timeline, "applicant_id", order_cols)
    windowed = with_window_measures(
        sliced,
        key_cols,
        order_cols,
        in_force=RunningTotal("change"),
        latest=PreviousValue("rejection"),
    )
    with_superseded = windowed.withColumn(
        "superseded", F.when(F.isnotnull("rejection"), F.col("latest"))
    )
    windowed = with_window_measures(
        with_superseded, key_cols, order_cols, second_latest=PreviousValue("superseded")
    )

    prior_rejection = F.when(
        F.col("latest.app_id") == F.col("app_id"), F.col("second_latest")
    ).otherwise(F.col("latest"))
    recent_rejections = F.col("in_force") - F.col("counts_itself").cast("int")
    return windowed.filter(~F.col("after_arrivals") & (recent_rejections > 0)).select(
        "app_id",
        "applicant_id",
        recent_rejections.alias("recent_rejections"),
        prior_rejection["app_id"].alias("rejected_app_id"),
        divide_truncate(
            micros_between(prior_rejection["at"], "at"), MICROS_PER_DAY
        ).alias("days_since"),
        F.coalesce(
            prior_rejection["opening_id"] == F.col("opening_id"), F.lit(False)
        ).alias("same_opening"),
    )
