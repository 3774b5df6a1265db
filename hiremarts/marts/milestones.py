"""Milestone timestamps for openings, positions and applications, and the stage durations between them.

Each history table is aggregated to one row per entity before joining, so very long histories are reduced
map-side and never cause join fan-out.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.codes import Codes
from hiremarts.functions.times import elapsed_millis, elapsed_millis_of_rounded_ends
from hiremarts.operators.joins import join_dimension
from hiremarts.sources import Source, SourceLike, open_source


class Stage(NamedTuple):
    start: str
    end: str
    clock: Callable[[str, str], Column]

    def millis(self) -> Column:
        return self.clock(self.start, self.end)


# The funnel mart's six durations. Unknown and negative durations are reported as 0, so exclude zeros from
# averages. Note the start/end order: tts is positive only for applications created before the opening was
# approved, and tte only if an evaluation started before the application qualified.
STAGES = {
    "tts": Stage("created_date", "approved_at", elapsed_millis),
    "ttq": Stage("created_date", "last_qualified_at", elapsed_millis),
    "tte": Stage("first_eval_at", "last_qualified_at", elapsed_millis),
    "tto": Stage("last_eval_at", "offer_released_date", elapsed_millis),
    "ttob": Stage(
        "offer_released_date", "offer_acceptance_date", elapsed_millis_of_rounded_ends
    ),
    "ttj": Stage(
        "offer_acceptance_date", "joined_date", elapsed_millis_of_rounded_ends
    ),
}


def is_qualifying(codes: Codes) -> Column:
    """Return a predicate matching transitions from applied to qualified."""
    return (F.col("from_step") == codes.applied_step) & (
        F.col("to_step") == codes.qualified_step
    )


def is_started_evaluation(codes: Codes) -> Column:
    return F.col("status_id").isin(*codes.started_evaluation_statuses)


def approvals(tables: Source) -> DataFrame:
    return tables["open_state_hist"].filter(
        F.col("status_id") == tables.codes.approved_status
    )


def requisition_approvals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each opening's earliest approval time, at either the opening or the position level."""
    by_opening = approvals(open_source(spark, source)).groupBy(
        F.col("opening_id").alias("req_id")
    )
    return by_opening.agg(F.min("state_enter_date").alias("req_approved_at"))


def position_approvals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the earliest approval time and the count of distinct approval times per opening and position."""
    position_key = F.col("opening_id").alias("req_id"), F.col("position_id").alias(
        "pos_no"
    )
    by_position = approvals(open_source(spark, source)).groupBy(*position_key)
    return by_position.agg(
        F.min("state_enter_date").alias("pos_approved_at"),
        F.count_distinct("state_enter_date").alias("pos_approvals"),
    )


def opening_level_approvals(tables: Source) -> DataFrame:
    """Return each opening's earliest approval time, ignoring position-level approvals."""
    opening_approvals = approvals(tables).filter(
        F.col("position_id") == tables.codes.whole_opening_position
    )
    return opening_approvals.groupBy("opening_id").agg(
        F.min("state_enter_date").alias("approved_at")
    )


def qualifying_transitions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the state transitions from applied to qualified."""
    tables = open_source(spark, source)
    return tables["application_state_history"].filter(is_qualifying(tables.codes))


def qualifying_times(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the first and last qualification times for each application that ever qualified."""
    by_application = qualifying_transitions(spark, source).groupBy("app_id")
    return by_application.agg(
        F.min("state_change_date").alias("first_qualified_at"),
        F.max("state_change_date").alias("last_qualified_at"),
    )


def evaluation_spans(tables: Source) -> DataFrame:
    """Return each application's earliest evaluation start, latest evaluation end and evaluation count.

    The start considers only scheduled or completed evaluations; the end and the count include all statuses.
    """
    by_application = tables["evaluation"].groupBy(
        F.col("application_id").alias("app_id")
    )
    return by_application.agg(
        F.min(
            F.when(is_started_evaluation(tables.codes), F.col("eval_start_time"))
        ).alias("first_eval_at"),
        F.max("eval_by_time").alias("last_eval_at"),
        F.count("*").alias("evaluations"),
    )


def held_positions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the highest position number for each application that is assigned to a position."""
    assigned_positions = open_source(spark, source)["req_positions"].filter(
        F.isnotnull("application_id")
    )
    return assigned_positions.groupBy(F.col("application_id").alias("app_id")).agg(
        F.max("pos_no").alias("pid")
    )


def with_application_milestones(
    spark: SparkSession, tables: Source, applications: DataFrame
) -> DataFrame:
    """Add each application's qualification and evaluation times. Both joins share one shuffle."""
    with_qualifying_times = applications.join(
        qualifying_times(spark, tables), "app_id", "left"
    )
    return with_qualifying_times.join(evaluation_spans(tables), "app_id", "left")


def with_qualified_flag(
    spark: SparkSession, tables: Source, applications: DataFrame
) -> DataFrame:
    """Add a ``qualified`` flag indicating whether the application ever moved from applied to qualified."""
    qualified = qualifying_times(spark, tables).select(
        "app_id", F.lit(True).alias("qualified")
    )
    return applications.join(qualified, "app_id", "left").withColumn(
        "qualified", F.isnotnull("qualified")
    )


def application_milestones(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application's milestone times. Unknown times stay null, whereas the funnel mart reports zeros."""
    return _applications_with_milestones(spark, open_source(spark, source)).select(
        "app_id",
        "approved_at",
        "first_qualified_at",
        "last_qualified_at",
        "first_eval_at",
        "last_eval_at",
        F.coalesce("evaluations", F.lit(0)).alias("evaluations"),
    )


def funnel_durations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the six stage durations in milliseconds, including for applications to closed or confidential openings."""
    durations = (stage.millis().alias(name) for name, stage in STAGES.items())
    return _applications_with_milestones(spark, open_source(spark, source)).select(
        "app_id", *durations
    )


def approval_dates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each position with the three approval times used by the marts, which can all differ.

    These are the earliest approval at any level of the opening, at the opening level, and of the position itself.
    """
    tables = open_source(spark, source)
    opening_approvals = opening_level_approvals(tables).toDF(
        "req_id", "whole_approved_at"
    )
    per_opening = requisition_approvals(spark, tables).join(
        opening_approvals, "req_id", "left"
    )
    return (
        join_dimension(
            tables["req_positions"],
            per_opening,
            "req_id",
            spread_by="pos_no",
            how="left",
        )
        .join(position_approvals(spark, tables), ["req_id", "pos_no"], "left")
        .select(
            "pos_no",
            "req_id",
            "req_approved_at",
            "whole_approved_at",
            "pos_approved_at",
            F.coalesce("pos_approvals", F.lit(0)).alias("pos_approvals"),
        )
    )


def _applications_with_milestones(spark: SparkSession, tables: Source) -> DataFrame:
    opening_approvals = opening_level_approvals(tables)
    applications = join_dimension(
        tables["application"],
        opening_approvals,
        "opening_id",
        spread_by="app_id",
        how="left",
    )
    return with_application_milestones(spark, tables, applications)
