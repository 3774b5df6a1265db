"""Position and opening reports: headcount, time to fill, opening scorecards and aging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.ratings import is_rating
from hiremarts.functions.times import (
    calendar_days_between,
    month_number_to_date,
    month_no,
)
from hiremarts.marts import (
    CANDIDATE_MARTS,
    NPS,
    POSITION,
    QUALIFIED_APLS,
    REJECTED_APLS,
    sharing_applications,
)
from hiremarts.marts.eligibility import positions_for_openings
from hiremarts.marts.milestones import position_approvals
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sources import Source, SourceLike, open_source

CUBE_DIMENSIONS = ("org_unit_name", "location_group", "jl_name", "pos_current_step")


def headcount_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count positions for every combination of unit, region, level and status. Null marks a rolled-up dimension."""
    per_opening = (
        POSITION.rows(spark, source)
        .groupBy(*CUBE_DIMENSIONS, "rid")
        .agg(
            F.count("*").alias("positions"),
            F.count("pos_approved_on").alias("approved"),
            F.count("closure_reason").alias("with_closure_reason"),
        )
    )
    return per_opening.cube(*CUBE_DIMENSIONS).agg(
        F.sum("positions").alias("positions"),
        F.count_distinct("rid").alias("openings"),
        F.sum("approved").alias("approved"),
        F.sum("with_closure_reason").alias("with_closure_reason"),
    )


def time_to_fill(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize filled positions and days from approval to joining for each coordinator.

    The exact median keeps one counter per distinct duration, regardless of a coordinator's position count.
    """
    tables = open_source(spark, source)
    hires = QUALIFIED_APLS.rows(spark, tables).filter(
        (F.col("pid") != 0) & F.isnotnull("joining_date")
    )
    latest_joining_dates = hires.groupBy("pid").agg(
        F.max("joining_date").alias("joining_date")
    )
    days_to_fill = calendar_days_between(
        F.coalesce("pos_approved_on", "req_approved_on"), "joining_date"
    )
    positions = POSITION.rows(spark, tables, "coordinator_employee_id").join(
        latest_joining_dates, "pid", "left"
    )
    return (
        positions.withColumn("days", F.when(days_to_fill >= 0, days_to_fill))
        .groupBy("coordinator_employee_id", "ta_spoc_name")
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct("rid").alias("openings"),
            F.count("joining_date").alias("filled"),
            F.count("days").alias("timed"),
            F.avg("days").alias("mean_days"),
            F.median("days").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def opening_scorecard(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize positions, applications, hires, rejections and feedback for every opening in any mart."""
    tables = open_source(spark, source)
    if sum(mart.name not in tables.stored_marts for mart in CANDIDATE_MARTS) > 1:
        tables = sharing_applications(spark, tables)
    positions = POSITION.rows(spark, tables).groupBy("rid")
    applications = QUALIFIED_APLS.rows(spark, tables).groupBy("rid")
    step_rejections = (
        REJECTED_APLS.rows(spark, tables)
        .groupBy("rid", "from_step")
        .count()
        .groupBy("rid")
    )
    feedback = NPS.rows(spark, tables).groupBy("rid")
    rating = F.when(is_rating("nps"), F.col("nps"))
    top_step = F.min(F.struct(-F.col("count"), "from_step"))["from_step"]
    return (
        positions.agg(
            F.count("*").alias("positions"),
            F.min("req_approved_on").alias("req_approved_on"),
        )
        .join(
            applications.agg(
                F.count("*").alias("applications"),
                F.count("joining_date").alias("joined"),
            ),
            "rid",
            "full",
        )
        .join(
            step_rejections.agg(
                F.sum("count").alias("rejections"), top_step.alias("top_rejection_step")
            ),
            "rid",
            "full",
        )
        .join(
            feedback.agg(
                F.count(rating).alias("responses"), F.avg(rating).alias("mean_rating")
            ),
            "rid",
            "full",
        )
        .fillna(0, ["positions", "applications", "joined", "rejections", "responses"])
    )


def open_position_aging(
    spark: SparkSession,
    source: SourceLike,
    start_month: date = date(2023, 2, 1),
    end_month: date = date(2026, 1, 1),
) -> DataFrame:
    """Count approved, unfilled positions by tenant and age band in monthly snapshots.

    Snapshots fall on the first day of each month from ``start_month`` to ``end_month``. Each position is
    exploded into only the months in which it was open, which avoids a cross join with a calendar table.
    """
    first_open_month = F.greatest(
        month_no("pos_approved_at") + 1, month_no(F.lit(start_month))
    )
    last_open_month = F.least(month_no("ended_at"), month_no(F.lit(end_month)))
    age_days = calendar_days_between("pos_approved_at", "snapshot_day")
    age_band = (
        F.when(age_days <= 30, "0-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 180, "91-180")
        .otherwise("181+")
    )
    return (
        _get_position_lifetimes(spark, open_source(spark, source))
        .filter(first_open_month <= last_open_month)
        .withColumn(
            "month_no", F.explode(F.sequence(first_open_month, last_open_month))
        )
        .withColumn("snapshot_day", month_number_to_date("month_no"))
        .groupBy("tenant", "snapshot_day", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct("req_id").alias("openings"),
            F.avg(age_days).alias("mean_age_days"),
        )
    )


def _get_position_lifetimes(spark: SparkSession, tables: Source) -> DataFrame:
    """Return each approved position's first approval time and the earliest end time at or after it, if any."""
    position_key = ["req_id", "pos_no"]
    approvals = position_approvals(spark, tables).filter(F.isnotnull("pos_approved_at"))
    end_events = (
        tables["open_state_hist"]
        .filter(F.col("status_id").isin(*tables.codes.seat_end_statuses))
        .selectExpr("opening_id AS req_id", "position_id AS pos_no", "state_enter_date")
        .distinct()
    )
    first_end_times = (
        join_dimension(
            materialize_if_large(end_events),
            approvals,
            position_key,
            spread_by="state_enter_date",
        )
        .filter(F.col("state_enter_date") >= F.col("pos_approved_at"))
        .groupBy(*position_key)
        .agg(F.min("state_enter_date").alias("ended_at"))
    )
    return (
        positions_for_openings(tables, tables["opening"])
        .join(approvals, position_key)
        .join(first_end_times, position_key, "left")
    )
