"""Audits for duplicate or conflicting source records that silently distort the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.sources import SourceLike, open_source


def double_booked_evaluations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find groups of timestamped evaluations that differ only by id. The feedback mart counts every duplicate."""
    evaluations = drop_null_rows(
        open_source(spark, source)["evaluation"], "application_id", "eval_start_time"
    )
    booking_counts = evaluations.groupBy(*evaluations.drop("eval_id").columns).agg(
        F.min("eval_id").alias("first_eval_id"),
        F.max("eval_id").alias("last_eval_id"),
        F.count("*").alias("bookings"),
    )
    return booking_counts.filter("bookings > 1").select(
        "first_eval_id",
        "last_eval_id",
        "bookings",
        "application_id",
        "eval_start_time",
        "applicant_nps",
    )


def seat_holder_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find invalid assignments of seats to applications, which produce an incorrect ``pid`` in the funnel mart.

    ``problem`` is the first match among ``unknown_holder``, ``other_opening``, ``holder_left``
    (rejected or withdrawn) and ``several_seats``.
    """
    tables = open_source(spark, source)
    assigned_seats = drop_null_rows(tables["req_positions"], "application_id")
    holders = (
        assigned_seats.groupBy("application_id")
        .agg(F.count("*").alias("seats_held"))
        .join(
            tables["application"].withColumnRenamed("app_id", "application_id"),
            "application_id",
        )
    )
    problem = (
        F.when(F.isnull("seats_held"), "unknown_holder")
        .when(F.col("opening_id") != F.col("req_id"), "other_opening")
        .when(
            F.col("status_id").isin(
                tables.codes.rejected_status, tables.codes.withdrawn_status
            ),
            "holder_left",
        )
        .when(F.col("seats_held") > 1, "several_seats")
    )
    conflicts = join_dimension(
        assigned_seats, holders, "application_id", spread_by="pos_no", how="left"
    ).filter(problem.isNotNull())
    return conflicts.select(
        "pos_no", "req_id", "application_id", problem.alias("problem")
    )
