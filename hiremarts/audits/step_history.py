"""Checks that an application's step history is complete and consistent with the application record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.history.stays import valid_step_changes, changes_with_measures
from hiremarts.operators.keyed import deduplicate_by_key
from hiremarts.operators.ordered import PreviousValue
from hiremarts.sources import SourceLike, open_source


def step_history_breaks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find applications where ``from_step`` differs from the previous ``to_step`` (missing or out-of-order rows)."""
    changes = changes_with_measures(
        open_source(spark, source), step_before=PreviousValue("to_step")
    )
    is_break = F.isnotnull("step_before") & ~F.col("from_step").eqNullSafe(
        F.col("step_before")
    )
    break_time = F.when(is_break, F.col("state_change_date"))
    break_stats = changes.groupBy("app_id").agg(
        F.count("*").alias("transitions"),
        F.count(break_time).alias("breaks"),
        F.min(break_time).alias("first_break_at"),
        F.max(break_time).alias("last_break_at"),
    )
    return break_stats.filter("breaks > 0")


def current_step_mismatches(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find applications with no history, no current step, or a step that differs from the latest history record."""
    tables = open_source(spark, source)
    changes = valid_step_changes(tables["application_state_history"]).select(
        "app_id", "to_step", "state_change_date"
    )
    latest = deduplicate_by_key(changes, ["app_id"], ["state_change_date"]).toDF(
        "app_id", "history_step", "history_at"
    )
    problem = (
        F.when(F.isnull("history_step"), "no_history")
        .when(F.isnull("step_id"), "no_step")
        .when(F.col("step_id") != F.col("history_step"), "differs")
    )
    mismatches = (
        tables["application"].join(latest, "app_id", "left").filter(problem.isNotNull())
    )
    return mismatches.select(
        "app_id", problem.alias("problem"), "step_id", "history_step", "history_at"
    )
