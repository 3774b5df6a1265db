"""Streaming aggregations. Each micro-batch upserts only the rows it changed.

No watermark is set, because source rows can arrive months late and must still be counted. State therefore grows
with the number of keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.codes import Codes
from hiremarts.functions.ratings import (
    is_detractor,
    is_promoter,
    is_rating,
    net_promoter_score,
)
from hiremarts.functions.times import day_of
from hiremarts.history.stays import valid_step_changes
from hiremarts.marts.eligibility import reportable_applications
from hiremarts.marts.milestones import is_qualifying
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import union_by_name
from hiremarts.sinks import ParquetWarehouse
from hiremarts.sources import SourceLike
from hiremarts.storage import materialize
from hiremarts.streaming.live import LiveTable, filter_static_tables

_WINDOW_WEEKS = 4
_SCORE_SCHEMA = "tenant string, window_start date, responses long, promoters long, detractors long, score double"


def live_current_steps(
    changes: DataFrame, warehouse: ParquetWarehouse, schema: str, codes: Codes = Codes()
) -> LiveTable:
    """Track each application's current step and latest qualifying time. Step changes may arrive out of order."""
    by_application = valid_step_changes(changes).groupBy("app_id")
    current_steps_df = by_application.agg(
        F.max(F.struct("state_change_date", "to_step"))["to_step"].alias(
            "current_step"
        ),
        F.max("state_change_date").alias("changed_at"),
        F.min("state_change_date").alias("first_seen_at"),
        F.max(F.when(is_qualifying(codes), F.col("state_change_date"))).alias(
            "qualified_at"
        ),
    )
    return LiveTable(
        warehouse.table(schema, "current_steps", current_steps_df.schema, ["app_id"]),
        current_steps_df,
    )


def live_daily_transitions(
    changes: DataFrame, warehouse: ParquetWarehouse, schema: str, codes: Codes = Codes()
) -> LiveTable:
    """Count step changes per day and step, deduplicating redelivered rows and including late arrivals."""
    counts_df = (
        valid_step_changes(changes)
        .dropDuplicates()
        .groupBy(day_of("state_change_date").alias("on_day"), "to_step")
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(is_qualifying(codes)).alias("qualifying"),
        )
    )
    return LiveTable(
        warehouse.table(
            schema, "daily_transitions", counts_df.schema, ["on_day", "to_step"]
        ),
        counts_df,
    )


def live_sliding_nps(
    evaluations: DataFrame, source: SourceLike, warehouse: ParquetWarehouse, schema: str
) -> LiveTable:
    """Compute each tenant's net promoter score over four-week sliding windows that start every Monday.

    Each micro-batch is pre-aggregated by application and week before joining the static tables, so a high-volume
    application does not skew the join. The batch's counts are then added to the stored totals.
    """
    key_cols = ["tenant", "window_start"]
    table = warehouse.table(
        schema, "sliding_nps", StructType.fromDDL(_SCORE_SCHEMA), key_cols
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("responses", "promoters", "detractors")
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adding counts is not idempotent, so commit the batch ID with the rows and skip replayed batches.
        if table.version().note.get("batch_no") == batch_id:
            return
        weekly_df = materialize(_aggregate_weekly_responses(batch_df))
        applications_df = reportable_applications(
            batch_df.sparkSession,
            filter_static_tables(source, weekly_df.select("app_id")),
        )
        window_starts = F.explode(
            F.array(
                *(F.date_sub("monday", 7 * weeks) for weeks in range(_WINDOW_WEEKS))
            )
        )
        windowed_df = join_dimension(
            weekly_df, applications_df, "app_id", spread_by="monday"
        ).withColumn("window_start", window_starts)
        increments_df = materialize(windowed_df.groupBy(*key_cols).agg(*sum_exprs))
        totals_df = (
            union_by_name(
                [increments_df, table.read().join(increments_df, key_cols, "left_semi")]
            )
            .groupBy(*key_cols)
            .agg(*sum_exprs)
        )
        score = net_promoter_score("promoters", "detractors", "responses")
        table.upsert(totals_df.withColumn("score", score), note={"batch_no": batch_id})

    return LiveTable(table, evaluations, upsert_batch)


def _aggregate_weekly_responses(evaluations: DataFrame) -> DataFrame:
    day = day_of("eval_by_time")
    return (
        evaluations.filter(is_rating("applicant_nps") & F.isnotnull("eval_by_time"))
        .groupBy(
            F.col("application_id").alias("app_id"),
            F.date_sub(day, F.weekday(day)).alias("monday"),
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_promoter("applicant_nps")).alias("promoters"),
            F.count_if(is_detractor("applicant_nps")).alias("detractors"),
        )
    )
