"""Sessionize activity per opening to identify bursts such as a screening meeting or a bulk rejection.

Spark's built-in session windows either drop late rows or rewrite every session on each micro-batch, and they
process each opening in a single task. Here, sessions are stored sorted by month and opening, and each
micro-batch reads only those it can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.functions.times import month_no, period_index
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows, union_by_name
from hiremarts.operators.ordered import (
    PrecedingMax,
    PreviousValue,
    with_window_measures,
    slice_hot_groups,
)
from hiremarts.operators.skew import find_hot_keys, materialize_if_large
from hiremarts.sinks import ParquetTable, ParquetWarehouse
from hiremarts.sources import Source, SourceLike, open_source
from hiremarts.storage import materialize
from hiremarts.streaming.live import (
    LiveTable,
    get_batch_applications,
    read_affected_rows,
)

_STATE_SCHEMA = "opening_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, changes bigint, rejections bigint"


def live_opening_sessions(
    changes: DataFrame,
    source: SourceLike,
    warehouse: ParquetWarehouse,
    schema: str,
    gap: timedelta = timedelta(minutes=30),
) -> LiveTable:
    """Group each opening's step changes into sessions, with consecutive changes at most ``gap`` apart.

    A late row may merge two sessions. The superseded one is stored as a zero-count tombstone, hidden from readers.
    """
    key_cols = ["opening_id", "session_start"]
    order_cols = [month_no("session_end"), *key_cols]
    table = warehouse.table(
        schema,
        "opening_sessions",
        StructType.fromDDL(_STATE_SCHEMA),
        key_cols,
        order_cols,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adding counts is not idempotent, so commit the batch ID with the rows and skip replayed batches.
        if table.version().note.get("batch_no") == batch_id:
            return
        partial_sessions_df = _preaggregate_sessions(
            batch_df, open_source(batch_df.sparkSession, source), gap
        )
        table.upsert(
            _merge_sessions(partial_sessions_df, table, gap),
            note={"batch_no": batch_id},
        )

    return LiveTable(
        table, changes, upsert_batch, lambda stored_df: stored_df.filter("changes > 0")
    )


def _preaggregate_sessions(
    batch_df: DataFrame, tables: Source, gap: timedelta
) -> DataFrame:
    """Convert a micro-batch into partial sessions, most containing a single event.

    An opening's events in the same ``gap``-sized time bucket always share a session, so hot keys are pre-aggregated
    by bucket. For other openings, this would add a shuffle and barely reduce the row count.
    """
    is_rejection = (
        F.col("to_step").eqNullSafe(tables.codes.rejected_step).alias("is_rejection")
    )
    changes = drop_null_rows(batch_df, "app_id", "state_change_date").select(
        "app_id", "state_change_date", is_rejection
    )
    applications_df = drop_null_rows(
        get_batch_applications(tables, changes.select("app_id")), "opening_id"
    )
    events_df = materialize(
        join_dimension(changes, applications_df, "app_id").drop("app_id")
    )
    event_sessions_df = events_df.select(
        "opening_id",
        F.col("state_change_date").alias("session_start"),
        F.col("state_change_date").alias("session_end"),
        F.lit(1).cast("long").alias("changes"),
        F.col("is_rejection").cast("long").alias("rejections"),
    )
    hot_keys = find_hot_keys(events_df, F.col("opening_id"))
    if not hot_keys:
        return event_sessions_df
    is_hot_key = F.col("opening_id").isin(hot_keys)
    min_start = F.min("session_start").alias("session_start")
    aggregated_df = (
        event_sessions_df.filter(is_hot_key)
        .groupBy("opening_id", period_index("session_start", gap))
        .agg(min_start, *_session_aggregates())
    )
    return union_by_name(
        [
            event_sessions_df.filter(~is_hot_key),
            aggregated_df.select(*event_sessions_df.columns),
        ]
    )


def _merge_sessions(
    partial_sessions_df: DataFrame, table: ParquetTable, gap: timedelta
) -> DataFrame:
    def is_merge_candidate(earliest: Column, latest: Column) -> Column:
        # The last partial session may end up to one gap after its start and merge with a session one gap later.
        return (F.col("session_end") >= earliest - gap) & (
            F.col("session_start") <= latest + 2 * gap
        )

    affected_df = materialize_if_large(
        read_affected_rows(table, partial_sessions_df, is_merge_candidate).filter(
            "changes > 0"
        )
    )
    stored_df = affected_df.withColumn("is_stored", F.lit(True))

    partition_cols = ["opening_id"]
    order_cols = ["session_start", "is_stored"]
    intervals_df = slice_hot_groups(
        union_by_name([partial_sessions_df, stored_df]), "opening_id", order_cols
    )
    intervals_df = with_window_measures(
        intervals_df,
        partition_cols,
        order_cols,
        active_until=PrecedingMax("session_end"),
    )
    is_new_session = F.isnull("active_until") | (
        F.col("session_start") > F.col("active_until") + gap
    )
    intervals_df = intervals_df.withColumn(
        "opened_at", F.when(is_new_session, F.col("session_start"))
    )
    intervals_df = with_window_measures(
        intervals_df,
        partition_cols,
        order_cols,
        last_opened_at=PreviousValue("opened_at"),
    )

    # Each interval adds to its merged session. Stored ones also emit a zero-count row, a tombstone if superseded.
    contribution_sql = "coalesce(opened_at, last_opened_at), changes, rejections"
    tombstone_sql = "if(is_stored, session_start, NULL), 0L, 0L"
    contributions_df = intervals_df.selectExpr(
        "opening_id",
        "session_end",
        f"stack(2, {contribution_sql}, {tombstone_sql}) AS (session_start, changes, rejections)",
    )
    return (
        drop_null_rows(contributions_df, "session_start")
        .groupBy("opening_id", "session_start")
        .agg(*_session_aggregates())
    )


def _session_aggregates() -> list[Column]:
    return [
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in ("changes", "rejections")),
    ]
