"""Alerts for applications that remain at a non-final step for too long."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.codes import Codes
from hiremarts.functions.times import moment, month_no
from hiremarts.history.stays import valid_step_changes
from hiremarts.operators.keyed import union_by_name
from hiremarts.operators.ordered import (
    NextValue,
    with_window_measures,
    slice_hot_groups,
)
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sinks import ParquetWarehouse
from hiremarts.storage import materialize
from hiremarts.streaming.live import LiveTable, read_affected_rows

_STATE_SCHEMA = "app_id bigint, since timestamp_ntz, step_id bigint, resumed_at timestamp_ntz, stalled boolean"


def live_stalled_applications(
    changes: DataFrame,
    warehouse: ParquetWarehouse,
    schema: str,
    patience: timedelta = timedelta(days=14),
    codes: Codes = Codes(),
) -> LiveTable:
    """Emit one alert per interval at a non-final step that exceeds the ``patience`` timeout, with its end time.

    Every interval is stored with a ``stalled`` flag, so a late row can shorten one and retract its alert. Timeouts
    use the maximum event time seen, never processing time. Each micro-batch recomputes an application's
    intervals only from its earliest new row onward, and raises alerts for those that have newly timed out.
    Open intervals are stored separately, and all rows are sorted by month and application to minimize reads.
    """
    key_cols = ["app_id", "since"]
    order_cols = [F.isnull("resumed_at"), month_no("since"), *key_cols]
    table = warehouse.table(
        schema,
        "stalled_applications",
        StructType.fromDDL(_STATE_SCHEMA),
        key_cols,
        order_cols,
    )

    def is_stalled(stream_time: datetime) -> Column:
        interval_end = F.coalesce("resumed_at", moment(stream_time))
        return ~F.col("step_id").isin(*codes.final_steps) & (
            interval_end > F.col("since") + patience
        )

    def is_affected(earliest: Column, latest: Column) -> Column:
        return F.isnull("resumed_at") | (F.col("resumed_at") >= earliest)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        renamed_df = valid_step_changes(batch_df).selectExpr(
            "app_id", "state_change_date AS since", "to_step AS step_id"
        )
        incoming_df = materialize(renamed_df)
        batch_max_time = incoming_df.agg(F.max("since")).first()[0]
        if batch_max_time is None:
            return
        prev_stream_time = datetime.fromisoformat(
            table.version().note.get("clock", batch_max_time.isoformat())
        )
        stream_time = max(batch_max_time, prev_stream_time)

        timeout_candidates_df = table.read(
            F.col("since").between(
                moment(prev_stream_time) - patience, moment(stream_time) - patience
            )
        )
        newly_stalled_df = timeout_candidates_df.filter(
            F.isnull("resumed_at") & ~F.col("stalled") & is_stalled(stream_time)
        )
        # Deduplicate events by application and timestamp, keeping the highest step ID.
        grouped_events = union_by_name(
            [
                incoming_df,
                newly_stalled_df,
                read_affected_rows(table, incoming_df, is_affected),
            ]
        ).groupBy(*key_cols)
        steps_df = materialize_if_large(
            grouped_events.agg(F.max("step_id").alias("step_id"))
        )
        sliced_df = slice_hot_groups(steps_df, "app_id", ["since"])
        intervals_df = with_window_measures(
            sliced_df, ["app_id"], ["since"], resumed_at=NextValue("since")
        )
        table.upsert(
            intervals_df.withColumn("stalled", is_stalled(stream_time)),
            note={"clock": stream_time.isoformat()},
        )

    def select_alerts(stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("stalled").select(
            "app_id", F.col("since").alias("stalled_since"), "step_id", "resumed_at"
        )

    return LiveTable(table, changes, upsert_batch, select_alerts)
