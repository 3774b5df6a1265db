"""Marts and approval dates updated incrementally from streams, without full rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.codes import Codes
from hiremarts.functions.times import day_of
from hiremarts.marts import NPS, REJECTED_APLS
from hiremarts.marts.milestones import approvals
from hiremarts.marts.rejected_apls import rejections_with_exits, deduplicate_exits
from hiremarts.operators.conform import conform
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import deduplicate_by_key, drop_null_rows
from hiremarts.sinks import ParquetWarehouse
from hiremarts.sources import Source, SourceLike, open_source
from hiremarts.storage import materialize
from hiremarts.streaming.live import LiveTable, filter_static_tables


def live_nps(
    evaluations: DataFrame, source: SourceLike, warehouse: ParquetWarehouse, schema: str
) -> LiveTable:
    """Maintain the NPS mart from a stream of evaluations by running the mart's build on each micro-batch.

    A redelivered evaluation overwrites its existing row. Duplicates within a batch resolve to the latest record.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(
            deduplicate_by_key(batch_df, [NPS.anchor], ["eval_by_time"])
        )
        tables = filter_static_tables(source, latest_df.select("application_id"))
        table.upsert(
            NPS.build(batch_df.sparkSession, tables.replacing(evaluation=latest_df))
        )

    table = NPS.table(warehouse, schema)
    return LiveTable(table, evaluations, upsert_batch)


def live_rejections(
    exits: DataFrame, source: SourceLike, warehouse: ParquetWarehouse, schema: str
) -> LiveTable:
    """Maintain the rejections mart from a stream of exits.

    Streaming state holds each application's highest-ranked exit so far, so a lower-ranked exit never overwrites it.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        top_exits_df = materialize(batch_df)
        tables = filter_static_tables(
            source,
            top_exits_df.select("app_id"),
            "status_id",
            "last_status_change_date",
        )
        table.upsert(
            conform(
                rejections_with_exits(batch_df.sparkSession, tables, top_exits_df),
                REJECTED_APLS.fields,
            ).rows
        )

    table = REJECTED_APLS.table(warehouse, schema)
    streaming_source = open_source(exits.sparkSession, source).replacing(
        application_exit=exits
    )
    return LiveTable(table, deduplicate_exits(streaming_source), upsert_batch)


def live_position_approvals(
    state_entries: DataFrame,
    warehouse: ParquetWarehouse,
    schema: str,
    codes: Codes = Codes(),
) -> LiveTable:
    """Track the first approval date of each position and its opening from a stream of state entries.

    The opening's date is stored once and joined at read time. When an earlier approval arrives late, it
    therefore updates a single row rather than one for each of the opening's positions.
    """
    first_approvals_df = (
        drop_null_rows(
            approvals(Source(codes, open_state_hist=state_entries)),
            "opening_id",
            "state_enter_date",
        )
        .selectExpr(
            "opening_id",
            "state_enter_date",
            "stack(2, false, position_id, true, 0L) AS (any_seat, seat)",
        )
        .filter(F.isnotnull("seat"))
        .groupBy("opening_id", "any_seat", "seat")
        .agg(day_of(F.min("state_enter_date")).alias("approved_on"))
    )

    def join_opening_approvals(stored_df: DataFrame) -> DataFrame:
        positions_df = (
            stored_df.filter("NOT any_seat")
            .drop("any_seat")
            .toDF("opening_id", "position_id", "pos_approved_on")
        )
        openings_df = stored_df.filter("any_seat").select(
            "opening_id", F.col("approved_on").alias("req_approved_on")
        )
        return join_dimension(
            positions_df, openings_df, "opening_id", spread_by="position_id"
        )

    table = warehouse.table(
        schema,
        "position_approvals",
        first_approvals_df.schema,
        ["opening_id", "any_seat", "seat"],
    )
    return LiveTable(table, first_approvals_df, view=join_opening_approvals)
