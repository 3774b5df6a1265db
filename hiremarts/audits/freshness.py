"""Per-tenant source freshness checks. A refresh still succeeds when an upstream feed has stalled."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.times import days_between, moment
from hiremarts.marts.eligibility import known_applications
from hiremarts.operators.keyed import union_by_name
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sources import SourceLike, open_source
from hiremarts.sources.schemas import PARENT_LINKS
from hiremarts.sources.source import select_parent_keys

EVENT_TIME_COLUMNS = {
    "application": "created_date",
    "open_state_hist": "state_enter_date",
    "application_state_history": "state_change_date",
    "evaluation": "eval_start_time",
}


def source_freshness(
    spark: SparkSession, source: SourceLike, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Return the latest event time up to ``as_of`` and its lag in days, per tenant and event table.

    Both are null if a tenant has no such event, which may indicate a feed that never started.
    """
    tables = open_source(spark, source)
    applications = materialize_if_large(
        known_applications(tables).select("app_id", "tenant")
    )
    parents = {"opening": tables["opening"], "application": applications}

    def get_latest_events(table_name: str) -> DataFrame:
        (parent, join_key), event_time = PARENT_LINKS[table_name], F.col(
            EVENT_TIME_COLUMNS[table_name]
        )
        latest = (
            tables[table_name]
            .filter(event_time <= moment(as_of))
            .groupBy(join_key)
            .agg(F.max(event_time).alias("latest_at"))
        )
        latest_with_tenant = latest.join(
            select_parent_keys(table_name, parents[parent], "tenant"), join_key
        )
        return latest_with_tenant.select(
            "tenant", F.lit(table_name).alias("table_name"), "latest_at"
        )

    expected = (
        tables["opening"]
        .select("tenant")
        .distinct()
        .withColumn("table_name", F.explode(F.lit([*EVENT_TIME_COLUMNS])))
    )
    return (
        union_by_name([expected, *map(get_latest_events, EVENT_TIME_COLUMNS)])
        .groupBy("tenant", "table_name")
        .agg(F.max("latest_at").alias("latest_at"))
        .withColumn("days_behind", days_between("latest_at", moment(as_of)))
    )
