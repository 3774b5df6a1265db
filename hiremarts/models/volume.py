"""Application volume forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.numbers import sum_if
from hiremarts.functions.times import day_of, date_range
from hiremarts.marts.eligibility import known_applications
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize

# Exponential decay factor for the weekly level, applied once per week of age.
_WEEKLY_DECAY = 0.8
# Number of applications at which a tenant's own weekday seasonality has the same weight as the global one.
_PATTERN_PRIOR = 500


def forecast_daily_applications(
    spark: SparkSession,
    source: SourceLike,
    start_date: date = date(2025, 12, 4),
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily application counts per tenant from ``start_date`` onward.

    The forecast is an exponentially smoothed weekly level, distributed over the week by the tenant's weekday
    seasonality. It uses only data from before ``start_date``.
    """
    applications = known_applications(open_source(spark, source))
    daily_counts = materialize(
        applications.groupBy("tenant", day_of("created_date").alias("on_day")).count()
    )
    history = daily_counts.filter(F.col("on_day") < start_date)
    global_counts = dict(
        history.groupBy(F.weekday("on_day")).agg(F.sum("count")).collect()
    )
    global_shares = [
        (global_counts.get(weekday, 0) + 1) / (sum(global_counts.values()) + 7)
        for weekday in range(7)
    ]

    weeks_ago = F.floor((F.datediff(F.lit(start_date), "on_day") - 1) / 7)
    total_weight = (1 - F.pow(_WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (
        1 - _WEEKLY_DECAY
    )
    weekday_shares = (
        (
            sum_if(F.weekday("on_day") == weekday, "count")
            + _PATTERN_PRIOR * global_share
        )
        / (F.sum("count") + _PATTERN_PRIOR)
        for weekday, global_share in enumerate(global_shares)
    )
    tenant_params = history.groupBy("tenant").agg(
        (F.sum(F.col("count") * F.pow(_WEEKLY_DECAY, weeks_ago)) / total_weight).alias(
            "weekly_level"
        ),
        F.array(*weekday_shares).alias("weekday_shares"),
    )

    forecast_dates = date_range(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    forecast = F.col("weekly_level") * F.get("weekday_shares", F.weekday("on_day"))
    return (
        tenant_params.withColumn("on_day", F.explode(forecast_dates))
        .join(daily_counts, ["tenant", "on_day"], "left")
        .select(
            "tenant",
            "on_day",
            F.coalesce("count", F.lit(0)).alias("actual"),
            forecast.alias("forecast"),
        )
    )
