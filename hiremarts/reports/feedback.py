"""Net promoter scores and ratings from the feedback mart."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.numbers import sum_if
from hiremarts.functions.ratings import (
    is_detractor,
    is_passive,
    is_promoter,
    is_rating,
    net_promoter_score,
)
from hiremarts.functions.times import month_start
from hiremarts.marts import NPS, QUALIFIED_APLS, REJECTED_APLS
from hiremarts.sources import SourceLike, open_source


def nps_by_step_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the net promoter score per tenant, hiring step and month."""
    month = month_start("submitted_on").alias("month_start")
    counts = (
        _get_dated_responses(spark, source, "tenant")
        .groupBy("tenant", "associated_step", month)
        .agg(*_nps_count_aggregates())
    )
    return counts.withColumn(
        "score", net_promoter_score("promoters", "detractors", "responses")
    )


def nps_rolling_by_unit(
    spark: SparkSession, source: SourceLike, window_days: int = 90
) -> DataFrame:
    """Compute each business unit's NPS over the trailing ``window_days`` and over the preceding period.

    The windows run over daily aggregates, so large units do not cause partition skew.
    """
    responses = _get_dated_responses(spark, source, "bu_id").filter(
        F.isnotnull("bu_id")
    )
    daily_counts = responses.groupBy(
        "bu_id", F.col("submitted_on").alias("on_day")
    ).agg(*_nps_count_aggregates())
    unit_window = Window.partitionBy("bu_id").orderBy(F.unix_date("on_day"))
    current_window = unit_window.rangeBetween(1 - window_days, 0)
    previous_window = unit_window.rangeBetween(1 - 2 * window_days, -window_days)
    score, previous_score = (
        net_promoter_score(
            *(
                F.sum(name).over(window)
                for name in ("promoters", "detractors", "responses")
            )
        )
        for window in (current_window, previous_window)
    )
    return daily_counts.select(
        "bu_id",
        "on_day",
        F.sum("responses").over(current_window).alias("responses"),
        score.alias("score"),
        previous_score.alias("previous_score"),
    )


def nps_by_outcome(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute response rates and mean ratings per hiring step and outcome (rejected, joined or other)."""
    tables = open_source(spark, source)
    rejected = REJECTED_APLS.rows(spark, tables).select(
        "apl_id", F.lit("rejected").alias("rejected")
    )
    hires = QUALIFIED_APLS.rows(spark, tables).filter(F.isnotnull("joining_date"))
    per_application = (
        NPS.rows(spark, tables)
        .groupBy("apl_id", "associated_step")
        .agg(
            F.count("*").alias("evaluations"),
            F.count_if(is_rating("nps")).alias("responses"),
            sum_if(is_rating("nps"), "nps").alias("points"),
        )
        .join(rejected, "apl_id", "left")
        .join(hires.select("apl_id", F.lit("joined").alias("joined")), "apl_id", "left")
    )
    outcome = F.coalesce("rejected", "joined", F.lit("other")).alias("outcome")
    return per_application.groupBy("associated_step", outcome).agg(
        F.sum("evaluations").alias("evaluations"),
        F.count("*").alias("applications"),
        F.sum("responses").alias("responses"),
        (F.sum("responses") / F.sum("evaluations")).alias("response_rate"),
        F.try_divide(F.sum("points"), F.sum("responses")).alias("mean_rating"),
    )


def _get_dated_responses(
    spark: SparkSession, source: SourceLike, opening_column: str
) -> DataFrame:
    return NPS.rows(spark, source, opening_column).filter(
        F.isnotnull("submitted_on") & is_rating("nps")
    )


def _nps_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("responses"),
        F.count_if(is_promoter("nps")).alias("promoters"),
        F.count_if(is_passive("nps")).alias("passives"),
        F.count_if(is_detractor("nps")).alias("detractors"),
    ]
