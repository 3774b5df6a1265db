"""Sourcing reports: source effectiveness, stage durations and adverse impact analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.text import normalize_label
from hiremarts.functions.times import MILLIS_PER_DAY
from hiremarts.marts import QUALIFIED_APLS
from hiremarts.marts.milestones import STAGES
from hiremarts.operators.selection import compute_exact_percentiles
from hiremarts.sources import SourceLike
from hiremarts.storage import materialize


def source_effectiveness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute hires and mean time to qualify per source, with category subtotals and a grand total."""
    per_opening = (
        QUALIFIED_APLS.rows(spark, source)
        .groupBy("src_cat", "src", "rid")
        .agg(
            F.count("*").alias("applications"),
            F.count_if(F.col("pid") != 0).alias("placed"),
            F.count("joining_date").alias("joined"),
            F.count_if(F.col("ttq") > 0).alias("timed"),
            F.sum(F.col("ttq").cast("double")).alias("ttq"),
        )
    )
    grain = (
        F.when(F.grouping("src_cat") == 1, "total")
        .when(F.grouping("src") == 1, "category")
        .otherwise("source")
    )
    totals = per_opening.rollup("src_cat", "src").agg(
        grain.alias("grain"),
        F.sum("applications").alias("applications"),
        F.count_distinct("rid").alias("openings"),
        F.sum("placed").alias("placed"),
        F.sum("joined").alias("joined"),
        (F.sum("joined") / F.sum("applications")).alias("join_rate"),
        (F.try_divide(F.sum("ttq"), F.sum("timed")) / MILLIS_PER_DAY).alias(
            "mean_ttq_days"
        ),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def top_sources_per_opening(
    spark: SparkSession, source: SourceLike, top: int = 3
) -> DataFrame:
    """Return each opening's top sources, ranked by hires and then volume, with their share of its applications."""
    opening_window = Window.partitionBy("rid")
    rank = F.row_number().over(
        opening_window.orderBy(F.desc("joined"), F.desc("applications"), "src")
    )
    share = F.col("applications") / F.sum("applications").over(opening_window)
    return (
        QUALIFIED_APLS.rows(spark, source)
        .groupBy("rid", "src")
        .agg(
            F.count("*").alias("applications"), F.count("joining_date").alias("joined")
        )
        .select(
            "rid",
            rank.cast("long").alias("source_rank"),
            "src",
            "applications",
            "joined",
            share.alias("share"),
        )
        .filter(F.col("source_rank") <= top)
    )


def stage_duration_percentiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the exact median and 90th percentile duration per stage and source category, excluding zeros."""
    stages = QUALIFIED_APLS.rows(spark, source).select("src_cat", *STAGES)
    durations = (
        materialize(stages)
        .unpivot("src_cat", list(STAGES), "measure", "millis")
        .filter("millis > 0")
    )
    group_keys = ["src_cat", "measure"]
    percentiles = {"p50_ms": Fraction(1, 2), "p90_ms": Fraction(9, 10)}
    stats = compute_exact_percentiles(
        durations,
        group_keys,
        "millis",
        percentiles,
        summary_as=("value_count", "max_ms", "mean_ms"),
    )
    return stats.select(
        *group_keys, "value_count", "p50_ms", "p90_ms", "max_ms", "mean_ms"
    )


def gender_selection_rates(
    spark: SparkSession, source: SourceLike, least_group: int = 30
) -> DataFrame:
    """Compute hire rates by gender within each tenant and job level.

    ``impact_ratio`` is a group's rate divided by the highest rate. Groups with an unknown gender or fewer
    than ``least_group`` applications are returned with a null ratio and never used as the reference group.
    """
    gender = F.coalesce(
        F.nullif(normalize_label("gender"), F.lit("")), F.lit("unknown")
    )
    rates = (
        QUALIFIED_APLS.rows(spark, source, "tenant", "jl_id")
        .filter(F.isnotnull("jl_id"))
        .withColumn("gender_group", gender)
        .groupBy("tenant", "jl_id", "gender_group")
        .agg(
            F.count("*").alias("applications"), F.count("joining_date").alias("joined")
        )
        .withColumn("join_rate", F.col("joined") / F.col("applications"))
    )
    is_comparable = (F.col("applications") >= least_group) & (
        F.col("gender_group") != "unknown"
    )
    comparable_rate = F.when(is_comparable, F.col("join_rate"))
    max_rate = F.max(comparable_rate).over(Window.partitionBy("tenant", "jl_id"))
    return rates.withColumn("impact_ratio", F.try_divide(comparable_rate, max_rate))
