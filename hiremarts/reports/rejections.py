"""Rejection reports: Pareto analysis of reasons and a stratified sample for manual audit."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.text import normalize_label
from hiremarts.marts import REJECTED_APLS
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.ordered import rank_rows
from hiremarts.operators.selection import sample_by_digest
from hiremarts.sources import SourceLike
from hiremarts.storage import materialize


def rejection_reason_pareto(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank each step's rejection reasons by descending frequency, with their share and cumulative share.

    Reasons may be free text, so a step can have nearly as many reasons as rejections. The window therefore
    runs over the few tiers of equally frequent reasons, and ties within a tier are ranked by a sort.
    """
    grouped_by_reason = REJECTED_APLS.rows(spark, source).groupBy(
        "from_step", normalize_label("rejection_reason").alias("reason")
    )
    tier_key = ["from_step", "rejections"]
    ranked_reasons = rank_rows(
        grouped_by_reason.agg(F.count("*").alias("rejections")),
        tier_key,
        ["reason"],
        "place",
    )

    step_window = Window.partitionBy("from_step")
    preceding_window = step_window.orderBy(F.desc("rejections")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tier_rejections = F.col("count") * F.col("rejections")
    tiers = ranked_reasons.groupBy(*tier_key).count()
    tiers = tiers.select(
        *tier_key,
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
            "reasons_before"
        ),
        F.coalesce(F.sum(tier_rejections).over(preceding_window), F.lit(0)).alias(
            "rejections_before"
        ),
        F.sum(tier_rejections).over(step_window).alias("total"),
    )
    return join_dimension(ranked_reasons, tiers, tier_key, spread_by="place").select(
        "from_step",
        "reason",
        "rejections",
        (F.col("reasons_before") + F.col("place")).alias("reason_rank"),
        (F.col("rejections") / F.col("total")).alias("share"),
        (
            (F.col("rejections_before") + F.col("place") * F.col("rejections"))
            / F.col("total")
        ).alias("running_share"),
    )


def rejection_audit_sample(
    spark: SparkSession, source: SourceLike, share: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Return a reproducible, weighted audit sample of rejections, stratified by tenant and step."""
    rejections = materialize(
        REJECTED_APLS.rows(spark, source, "tenant").drop("rid", "rejection_code")
    )
    sample = sample_by_digest(rejections, ["tenant", "from_step"], "apl_id", share)
    return sample.select(
        "apl_id",
        "tenant",
        "from_step",
        "rejection_reason",
        "rejected_on",
        "stratum_size",
        "weight",
    )
