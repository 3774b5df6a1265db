"""Grouping and similarity of openings based on shared applicants."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts.eligibility import known_applications
from hiremarts.operators.graph import connected_components
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.operators.similarity import find_similar_sets
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize


def competing_opening_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign each opening to a talent pool: a connected component of openings linked by shared applicants.

    Each of an applicant's openings gets an edge to the one with the lowest ID (``home``). This yields the
    same components as linking every pair, and counts each applicant exactly once.
    """
    tables = open_source(spark, source)
    applications = drop_null_rows(known_applications(tables), "applicant_id")
    applicant_openings = materialize_if_large(
        applications.select("applicant_id", "opening_id").distinct()
    )
    opening_id_ranges = materialize(
        applicant_openings.groupBy("applicant_id").agg(
            F.min("opening_id").alias("home"), F.max("opening_id").alias("farthest")
        )
    )
    multi_opening_applicants = opening_id_ranges.filter("home < farthest")
    edges = join_dimension(
        applicant_openings,
        multi_opening_applicants,
        "applicant_id",
        spread_by="opening_id",
    )
    components = connected_components(edges.select("opening_id", "home")).toDF(
        "opening_id", "group_id"
    )
    applicant_counts = opening_id_ranges.groupBy(F.col("home").alias("opening_id")).agg(
        F.count("*").alias("residents")
    )

    members = materialize(
        tables["opening"]
        .join(components, "opening_id", "left")
        .join(applicant_counts, "opening_id", "left")
        .select(
            "opening_id",
            F.coalesce("group_id", "opening_id").alias("group_id"),
            "residents",
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_openings"),
        F.coalesce(F.sum("residents"), F.lit(0)).alias("group_applicants"),
    )
    with_group_sizes = join_dimension(
        members, group_sizes, "group_id", spread_by="opening_id"
    )
    return with_group_sizes.select(
        "opening_id", "group_id", "group_openings", "group_applicants"
    )


def similar_openings(
    spark: SparkSession,
    source: SourceLike,
    min_jaccard: Fraction = Fraction(1, 5),
    min_applicants: int = 5,
) -> DataFrame:
    """Find all pairs of openings with similar applicant sets, such as reposted or competing requisitions."""
    opening_applicants = open_source(spark, source)["application"].select(
        "opening_id", "applicant_id"
    )
    return find_similar_sets(opening_applicants, min_jaccard, min_applicants).toDF(
        "opening_a", "opening_b", "shared", "jaccard"
    )
