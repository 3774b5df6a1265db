"""Eligibility filters that select the rows each mart refreshes. The four rules differ intentionally.

==============  ==============  ==============  ====================
Mart            Active opening  Public opening  Rejected application
==============  ==============  ==============  ====================
nps             yes             yes
position        yes
qualified_apls  yes             yes
rejected_apls                   yes             yes
==============  ==============  ==============  ====================

Rows retain their opening's columns so downstream steps can skip that join; Spark prunes unused columns.
Pass ``keep`` to a key query to include some of them, such as the tenant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.operators.joins import join_dimension
from hiremarts.sources import Source, SourceLike, open_source

PUBLIC_APPLICATIONS = "public_applications"

_IS_PUBLIC = "confidential = false"


def active_openings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return openings that are approved, open or on hold."""
    tables = open_source(spark, source)
    return tables["opening"].filter(
        F.col("status_id").isin(*tables.codes.active_statuses)
    )


def public_openings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return non-confidential openings. A null flag is treated as confidential."""
    return open_source(spark, source)["opening"].filter(_IS_PUBLIC)


def reportable_openings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return openings that are both active and public."""
    return active_openings(spark, source).filter(_IS_PUBLIC)


def applications_for_openings(
    tables: Source, openings: DataFrame, enriched: DataFrame | None = None
) -> DataFrame:
    """Inner join applications to ``openings``, adding the opening columns.

    Pass ``enriched`` to replace the application table when columns must be derived before the join.
    """
    base_df = tables["application"]
    openings = openings.withColumnRenamed("status_id", "opening_status_id")
    return join_dimension(
        base_df if enriched is None else enriched,
        openings,
        "opening_id",
        spread_by="app_id",
        keys_like=base_df,
    )


def known_applications(tables: Source) -> DataFrame:
    """Inner join applications to all openings, regardless of status, adding the opening columns."""
    return applications_for_openings(tables, tables["opening"])


def positions_for_openings(tables: Source, openings: DataFrame) -> DataFrame:
    """Inner join positions to ``openings``, adding the opening columns."""
    openings = openings.withColumnRenamed("opening_id", "req_id")
    return join_dimension(
        tables["req_positions"], openings, "req_id", spread_by="pos_no"
    )


def evaluations_for_applications(tables: Source, applications: DataFrame) -> DataFrame:
    """Inner join evaluations to ``applications``, adding the application columns."""
    applications = applications.withColumnsRenamed(
        {"app_id": "application_id", "status_id": "application_status_id"}
    )
    return join_dimension(
        tables["evaluation"], applications, "application_id", spread_by="eval_id"
    )


def public_applications(spark: SparkSession, tables: Source) -> DataFrame:
    """Return applications to public openings, with the opening columns. Three marts share this input."""
    if PUBLIC_APPLICATIONS in tables.shared_steps:
        return tables.shared_steps[PUBLIC_APPLICATIONS]
    return applications_for_openings(tables, public_openings(spark, tables))


def reportable_applications(spark: SparkSession, tables: Source) -> DataFrame:
    return public_applications(spark, tables).filter(has_active_opening(tables))


def has_active_opening(tables: Source) -> Column:
    return F.col("opening_status_id").isin(*tables.codes.active_statuses)


def reportable_evaluations(spark: SparkSession, source: SourceLike) -> DataFrame:
    tables = open_source(spark, source)
    return evaluations_for_applications(tables, reportable_applications(spark, tables))


def public_rejections(spark: SparkSession, source: SourceLike) -> DataFrame:
    tables = open_source(spark, source)
    return public_applications(spark, tables).filter(
        F.col("status_id") == tables.codes.rejected_status
    )


def eligible_evaluations(
    spark: SparkSession, source: SourceLike, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the feedback mart's keys: evaluations for active, public openings."""
    return reportable_evaluations(spark, source).select(
        *keep, F.col("eval_id").alias("ids")
    )


def eligible_positions(
    spark: SparkSession, source: SourceLike, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the position mart's keys: positions in active openings, including confidential ones."""
    tables = open_source(spark, source)
    return positions_for_openings(tables, active_openings(spark, tables)).select(
        *keep, F.col("pos_no").alias("ids")
    )


def eligible_applications(
    spark: SparkSession, source: SourceLike, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the funnel mart's keys: applications to active, public openings, whether or not they qualified."""
    return reportable_applications(spark, open_source(spark, source)).select(
        *keep, F.col("app_id").alias("ids")
    )


def eligible_rejections(
    spark: SparkSession, source: SourceLike, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rejections mart's keys: rejected applications to public openings, including closed ones."""
    return public_rejections(spark, source).select(*keep, F.col("app_id").alias("ids"))
