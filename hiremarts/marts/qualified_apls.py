"""Funnel mart: the candidate source and stage durations of each application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts.declaration import Mart
from hiremarts.marts.eligibility import (
    PUBLIC_APPLICATIONS,
    applications_for_openings,
    eligible_applications,
    has_active_opening,
    public_openings,
    reportable_applications,
    reportable_openings,
)
from hiremarts.marts.last_step import with_last_step_id
from hiremarts.marts.matches import Lookup, join_lookups, status_lookup
from hiremarts.marts.milestones import (
    STAGES,
    held_positions,
    opening_level_approvals,
    with_application_milestones,
)
from hiremarts.marts.needs import funnel_needs
from hiremarts.operators.conform import Field
from hiremarts.operators.skew import within_broadcast_limit
from hiremarts.sources import Source, SourceLike
from hiremarts.storage import materialize

REQUIRED_MATCHES = (
    "source",
    "source_category",
    "current_step",
    "last_step",
    "attributes",
)


def source_lookups(tables: Source) -> list[Lookup]:
    """Return the lookups for an application's source and that source's category, in join order."""
    return [
        Lookup(
            "source",
            tables.code_table("applicant_source_details").toDF(
                "source_id", "src", "source_category_id"
            ),
        ),
        Lookup(
            "source_category",
            tables.code_table("applicant_source_cat").toDF(
                "source_category_id", "src_cat"
            ),
        ),
    ]


def matched_applications(
    spark: SparkSession, tables: Source, how: str = "inner"
) -> DataFrame:
    """Join eligible applications to their lookups. If an applicant's gender values conflict, use the maximum."""
    genders = (
        tables["applicant_attributes"]
        .groupBy("applicant_id")
        .agg(F.max("gender").alias("gender"))
    )
    lookups = [
        Lookup("attributes", genders, grows=True),
        *source_lookups(tables),
        status_lookup(tables, "current_step", "step_id", "current_step_name"),
        status_lookup(tables, "last_step", "last_step_id", "last_step_name"),
    ]
    if PUBLIC_APPLICATIONS in tables.shared_steps:
        applications = reportable_applications(spark, tables)
    else:
        applications = _prepare_applications(tables, reportable_openings(spark, tables))
    return join_lookups(applications, lookups, tables["application"], how)


def sharing_applications(spark: SparkSession, tables: Source) -> Source:
    """Return the source with the application-to-opening join materialized for reuse across marts."""
    joined = _prepare_applications(tables, public_openings(spark, tables))
    is_needed = has_active_opening(tables) | (
        F.col("status_id") == tables.codes.rejected_status
    )
    return tables.with_shared_steps(
        **{
            PUBLIC_APPLICATIONS: materialize(
                joined.filter(is_needed).drop("app_meta_data")
            )
        }
    )


def _prepare_applications(tables: Source, openings: DataFrame) -> DataFrame:
    """Return applications for ``openings`` with the opening's approval time and, for active openings, the last step."""
    openings_with_approvals = openings.join(
        opening_level_approvals(tables), "opening_id", "left"
    )
    if within_broadcast_limit(openings_with_approvals):
        metadata = F.when(has_active_opening(tables), F.col("app_meta_data"))
        return with_last_step_id(
            applications_for_openings(tables, openings_with_approvals).withColumn(
                "app_meta_data", metadata
            )
        )
    # Parsing every application, even ineligible ones, is cheaper than shuffling the large metadata column.
    return applications_for_openings(
        tables, openings_with_approvals, with_last_step_id(tables["application"])
    )


def _extract(spark: SparkSession, tables: Source) -> DataFrame:
    return (
        with_application_milestones(spark, tables, matched_applications(spark, tables))
        .join(held_positions(spark, tables), "app_id", "left")
        .withColumns(
            {name: stage.millis() for name, stage in STAGES.items()}
            | {"joining_date": F.col("joined_date")}
        )
        .withColumnsRenamed({"opening_id": "rid", "app_id": "apl_id"})
    )


QUALIFIED_APLS = Mart(
    name="qualified_apls",
    anchor="apl_id",
    # Output columns in order, each with its type and default for nulls.
    fields=(
        Field("rid", "int", 0),
        Field("pid", "int", 0),
        Field("apl_id", "int", 0),
        Field("src", "str", ""),
        Field("src_cat", "str", ""),
        Field("last_step_name", "str", ""),
        Field("current_step_name", "str", ""),
        Field("joining_date", "date"),
        *(Field(name, "int", 0) for name in STAGES),
        Field("gender", "str"),
    ),
    keys=eligible_applications,
    extracts=(_extract,),
    premerged=True,
    needs=funnel_needs,
)


def qualified_apls_mart(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per application to an active, public opening, with its source, steps and stage durations."""
    return QUALIFIED_APLS.rows(spark, source)
