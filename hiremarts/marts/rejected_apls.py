"""Rejections mart: the step, reason and date of each application's rejection."""

from pyspark.sql import DataFrame, SparkSession

from hiremarts.marts.declaration import Mart
from hiremarts.marts.eligibility import eligible_rejections, public_rejections
from hiremarts.marts.needs import rejection_needs
from hiremarts.operators.conform import Field
from hiremarts.operators.keyed import deduplicate_by_key
from hiremarts.sources import Source, SourceLike

# Exits have no timestamp, so deduplication keeps the whole row that sorts highest by these columns per application.
EXIT_ORDER = ("exit_step_id", "rejection_code", "rejection_reason")


def exits_with_step_names(tables: Source) -> DataFrame:
    """Return exits that match a known step, with the step name in ``from_step``."""
    exits = tables["application_exit"].toDF("app_id", *EXIT_ORDER)
    return exits.join(
        tables.code_table("status").toDF("exit_step_id", "from_step"), "exit_step_id"
    )


def deduplicate_exits(tables: Source) -> DataFrame:
    return deduplicate_by_key(exits_with_step_names(tables), ["app_id"], EXIT_ORDER)


def rejections_with_exits(
    spark: SparkSession, tables: Source, exits: DataFrame
) -> DataFrame:
    """Inner join eligible rejections to the deduplicated ``exits`` and rename columns to match the mart schema."""
    rejections = public_rejections(spark, tables).join(exits, "app_id")
    return rejections.withColumnsRenamed(
        {
            "opening_id": "rid",
            "app_id": "apl_id",
            "last_status_change_date": "rejected_on",
        }
    )


def _extract(spark: SparkSession, tables: Source) -> DataFrame:
    return rejections_with_exits(spark, tables, deduplicate_exits(tables))


REJECTED_APLS = Mart(
    name="rejected_apls",
    anchor="apl_id",
    # Output columns in order, each with its type and default for nulls.
    fields=(
        Field("rid", "int", 0),
        Field("apl_id", "int", 0),
        Field("from_step", "str", ""),
        Field("rejection_code", "str", ""),
        Field("rejection_reason", "str", ""),
        Field("rejected_on", "date"),
    ),
    keys=eligible_rejections,
    extracts=(_extract,),
    premerged=True,
    needs=rejection_needs,
)


def rejected_apls_mart(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per rejected application to a public opening, with the rejection step, reason and date."""
    return REJECTED_APLS.rows(spark, source)
