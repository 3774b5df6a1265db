"""The feedback mart: candidate NPS rating, response flag and submission date for each evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.times import day_of
from hiremarts.marts.declaration import Mart
from hiremarts.marts.eligibility import eligible_evaluations, reportable_evaluations
from hiremarts.marts.matches import join_lookups, status_lookup
from hiremarts.marts.needs import feedback_needs
from hiremarts.operators.conform import Field
from hiremarts.sources import Source, SourceLike

REQUIRED_LOOKUPS = ("step",)


def is_filled() -> Column:
    """Return a non-null flag indicating whether the candidate gave a rating. A rating of 0 is treated as missing."""
    return F.when(F.col("applicant_nps") > 0, True).otherwise(False)


def submitted_on() -> Column:
    """Return the evaluation's end date if it was rated, otherwise null."""
    return F.when(is_filled(), day_of("eval_by_time"))


def matched_evaluations(
    spark: SparkSession, tables: Source, how: str = "inner"
) -> DataFrame:
    step_lookup = status_lookup(tables, "step", "associated_step_id", "associated_step")
    return join_lookups(
        reportable_evaluations(spark, tables), [step_lookup], tables["evaluation"], how
    )


def _extract(spark: SparkSession, tables: Source) -> DataFrame:
    return (
        matched_evaluations(spark, tables)
        .withColumns({"filled": is_filled(), "submitted_on": submitted_on()})
        .withColumnsRenamed(
            {"opening_id": "rid", "application_id": "apl_id", "applicant_nps": "nps"}
        )
    )


NPS = Mart(
    name="nps",
    anchor="eval_id",
    # Output columns in order, each with its type and default value for nulls.
    fields=(
        Field("eval_id", "int", 0),
        Field("rid", "int", 0),
        Field("apl_id", "int", 0),
        Field("associated_step", "str", ""),
        Field("nps", "int", 0),
        Field("filled", "boolean", False),
        Field("submitted_on", "date"),
    ),
    keys=eligible_evaluations,
    extracts=(_extract,),
    premerged=True,
    needs=feedback_needs,
)


def nps_mart(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return candidate ratings for active, public openings, one row per evaluation with a known step."""
    return NPS.rows(spark, source)
