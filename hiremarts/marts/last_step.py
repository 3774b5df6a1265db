"""Extract the last step an application reached from its JSON metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.json_fields import (
    as_nearest_integer,
    is_number,
    is_valid_json,
    with_json_fields,
)
from hiremarts.sources import SourceLike, open_source

LAST_STEP_FIELD = "lastStepReached"


def with_last_step_id(applications: DataFrame) -> DataFrame:
    """Add ``last_step_id``, which is null unless the metadata is valid JSON with a numeric step."""
    parsed = with_json_fields(
        applications, "app_meta_data", [LAST_STEP_FIELD], as_nearest_integer
    )
    return parsed.withColumnRenamed(LAST_STEP_FIELD, "last_step_id")


def last_step_reached(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application's last step, or the reason it could not be resolved.

    ``outcome`` is ``ok``, ``no_metadata``, ``invalid`` (not JSON), ``missing`` (no such field),
    ``not_number`` or ``unknown_step``. Only the few documents without a numeric step are reparsed.
    """
    tables = open_source(spark, source)
    steps = tables.code_table("status").select(
        F.col("status_id").alias("last_step_id"),
        F.coalesce("status_name", F.lit("")).alias("last_step_name"),
    )
    is_known_step = F.isnotnull("last_step_name")
    outcome = (
        F.when(is_known_step, "ok")
        .when(F.isnull("app_meta_data"), "no_metadata")
        .when(F.col("is_number"), "unknown_step")
        .when(~is_valid_json("app_meta_data"), "invalid")
        .when(
            F.array_contains(F.json_object_keys("app_meta_data"), LAST_STEP_FIELD),
            "not_number",
        )
        .otherwise("missing")
    )
    step_id = F.when(is_known_step, F.col("last_step_id"))
    parsed = with_json_fields(
        tables["application"], "app_meta_data", [LAST_STEP_FIELD], _parse_last_step
    )
    joined = parsed.select("*", f"{LAST_STEP_FIELD}.*").join(
        steps, "last_step_id", "left"
    )
    return joined.select(
        "app_id",
        outcome.alias("outcome"),
        step_id.alias("last_step_id"),
        "last_step_name",
    )


def _parse_last_step(value: Column) -> Column:
    return F.struct(
        as_nearest_integer(value).alias("last_step_id"),
        is_number(value).alias("is_number"),
    )
