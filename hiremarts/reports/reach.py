"""Applicant reach reports: distinct applicant counts and high-volume openings.

Distinct applicants are estimated with HyperLogLog sketches. A sketch has a fixed size, is built on the
map side, and can be stored and merged, so applicant IDs are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.times import month_no, month_start
from hiremarts.marts.eligibility import known_applications
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.sinks import ParquetTable
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize, create_scratch_folder

# 2^14 registers: at most 16 KB per sketch, for a standard error below 1%.
_SKETCH_BITS = 14


def approx_applicant_reach(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count applications and estimate distinct applicants per tenant and source, per tenant, and overall."""
    applications = drop_null_rows(
        known_applications(open_source(spark, source)), "source_id"
    )
    grain = (
        F.when(F.grouping("tenant") == 1, "total")
        .when(F.grouping("source_id") == 1, "tenant")
        .otherwise("source")
    )
    reach = (
        _sketch_applicants(applications, "tenant", "source_id")
        .rollup("tenant", "source_id")
        .agg(
            grain.alias("grain"),
            F.sum("applications").alias("applications"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("applicants"),
        )
    )
    return reach.select("grain", "tenant", "source_id", "applications", "applicants")


def approx_rolling_applicants(
    spark: SparkSession, source: SourceLike, summary_folder: str | None = None
) -> DataFrame:
    """Estimate each tenant's distinct applicants over the trailing twelve months.

    One sketch per tenant and month is upserted into ``summary_folder``, and the result is computed from
    those alone. If the folder is retained, later runs only need source data for the months that changed.
    """
    applications = drop_null_rows(
        known_applications(open_source(spark, source)), "created_date"
    )
    monthly_sketches = _sketch_applicants(
        applications, "tenant", month_start("created_date").alias("month_start")
    )
    folder = summary_folder or create_scratch_folder(spark, "applicant-sketches")
    summary_table = ParquetTable(
        spark, folder, monthly_sketches.schema, ["tenant", "month_start"]
    )
    summary_table.upsert(monthly_sketches)

    window_12m = (
        Window.partitionBy("tenant")
        .orderBy(month_no("month_start"))
        .rangeBetween(-11, 0)
    )
    return summary_table.read().select(
        "tenant",
        "month_start",
        F.sum("applications").over(window_12m).alias("applications_12m"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_12m)).alias(
            "applicants_12m"
        ),
    )


def approx_busiest_openings(
    spark: SparkSession, source: SourceLike, min_percent: int = 1
) -> DataFrame:
    """Return the openings that receive at least ``min_percent`` percent of their tenant's applications.

    Despite the function name, the counts are exact. Aggregating per opening before the tenant lookup
    reduces the data earlier than a per-tenant sketch could.
    """
    tables = open_source(spark, source)
    counts = (
        tables["application"]
        .groupBy("opening_id")
        .agg(F.count("*").alias("applications"))
    )
    openings = materialize(
        counts.join(tables["opening"].select("opening_id", "tenant"), "opening_id")
    )
    tenant_totals = openings.groupBy("tenant").agg(
        F.sum("applications").alias("tenant_applications")
    )
    return (
        join_dimension(openings, tenant_totals, "tenant", spread_by="opening_id")
        .filter(
            F.col("applications") * 100 >= F.col("tenant_applications") * min_percent
        )
        .select("opening_id", "tenant", "applications", "tenant_applications")
    )


def _sketch_applicants(applications: DataFrame, *group_keys: Column | str) -> DataFrame:
    grouped = drop_null_rows(applications, "applicant_id").groupBy(*group_keys)
    sketch = F.hll_sketch_agg("applicant_id", _SKETCH_BITS)
    return grouped.agg(F.count("*").alias("applications"), sketch.alias("sketch"))
