"""Source-to-mart reconciliation: dropped keys, tie-breaks and durations that default to zero."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.marts import QUALIFIED_APLS, nps, position, qualified_apls
from hiremarts.marts.eligibility import eligible_rejections
from hiremarts.marts.matches import first_missing_lookup
from hiremarts.marts.milestones import STAGES, qualifying_transitions
from hiremarts.marts.rejected_apls import (
    EXIT_ORDER,
    REJECTED_APLS,
    exits_with_step_names,
)
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows, union_by_name
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sources import Source, SourceLike, open_source


def dropped_key_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every eligible key that a refresh drops, with the first required lookup that failed.

    Large marts are checked sequentially. In a single plan, adaptive query execution would allocate tasks across
    them by compressed size, and coalesce all of a mart's keys into one or two tasks.
    """
    tables = open_source(spark, source)
    mart_specs = [
        (nps.NPS, "eval_id", nps.matched_evaluations, nps.REQUIRED_LOOKUPS),
        (
            position.POSITION,
            "pos_no",
            position.matched_positions,
            position.REQUIRED_MATCHES,
        ),
        (
            QUALIFIED_APLS,
            "app_id",
            qualified_apls.matched_applications,
            qualified_apls.REQUIRED_MATCHES,
        ),
    ]
    lookup_results = [
        join_lookups(spark, tables, "left").select(
            F.lit(mart.name), key, first_missing_lookup(required_lookups)
        )
        for mart, key, join_lookups, required_lookups in mart_specs
    ]
    lookup_results.append(_rejections_without_exit(spark, tables))
    dropped_keys = (
        df.toDF("mart", "ids", "reason").filter(F.isnotnull("reason"))
        for df in lookup_results
    )
    return union_by_name(map(materialize_if_large, dropped_keys))


def ambiguous_winner_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find applications with conflicting exits, qualifying times, seats or genders.

    A mart selects one using a deterministic tie-breaker. Exact duplicates do not count as conflicts.
    """
    tables = open_source(spark, source)

    def find_conflicts(detail: str, candidates: DataFrame, key: str) -> DataFrame:
        counts = candidates.groupBy(key).agg(F.count("*").alias("candidates"))
        return counts.filter("candidates > 1").select(
            key, F.lit(detail).alias("detail"), "candidates"
        )

    seats = tables["req_positions"].withColumnRenamed("application_id", "app_id")
    app_conflicts = [
        find_conflicts(
            "exit",
            exits_with_step_names(tables).select("app_id", *EXIT_ORDER).distinct(),
            "app_id",
        ),
        find_conflicts(
            "transition", qualifying_transitions(spark, tables).distinct(), "app_id"
        ),
        find_conflicts("position", seats, "app_id"),
    ]
    gender_conflicts = find_conflicts(
        "gender", tables["applicant_attributes"].distinct(), "applicant_id"
    )
    app_gender_conflicts = join_dimension(
        tables["application"], gender_conflicts, "applicant_id", spread_by="app_id"
    )
    matched_conflicts = union_by_name(app_conflicts).join(
        tables["application"], "app_id", "left_semi"
    )
    return matched_conflicts.unionByName(
        app_gender_conflicts.select(*matched_conflicts.columns)
    )


def duration_zero_causes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count funnel rows per stage whose duration has a null start or end, or is negative, zero or positive."""
    causes = [
        F.when(F.isnull(stage.start), "no_start")
        .when(F.isnull(stage.end), "no_end")
        .when(F.col(stage.end) < F.col(stage.start), "backward")
        .when(F.col(name) == 0, "zero")
        .otherwise("positive")
        .alias(name)
        for name, stage in STAGES.items()
    ]
    counts = (
        QUALIFIED_APLS.merged(spark, source)
        .groupBy(*causes)
        .count()
        .unpivot("count", list(STAGES), "measure", "cause")
        .groupBy("measure", "cause")
        .agg(F.sum("count").alias("applications"))
    )
    return counts.withColumn(
        "share",
        F.col("applications")
        / F.sum("applications").over(Window.partitionBy("measure")),
    )


def _rejections_without_exit(spark: SparkSession, tables: Source) -> DataFrame:
    """Flag rejections missing an exit or exit step. A single aggregation holds each id once per task and avoids a sort."""
    steps = tables.code_table("status").select(
        F.col("status_id").alias("from_step"), F.lit(True).alias("known")
    )
    exits = drop_null_rows(tables["application_exit"], "application_id").join(
        steps, "from_step", "left"
    )
    flagged_ids = [
        eligible_rejections(spark, tables).withColumn("is_key", F.lit(True)),
        exits.select(
            F.col("application_id").alias("ids"), F.lit(True).alias("is_exit"), "known"
        ),
    ]
    match_flags = F.max("is_exit").alias("_has_exit"), F.max("known").alias(
        "_has_exit_step"
    )
    flags_by_id = (
        union_by_name(flagged_ids)
        .groupBy("ids")
        .agg(F.count("is_key").cast("int").alias("listed"), *match_flags)
    )
    rejections = flags_by_id.withColumn(
        "ids", F.explode(F.array_repeat("ids", "listed"))
    )
    return rejections.select(
        F.lit(REJECTED_APLS.name), "ids", first_missing_lookup(["exit", "exit_step"])
    )
