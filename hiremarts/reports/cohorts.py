"""Cohort and survival analysis of applications and offers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.times import calendar_days_between, day_of, month_start
from hiremarts.marts.eligibility import (
    applications_for_openings,
    known_applications,
    public_openings,
)
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows, union_by_name
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize

_COHORT_KEYS = ("tenant", "month_start")


def funnel_step_conversion(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the applications that reach the qualified, offered, accepted and joined stages per tenant and cohort month.

    Stages must occur in that order: each is reached by the first transition to its step at or after the previous stage.
    """
    tables = open_source(spark, source)
    codes = tables.codes
    stages = {
        "qualified": codes.qualified_step,
        "offered": codes.offered_step,
        "accepted": codes.accepted_step,
        "joined": codes.joined_step,
    }
    transitions = tables["application_state_history"].drop("from_step")
    history = materialize_if_large(
        transitions.filter(F.col("to_step").isin(*stages.values())).distinct()
    )
    stage_df = drop_null_rows(known_applications(tables), "created_date").select(
        "app_id",
        "tenant",
        month_start("created_date").alias("month_start"),
        F.col("created_date").alias("reached_at"),
    )
    applications_by_stage = {"applications": stage_df}
    for stage, step in stages.items():
        stage_transitions = history.filter(F.col("to_step") == step)
        applications_by_stage[stage] = stage_df = materialize(
            join_dimension(
                stage_transitions,
                stage_df,
                "app_id",
                spread_by="state_change_date",
                keys_like=history,
            )
            .filter(F.col("state_change_date") >= F.col("reached_at"))
            .groupBy("app_id", *_COHORT_KEYS)
            .agg(F.min("state_change_date").alias("reached_at"))
        )
    stage_events = union_by_name(
        df.select(*_COHORT_KEYS, F.lit(stage).alias("stage"))
        for stage, df in applications_by_stage.items()
    )
    counts = stage_events.groupBy(*_COHORT_KEYS).agg(
        *(
            F.count_if(F.col("stage") == stage).alias(stage)
            for stage in applications_by_stage
        )
    )
    return counts.withColumn("join_rate", F.col("joined") / F.col("applications"))


def offer_cohorts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize offer outcomes and their timing for public openings, by tenant and offer release month."""
    tables = open_source(spark, source)
    offers = drop_null_rows(
        applications_for_openings(tables, public_openings(spark, tables)),
        "offer_released_date",
    )
    days_to_accept = calendar_days_between(
        "offer_released_date", "offer_acceptance_date"
    )
    days_to_join = calendar_days_between("offer_released_date", "joined_date")
    is_withdrawn = F.col("status_id") == tables.codes.withdrawn_status
    return offers.groupBy(
        "tenant", month_start("offer_released_date").alias("month_start")
    ).agg(
        F.count("*").alias("offers"),
        F.count("offer_acceptance_date").alias("accepted"),
        F.count_if(days_to_accept.between(0, 7)).alias("accepted_7d"),
        F.count("joined_date").alias("joined"),
        F.count_if(days_to_join.between(0, 30)).alias("joined_30d"),
        F.count_if(days_to_join.between(0, 90)).alias("joined_90d"),
        F.count_if(
            F.isnotnull("offer_acceptance_date")
            & F.isnull("joined_date")
            & is_withdrawn
        ).alias("backed_out"),
        (F.count("offer_acceptance_date") / F.count("*")).alias("acceptance_rate"),
    )


def time_to_decision_curve(
    spark: SparkSession, source: SourceLike, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Return each tenant's Kaplan-Meier estimate of the share of applications still undecided, by days elapsed.

    Applications still open at ``as_of`` are right-censored: they count as at risk up to that date.
    """
    tables = open_source(spark, source)
    is_decided = F.coalesce(
        F.col("status_id").isin(*tables.codes.decided_statuses), F.lit(False)
    )
    end_date = F.when(is_decided, day_of("last_status_change_date")).otherwise(as_of)
    daily_counts = (
        known_applications(tables)
        .withColumn("day_no", calendar_days_between("created_date", end_date))
        .filter((day_of("created_date") < as_of) & (F.col("day_no") >= 0))
        .groupBy("tenant", "day_no")
        .agg(
            F.count_if(is_decided).alias("decided"),
            F.count_if(~is_decided).alias("censored"),
        )
    )
    tenant_window = Window.partitionBy("tenant")
    at_risk = F.sum(F.col("decided") + F.col("censored")).over(
        tenant_window.orderBy(F.desc("day_no"))
    )
    undecided_share = F.product(1 - F.col("decided") / F.col("at_risk")).over(
        tenant_window.orderBy("day_no")
    )
    curve = daily_counts.select(
        "tenant", "day_no", at_risk.alias("at_risk"), "decided", "censored"
    )
    return curve.withColumn("undecided_share", undecided_share)
