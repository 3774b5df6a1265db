"""Anomaly detection for application histories.

Each signal is scored as surprisal in bits: the negative log of its frequency across applications.
Signals are therefore comparable and additive, and need no manual thresholds. Frequencies count
applications rather than rows, so a connector that keeps repeating a transition cannot make it look normal.
"""

from math import log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.times import MICROS_PER_HOUR, micros_between
from hiremarts.history.stays import changes_with_measures
from hiremarts.marts.milestones import evaluation_spans
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.ordered import PreviousValue, rank_rows
from hiremarts.sources import Source, SourceLike, open_source
from hiremarts.storage import materialize

_FLAG_CONDITIONS = {
    "repeated_steps": "returns > 0",
    "broken_chain": "has_break",
    "back_dated": "least(first_change_at, first_eval_at, offer_released_date) < created_date - INTERVAL 1 DAY",
    "bypassed_interviews": "coalesce(first_eval_at > offer_released_date, offer_released_date IS NOT NULL)",
    "no_history": "changes IS NULL",
}
SIGNALS = ("rare_move", "odd_timing", *_FLAG_CONDITIONS)


def detect_unusual_histories(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank all applications by descending anomaly score, with each signal's surprisal and the strongest signal.

    The signals are a rare transition, a rare wait time for a transition, revisited steps, a transition that
    does not start where the previous one ended, events dated before the application, an offer without an
    earlier evaluation, and missing history.
    """
    tables = open_source(spark, source)
    flags = (
        F.coalesce(F.expr(condition), F.lit(False)).alias(name)
        for name, condition in _FLAG_CONDITIONS.items()
    )
    features = materialize(
        tables["application"]
        .join(_build_history_features(tables), "app_id", "left")
        .join(evaluation_spans(tables), "app_id", "left")
        .select("app_id", "changes", "returns", "rare_move", "odd_timing", *flags)
        .fillna(0)
    )

    total, *flag_counts = features.agg(
        F.count("*"), *map(F.count_if, _FLAG_CONDITIONS)
    ).first()
    surprisals = {
        name: F.col(name).cast("int") * log2((total + 1) / (count + 1))
        for name, count in zip(_FLAG_CONDITIONS, flag_counts)
    }
    # Scale logarithmically: each doubling of the revisit count adds roughly the surprisal of the first revisit.
    surprisals["repeated_steps"] *= F.log2(1 + F.col("returns"))
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("bits"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    main_signal = F.when(top_signal["bits"] > 0, top_signal["name"])
    scored = features.withColumns(surprisals).select(
        "app_id",
        "changes",
        sum(map(F.col, SIGNALS)).alias("score"),
        main_signal.alias("main_signal"),
        *SIGNALS
    )
    ranked = rank_rows(scored, [], [F.desc("score"), "app_id"], "anomaly_rank")
    return ranked.select(
        "app_id", "anomaly_rank", "score", "main_signal", "changes", *SIGNALS
    )


def _build_history_features(tables: Source) -> DataFrame:
    """Compute each application's maximum transition and wait time surprisal, plus summary counts of its history."""
    changes = changes_with_measures(
        tables,
        step_before=PreviousValue("to_step"),
        time_before=PreviousValue("state_change_date"),
    )
    wait_hours = micros_between("time_before", "state_change_date") / MICROS_PER_HOUR
    is_discontinuous = F.isnotnull("step_before") & ~F.col("from_step").eqNullSafe(
        F.col("step_before")
    )
    # Treat the first change as a transition from step -1 with no wait. Bucket wait hours on a log2 scale.
    transition_cols = {
        "origin": F.coalesce("step_before", F.lit(-1)),
        "wait": F.coalesce(F.floor(F.log2(1 + wait_hours)), F.lit(0)),
    }
    transitions = materialize(
        changes.withColumns(transition_cols)
        .groupBy("app_id", "origin", "to_step", "wait")
        .agg(
            F.count("*").alias("changes"),
            F.bool_or(is_discontinuous).alias("has_break"),
            F.min("state_change_date").alias("at"),
        )
    )

    origin_count = F.sum("count").over(Window.partitionBy("origin"))
    transition_count = F.sum("count").over(Window.partitionBy("origin", "to_step"))
    surprisals = (
        transitions.groupBy("origin", "to_step", "wait")
        .count()
        .withColumns(
            {
                "rare_move": F.log2(origin_count / transition_count),
                "odd_timing": F.log2(transition_count / F.col("count")),
            }
        )
    )
    scored = join_dimension(
        transitions,
        materialize(surprisals),
        ["origin", "to_step", "wait"],
        spread_by="app_id",
    )
    return scored.groupBy("app_id").agg(
        F.max("rare_move").alias("rare_move"),
        F.max("odd_timing").alias("odd_timing"),
        F.sum("changes").alias("changes"),
        (F.sum("changes") - F.count_distinct("to_step")).alias("returns"),
        F.bool_or("has_break").alias("has_break"),
        F.min("at").alias("first_change_at"),
    )
