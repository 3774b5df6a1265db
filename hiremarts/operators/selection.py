"""Select values and rows by rank in large groups, without sorting entire groups.

A histogram, built with map-side aggregation, locates the bucket that contains each rank. Only the
relevant buckets are then sorted, each independently. The input is read twice, so materialize it
first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremarts.functions.numbers import divide_ceil
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.skew import materialize_if_large

# A bucket spans about a million integers: few enough to sort in a task, and for durations in
# milliseconds, a century still needs only three million buckets.
_BUCKET_BITS = 20
_DIGEST_BUCKET_DIGITS = 3


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, Fraction],
    summary_as: Sequence[str] = (),
) -> DataFrame:
    """Return the integer ``value`` at rank ceil(fraction * n) per group, one column per fraction, not interpolated.

    ``summary_as`` names added columns for the count, maximum and mean, which are derived from the same histogram.
    """
    bucketed = df.select(
        *keys, value, F.shiftright(value, _BUCKET_BITS).alias("_bucket")
    )
    ranks = {name: _percentile_rank(fraction) for name, fraction in fractions.items()}
    contains_rank = F.lit(False)
    for rank in ranks.values():
        contains_rank |= (F.col("_before") < rank) & (
            rank <= F.col("_before") + F.col("_rows")
        )
    group_window = Window.partitionBy(*keys)
    histogram = _build_histogram(
        bucketed,
        keys,
        F.max(value).alias("_max"),
        F.sum(F.col(value).cast("double")).alias("_sum"),
    )
    summary = (
        F.col("_size"),
        F.max("_max").over(group_window),
        F.sum("_sum").over(group_window) / F.col("_size"),
    )
    target_buckets = histogram.withColumns(dict(zip(summary_as, summary))).filter(
        contains_rank
    )
    bucket_columns = *keys, *summary_as, "_bucket", "_before", "_size"
    counts = (
        _join_buckets(bucketed, keys, target_buckets)
        .groupBy(*bucket_columns, value)
        .count()
    )
    cumulative_count = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value)
    )
    percentiles = (
        F.min(F.when(F.col("_reached") >= rank, F.col(value))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        counts.withColumn("_reached", cumulative_count)
        .groupBy(*keys, *summary_as)
        .agg(*percentiles)
    )


def sample_by_digest(
    df: DataFrame, strata: Sequence[str], unique_key: str, fraction: Fraction
) -> DataFrame:
    """Sample the ceil(fraction * n) rows of each stratum with the lowest SHA-256 digests of ``unique_key``.

    The sample is deterministic and reproducible in any tool. Adds ``stratum_size`` and ``weight``, the number
    of rows that each sampled row represents.
    """
    hashed = df.withColumn("_digest", F.sha2(F.col(unique_key).cast("string"), 256))
    bucketed = hashed.withColumn(
        "_bucket", F.substring("_digest", 1, _DIGEST_BUCKET_DIGITS)
    )
    sample_size = _percentile_rank(fraction)
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_digest")
    )
    return (
        _join_buckets(
            bucketed,
            strata,
            _build_histogram(bucketed, strata).filter(F.col("_before") < sample_size),
        )
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= sample_size)
        .select(
            *df.columns,
            F.col("_size").alias("stratum_size"),
            (F.col("_size") / sample_size).alias("weight")
        )
    )


def _build_histogram(
    bucketed: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each bucket's count (``_rows``), ``aggregates``, row offset (``_before``) and group size (``_size``)."""
    group_window = Window.partitionBy(*keys)
    counts = bucketed.groupBy(*keys, "_bucket").agg(
        F.count("*").alias("_rows"), *aggregates
    )
    rows_before = F.sum("_rows").over(group_window.orderBy("_bucket")) - F.col("_rows")
    return counts.withColumns(
        {"_before": rows_before, "_size": F.sum("_rows").over(group_window)}
    )


def _join_buckets(
    bucketed: DataFrame, keys: Sequence[str], buckets: DataFrame
) -> DataFrame:
    return join_dimension(bucketed, materialize_if_large(buckets), [*keys, "_bucket"])


def _percentile_rank(fraction: Fraction) -> Column:
    return divide_ceil(F.col("_size") * fraction.numerator, fraction.denominator)
