"""Statistics that drive partitioning decisions: input sizes, hot keys and split boundaries.

They are estimates and only affect how rows are distributed across tasks, never the results.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.storage import materialize

# Spark's frequent-items sketch tracks at most a million items, and eight are tracked per split.
MAX_SPLITS = 125_000
_PROFILED_BYTES_PER_SPLIT = 128 << 10
_PROFILE_CACHE_SIZE = 1024
_UNKNOWN_BYTES = 2**63 - 1

_hot_key_cache: dict[tuple, list] = {}


@dataclass(frozen=True)
class SkewProfile:
    hot_keys: list
    cut_points: list[float]

    @property
    def crowded_values(self) -> list[float]:
        """Hot position values that span multiple splits. Excludes those from 2^53 on, where doubles lose precision."""
        return sorted(
            {
                low
                for low, high in pairwise(self.cut_points)
                if low == high and abs(low) < 2**53
            }
        )


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Estimate the total input size of ``rows``, or return None if a source, such as a database, reports no size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only filters and projects one table, and so preserves its row order."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def within_broadcast_limit(rows: DataFrame) -> bool:
    """Whether all that ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``, and so fits any task."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = estimate_input_bytes(rows)
    return size_bytes is not None and size_bytes <= limit


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is small enough that recomputing it is faster."""
    return rows if within_broadcast_limit(rows) else materialize(rows)


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small table, which a single task scans, so that expensive per-row work uses all cores."""
    if not within_broadcast_limit(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits for a hot group: a few for each task that can run concurrently."""
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(4 * parallelism, MAX_SPLITS)


def profile_skew(
    rows: DataFrame, key: str, position: Column | None = None, least_rows: int = 0
) -> SkewProfile:
    """Find the hot keys, those with more than one split's share of the rows, in one pass over two columns.

    If a numeric ``position`` is given, also find the quantiles that divide the rows into equal splits; a value
    that spans several splits repeats. Both lists have at most ``get_split_count`` entries, and both are empty
    for a table that fits in one task. Large tables are sampled, in proportion to the number of splits.
    A key with fewer than ``least_rows`` rows is never hot.
    """
    if within_broadcast_limit(rows):
        return SkewProfile([], [])
    num_splits = get_split_count(rows.sparkSession)
    sample_fraction = min(
        1.0, num_splits * _PROFILED_BYTES_PER_SPLIT / (estimate_input_bytes(rows) or 1)
    )
    sampled = rows.sample(sample_fraction, seed=0) if sample_fraction < 1 else rows
    quantiles = F.lit(None)
    if position is not None:
        fractions = F.expr(
            f"array({', '.join(f'{i / num_splits}d' for i in range(1, num_splits))})"
        )
        quantiles = F.percentile_approx(
            position.cast("double"), fractions, 4 * num_splits
        )
    top_k_expr = F.expr(f"approx_top_k(`{key}`, {num_splits}, {8 * num_splits})")
    row_count, top_keys, cut_points = sampled.agg(
        F.count("*"), top_k_expr, quantiles
    ).first()
    hot_threshold = max(row_count / num_splits, least_rows * sample_fraction)
    hot_keys = [
        item
        for item, count in top_keys or []
        if item is not None and count > hot_threshold
    ]
    return SkewProfile(hot_keys, cut_points or [])


def find_hot_keys(rows: DataFrame, key_expr: Column) -> list:
    """Return the hot values of ``key_expr`` whose row count exceeds the number of splits, most frequent first.

    Results are cached by optimized plan, so a source column is profiled only once across jobs, projections and
    streaming micro-batches.
    """
    if within_broadcast_limit(rows):
        return []
    values = rows.select(key_expr.alias("value"))
    cache_key = (
        values._jdf.queryExecution().optimizedPlan().semanticHash(),
        estimate_input_bytes(values),
        values.dtypes[0],
    )
    hot_keys = _hot_key_cache.get(cache_key)
    if hot_keys is None:
        if len(_hot_key_cache) >= _PROFILE_CACHE_SIZE:
            _hot_key_cache.clear()
        profile = profile_skew(
            values, "value", least_rows=get_split_count(rows.sparkSession)
        )
        hot_keys = _hot_key_cache[cache_key] = profile.hot_keys
    return hot_keys
