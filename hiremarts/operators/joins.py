"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremarts.operators.skew import (
    find_hot_keys,
    estimate_input_bytes,
    is_plain_scan,
    get_split_count,
    within_broadcast_limit,
)

SMALL_TABLE_BYTES = 8 << 20
SMALL_TABLE_ROWS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small. Larger tables are left to a shuffle join."""
    size_bytes = estimate_input_bytes(df)
    is_small = (
        df.count() <= SMALL_TABLE_ROWS
        if size_bytes is None
        else size_bytes <= SMALL_TABLE_BYTES
    )
    return F.broadcast(df) if is_small else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    *,
    spread_by: Column | str | None = None,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has one or a few rows per key.

    The dimension is broadcast if it is within the session's broadcast threshold. Otherwise, hot keys are
    salted: their fact rows are distributed across tasks, and only their dimension rows are replicated.
    Adaptive query execution alone is not enough here, as it cannot split a join with an aggregate.

    The salt is derived from ``spread_by``, ideally a row id or ``row_position``. It defaults to the input
    partition id, which prevents later filters from being pushed down to the fact scan.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``keys_like`` is a cheaper DataFrame with
    the same key distribution, such as the facts' source scan, used to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    join_keys = [key] if isinstance(key, str) else list(key)
    if within_broadcast_limit(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)

    key_expr = F.col(join_keys[0]) if len(join_keys) == 1 else F.xxhash64(*join_keys)
    hot_keys = find_hot_keys(facts if keys_like is None else keys_like, key_expr)
    keeps_null_keys = how in ("left", "left_anti")
    if not hot_keys and not keeps_null_keys:
        return facts.join(dimension, join_keys, how)

    num_splits = get_split_count(facts.sparkSession)
    num_salts = F.lit(1).cast("long")
    if hot_keys:
        # The n-th most frequent key has at most 1/n of the rows, so its dimension rows need fewer replicas.
        num_hot_salts = F.least(
            F.ceil(4 * num_splits / F.array_position(F.lit(hot_keys), key_expr)),
            F.lit(num_splits),
        )
        num_salts = F.when(key_expr.isin(hot_keys), num_hot_salts).otherwise(num_salts)
    salt_source = (
        F.spark_partition_id().cast("long")
        if spread_by is None
        else F.xxhash64(spread_by)
    )
    salted = facts.withColumn(
        "_salt",
        F.pmod(
            salt_source, F.when(F.isnull(join_keys[0]), num_splits).otherwise(num_salts)
        ),
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def row_position(scan: DataFrame) -> Column:
    """Return a row id based on storage position. It distinguishes exact duplicates and is stable across task retries.

    Shuffled rows have no deterministic order, so they are distinguished only by their values and partition id.
    """
    metadata_columns = scan._jdf.queryExecution().analyzed().metadataOutput()
    if (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().catalogString()
    ):
        return F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return (
        F.monotonically_increasing_id()
        if is_plain_scan(scan)
        else F.xxhash64(*scan.columns, F.spark_partition_id())
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, spread_by: Column | str | None = None
) -> DataFrame:
    """Keep the rows whose ``key`` is in the single-column DataFrame ``keys``, which may contain duplicates."""
    return join_dimension(df, keys.toDF(key), key, spread_by=spread_by, how="left_semi")
