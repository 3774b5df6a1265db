"""Batching of eligible keys, for systems that load or retry a fixed number of keys at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.numbers import divide_ceil
from hiremarts.marts import CORE_MARTS
from hiremarts.operators.keyed import union_by_name
from hiremarts.operators.ordered import rank_rows
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize

BATCH_SIZE = 500


def eligible_key_batches(
    spark: SparkSession, source: SourceLike, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return each core mart's eligible keys with their ascending rank and batch number."""
    tables = open_source(spark, source)
    keys = union_by_name(
        mart.keys(spark, tables).select(F.lit(name).alias("mart"), "ids")
        for name, mart in CORE_MARTS.items()
    )
    return assign_batches(keys, "mart", batch_size)


def assign_batches(keys: DataFrame, group_column: str, batch_size: int) -> DataFrame:
    """Rank ``ids`` within each ``group_column`` value, adding 1-based ``key_rank`` and ``batch_no`` columns."""
    ranked = rank_rows(materialize(keys), [group_column], ["ids"], "key_rank")
    return ranked.withColumn("batch_no", divide_ceil("key_rank", batch_size))


def describe_batches(batched_keys: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the key count, first and last key, and number of stored keys for each ``batch_no``."""
    stored_flags = stored_keys.toDF("ids").withColumn("is_stored", F.lit(True))
    return (
        batched_keys.join(stored_flags, "ids", "left")
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("key_count"),
            F.min("ids").alias("first_key"),
            F.max("ids").alias("last_key"),
            F.count("is_stored").alias("rows_loaded"),
        )
    )
