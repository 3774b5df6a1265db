"""An exact set-similarity join using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Items are ordered by
ascending frequency. Two sets can only be similar if, starting at their rarest shared item, both have enough
items left to reach the required overlap. So only each set's prefix of rarer items generates candidates.

The most frequent items form a set's tail, where one shared item is not enough: two sets must also share a
later one. Signatures shared by many sets are joined in blocks across tasks. Candidates are then verified by
counting their exact overlap, and there are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremarts.functions.numbers import divide_ceil
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.operators.ordered import rank_rows
from hiremarts.operators.skew import get_split_count
from hiremarts.storage import materialize

# The number of a set's most frequent items that generate candidates only as item pairs.
_TAIL_ITEMS = 12
_SETS_PER_BLOCK = 256


def find_similar_sets(
    memberships: DataFrame, min_jaccard: Fraction, min_size: int = 1
) -> DataFrame:
    """Find similar pairs ``set_a`` < ``set_b`` in (set, item) rows, with their ``shared`` count and ``jaccard``."""
    members = materialize(_get_shared_memberships(memberships, min_size))
    candidates = materialize(
        _generate_candidate_pairs(members, min_jaccard, min_size).distinct()
    )

    items = members.select("set_id", "item")
    overlaps = (
        join_dimension(
            items.toDF("small", "item"), candidates, "small", spread_by="item"
        )
        .join(items.toDF("large", "item"), ["large", "item"], "left_semi")
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
    )
    return overlaps.filter(
        _meets_jaccard_threshold(F.col("shared"), F.col("sizes"), min_jaccard)
    ).select(
        F.least("small", "large").alias("set_a"),
        F.greatest("small", "large").alias("set_b"),
        "shared",
        (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("jaccard"),
    )


def _get_shared_memberships(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return items in multiple sets, with the set's full ``size`` and their descending frequency rank, ``onward``."""
    members = materialize(
        drop_null_rows(memberships.toDF("set_id", "item"), "set_id", "item").distinct()
    )
    set_sizes = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    shared = join_dimension(
        members,
        members.groupBy("item").count().filter("count > 1"),
        "item",
        spread_by="set_id",
    )
    with_sizes = join_dimension(
        shared, set_sizes, "set_id", spread_by="item", keys_like=members
    )
    return rank_rows(
        with_sizes, ["set_id"], [F.desc("count"), "item"], "onward"
    ).select("item", "set_id", "size", "onward")


def _generate_candidate_pairs(
    members: DataFrame, min_jaccard: Fraction, min_size: int
) -> DataFrame:
    """Return the ``small`` and ``large`` set of each candidate pair, once per shared signature."""
    small, large = _build_signatures(members, min_jaccard, min_size)
    block_counts = materialize(
        small.groupBy("mark").agg(
            divide_ceil(F.count("*"), _SETS_PER_BLOCK).alias("blocks")
        )
    )
    salted = join_dimension(small, block_counts, "mark", spread_by="small").withColumn(
        "block", F.pmod(F.xxhash64("small"), "blocks")
    )
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    replicated = join_dimension(
        large, block_counts, "mark", spread_by="large"
    ).withColumn("block", block_ids)
    return (
        salted.repartition(get_split_count(members.sparkSession), "mark", "block")
        .join(replicated, ["mark", "block"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .withColumn("sizes", F.col("small_size") + F.col("large_size"))
        .filter(
            _meets_jaccard_threshold(
                F.least("small_onward", "large_onward"), F.col("sizes"), min_jaccard
            )
        )
        .select("small", "large", "sizes")
    )


def _build_signatures(
    members: DataFrame, min_jaccard: Fraction, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build the signature hashes that each set joins on as the smaller and as the larger side of a pair.

    If an item is in the tail of both sets, they match on a hash of that item and a later one. Otherwise they match
    on a hash of the item and a tag for the side on which it is a single-item signature.
    """
    item = F.col("item")
    size = F.col("size")
    remaining = F.col("onward")
    most_frequent_first = F.sort_array(F.collect_list(F.struct("onward", "item")))[
        "item"
    ]
    tails = (
        members.filter(remaining < _TAIL_ITEMS)
        .groupBy("set_id")
        .agg(most_frequent_first.alias("tail"))
    )
    prefixes = members.filter(
        _meets_jaccard_threshold(remaining, size + min_size, min_jaccard)
        & (remaining * min_jaccard.denominator >= size * min_jaccard.numerator)
    )
    prefixes = materialize(
        join_dimension(prefixes, tails, "set_id", spread_by="item", keys_like=members)
    )

    is_single_item = (remaining > _TAIL_ITEMS) | _meets_jaccard_threshold(
        F.lit(1), size + min_size, min_jaccard
    )
    pair_hashes = F.transform(
        F.slice("tail", 1, (remaining - 1).cast("int")),
        lambda tail_item: F.xxhash64(item, tail_item),
    )
    small_hash, large_hash = (
        F.xxhash64(item, F.lit(side)) for side in ("alone in small", "alone in large")
    )
    small_signatures = F.when(is_single_item, F.array(small_hash)).otherwise(
        F.array_append(pair_hashes, large_hash)
    )
    large_signatures = F.when(
        is_single_item, F.array(small_hash, large_hash)
    ).otherwise(F.array_append(pair_hashes, small_hash))

    def explode_signatures(df: DataFrame, signatures: Column, side: str) -> DataFrame:
        names = "mark", side, f"{side}_size", f"{side}_onward"
        return df.select(F.explode(signatures), "set_id", size, remaining).toDF(*names)

    small_prefixes = prefixes.filter(
        _meets_jaccard_threshold(remaining, 2 * size, min_jaccard)
    )
    return explode_signatures(
        small_prefixes, small_signatures, "small"
    ), explode_signatures(prefixes, large_signatures, "large")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets whose sizes sum to ``total_size`` reach ``min_jaccard`` with ``overlap`` shared items."""
    return (
        overlap * min_jaccard.denominator
        >= (total_size - overlap) * min_jaccard.numerator
    )
