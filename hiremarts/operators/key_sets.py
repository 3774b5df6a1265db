"""Filter large tables by a set of integer keys, at a cost that scales with the set rather than the tables."""

from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremarts.operators.joins import join_dimension, row_position
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.operators.skew import within_broadcast_limit
from hiremarts.session import create_small_dataframe
from hiremarts.storage import materialize

_MAX_RANGES = 32
_FINE_RANGE_BITS = 12
_KEYS_PER_WORD = 2
_BLOOM_HASHES_PER_KEY = 3
_MAX_BLOOM_WORDS = 1 << 21


class KeySet:
    """The keys of a single-column DataFrame, prepared once and reused to filter multiple tables."""

    def __init__(self, keys: DataFrame):
        non_null_keys = drop_null_rows(keys.toDF("key"), "key")
        self.keys = (
            non_null_keys
            if within_broadcast_limit(non_null_keys)
            else materialize(non_null_keys.distinct())
        )

    def narrow(self, scan: DataFrame, key: str) -> DataFrame:
        """Return the rows of a source table whose ``key`` is in the set. Both can be of any size.

        A salted semi-join gives the exact result. To reduce the shuffle, a large table is prefiltered by pushing
        the set's key ranges down to the scan and then applying a Bloom filter of at most 16 MB.
        """
        with_position = scan.withColumn("_position", row_position(scan))
        candidates = (
            with_position
            if within_broadcast_limit(scan)
            else with_position.filter(self._may_hold(F.col(key)))
        )
        matched = join_dimension(
            candidates,
            self.keys.toDF(key),
            key,
            spread_by="_position",
            how="left_semi",
            keys_like=scan,
        )
        return matched.select(*scan.columns)

    def exclude(self, scan: DataFrame, key: str) -> DataFrame:
        """Return the rows of a table whose unique ``key`` is not in the set.

        If the set is too large to broadcast, rows that the range and Bloom filters rule out bypass the shuffle.
        """

        def anti_join(df: DataFrame) -> DataFrame:
            return df.alias("own").join(
                self.keys.alias("listed"),
                F.expr(f"own.`{key}` = listed.key"),
                "left_anti",
            )

        if within_broadcast_limit(self.keys):
            return anti_join(scan)
        might_match = self._may_hold(F.col(key)).eqNullSafe(True)
        return scan.filter(~might_match).union(anti_join(scan.filter(might_match)))

    def _may_hold(self, value: Column) -> Column:
        num_words, words = self._filter
        word_index, mask = _bloom_index_and_mask(value, num_words)
        bloom_match = F.get(words.scalar(), word_index).bitwiseAND(mask) == mask
        return (
            any_of([value.between(low, high) for low, high in self._ranges])
            & bloom_match
        )

    @cached_property
    def _ranges(self) -> list[tuple]:
        return compute_covering_ranges(self.keys, "key")

    @cached_property
    def _filter(self) -> tuple[int, DataFrame]:
        """The number of 64-bit words in the Bloom filter, and a single-row DataFrame holding them as an array."""
        num_words = min(self.keys.count() // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
        word_index, mask = _bloom_index_and_mask(F.col("key"), num_words)
        word_masks = (
            self.keys.groupBy(word_index.alias("place"))
            .agg(F.bit_or(mask).alias("marks"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[word_masks["place"].to_numpy()] = word_masks["marks"].to_numpy()
        return num_words, create_small_dataframe(
            self.keys.sparkSession, [(words,)], "words array<bigint>"
        )


def compute_covering_ranges(
    df: DataFrame, key: str, *stats_columns: str
) -> list[tuple]:
    """Return a few (low, high) ranges that cover every value of the integer ``key`` and skip the widest gaps.

    Each tuple continues with the minimum and maximum of each of ``stats_columns`` within that range.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    bucket = F.shiftright(key, max(0, (high - low).bit_length() - _FINE_RANGE_BITS))
    min_max_aggs = (
        agg_func(name) for name in (key, *stats_columns) for agg_func in (F.min, F.max)
    )
    fine_ranges = sorted(
        row[1:]
        for row in drop_null_rows(df, key).groupBy(bucket).agg(*min_max_aggs).collect()
    )
    widest_gaps = sorted(
        range(1, len(fine_ranges)),
        key=lambda i: fine_ranges[i - 1][1] - fine_ranges[i][0],
    )[: _MAX_RANGES - 1]
    return [
        tuple(
            max(values) if i % 2 else min(values)
            for i, values in enumerate(zip(*fine_ranges[start:end]))
        )
        for start, end in pairwise([0, *sorted(widest_gaps), len(fine_ranges)])
    ]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, which keeps the optimizer's recursion shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def _bloom_index_and_mask(value: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and bitmask, both derived from a single hash."""
    hashed = F.xxhash64(value.cast("long"))
    bit_offsets = (
        F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_HASHES_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    word_index = F.pmod(
        F.shiftright(hashed, 6 * _BLOOM_HASHES_PER_KEY), num_words
    ).cast("int")
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
