"""Ordered windows over groups too large for one task.

A standard window sorts each group in a single task. Here a group is first range-partitioned into *slices*
by its sort order. Windows run within each slice, and a one-row summary per slice carries totals and
neighbouring values across boundaries. The result matches the standard window for any choice of boundaries.

    sliced = slice_hot_groups(history, "app_id", ["changed_at"])
    with_window_measures(
        sliced, ["app_id"], ["changed_at"], change_no=RunningTotal(F.lit(1)), left_at=NextValue("changed_at")
    )
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from hiremarts.functions.numbers import ColumnOrName
from hiremarts.functions.times import epoch_micros
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.skew import materialize_if_large, profile_skew
from hiremarts.storage import materialize

# The slice id is non-decreasing in a group's sort order, and null for groups that are not sliced.
SLICE_COLUMN = "_slice"


def slice_hot_groups(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Split the few largest groups into slices by ``order``, leaving the other groups unsliced.

    The ``order`` columns must be timestamps or integers, and the first must be non-null. Groups are split on
    the first column; a value that is itself skewed, such as a bulk import's timestamp, is split on the next.
    """
    return _assign_slices(df, key, order)[0]


def slice_and_deduplicate(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Slice like ``slice_hot_groups`` and drop duplicate rows. ``order`` must list all columns but the key.

    Duplicates are adjacent in the sort that the windows already need, so this adds no shuffle. They are
    dropped up front only if a row may have enough duplicates to overload a task.
    """
    sliced, has_hot_values = _assign_slices(df, key, order)
    if has_hot_values:
        return sliced.distinct()
    slice_window = _slice_window(sliced, [key], order)
    is_first = F.row_number().over(slice_window) == F.rank().over(slice_window)
    return (
        sliced.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], rank_column: str
) -> DataFrame:
    """Number each group's rows from 1 by any sort expressions, with one distributed sort and no row-level window.

    The sorted rows are materialized because Spark may choose different range partitions each time it sorts.
    """
    position_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order).withColumns(position_columns))
    rows_before = F.coalesce(
        F.sum("_rows").over(
            _preceding_rows_window(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
        ),
        F.lit(0),
    )
    offsets = (
        sorted_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first_place"))
        .select(
            *keys,
            SLICE_COLUMN,
            (rows_before + 1 - F.col("_first_place")).alias("_shift"),
        )
    )
    with_offsets = join_dimension(
        sorted_df,
        materialize_if_large(offsets),
        [*keys, SLICE_COLUMN],
        spread_by="_place",
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(rank_column)
    )


class WindowMeasure(ABC):
    """A window calculation over an ordered group that can be evaluated per slice."""

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Return the partial value computed from the rows of a single slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return an aggregate holding the state that other slices need from a slice."""

    @abstractmethod
    def carried(self, summary_column: str, window: WindowSpec) -> Column:
        """Return the value carried into a slice from the summaries of the other slices."""

    def combined(self, partial: Column, carried: Column) -> Column:
        return F.coalesce(partial, carried)


@dataclass(frozen=True)
class RunningTotal(WindowMeasure):
    """The cumulative sum, including the current row. Summing a literal 1 gives the row number."""

    value: ColumnOrName

    def within(self, window):
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary_column, window):
        return F.sum(summary_column).over(_preceding_rows_window(window))

    def combined(self, partial, carried):
        return F.coalesce(partial + carried, partial, carried)


@dataclass(frozen=True)
class PrecedingMax(WindowMeasure):
    """The maximum value over all preceding rows."""

    value: str

    def within(self, window):
        return self.carried(self.value, window)

    def summary(self, sort_key):
        return F.max(self.value)

    def carried(self, summary_column, window):
        return F.max(summary_column).over(_preceding_rows_window(window))

    def combined(self, partial, carried):
        return F.greatest(partial, carried)


@dataclass(frozen=True)
class PreviousValue(WindowMeasure):
    """The last non-null value before the current row."""

    value: str

    def within(self, window):
        return self.carried(self.value, window)

    def summary(self, sort_key):
        return F.max_by(self.value, F.when(F.col(self.value).isNotNull(), sort_key))

    def carried(self, summary_column, window):
        return F.last(summary_column, ignorenulls=True).over(
            _preceding_rows_window(window)
        )


@dataclass(frozen=True)
class NextValue(WindowMeasure):
    """The first non-null value after the current row."""

    value: str

    def within(self, window):
        return self.carried(self.value, window)

    def summary(self, sort_key):
        return F.min_by(self.value, F.when(F.col(self.value).isNotNull(), sort_key))

    def carried(self, summary_column, window):
        return F.expr(f"lead(`{summary_column}`) IGNORE NULLS").over(window)


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed per group of non-null ``keys`` in ascending ``order``.

    The slice column is retained so that subsequent calls reuse the same shuffle. Unsliced input uses
    standard windows.
    """
    slice_window = _slice_window(df, keys, order)
    partials = df.withColumns(
        {name: measure.within(slice_window) for name, measure in measures.items()}
    )
    if SLICE_COLUMN not in df.columns:
        return partials

    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    summary_aggs = (
        measure.summary(F.struct(*order)).alias(name)
        for name, measure in measures.items()
    )
    carried = F.struct(
        *(
            measure.carried(name, group_window).alias(name)
            for name, measure in measures.items()
        )
    )
    summaries = (
        df.filter(F.isnotnull(SLICE_COLUMN))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*summary_aggs)
    )
    joined = partials.join(
        summaries.select(*keys, SLICE_COLUMN, carried.alias("_carried")),
        [*keys, SLICE_COLUMN],
        "left",
    )
    combined = {
        name: measure.combined(F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    return joined.withColumns(combined).drop("_carried")


def _assign_slices(
    df: DataFrame, key: str, order: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the sliced DataFrame and whether the first ``order`` column has any hot values."""
    bucketed = df
    bucket_columns = []
    needs_split = F.lit(True)
    has_hot_values = False
    for column in order:
        is_timestamp = df.schema[column].dataType == TimestampNTZType()
        position = (epoch_micros(column) if is_timestamp else F.col(column)).cast(
            "double"
        )
        profile = profile_skew(df.filter(needs_split), key, position)
        if not profile.hot_keys or not profile.cut_points:
            break
        needs_split &= F.col(key).isin(profile.hot_keys)
        # Give each hot value its own bucket so that later columns can split it further.
        boundaries = sorted(
            {*profile.cut_points, *(value + 1 for value in profile.crowded_values)}
        )
        bucket_columns.append(f"_span_{column}")
        bucketizer = Bucketizer(
            splits=[-inf, *boundaries, inf],
            inputCol="_position",
            outputCol=bucket_columns[-1],
        )
        bucketed = bucketizer.transform(
            bucketed.withColumn("_position", F.when(needs_split, position))
        ).drop("_position")
        if not profile.crowded_values:
            break
        needs_split &= position.isin(profile.crowded_values)
        has_hot_values = True
    if not bucket_columns:
        return df, False
    first, *rest = (F.col(name).cast("int") for name in bucket_columns)
    slice_id = F.when(first.isNotNull(), F.struct(first, *rest)) if rest else first
    return (
        bucketed.withColumn(SLICE_COLUMN, slice_id).drop(*bucket_columns),
        has_hot_values,
    )


def _slice_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(
        [*keys, SLICE_COLUMN] if SLICE_COLUMN in df.columns else [*keys]
    ).orderBy(*order)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
