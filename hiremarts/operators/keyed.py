"""Operations that produce one row per key: deduplication, merging extracts and upserts.

Deduplication uses an aggregation rather than a window, so a key with many rows is already reduced
before the shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DISTINCT_VALUES = 100_000


class InvalidKeysError(ValueError):
    """Raised when a key that must be unique is duplicated or null."""


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect a low-cardinality column's distinct non-null values, sorted. Too many raise rather than truncate."""
    values = (
        drop_null_rows(df, column)
        .select(column)
        .distinct()
        .take(MAX_DISTINCT_VALUES + 1)
    )
    if len(values) > MAX_DISTINCT_VALUES:
        raise ValueError(
            f"The column {column} has over {MAX_DISTINCT_VALUES} values, too many to handle one by one"
        )
    return sorted(value for (value,) in values)


def validate_keys_and_count(
    df: DataFrame, key: Sequence[str], by: str | None = None
) -> dict:
    """Count rows per value of ``by`` (under None if omitted). Null or duplicate keys raise ``InvalidKeysError``."""
    key_counts = df.groupBy(
        (F.col(by) if by else F.lit(None).cast("int")).alias("_group"), *key
    ).agg(F.count("*").alias("_rows"))
    is_invalid = F.expr(
        " OR ".join(["_rows > 1", *(f"`{column}` IS NULL" for column in key)])
    )
    group_counts = (
        key_counts.groupBy("_group").agg(F.count("*"), F.count_if(is_invalid)).collect()
    )
    if total_invalid := sum(invalid_count for *_, invalid_count in group_counts):
        example = key_counts.filter(is_invalid).select(*key).first().asDict()
        raise InvalidKeysError(
            f"{total_invalid} keys are null or repeated, such as {example}"
        )
    return {group: row_count for group, row_count, _ in group_counts}


def split_by(df: DataFrame, column: str) -> list[DataFrame]:
    """Return one DataFrame per value of a low-cardinality column, such as a run number, in ascending order."""
    return [
        df.filter(F.col(column) == value)
        for value in collect_distinct_values(df, column)
    ]


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the entire last row per key, sorted by ``order``. Rows with a null key are dropped.

    Nulls sort first and the remaining columns break ties, so the result does not depend on input order.
    ``count_as`` names an added column with the key's row count before deduplication.
    """
    aggregates = [F.max(F.struct(*_get_sort_columns(df, key, order))).alias("_winner")]
    output_columns = [
        name if name in key else F.col("_winner")[name].alias(name)
        for name in df.columns
    ]
    if count_as:
        aggregates.append(F.count("*").alias(count_as))
        output_columns.append(count_as)
    return (
        drop_null_rows(df, *key).groupBy(*key).agg(*aggregates).select(*output_columns)
    )


def merge_by_key(
    extracts: Sequence[DataFrame], key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Merge extracts into one row per key, in a single shuffle.

    Each extract is deduplicated to its last row per key by ``order``. A later extract that contains the key
    then overwrites the columns it has, even with null, and leaves the others unchanged.
    """
    extracts_by_alias = {
        f"_extract_{index}": extract for index, extract in enumerate(extracts)
    }
    packed = union_by_name(
        extract.select(
            *key, F.struct(*_get_sort_columns(extract, key, order)).alias(alias)
        )
        for alias, extract in extracts_by_alias.items()
    )
    latest = (
        drop_null_rows(packed, *key)
        .groupBy(*key)
        .agg(*(F.max(alias).alias(alias) for alias in extracts_by_alias))
    )

    merged = {}
    for alias, extract in extracts_by_alias.items():
        for name in extract.columns:
            if name not in key:
                merged[name] = F.when(
                    F.col(alias).isNotNull(), F.col(alias)[name]
                ).otherwise(merged.get(name))
    return latest.select(*key, *(value.alias(name) for name, value in merged.items()))


def upsert_rows(existing: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows of ``batch``, plus the existing rows whose key is not in it."""
    return batch.unionByName(existing.join(batch, list(key), "left_anti"))


def classify_changes(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    columns_as: str | None = None,
) -> DataFrame:
    """Classify an upsert's effect on each key: ``change_kind`` is inserted, updated, unchanged or retained.

    ``columns_as`` names an added column that lists the changed columns of each updated row.
    """
    before = existing.select(*key, F.struct(*existing.columns).alias("before"))
    after = batch.select(*key, F.struct(*existing.columns).alias("after"))
    change_kind = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "retained")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("updated")
    )
    output_columns = [change_kind.alias("change_kind")]
    if columns_as:
        changed = (
            F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), name)
            for name in existing.columns
        )
        output_columns.append(
            F.when(change_kind == "updated", F.concat_ws(",", *changed)).alias(
                columns_as
            )
        )
    return before.join(after, list(key), "full").select(*key, *output_columns)


def _get_sort_columns(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [
        *order,
        *(name for name in df.columns if name not in key and name not in order),
    ]
