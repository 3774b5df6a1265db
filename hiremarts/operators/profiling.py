"""Data-quality counts over whole tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructField

from hiremarts.functions.numbers import sum_if
from hiremarts.operators.keyed import union_by_name
from hiremarts.session import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's rows, nulls, default values (0, empty string or false) and exact distinct values.

    All columns are counted in one scan. Values are unpivoted into narrow rows, and duplicates are aggregated
    before the shuffle. An empty table still yields one row per column.
    """
    cells = F.array(
        *(_encode_cell(index, field) for index, field in enumerate(df.schema))
    )
    value_counts = (
        df.select(F.inline(cells)).groupBy("column_no", "number", "text").count()
    )
    zero_counts = create_small_dataframe(
        df.sparkSession,
        [(index, 0) for index in range(len(df.columns))],
        "column_no int, count bigint",
    )
    date_indices = [
        index for index, field in enumerate(df.schema) if field.dataType == DateType()
    ]
    is_null = F.isnull("number") & F.isnull("text")
    is_default = ((F.col("number") == 0) & ~F.col("column_no").isin(date_indices)) | (
        F.col("text") == ""
    )
    counts = (
        union_by_name([value_counts, zero_counts])
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(is_null, "count").alias("null_count"),
            sum_if(is_default, "count").alias("default_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    return counts.select(
        F.get(F.lit(df.columns), "column_no").alias("column_name"), *counts.columns[1:]
    )


def count_orphans(
    foreign_keys: Mapping[str, DataFrame], parent_keys: DataFrame
) -> DataFrame:
    """Count null and orphaned values of several foreign keys that reference the same parent, in one shuffle.

    Each foreign key and ``parent_keys`` is a single-column DataFrame. Duplicate and null parent keys are ignored.
    """
    indexed_dfs = enumerate([parent_keys, *foreign_keys.values()])
    values = union_by_name(
        df.toDF("value").withColumn("table_no", F.lit(index))
        for index, df in indexed_dfs
    )
    counts = [
        F.count_if(F.col("table_no") == index).alias(f"uses_{index}")
        for index in range(len(foreign_keys) + 1)
    ]
    is_orphan = F.isnotnull("value") & (F.col("uses_0") == 0)
    metrics = [
        F.struct(
            F.lit(name).alias("link"),
            sum_if(F.lit(True), f"uses_{index}").alias("row_count"),
            sum_if(F.isnull("value"), f"uses_{index}").alias("null_rows"),
            sum_if(is_orphan, f"uses_{index}").alias("orphan_rows"),
            F.count_if(is_orphan & (F.col(f"uses_{index}") > 0)).alias("orphan_values"),
        )
        for index, name in enumerate(foreign_keys, start=1)
    ]
    return (
        values.groupBy("value")
        .agg(*counts)
        .agg(F.array(*metrics).alias("findings"))
        .select(F.inline("findings"))
    )


def _encode_cell(column_index: int, field: StructField) -> Column:
    number = F.lit(None).cast("long")
    text = F.lit(None).cast("string")
    if isinstance(field.dataType, DateType):
        number = F.unix_date(field.name).cast("long")
    elif isinstance(field.dataType, IntegralType | BooleanType):
        number = F.col(field.name).cast("long")
    else:
        text = F.col(field.name).cast("string")
    return F.struct(
        F.lit(column_index).alias("column_no"),
        number.alias("number"),
        text.alias("text"),
    )
