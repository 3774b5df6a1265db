"""Conform DataFrames to a declared schema of typed columns with defaults."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hiremarts.functions import coercion


class _ColumnType(NamedTuple):
    spark_type: DataType
    default_types: tuple[type, ...]
    convert: Callable[[Column, DataType], Column]


_TYPE_TAGS = {
    "int": _ColumnType(LongType(), (int,), coercion.to_integer),
    "float": _ColumnType(DoubleType(), (int, float), coercion.to_float),
    "str": _ColumnType(StringType(), (str,), coercion.to_text),
    "boolean": _ColumnType(BooleanType(), (bool,), coercion.to_boolean),
    "date": _ColumnType(DateType(), (date,), coercion.to_date),
}


@dataclass(frozen=True)
class Field:
    """A declared column. ``default`` replaces nulls and fills the column if it is missing from the input."""

    name: str
    tag: str
    default: object = None

    def __post_init__(self):
        if self.tag not in _TYPE_TAGS:
            raise ValueError(
                f"Column {self.name} has the unknown type {self.tag!r}; use one of {list(_TYPE_TAGS)}"
            )
        if (
            self.default is not None
            and type(self.default) not in _TYPE_TAGS[self.tag].default_types
        ):
            raise ValueError(
                f"The default {self.default!r} of column {self.name} is not of type {self.tag}"
            )

    @property
    def spark_type(self) -> DataType:
        return _TYPE_TAGS[self.tag].spark_type

    def conformed(self, schema: StructType) -> Column:
        """Return the output expression for an input ``schema``: the default if null, otherwise the converted value."""
        if self.name not in schema.names:
            return F.lit(self.default).cast(self.spark_type)
        if self.default is None:
            return self.converted(schema)
        if not self.needs_conversion(schema):
            return F.coalesce(self.name, F.lit(self.default))
        return F.when(F.isnull(self.name), F.lit(self.default)).otherwise(
            self.converted(schema)
        )

    def converted(self, schema: StructType) -> Column:
        value = F.col(self.name)
        if not self.needs_conversion(schema):
            return value
        return _TYPE_TAGS[self.tag].convert(value, schema[self.name].dataType)

    def needs_conversion(self, schema: StructType) -> bool:
        return (
            self.name in schema.names and schema[self.name].dataType != self.spark_type
        )

    def is_missing(self, schema: StructType) -> Column:
        return F.isnull(self.name) if self.name in schema.names else F.lit(True)

    def fails(self, schema: StructType) -> Column:
        """Return a predicate that is true where a non-null value fails type conversion."""
        if not self.needs_conversion(schema):
            return F.lit(False)
        return F.isnotnull(self.name) & self.converted(schema).isNull()


class ConformResult(NamedTuple):
    """The valid and rejected rows. ``refused`` is None if the input schema makes rejections impossible."""

    rows: DataFrame
    refused: DataFrame | None


def schema_of(fields: Sequence[Field]) -> StructType:
    return StructType([StructField(field.name, field.spark_type) for field in fields])


def get_rejectable_fields(df: DataFrame, fields: Sequence[Field]) -> list[Field]:
    """Return the fields that can cause a row to be rejected: integer fields that have a different type in ``df``."""
    return [
        field
        for field in fields
        if field.tag == "int" and field.needs_conversion(df.schema)
    ]


def conform(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> ConformResult:
    """Select the ``keep`` columns followed by exactly the declared ones, applying defaults and type conversions.

    An invalid boolean, date or float becomes null. A row with an invalid integer is rejected instead, since
    integers are keys and amounts. Rejected rows keep their raw values and get a ``bad_columns`` column.
    """
    schema = df.schema
    columns = [*keep, *(field.conformed(schema).alias(field.name) for field in fields)]
    rejectable_fields = get_rejectable_fields(df, fields)
    if not rejectable_fields:
        return ConformResult(df.select(*columns), None)
    bad_columns = F.concat_ws(
        ",", *(F.when(field.fails(schema), field.name) for field in rejectable_fields)
    )
    flagged_df = df.withColumn("bad_columns", bad_columns)
    is_valid = F.col("bad_columns") == ""
    return ConformResult(
        flagged_df.filter(is_valid).select(*columns), flagged_df.filter(~is_valid)
    )


def count_conversions(
    df: DataFrame, fields: Sequence[Field], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the values that are kept, are defaulted or fail conversion, per group and declared column."""
    schema = df.schema
    field_counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(field.is_missing(schema)).alias("defaulted"),
            F.count_if(field.fails(schema)).alias("failed"),
        )
        for field in fields
    ]
    valid_count = F.col("total") - F.col("defaulted") - F.col("failed")
    return (
        df.groupBy(*group_by)
        .agg(F.count("*").alias("total"), F.array(*field_counts).alias("tallies"))
        .select(*group_by, "total", F.inline("tallies"))
        .select(
            *group_by, "column_name", valid_count.alias("kept"), "defaulted", "failed"
        )
    )
