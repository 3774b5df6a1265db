"""Strict conversions to the five mart column types. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from hiremarts.functions.text import ascii_lower

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def to_integer(value: Column, source_type: DataType) -> Column:
    """Cast to long, truncating toward zero. Strings must be digits, with an optional sign and surrounding spaces."""
    if isinstance(source_type, StringType):
        return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("long"))
    if isinstance(source_type, DoubleType | FloatType):
        # Without the bounds check, the cast would clamp 2^63 to the maximum long value.
        return F.when(value < float(2**63), value.try_cast("long"))
    return value.try_cast("long")


def to_boolean(value: Column, source_type: DataType) -> Column:
    """Parse only ``true`` and ``false``, case-insensitively. Unlike a cast, this rejects ``yes`` and ``0``."""
    lowercase_text = ascii_lower(to_text(value, source_type))
    return F.when(lowercase_text == "true", True).when(lowercase_text == "false", False)


def to_date(value: Column, source_type: DataType) -> Column:
    """Cast to date, truncating timestamps. Strings must be a valid year-month-day date with no extra characters."""
    if isinstance(source_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("date")
    text = to_text(value, source_type)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_float(value: Column, source_type: DataType) -> Column:
    return value if isinstance(source_type, DoubleType) else value.try_cast("double")


def to_text(value: Column, source_type: DataType) -> Column:
    return value if isinstance(source_type, StringType) else value.cast("string")
