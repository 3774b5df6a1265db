"""Strict parsing of numbers from potentially malformed JSON.

Spark's JSON functions stop after the first value, so they accept trailing garbage, and most of them
cannot distinguish ``702`` from ``"702"``. This module parses the text as the first element of an array whose second
is a sentinel, which only succeeds if the text is exactly one value. Fields are read as variants to preserve
their type. For duplicate keys, the last value is used.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremarts.functions.numbers import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "skipped",
}
# Randomized per process so that input text cannot spoof the sentinel.
_SENTINEL_FIELD = f"end_{secrets.token_hex(8)}"


def with_json_fields(
    df: DataFrame,
    text: ColumnOrName,
    fields: Sequence[str],
    convert: Callable[[Column], Column],
) -> DataFrame:
    """Add a column per top-level field by applying ``convert`` to its variant (null unless the text is a JSON object)."""
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    parsed = df.withColumn(
        "_parsed", _parse(text, f"struct<{fields_ddl}, {_SENTINEL_FIELD}: boolean>")
    )
    items = F.col("_parsed.items")
    # Spark skips requested values it cannot read, so reparse to determine whether the JSON itself is malformed.
    is_well_formed = F.when(F.isnull("_parsed.skipped"), True).when(
        items.isNotNull(), is_valid_json(text)
    )
    document = F.when(
        is_well_formed & (F.size(items) == 2) & F.get(items, 1)[_SENTINEL_FIELD],
        F.get(items, 0),
    )

    def get_last_value(field: str) -> Column:
        # Skipped values are objects or arrays. Do not fall back to an earlier value of a duplicate key.
        raw_value = F.get(_parse(text, f"struct<`{field}`: string>")["items"], 0)[field]
        was_parsed = F.when(F.isnull("_parsed.skipped"), True).otherwise(
            ~raw_value.rlike(r"^[\[{]")
        )
        return F.when(was_parsed, F.col("_document")[field])

    extracted = parsed.withColumn("_document", document).withColumns(
        {f"_{field}": get_last_value(field) for field in fields}
    )
    # The single-element generator prevents the optimizer from inlining the parse into downstream filters and join keys.
    values = F.inline(
        F.array(
            F.struct(*(convert(F.col(f"_{field}")).alias(field) for field in fields))
        )
    )
    return extracted.select(*df.columns, values)


def may_have_field(text: ColumnOrName, field: str) -> Column:
    """Cheaply prefilter before parsing: false only if the text has neither the field name nor a Unicode escape."""
    return as_column(text).contains(field) | as_column(text).contains("\\u")


def is_valid_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one JSON value of any type. The result is never null."""
    parsed = _parse(text, "string")
    is_single_value = (F.size(parsed["items"]) == 2) & F.get(
        parsed["items"], 1
    ).contains(_SENTINEL_FIELD)
    return F.coalesce(is_single_value & parsed["skipped"].isNull(), F.lit(False))


def is_number(variant: Column) -> Column:
    return F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def as_double(variant: Column) -> Column:
    """Cast a JSON number to double. Return null for other values, including quoted numbers."""
    return F.when(is_number(variant), variant.try_cast("double"))


def as_exact_integer(variant: Column) -> Column:
    """Cast a JSON number written without a fraction or exponent to long. Return null for other values."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("long"))


def as_nearest_integer(variant: Column) -> Column:
    """Round a JSON number to a long, with ties away from zero. Return null for non-numbers or on 64-bit overflow.

    The value is rounded once. Only numbers with an exponent or more than 38 digits are first parsed as doubles.
    """
    rounded = variant.try_cast("decimal(38,0)").try_cast("long")
    return F.coalesce(as_exact_integer(variant), F.when(is_number(variant), rounded))


def _parse(text: ColumnOrName, item_type: str) -> Column:
    wrapped_json = F.concat(
        F.lit('{"items":['), as_column(text), F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    return F.from_json(
        wrapped_json, f"items array<{item_type}>, skipped string", _STRICT_JSON_OPTIONS
    )
