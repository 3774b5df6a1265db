"""Tests for column expressions against hand-computed expected values."""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from hiremarts.functions import coercion, json_fields, numbers, text, times
from hiremarts.session import create_small_dataframe
from tests.tables import at


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        create_small_dataframe(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def check(spark, schema, expression, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_integer_division_is_exact_beyond_double_precision(spark):
    large = 2**60 + 1
    check(spark, "n bigint", numbers.divide_truncate("n", 1), {large: large})
    check(spark, "n bigint", numbers.divide_ceil("n", 50), {0: 0, 1: 1, 50: 1, 51: 2})
    check(
        spark,
        "n bigint",
        numbers.divide_round("n", 1000),
        {499: 0, 500: 1, -499: 0, -500: -1, None: None},
    )


def test_elapsed_millis_variants_round_microseconds_differently(spark):
    start = at("2024-01-01 00:00:00.000400")
    spans = [
        (start, start + timedelta(microseconds=1200)),
        (start, start - timedelta(1)),
        (start, None),
        (None, start),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, schema, spans, times.elapsed_millis("a", "b")) == [
        1,
        0,
        0,
        0,
    ]
    assert evaluate(
        spark, schema, spans, times.elapsed_millis_of_rounded_ends("a", "b")
    ) == [2, 0, 0, 0]


def test_micros_between_supports_full_timestamp_range(spark):
    min_ts = at("0001-01-01")
    max_ts = at("9999-12-31 23:59:59.999999")
    micros = (max_ts - min_ts) // timedelta(microseconds=1)
    cases = {(min_ts, max_ts): micros, (max_ts, min_ts): -micros}
    check(
        spark, "a timestamp_ntz, b timestamp_ntz", times.micros_between("a", "b"), cases
    )


def test_time_functions_ignore_dst_gap(unfriendly_session):
    in_gap = at("2024-09-08 00:30")
    after_gap = at("2024-09-08 01:30")
    check(
        unfriendly_session,
        "a timestamp_ntz",
        times.format_date("a"),
        {in_gap: "2024-09-08", None: None},
    )
    cases = {(in_gap, after_gap): 3_600_000}
    check(
        unfriendly_session,
        "a timestamp_ntz, b timestamp_ntz",
        times.elapsed_millis("a", "b"),
        cases,
    )


def test_handles_pre_epoch_timestamps(spark):
    pre_epoch = at("1969-12-31 23:59:59.999500")
    check(spark, "a timestamp_ntz", times.epoch_millis("a"), {pre_epoch: -1})
    check(
        spark,
        "a timestamp_ntz",
        times.period_index("a", timedelta(7)),
        {pre_epoch: -1, at("1970-01-08"): 1},
    )


@pytest.mark.parametrize(
    "zone, hour", [(None, 12), (UTC, 12), (timezone(timedelta(hours=2)), 10)]
)
def test_converts_timezone_aware_literals_to_utc(spark, zone, hour):
    literal = times.moment(datetime(2025, 1, 1, 12, tzinfo=zone))
    assert evaluate(spark, "n int", [0], literal) == [datetime(2025, 1, 1, hour)]


def test_full_name_keeps_separator_when_parts_are_null(spark):
    cases = {("A", "B"): "A B", ("A", None): "A ", (None, "B"): " B", (None, None): " "}
    check(spark, "a string, b string", text.full_name("a", "b"), cases)


def test_normalize_label_only_trims_spaces_and_lowercases_ascii(spark):
    check(
        spark,
        "a string",
        text.normalize_label("a"),
        {" Fit ": "fit", "\tÉA\n": "\tÉa\n", None: None},
    )


def test_coerces_string_to_integer(spark):
    valid = {" 30 ": 30, "+30": 30, "-0": 0, "007": 7, "-9223372036854775808": -(2**63)}
    invalid = dict.fromkeys(
        ["30.0", "", "\t30", "30\n", "٣", "1e3", "9223372036854775808", None]
    )
    check(
        spark,
        "a string",
        coercion.to_integer(F.col("a"), StringType()),
        valid | invalid,
    )


def test_coerces_double_to_integer(spark):
    cases = {
        1.9: 1,
        -1.9: -1,
        -(2.0**63): -(2**63),
        2.0**63: None,
        float("inf"): None,
        float("nan"): None,
    }
    check(spark, "a double", coercion.to_integer(F.col("a"), DoubleType()), cases)


def test_coerces_string_to_boolean(spark):
    cases = {
        "TRUE": True,
        "False": False,
        "yes": None,
        " true": None,
        "0": None,
        "": None,
    }
    check(spark, "a string", coercion.to_boolean(F.col("a"), StringType()), cases)


def test_coerces_string_to_date(spark):
    invalid = dict.fromkeys(
        [
            "2024-02-30",
            "2024",
            "2024-03-05 10:00:00",
            "2024-03-05\n",
            "24-3-5",
            "0000-01-01",
            "",
        ]
    )
    check(
        spark,
        "a string",
        coercion.to_date(F.col("a"), StringType()),
        {"2024-3-5": date(2024, 3, 5)} | invalid,
    )


# Synthetic, deliberately malformed JSON documents.
INVALID_JSON = [
    "",
    " ",
    '{"n": 1',
    '{"n": 1} x',
    '{"n": 1}]',
    '{"n": 1},{"n": 2}',
    "{'n': 1}",
    '{"n": NaN}',
    '{"n": 1,}',
]


def assert_json_conversion(spark, convert, cases):
    documents = create_small_dataframe(
        spark, [(document,) for document in cases], "a string"
    )
    assert (
        dict(json_fields.with_json_fields(documents, "a", ["n"], convert).collect())
        == cases
    )


def test_is_valid_json_requires_exactly_one_value(spark):
    cases = dict.fromkeys(
        ['{"n": 1}', " [] ", "3", "null", '"s"', '{"n": 1, "n": 2}'], True
    )
    check(
        spark,
        "a string",
        json_fields.is_valid_json("a"),
        cases | dict.fromkeys([*INVALID_JSON, None], False),
    )


def test_rounds_json_numbers_to_nearest_integer(spark):
    cases = {
        '{"n": 701.5}': 702,
        '{"n": -701.5}': -702,
        '{"n": 701.49999999999999999}': 701,
        '{"n": 7.02e2}': 702,
        '{"n": 1, "n": 2}': 2,
        '{"\\u006e": 5}': 5,
        '{"inner": {"n": 1, "n": 1}, "n": 3}': 3,
    }
    null_cases = [
        '{"n": "702"}',
        '{"n": true}',
        '{"n": 1, "n": null}',
        '{"N": 1}',
        '[{"n": 1}]',
        '{"n": 1e400}',
    ]
    assert_json_conversion(
        spark,
        json_fields.as_nearest_integer,
        cases | dict.fromkeys(null_cases + INVALID_JSON),
    )


def test_json_parsing_matches_strict_parser_on_fuzzed_documents(spark):
    rng = random.Random(0)
    seed_docs = [
        '{"a":[1,{"n":3}],"n":701.5,"s":"x\\"y"}',
        '{ "n" : "7" , "n":[1,2], "n" : -12 }',
        '{"n":{"n":true}}',
    ]

    def mutate(document):
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(document) + 1)
            replacement = rng.choice([*'{}[]",:\\ 0.-e\tn', ""])
            document = (
                document[:offset] + replacement + document[offset + rng.randrange(3) :]
            )
        return document

    expected_validity, expected_integers = {}, {}
    for document in (mutate(rng.choice(seed_docs)) for _ in range(20_000)):
        expected_validity[document], expected_integers[document] = True, None
        try:
            parsed = json.loads(document, parse_float=Decimal, parse_int=Decimal)
        except json.JSONDecodeError:
            expected_validity[document] = False
            continue
        if (
            isinstance(parsed, dict)
            and isinstance(parsed.get("n"), Decimal)
            and abs(parsed["n"]) < 2**63
        ):
            expected_integers[document] = int(
                parsed["n"].to_integral_value(ROUND_HALF_UP)
            )
    check(spark, "a string", json_fields.is_valid_json("a"), expected_validity)
    assert_json_conversion(spark, json_fields.as_nearest_integer, expected_integers)


def test_exact_json_integers_preserve_64_bit_precision(spark):
    cases = {
        '{"n": 9223372036854775807}': 2**63 - 1,
        '{"n": 9223372036854775808}': None,
        '{"n": 5.0}': None,
    }
    assert_json_conversion(spark, json_fields.as_exact_integer, cases)


def test_may_have_field_handles_escaped_field_names(spark):
    cases = {'{"moved": 1}': True, '{"\\u006doved": 1}': True, '{"other": 1}': False}
    check(spark, "a string", json_fields.may_have_field("a", "moved"), cases)
