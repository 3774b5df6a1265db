"""Tests for substring deduplication: word-level with Lempel-Ziv parsing, byte-level with suffix arrays."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremarts.llm import lz_dedup, stretches, suffix_dedup
from hiremarts.llm.lz_dedup import remove_repeated_words
from hiremarts.llm.suffix_arrays import lcp_array, suffix_array
from hiremarts.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, add_dirty_data, prose

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
small_alphabet_bytes = st.lists(st.sampled_from([0, 0, 1, 255]), max_size=300).map(
    bytes
)

EDGE_CASE_TEXTS = {
    -5: None,
    1: "",
    2: " \t\n ",
    3: "short",
    4: prose(300, 1),
    2**62: prose(300, 1),
    5: f"{prose(30, 2)}\n\n{prose(100, 1).replace(' ', chr(11) * 2)}\t{prose(30, 3)}",
    6: "again " * 3000,
    7: f"{prose(25_000, 4)} {prose(80, 1)} {prose(25_000, 5)} {prose(90, 4)}",
    8: "é\u00a0\U0001f600\0" * 500,
    9: prose(300, 1).upper(),
}


def check_words(docs, texts, window=20, **options):
    actual = collect_by_id(remove_repeated_words(docs, min_words=window, **options))
    expected = brute_force.remove_repeated_word_spans(texts, window)
    assert {
        key: (row.n_words, row.spans, brute_force.WORD.findall(row.text))
        for key, row in actual.items()
    } == expected
    assert all(
        row.n_removed == row.n_words - len(expected[key][2])
        for key, row in actual.items()
    )


def check_bytes(docs, texts, window=400, **options):
    actual = collect_by_id(remove_repeated_bytes(docs, min_bytes=window, **options))
    expected = brute_force.remove_repeated_byte_spans(texts, window)
    assert {
        key: (row.n_bytes, row.spans, row.kept) for key, row in actual.items()
    } == expected
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in actual.values())


@hypothesis_settings
@given(small_alphabet_bytes, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(content, limit):
    data = np.frombuffer(content, np.uint8)
    order = suffix_array(data)
    suffixes = sorted(content[start:] for start in range(len(content)))
    assert [content[start:] for start in order] == suffixes
    expected_lcp = [
        min(limit, len(commonprefix(pair))) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data, order, limit).tolist() == expected_lcp


def test_suffix_array_handles_symbols_too_wide_to_pack():
    assert suffix_array(np.array([2**61, 5, 2**61, 5, 0])).tolist() == [4, 3, 1, 2, 0]


@hypothesis_settings
@given(
    st.lists(
        small_alphabet_bytes.filter(lambda text: len(text) >= 7), min_size=1, max_size=6
    ),
    st.integers(1, 200),
)
def test_repeated_windows_are_independent_of_shard_size(texts, shard_bytes):
    batch = pa.record_batch(
        {"key": [0] * len(texts), "text": texts, "copies": [1] * len(texts)}
    )
    windows = [
        text[start : start + 7] for text in texts for start in range(len(text) - 6)
    ]
    assert suffix_dedup.repeated_windows(7, shard_bytes, batch).tolist() == [
        windows.count(w) > 1 for w in windows
    ]


@hypothesis_settings
@given(
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1, max_size=6),
    st.integers(1, 6),
)
def test_lz_parse_flags_all_previously_seen_windows(texts, window_size):
    encoded_texts = [" ".join(text).encode() for text in texts]
    columns = {
        "text": encoded_texts,
        "doc_id": range(len(texts)),
        "start": [0] * len(texts),
    }
    windows = [
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    ]
    expected = [w in windows[:i] for i, w in enumerate(windows)]
    assert (
        lz_dedup.repeated_windows(window_size, pa.record_batch(columns)).tolist()
        == expected
    )


def test_finds_match_spanning_two_greedy_lz_factors():
    texts = pa.array([b"a b x", b"b c d", b"a b c d"])
    assert lz_dedup.ReferenceBlock(texts).factors()[1].tolist()[-2:] == [2, 2]
    batch = pa.record_batch({"text": texts, "doc_id": [1, 2, 3], "start": [0, 0, 0]})
    assert lz_dedup.repeated_windows(3, batch).tolist() == [False, False, False, True]


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_handles_dirty_rows_and_edge_case_texts(spark, check):
    check(add_dirty_data(documents(spark, EDGE_CASE_TEXTS)), EDGE_CASE_TEXTS)


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_handles_empty_input(spark, check):
    check(documents(spark, {}), {})


def test_preserves_whitespace_in_remaining_text(spark):
    actual = collect_by_id(
        remove_repeated_words(
            documents(spark, {1: "a b c", 2: "x\n\ny a\tb c z"}), min_words=3
        )
    )
    assert (actual[1].text, actual[2].text) == ("a b c", "x\n\ny  z")


@pytest.mark.parametrize(
    "check, options",
    [
        (check_words, {"block_bytes": 900}),
        (check_bytes, {"window": 80, "shard_bytes": 400}),
    ],
)
def test_splits_skewed_keys_without_missing_duplicates(
    spark, monkeypatch, check, options
):
    rng = random.Random(0)
    padding = [" ".join(rng.choices("ab", k=30)) for _ in range(151)]
    texts = {
        key: f"{padding[key]} {prose(rng.choice([11, 19, 40]), 0)} {padding[key + 1]}"
        for key in range(150)
    }
    captured, original_fn = [], stretches._uncrowded
    monkeypatch.setattr(
        stretches,
        "_uncrowded",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    check(documents(spark, texts), texts, crowd=10, **options)
    assert captured[0].groupBy("key").count().agg(F.max("count")).first()[0] <= 10
