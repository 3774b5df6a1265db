"""Tests for exact deduplication with quotient filters and near-duplicate detection with SimHash."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremarts.llm.exact_dedup import exact_duplicates
from hiremarts.llm.quotient_filter import CountingQuotientFilter
from hiremarts.llm.simhash import (
    find_near_duplicate_edges,
    fingerprint,
    near_duplicates,
)
from hiremarts.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, add_dirty_data, prose

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

LONG_TEXT = prose(40_000, 0)
TEXTS = dict(
    enumerate(
        [
            None,
            "",
            " ",
            "Same É",
            "same É",
            "SAME É",
            "same é",
            LONG_TEXT,
            LONG_TEXT.upper(),
            f"{LONG_TEXT} more",
        ],
        -2,
    )
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@hypothesis_settings
@given(st.data(), st.sampled_from([1, 4, 9, 60]))
def test_merging_filters_sums_counts(data, bits):
    values = st.integers(0, 2**bits - 1) | st.just(2**bits - 1)
    partitions = data.draw(
        st.lists(st.lists(values, max_size=60), min_size=1, max_size=4)
    )
    serialized = (
        CountingQuotientFilter.of(bits, np.array(part, np.uint64)).to_bytes()
        for part in partitions
    )
    merged = CountingQuotientFilter.merged(
        [CountingQuotientFilter.from_bytes(payload) for payload in serialized]
    )
    assert list(zip(*merged.items())) == sorted(Counter(sum(partitions, [])).items())


@pytest.mark.parametrize(
    "bits", [56, 1], ids=["usual fingerprints", "colliding fingerprints"]
)
def test_exact_duplicates_handles_dirty_data(spark, bits):
    lowercased = {
        doc_id: brute_force.lower_ascii(text or "") for doc_id, text in TEXTS.items()
    }
    expected = {}
    for doc_id, text in lowercased.items():
        group = [other_id for other_id in lowercased if lowercased[other_id] == text]
        expected[doc_id] = (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            sha256(text.encode()).hexdigest(),
        )
    assert (
        collect_by_id(
            exact_duplicates(
                add_dirty_data(documents(spark, TEXTS)), fingerprint_bits=bits
            )
        )
        == expected
    )


def test_exact_duplicates_supports_case_sensitivity_and_custom_columns(spark):
    docs_df = documents(spark, {1: "a", 2: "A", 3: "a"}).toDF("text", "doc.id")
    groups_df = exact_duplicates(
        docs_df, ignore_case=False, id_col="text", text_col="doc.id"
    )
    assert {
        doc_id: row.keep_id for doc_id, row in collect_by_id(groups_df).items()
    } == {1: 3, 2: 2, 3: 3}


@pytest.mark.parametrize(
    "operator, group",
    [(exact_duplicates, "keep_id"), (near_duplicates, "component_id")],
)
def test_handles_skewed_duplicate_groups(unfriendly_session, operator, group):
    docs_df = unfriendly_session.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    assert Counter(
        size for _, size in operator(docs_df).groupBy(group).count().collect()
    ) == {1: 6000, 3000: 1}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, {})).collect() == []


@hypothesis_settings
@given(st.text("aBé \t\x1c\u00a0", max_size=40), st.integers(1, 4))
def test_fingerprint_matches_brute_force_simhash(text, shingle_words):
    assert fingerprint(text.encode(), shingle_words) == to_signed_int64(
        brute_force.simhash(text, shingle_words)
    )


@pytest.mark.parametrize("distance", range(5))
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 120:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 5)))
        )
    nodes = dict(enumerate(set(fingerprints)))
    nodes_df = create_small_dataframe(
        spark,
        [(to_signed_int64(value), node) for node, value in nodes.items()],
        "fingerprint long, node long",
    )
    edges = find_near_duplicate_edges(nodes_df, distance).collect()
    assert all((nodes[src] ^ nodes[dst]).bit_count() <= distance for src, dst in edges)
    assert brute_force.find_components(
        nodes, edges
    ) == brute_force.cluster_fingerprints(nodes, distance)


def test_near_duplicates_handles_dirty_data(spark):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in TEXTS.items()}
    components = brute_force.cluster_fingerprints(fingerprints, 2)
    assert components[0] == -2 and components[7] == 5
    actual = collect_by_id(near_duplicates(add_dirty_data(documents(spark, TEXTS))))
    assert actual == {
        doc_id: (doc_id, to_signed_int64(fingerprints[doc_id]), components[doc_id])
        for doc_id in TEXTS
    }
