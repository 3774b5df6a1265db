"""Test DataFrame operators against brute-force reference implementations."""

import hashlib
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremarts.operators import ordered, similarity, skew
from hiremarts.operators.conform import Field, conform, count_conversions
from hiremarts.operators.graph import connected_components, find_roots
from hiremarts.operators.joins import join_dimension, filter_by_keys
from hiremarts.operators.key_sets import KeySet, compute_covering_ranges
from hiremarts.operators.keyed import (
    classify_changes,
    deduplicate_by_key,
    merge_by_key,
    upsert_rows,
)
from hiremarts.operators.profiling import count_orphans, profile_columns
from hiremarts.operators.selection import compute_exact_percentiles, sample_by_digest
from hiremarts.operators.similarity import find_similar_sets
from hiremarts.session import create_small_dataframe, session_settings
from hiremarts.sources import SharedFolder
from tests.compare import sort_rows, collect_sorted_rows
from tests.tables import APPLICATION, OPENING, at, write_tables

hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)
small = st.none() | st.integers(-3, 3)


def max_partition_fraction(df) -> float:
    sizes = Counter(
        partition_id
        for partition_id, *_ in collect_sorted_rows(
            df.select(F.spark_partition_id(), "*")
        )
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def unaided(unfriendly_session):
    """Yield a session with adaptive query execution disabled, so Spark does not mitigate skew itself."""
    with session_settings(unfriendly_session, {"spark.sql.adaptive.enabled": "false"}):
        yield unfriendly_session


@hypothesis_settings
@given(
    st.lists(st.tuples(small, small, small), max_size=12),
    st.lists(st.tuples(small, small), max_size=12),
)
def test_merge_by_key_matches_sequential_upserts(spark, first_batch, second_batch):
    expected = {}
    for key, a, b in first_batch:
        expected[key] = (key, a, b)
    for key, b in second_batch:
        expected[key] = (key, expected.get(key, (key, None))[1], b)
    expected.pop(None, None)

    extracts = [
        create_small_dataframe(
            spark,
            [(index, *row) for index, row in enumerate(first_batch)],
            "no int, k int, a int, b int",
        ),
        create_small_dataframe(
            spark,
            [(index, *row) for index, row in enumerate(second_batch)],
            "no int, k int, b int",
        ),
    ]
    assert collect_sorted_rows(
        merge_by_key(extracts, ["k"], ["no"]).drop("no")
    ) == sort_rows(expected.values())


def test_deduplicate_keeps_one_whole_row_and_ranks_nulls_lowest(spark):
    df = create_small_dataframe(
        spark,
        [(1, 2, None), (1, 1, "z"), (1, None, "zz"), (None, 9, "x")],
        "k int, a int, b string",
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["k"], ["a"], count_as="n")) == [
        (1, 2, None, 3)
    ]


def test_upsert_rows_and_classify_changes(spark):
    existing_df = create_small_dataframe(
        spark, [(1, "a"), (2, "b"), (4, None)], "k int, v string"
    )
    batch_df = create_small_dataframe(
        spark, [(2, None), (3, "c"), (4, None)], "k int, v string"
    )
    assert collect_sorted_rows(upsert_rows(existing_df, batch_df, ["k"])) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, None),
    ]
    expected_changes = [
        (1, "retained"),
        (2, "updated"),
        (3, "inserted"),
        (4, "unchanged"),
    ]
    assert (
        collect_sorted_rows(classify_changes(existing_df, batch_df, ["k"]))
        == expected_changes
    )


def test_filter_by_keys_does_not_fan_out_on_duplicate_keys(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (2, "b"), (None, "c")], "k int, v string"
    )
    assert collect_sorted_rows(
        filter_by_keys(
            df, create_small_dataframe(spark, [(1,), (1,), (None,)], "ids int"), "k"
        )
    ) == [(1, "a")]


def test_conform_fills_defaults_then_casts_and_rejects_invalid_integers(spark):
    raw_rows = [("1", None, "extra"), (None, "2024-3-5", ""), ("x", "soon", "")]
    df = create_small_dataframe(spark, raw_rows, "n string, day string, other string")
    fields = [
        Field("day", "date", date(2000, 1, 1)),
        Field("absent", "boolean", False),
        Field("n", "int", 0),
    ]
    conformed = conform(df, fields)
    assert conformed.rows.dtypes == [
        ("day", "date"),
        ("absent", "boolean"),
        ("n", "bigint"),
    ]
    assert collect_sorted_rows(conformed.rows) == [
        (date(2000, 1, 1), False, 1),
        (date(2024, 3, 5), False, 0),
    ]
    assert collect_sorted_rows(conformed.refused) == [("x", "soon", "", "n")]
    assert collect_sorted_rows(count_conversions(df, fields)) == [
        ("absent", 0, 3, 0),
        ("day", 1, 1, 1),
        ("n", 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "tag, default",
    [("decimal", None), ("int", "0"), ("int", True), ("date", "2024-01-01")],
)
def test_field_rejects_unknown_type_or_mismatched_default(tag, default):
    with pytest.raises(ValueError):
        Field("n", tag, default)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key", [["k"], ["k", "j"]])
def test_salted_join_matches_plain_join(unaided, how, key):
    fact_df = unaided.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id % 2 AS j", "id"
    )
    dim_df = (
        unaided.range(500)
        .selectExpr("id AS k", "id % 2 AS j", "-id AS v")
        .select(*key, "v")
    )
    assert collect_sorted_rows(
        join_dimension(fact_df, dim_df, key, spread_by="id", how=how)
    ) == collect_sorted_rows(fact_df.join(dim_df, key, how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_join_dimension_spreads_hot_key_across_partitions(unaided, hot_key):
    fact_df = unaided.range(20_000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS k", "id"
    )
    dim_df = unaided.range(20_000).selectExpr("id AS k", "-id AS v")
    assert max_partition_fraction(fact_df.join(dim_df, "k", "left")) > 0.5
    assert (
        max_partition_fraction(
            join_dimension(fact_df, dim_df, "k", spread_by="id", how="left")
        )
        < 0.25
    )


def brute_force_window_measures(rows):
    for key, position, value in rows:
        preceding = [
            v
            for k, p, v in sorted(rows, key=lambda row: row[1])
            if k == key and p < position and v is not None
        ]
        following = [
            v
            for k, p, v in sorted(rows, key=lambda row: row[1])
            if k == key and p > position and v is not None
        ]
        running_values = preceding + [value] * (value is not None)
        total = sum(running_values) if running_values else None
        neighbours = next(reversed(preceding), None), next(iter(following), None)
        yield key, position, value, total, max(preceding, default=None), *neighbours


def compute_all_measures(sliced_df):
    measures = {
        "total": ordered.RunningTotal("v"),
        "highest": ordered.PrecedingMax("v"),
        "previous": ordered.PreviousValue("v"),
        "following": ordered.NextValue("v"),
    }
    return ordered.with_window_measures(sliced_df, ["k"], ["p"], **measures).select(
        "k", "p", "v", *measures
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), small), max_size=40), st.integers(1, 9))
def test_window_measures_are_independent_of_slice_boundaries(
    spark, key_value_pairs, slice_width
):
    rows = [
        (key, position, value) for position, (key, value) in enumerate(key_value_pairs)
    ]
    slice_id = F.when(F.col("k") != 0, F.floor(F.col("p") / slice_width))
    sliced_df = create_small_dataframe(
        spark, rows, "k int, p int, v bigint"
    ).withColumn(ordered.SLICE_COLUMN, slice_id)
    assert collect_sorted_rows(compute_all_measures(sliced_df)) == sort_rows(
        brute_force_window_measures(rows)
    )


def test_rank_rows_spreads_large_group_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, id % 7) AS k", "id % 5 AS tier", "id"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = ordered.rank_rows(df, ["k"], [F.desc("tier"), "id"], "rank")
        assert max_partition_fraction(ranked_df) < 0.35
    rank_by_key, expected = Counter(), []
    for row in sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[2])):
        rank_by_key[row[0]] += 1
        expected.append((*row, rank_by_key[row[0]]))
    assert collect_sorted_rows(ranked_df) == sorted(expected)


def test_hot_key_in_narrow_time_range_is_spread_across_partitions(unaided):
    rng = random.Random(0)
    hot_rows = [
        (1, at("2024-06-01") + timedelta(microseconds=offset), rng.choice([None, 1, 5]))
        for offset in range(400)
    ]
    other_rows = [
        (rng.randrange(2, 300), at("2023-01-01") + timedelta(offset), rng.randrange(9))
        for offset in range(400)
    ]
    df = create_small_dataframe(
        unaided, hot_rows + other_rows, "k bigint, p timestamp_ntz, v bigint"
    )
    result_df = compute_all_measures(ordered.slice_hot_groups(df, "k", ["p"]))
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_window_measures(hot_rows + other_rows)
    )
    assert max_partition_fraction(result_df) < 0.35


def test_hot_key_with_tied_timestamps_is_sliced_by_secondary_sort_columns(unaided):
    hot_rows = [(1, at("2024-06-01"), n % 2, n) for n in range(1500)]
    other_rows = [
        (n % 50, at("2024-06-01") + timedelta(microseconds=n - 251), None, -n)
        for n in range(500)
    ]
    df = create_small_dataframe(
        unaided,
        hot_rows + other_rows,
        "k bigint, p timestamp_ntz, phase int, id bigint",
    )
    order_by = ["p", "phase", "id"]
    measures = {
        "number": ordered.RunningTotal(F.lit(1)),
        "before": ordered.PreviousValue("id"),
        "after": ordered.NextValue("id"),
    }
    result_df = ordered.with_window_measures(
        ordered.slice_hot_groups(df, "k", order_by), ["k"], order_by, **measures
    ).drop(ordered.SLICE_COLUMN)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        ordered.with_window_measures(df, ["k"], order_by, **measures)
    )
    assert max_partition_fraction(result_df) < 0.35


def test_slicing_preserves_rows_tied_on_all_sort_columns(unaided):
    df = create_small_dataframe(
        unaided,
        [(1, at("2024-06-01"), None)] * 3,
        "k bigint, p timestamp_ntz, v bigint",
    )
    assert collect_sorted_rows(
        ordered.slice_hot_groups(df, "k", ["p", "v"]).drop(ordered.SLICE_COLUMN)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("copies", [2, 3000])
def test_slice_and_deduplicate_handles_few_or_many_duplicates(unaided, copies):
    rows = [
        (key % 3, at("2024-01-01") + timedelta(key // 2), key % 2 or None)
        for key in range(600)
    ]
    duplicated_df = create_small_dataframe(
        unaided, rows * 2 + rows[:1] * copies, "k bigint, p timestamp_ntz, v bigint"
    )
    assert collect_sorted_rows(
        ordered.slice_and_deduplicate(duplicated_df, "k", ["p", "v"]).drop(
            ordered.SLICE_COLUMN
        )
    ) == sort_rows(rows)


def test_exact_percentiles_match_sort_based_reference(spark):
    rng = random.Random(0)
    groups = {
        "one": [5],
        "ties": [7] * 9 + [8],
        "wide": [rng.randrange(-(2**62), 2**62) for _ in range(101)],
    }
    groups["dense"] = [rng.randrange(3_000_000) for _ in range(1000)]
    df = create_small_dataframe(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "g string, v bigint",
    )
    quantiles = {"half": Fraction(1, 2), "most": Fraction(9, 10), "all": Fraction(1)}
    expected = [
        (
            name,
            *(
                sorted(values)[ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert collect_sorted_rows(
        compute_exact_percentiles(df, ["g"], "v", quantiles)
    ) == sort_rows(expected)


def test_sample_by_digest_is_reproducible_outside_spark(spark):
    strata = {"large": range(-2000, 7001), "small": range(9000, 9003)}
    df = create_small_dataframe(
        spark,
        [(name, key) for name in strata for key in strata[name]],
        "g string, id bigint",
    )
    expected = []
    for name, keys in strata.items():
        sampled_keys = sorted(
            keys, key=lambda key: hashlib.sha256(str(key).encode()).hexdigest()
        )[: ceil(len(keys) / 50)]
        expected += [
            (name, key, len(keys), len(keys) / len(sampled_keys))
            for key in sampled_keys
        ]
    assert collect_sorted_rows(
        sample_by_digest(df, ["g"], "id", Fraction(1, 50))
    ) == sort_rows(expected)


def test_find_roots_resolves_chains_and_detects_cycles(spark):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 150)} | {
        node: rng.randrange(200, 330) for node in range(200, 300)
    }
    parents |= {500: 500, 501: 502, 502: 503, 503: 501} | {
        node: node - 1 for node in range(504, 900)
    }

    def walk_to_root(node):
        for hops in range(len(parents) + 1):
            if node not in parents:
                return node, hops
            node = parents[node]
        return None, None

    edges_df = create_small_dataframe(
        spark, list(parents.items()), "a bigint, b bigint"
    )
    assert collect_sorted_rows(find_roots(edges_df)) == [
        (node, *walk_to_root(node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize("shape", ["path", "random", "none"])
def test_connected_components_match_naive_union_find(spark, shape):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 200)
    edges_by_shape = {
        "path": list(zip(nodes, nodes[1:])),
        "random": [tuple(rng.choices(nodes, k=2)) for _ in range(130)],
    }
    edges = edges_by_shape.get(shape, [(1, 1)])
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "least_jaccard, least_size",
    [(Fraction(1, 5), 5), (Fraction(1, 2), 1), (Fraction(1), 2)],
)
def test_find_similar_sets_matches_all_pairs_comparison(
    spark, least_jaccard, least_size
):
    rng = random.Random(0)
    sets = {
        set_id: {0, *rng.sample(range(60), rng.choice([1, 1, 3, 4, 8, 25]))}
        for set_id in range(120)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= least_size], 2
        )
        if len(sets[a] & sets[b]) >= least_jaccard * len(sets[a] | sets[b])
    ]
    rows = [(set_id, item) for set_id in sets for item in sets[set_id]] * 2 + [
        (None, 1),
        (1, None),
    ]
    assert expected
    memberships_df = create_small_dataframe(spark, rows, "s bigint, i bigint")
    assert (
        collect_sorted_rows(
            find_similar_sets(memberships_df, least_jaccard, least_size)
        )
        == expected
    )


def test_item_shared_by_all_sets_does_not_cause_pair_explosion(spark):
    # A self-join on item -1 would produce five billion pairs.
    sets_df = spark.range(100_000).selectExpr("id", "if(id = 1, 0, id) * 4 AS first")
    memberships_df = sets_df.selectExpr(
        "id", "explode(array(-1, first, first + 1, first + 2, first + 3))"
    )
    assert collect_sorted_rows(
        find_similar_sets(memberships_df, Fraction(1, 5), 5)
    ) == [(0, 1, 5, 1.0)]


def test_profiling_empty_tables_returns_zero_counts(spark):
    empty_df = create_small_dataframe(spark, [], "n bigint, day date")
    assert collect_sorted_rows(profile_columns(empty_df)) == [
        ("day", 0, 0, 0, 0),
        ("n", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        count_orphans({"link": empty_df.select("n")}, empty_df.select("n"))
    ) == [("link", 0, 0, 0, 0)]


def test_epoch_date_is_not_counted_as_blank(spark):
    df = create_small_dataframe(
        spark, [(date(1970, 1, 1), " "), (None, "")], "day date, label string"
    )
    assert collect_sorted_rows(profile_columns(df)) == [
        ("day", 2, 1, 0, 1),
        ("label", 2, 0, 1, 2),
    ]


def test_candidate_pairs_require_a_second_shared_item(unaided):
    unique_items_sql = "id * 10 + 100, id * 10 + 101, id * 10 + 102"
    overlapping_df = unaided.range(2000).selectExpr(
        "id", f"explode(array(-1, id % 20, {unique_items_sql})) AS item"
    )
    # Pad with sets below the minimum size so each of the twenty items is more frequent than the shared item -1.
    padding_df = unaided.range(2000, 42_000).selectExpr("id", "id % 20")
    memberships_df = similarity._get_shared_memberships(
        overlapping_df.union(padding_df), 5
    )
    candidates_df = similarity._generate_candidate_pairs(
        memberships_df, Fraction(1, 5), 5
    )
    assert candidates_df.count() == 20 * 100 * 99 // 2
    assert max_partition_fraction(candidates_df) <= 0.25


def test_candidate_pairs_of_large_group_are_spread_across_partitions(unaided):
    memberships_df = unaided.range(1000).selectExpr(
        "id", "explode(array(-1, -2, id * 3, id * 3 + 1, id * 3 + 2))"
    )
    candidates_df = similarity._generate_candidate_pairs(
        similarity._get_shared_memberships(memberships_df, 5), Fraction(1, 5), 5
    )
    sizes = [
        size
        for _, size in candidates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1000 * 999 // 2 and max(sizes) < 0.6 * sum(sizes)


def test_tenant_filter_spreads_duplicate_rows_across_partitions(unaided, tmp_path):
    tables = {
        "opening": [OPENING],
        "application": [APPLICATION | {"app_id": key} for key in range(2000)],
        "application_exit": [
            (key, 702, "X", None) for key in [*range(2000), *[7] * 2000]
        ],
    }
    exits_df = SharedFolder(unaided, write_tables(tmp_path, tables)).source("acme")[
        "application_exit"
    ]
    assert exits_df.count() == 4000 and max_partition_fraction(exits_df) < 0.25


def test_source_column_skew_is_profiled_once_across_projections(
    unaided, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path, {"opening": [OPENING], "application": [APPLICATION]}
    )
    calls = []
    original_profile_skew = skew.profile_skew
    monkeypatch.setattr(
        skew,
        "profile_skew",
        lambda *args, **kwargs: calls.append(1)
        or original_profile_skew(*args, **kwargs),
    )
    for columns in (
        ["*"],
        ["opening_id", "app_id"],
        ["app_id", "opening_id", "step_id"],
    ):
        tables = SharedFolder(unaided, folder)
        join_dimension(
            tables["application"].select(*columns),
            tables["opening"],
            "opening_id",
            spread_by="app_id",
        )
    assert len(calls) == 1


@pytest.mark.parametrize(
    "keys", [[], [None], [3, 3, -(2**63), 2**63 - 1], list(range(0, 3000, 7))]
)
def test_key_set_keeps_or_excludes_exactly_the_matching_rows(unfriendly_session, keys):
    values = [*range(3000), 3, None, -(2**63), 2**63 - 1]
    df, keys_df = (
        create_small_dataframe(
            unfriendly_session, [(key,) for key in key_list], "k bigint"
        )
        for key_list in (values, keys)
    )
    key_set = KeySet(keys_df)
    non_null_keys = set(keys) - {None}
    assert collect_sorted_rows(key_set.narrow(df, "k")) == sort_rows(
        (key,) for key in values if key in non_null_keys
    )
    assert collect_sorted_rows(key_set.exclude(df, "k")) == sort_rows(
        (key,) for key in values if key not in non_null_keys
    )


def test_prefilter_has_low_false_positive_rate_with_millions_of_keys(spark):
    even_keys = KeySet(spark.range(0, 10_000_000, 2))
    probe_df = spark.range(100_000)
    matches_by_parity = dict(
        probe_df.filter(even_keys._may_hold(F.col("id")))
        .groupBy(F.col("id") % 2)
        .count()
        .collect()
    )
    assert matches_by_parity[0] == 50_000 and matches_by_parity.get(1, 0) < 500


def test_covering_ranges_exclude_the_widest_gaps(spark):
    df = spark.range(100).selectExpr("id * id * id AS k", "-id AS v")
    ranges = compute_covering_ranges(df, "k", "v")
    assert ranges == [
        (0, 68**3, -68, 0),
        *((n**3, n**3, -n, -n) for n in range(69, 100)),
    ]
