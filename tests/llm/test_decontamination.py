"""Tests for leak detection on synthetic benchmark items, and for the latent space against an exact SVD."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremarts.llm import latent
from hiremarts.llm.decontamination import LeakThresholds, Item, SearchConfig, find_leaks
from hiremarts.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import WORDS, collect_by_id, documents, add_dirty_data, prose

BENCHMARK_ITEMS = {
    item_id: prose(12 + item_id % 70, 1000 + item_id) for item_id in range(300)
}


def benchmark(spark, items):
    return create_small_dataframe(spark, list(items), "item_id bigint, text string")


def perturb_words(text: str, fraction: float, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), int(fraction * len(words))):
        words[index] = " ".join(rng.choices(WORDS["ka"], k=rng.randint(0, 2)))
    return " ".join(words)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_brute_force(item, region):
    assert Item(item, []).common_words(region) == brute_force.lcs_length(item, region)


def test_word_hashes_ignore_case_and_punctuation():
    hashes, offsets = latent.word_hashes(
        pa.array(["“Été”—is\u00a0IT, 日本。", "", "été is it 日 本"])
    )
    assert (
        offsets.tolist() == [0, 5, 5, 10] and hashes[:5].tolist() == hashes[5:].tolist()
    )


def test_latent_space_captures_nearly_as_much_energy_as_exact_svd(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(WORDS["ka"][doc_id % 6 * 15 :][:20], k=20))
        for doc_id in range(240)
    ]
    vocabulary = latent.Vocabulary(
        np.unique(latent.word_hashes(pa.array(texts))[0]), 20
    )
    rows = latent.Passages(vocabulary, pa.array(texts)).rows()
    counts = np.array([np.bincount(row, minlength=vocabulary.size) for row in rows])
    tfidf = counts * np.log((len(rows) + 1000) / ((counts > 0).sum(axis=0) + 10))
    norms = np.linalg.norm(tfidf, axis=1, keepdims=True)

    vectors = latent.term_vectors(
        documents(spark, dict(enumerate(texts))), rows, vocabulary, 6, 1000
    )
    captured_energy = ((latent.sum_rows(vectors, rows) / norms) ** 2).sum()
    assert captured_energy == pytest.approx(
        (np.linalg.svdvals(tfidf / norms)[:6] ** 2).sum(), rel=0.01
    )


@pytest.mark.parametrize("common_terms", [256, 4096])
def test_latent_space_is_fitted_on_all_passages(spark, common_terms):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(4)] for topic in range(4)]
    rare_words = [f"s{word}" for word in range(600)]

    def sample_text(words: list[str], length: int) -> str:
        return " ".join(rng.choices(words, k=length))

    # Two topics occur only near the end of one long text among thousands.
    long_text = " ".join(
        [
            sample_text(topics[0], 80_000),
            sample_text(rare_words, 3000),
            sample_text(topics[2], 9000),
            sample_text(topics[3], 7000),
        ]
    )
    texts = [
        *(f"{sample_text(topics[doc_id % 2], 15)} unlisted" for doc_id in range(5000)),
        long_text,
        "",
    ]
    vocabulary_texts = pa.array([" ".join(words) for words in (*topics, rare_words)])
    vocabulary = latent.Vocabulary(
        np.unique(latent.word_hashes(vocabulary_texts)[0]), 20
    )
    rows = latent.Passages(vocabulary, pa.array(texts)).rows()
    counts = np.array(
        [np.bincount(row, minlength=vocabulary.size + 1)[:-1] for row in rows]
    )
    idf = np.log((len(rows) + 1000) / ((counts > 0).sum(axis=0) + 10))
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    expected = np.linalg.eigh(
        tfidf.T @ tfidf / len(tfidf) + tfidf[:2].T @ tfidf[:2] / 2
    ).eigenvectors[:, -4:]

    docs_df = documents(spark, dict(enumerate(texts)))
    actual = (
        latent.term_vectors(docs_df, rows[:2], vocabulary, 4, common_terms)[:-1]
        / idf[:, None]
    )
    assert np.abs(actual @ actual.T - expected @ expected.T).max() < 0.002


@settings(max_examples=50, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 20), min_size=6, max_size=6), max_size=20),
    st.sampled_from([0, 256, 600]),
)
def test_cooccurrence_sums_are_exact_for_common_and_rare_terms(terms, common_terms):
    rows = 30 * np.array(terms, np.int32).reshape(-1, 6)
    weights = np.linspace(1, 3, 600)
    counts = np.array([np.bincount(row, minlength=601)[:-1] for row in rows]).reshape(
        -1, 600
    )
    scaled = counts / np.maximum(
        np.linalg.norm(counts * weights, axis=1, keepdims=True), 1
    )
    tile_offsets = [
        (256 * row, 256 * column) for row in range(3) for column in range(row + 1)
    ]
    cooccurrence = latent.TermCooccurrence(np.arange(601), weights, common_terms)
    triangle = np.zeros((600, 600))
    for (tile,), (cells,), (sums,) in cooccurrence.tiles([rows[:7], rows[7:]], 0.5):
        row, column = np.divmod(np.frombuffer(cells, np.uint16), 256)
        triangle[
            tile_offsets[tile][0] + row, tile_offsets[tile][1] + column
        ] += np.frombuffer(sums, np.float32)
    assert np.allclose(triangle + triangle.T, 0.5 * scaled.T @ scaled)


def test_search_has_high_recall_and_no_false_positives(spark):
    texts = {doc_id: prose(150, doc_id) for doc_id in range(400)}
    for doc_id, item in BENCHMARK_ITEMS.items():
        texts[doc_id] = (
            f"{prose(doc_id % 40, doc_id)} {perturb_words(item, doc_id % 4 / 10, doc_id)} {prose(doc_id % 7, -doc_id)}"
        )
    word_ids = {word: index for index, word in enumerate(WORDS["ka"])}

    def is_leak(doc_id: int) -> bool:
        item, text = (
            [word_ids[word] for word in words.split()]
            for words in (BENCHMARK_ITEMS[doc_id], texts[doc_id])
        )
        return Item(item, []).check(text, LeakThresholds()) is not None

    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS.items())
    )
    actual = dict(leaks_df.filter("contaminated").select("doc_id", "item_id").collect())
    expected = set(filter(is_leak, BENCHMARK_ITEMS))
    assert all(doc_id == item_id for doc_id, item_id in actual.items())
    assert actual.keys() <= expected and len(actual) >= 0.97 * len(expected) > 250


@pytest.mark.parametrize("run_words", [13, 16])
def test_detects_excerpts_at_any_offset_in_item_and_document(spark, run_words):
    texts = {}
    for doc_id, item in BENCHMARK_ITEMS.items():
        words = item.split()
        start = random.Random(doc_id).randint(0, max(len(words) - run_words, 0))
        prefix, suffix = (
            [prose(1, 5000 + doc_id)] * count for count in (doc_id % 23, doc_id % 11)
        )
        texts[doc_id] = " ".join([*prefix, *words[start : start + run_words], *suffix])
    # With many items, the words around an excerpt also carry weight, lowering the passage's similarity to the item.
    items = BENCHMARK_ITEMS | {
        item_id: prose(30, 10_000 + item_id) for item_id in range(300, 2000)
    }
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, items.items()),
        evidence=LeakThresholds(run_words=run_words),
    )
    assert {doc_id: row.item_id for doc_id, row in collect_by_id(leaks_df).items()} == {
        item_id: item_id for item_id in BENCHMARK_ITEMS
    }


def test_short_items_and_complete_ngram_matches_bypass_cosine_threshold(spark):
    ngram = prose(13, 1).split()
    items = {
        1: " ".join([prose(25, 2), *ngram, prose(22, 3)]),
        2: " ".join([prose(50, 4), *ngram]),
        3: prose(4, 5),
    }
    texts = {
        1: " ".join([prose(17, 6), *ngram]),
        2: f"{prose(26, 7)} {items[3]}",
        3: " ".join(ngram[:12]),
        4: " ".join([ngram[12], prose(9, 8)]),
        5: " ".join([*ngram[:6], "other", *ngram[6:]]),
    }
    docs_df = documents(spark, texts).coalesce(1)
    leaks_df = find_leaks(
        docs_df, benchmark(spark, items.items()), search=SearchConfig(min_cosine=2)
    )
    assert {doc_id: row.n_items for doc_id, row in collect_by_id(leaks_df).items()} == {
        1: 2,
        2: 1,
        3: 0,
        4: 0,
        5: 0,
    }


def test_handles_dirty_data_and_multi_block_benchmark(spark):
    long_text = f"{prose(200_000, 1)} {BENCHMARK_ITEMS[40].upper().replace(' ', ', ')}"
    texts = {
        1: None,
        2: "",
        3: long_text,
        4: f"{BENCHMARK_ITEMS[50]} {BENCHMARK_ITEMS[30]}",
        5: prose(50, 2),
        6: BENCHMARK_ITEMS[20],
    }
    items = [
        *((item_id, BENCHMARK_ITEMS[item_id]) for item_id in (30, 30, 40, 50)),
        (1, None),
        (2, "?"),
        (None, BENCHMARK_ITEMS[20]),
    ]
    leaks_df = find_leaks(
        add_dirty_data(documents(spark, texts)),
        benchmark(spark, items),
        search=SearchConfig(block_bytes=800),
    )
    clean_result = False, 0, None, None
    expected = dict.fromkeys(texts, clean_result) | {
        3: (True, 1, 40, 1.0),
        4: (True, 2, 30, 1.0),
    }
    assert {
        doc_id: row[1:5] for doc_id, row in collect_by_id(leaks_df).items()
    } == expected


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = prose(40, 7).split()
    paraphrase = " ".join(
        word if index % 2 == 0 or index < 4 else "other"
        for index, word in enumerate(question)
    )
    docs_df = documents(
        spark,
        {
            1: f"{paraphrase}? It is forty two.",
            2: f"{paraphrase}? Nobody knows.",
            3: "forty two",
        },
    )
    items_df = create_small_dataframe(
        spark,
        [(1, " ".join(question), "Forty-two")],
        "item_id long, text string, answer string",
    )
    leaks = collect_by_id(find_leaks(docs_df, items_df, answer_col="answer"))
    actual = {
        doc_id: (row.contaminated, row.answer_found) for doc_id, row in leaks.items()
    }
    assert actual == {1: (True, True), 2: (False, None), 3: (False, None)}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, {}), benchmark(spark, [(1, BENCHMARK_ITEMS[1])])
        ).collect()
        == []
    )
    assert find_leaks(
        documents(spark, {1: BENCHMARK_ITEMS[1]}), benchmark(spark, [])
    ).first()[:3] == (1, False, 0)
