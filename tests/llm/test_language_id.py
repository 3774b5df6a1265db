"""Tests for Kneser-Ney models against the textbook definition, and for language identification on unseen texts."""

from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from hiremarts.llm.kneser_ney import KneserNey, cross_entropies, ngrams, symbol_bits
from hiremarts.llm.language_id import (
    identify_language,
    filter_known_languages,
    train_language_models,
)
from hiremarts.session import create_small_dataframe
from tests.llm.corpus import SYLLABLES, collect_by_id, documents, add_dirty_data, prose

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def fit_ngram_model(text: str, order: int) -> KneserNey:
    return KneserNey(
        *np.unique(ngrams(pa.array([text]), order)[0], return_counts=True), order
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, prose(5 + seed, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(200)
    ]
    return add_dirty_data(
        create_small_dataframe(
            spark,
            [*rows, (1, "123", "digits"), (2, "unlabelled", None)],
            DOCUMENT_SCHEMA,
        )
    )


@pytest.mark.parametrize("order", [1, 3, 4, 6])
def test_cross_entropy_matches_recursive_definition(order):
    def extract_ngrams(text: str) -> list[str]:
        padded = " " * (order - 1) + text + " "
        return [padded[start : start + order] for start in range(len(text) + 1)]

    def compute_probability(gram: str, counts: Counter) -> float:
        if not gram:
            return 0.5 ** symbol_bits(order)
        backoff_prob = compute_probability(
            gram[1:], Counter(ngram[1:] for ngram in counts)
        )
        context_counts = [
            count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
        ]
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 3) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 4
        )
        discounted_count = max(counts[gram] - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    counts = Counter(extract_ngrams(prose(60, 0)))
    grams = extract_ngrams("kaki zéro no")
    texts = pa.array(["xy", "", "¿KAKI, 7 ZÉRO no"])
    entropies, lengths = cross_entropies(
        [fit_ngram_model(prose(60, 0), order)], texts, order
    )
    assert lengths.tolist() == [3, 0, len(grams)]
    assert entropies[2, 0] == pytest.approx(
        -np.mean([log2(compute_probability(gram, counts)) for gram in grams]), rel=1e-5
    )


@pytest.mark.parametrize("context", ["kakit", "qqqqq"])
def test_conditional_probabilities_sum_to_one(context):
    bits = symbol_bits(5)
    prefix = int(ngrams(pa.array([context]), 5)[0][4]) >> bits << bits
    grams = np.uint64(prefix) | np.arange(1 << bits, dtype=np.uint64)
    assert fit_ngram_model(prose(2000, 0), 5).probabilities(
        grams
    ).sum() == pytest.approx(1, rel=1e-5)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, labelled):
    known_lang_texts = [
        (prose(num_words, 1000 + num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in (*range(1, 60), 200_000)
    ]
    non_alpha_texts = {-1: None, -2: "", -3: "12 + 7 = 19 \U0001f600"}
    unknown_lang_texts = {
        -4: "это совсем другой язык " * 9,
        -5: "the quick brown fox jumps over a lazy dog " * 9,
    }
    docs_df = add_dirty_data(
        documents(
            spark,
            dict(enumerate(text for text, _ in known_lang_texts))
            | non_alpha_texts
            | unknown_lang_texts,
        )
    )
    actual = collect_by_id(identify_language(docs_df, train_language_models(labelled)))
    for doc_id, (_, lang) in enumerate(known_lang_texts):
        assert (actual[doc_id].lang_pred, actual[doc_id].rejected) == (
            lang,
            False,
        ) and 0.9 < actual[doc_id].score <= 1
    assert {actual[doc_id][1:] for doc_id in non_alpha_texts} == {
        ("und", 0.0, None, True)
    }
    assert all(
        actual[doc_id].rejected and actual[doc_id].lang_pred in SYLLABLES
        for doc_id in unknown_lang_texts
    )


def test_filter_drops_only_rejected_documents_without_a_shuffle(
    unfriendly_session, labelled
):
    texts = {
        1: None,
        2: "",
        3: "это совсем другой язык " * 9,
        4: prose(200_000, 4),
        5: prose(30, 5, "zu"),
        6: "1 2",
    }
    docs_df = documents(unfriendly_session, texts).coalesce(1)
    models = train_language_models(labelled)
    filtered_df = filter_known_languages(docs_df, models)
    assert dict(filtered_df.collect()) == {4: texts[4], 5: texts[5]}
    assert collect_by_id(
        identify_language(docs_df, models).filter("NOT rejected")
    ).keys() == {4, 5}
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_models_exceeding_max_ngrams_retain_all_languages(spark, labelled):
    docs_df = documents(spark, {0: prose(30, 999, "ka"), 1: prose(30, 999, "zu")})
    actual = collect_by_id(
        identify_language(
            docs_df, train_language_models(labelled, order=6, max_ngrams=10_000)
        )
    )
    assert (actual[0].lang_pred, actual[1].lang_pred) == ("ka", "zu")
    with pytest.raises(ValueError, match="Raise max_ngrams"):
        train_language_models(labelled, max_ngrams=2)


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = create_small_dataframe(
        spark, [(1, "same text", "b"), (2, "same text", "a")], DOCUMENT_SCHEMA
    )
    assert {
        row[1:3]
        for row in identify_language(docs_df, train_language_models(docs_df)).collect()
    } == {("a", 0.5)}


def test_handles_empty_training_set(spark):
    empty_df = create_small_dataframe(spark, [], DOCUMENT_SCHEMA)
    models = train_language_models(empty_df)
    assert identify_language(empty_df, models).collect() == []
    assert identify_language(documents(spark, {1: "text"}), models).collect() == [
        (1, "und", 0.0, None, False)
    ]
