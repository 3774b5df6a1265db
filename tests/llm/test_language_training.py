"""Tests that language models and their rejection thresholds use every labelled text. The texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hiremarts.llm.kneser_ney import KneserNey, cross_entropies, ngrams
from hiremarts.llm.language_id import (
    identify_language,
    filter_known_languages,
    train_language_models,
)
from hiremarts.session import create_small_dataframe
from tests.llm.corpus import SYLLABLES, collect_by_id, documents, add_dirty_data, prose

TEXTS = {
    lang: [prose(5 + seed, seed, lang) for seed in range(60)] for lang in SYLLABLES
}
# These characters set the sign bit of an encoded n-gram.
HANGUL = "한글 흐힣하호 휴한글"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(text, lang) for lang, texts in TEXTS.items() for text in texts + texts[:7]]
    rows += [
        (HANGUL, "ko"),
        ("123", "digits"),
        ("", "ka"),
        (None, "ka"),
        ("unlabelled", None),
    ]
    return create_small_dataframe(spark, rows, "text string, lang string").coalesce(3)


def test_thresholds_use_out_of_fold_scores_for_every_text(labelled):
    def assign_fold(text: str) -> int:
        return (
            int.from_bytes(xxhash.xxh64(text.encode(), seed=42).digest(), signed=True)
            % 10
        )

    def score_out_of_fold(text: str, texts: list[str]) -> float:
        grams, _ = ngrams(
            pa.array(
                [
                    other
                    for other in texts + texts[:7]
                    if assign_fold(other) != assign_fold(text)
                ]
            ),
            4,
        )
        return cross_entropies(
            [KneserNey(*np.unique(grams, return_counts=True), 4)], pa.array([text]), 4
        )[0].item()

    expected = {
        lang: np.mean([score_out_of_fold(text, texts) for text in texts])
        for lang, texts in TEXTS.items()
    }
    actual = {
        lang: stats.mean
        for lang, stats in train_language_models(labelled).usual.items()
    }
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("order, max_ngrams", [(4, 400), (1, 30)])
def test_oversized_models_match_in_memory_thresholds_and_scores(
    spark, labelled, order, max_ngrams
):
    in_memory_models = train_language_models(labelled, order=order)
    stored_models = train_language_models(labelled, order=order, max_ngrams=max_ngrams)
    assert stored_models.usual == {
        lang: pytest.approx(stats, rel=1e-5)
        for lang, stats in in_memory_models.usual.items()
    }
    assert stored_models.stored and not in_memory_models.stored

    texts = [
        None,
        "",
        "1 2",
        HANGUL,
        "это совсем другой язык " * 9,
        prose(20_000, 100),
        prose(30, 101, "zu"),
    ]
    docs_df = documents(spark, dict(enumerate([*texts, "kkk zzz " * 300])))
    actual, expected = (
        collect_by_id(identify_language(docs_df, models))
        for models in (stored_models, in_memory_models)
    )
    assert actual.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert (actual[doc_id].lang_pred, actual[doc_id].rejected) == (
            row.lang_pred,
            row.rejected,
        )
        assert actual[doc_id].score == pytest.approx(row.score, rel=1e-5)
        assert actual[doc_id].cross_entropy == (
            row.cross_entropy and pytest.approx(row.cross_entropy, rel=1e-5)
        )

    dirty_df = add_dirty_data(docs_df)
    actual_df, expected_df = (
        filter_known_languages(dirty_df, models)
        for models in (stored_models, in_memory_models)
    )
    assert actual_df.dtypes == dirty_df.dtypes and sorted(
        map(str, actual_df.collect())
    ) == sorted(map(str, expected_df.collect()))
