"""Tests for the latent space fitted by the pipeline's decontamination stage, using synthetic data."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hiremarts.llm import decontamination, latent
from tests.llm.corpus import documents


def test_decontamination_uses_principal_axes_of_all_passages(
    spark, tmp_path, monkeypatch
):
    words = [f"word{index}" for index in range(30)]
    rng = random.Random(0)
    recorded_fits = []
    texts = {1: " ".join(words), 2: " ".join(rng.choices(words[:8], k=600))}
    pq.write_table(
        pa.table({"item_id": [1], "text": [texts[1]]}), tmp_path / "benchmark.parquet"
    )

    def spy_term_vectors(corpus, queries, vocabulary, *args):
        recorded_fits.append(
            (vocabulary, latent.term_vectors(corpus, queries, vocabulary, *args))
        )
        return recorded_fits[-1][1]

    monkeypatch.setattr(decontamination, "term_vectors", spy_term_vectors)
    clean_df = corpus_pipeline.drop_benchmark_leaks(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert [row.doc_id for row in clean_df.collect()] == [2]

    ((vocabulary, vectors),) = recorded_fits
    rows = latent.Passages(vocabulary, pa.array(texts.values())).rows()
    counts = np.array([np.bincount(row, minlength=30) for row in rows] + [np.ones(30)])
    idf = np.log((len(rows) + 1000) / ((counts[:-1] > 0).sum(axis=0) + 10))
    embeddings = (
        counts @ vectors[:-1] / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    )
    second_moment = embeddings[:-1].T @ embeddings[:-1] / len(rows) + np.outer(
        embeddings[-1], embeddings[-1]
    )
    assert np.allclose(second_moment, np.diag(np.diag(second_moment)), atol=1e-5)
