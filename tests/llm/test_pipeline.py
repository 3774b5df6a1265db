"""Tests that each corpus pipeline stage keeps the expected documents, including on dirty and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hiremarts.llm.queries import read_table
from hiremarts.llm.tables import written
from tests.llm.corpus import collect_by_id, add_dirty_data, prose

BENCHMARK_ITEM = prose(30, 500)
CLEAN_DOCUMENTS = {doc_id: prose(100 + doc_id, doc_id) for doc_id in range(100, 200)}
DIRTY_DOCUMENTS = {
    1: None,
    2: "",
    3: "это совсем другой язык " * 20,
    4: prose(80, 4).upper(),
    5: prose(80, 4),
    6: prose(30_000, 6),
    7: f"{prose(30_000, 6)} kakaka",
    8: f"{prose(50, 8)} {BENCHMARK_ITEM} {prose(50, 9)}",
}
DROPPED_BY_STAGE = [{1, 2, 3}, {4}, {7}, {8}]


@pytest.fixture(scope="module")
def corpus_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = DIRTY_DOCUMENTS | CLEAN_DOCUMENTS
    langs = [None if doc_id in DIRTY_DOCUMENTS else "ka" for doc_id in texts]
    docs_table = pa.table(
        {"text": list(texts.values()), "doc_id": list(texts), "lang": langs}
    )
    pq.write_table(docs_table, folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_pipeline_packs_only_documents_that_pass_all_stages(spark, corpus_folder):
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_folder).collect()
    } == {5, 6, *CLEAN_DOCUMENTS}


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_folder):
    docs_df, expected = (
        add_dirty_data(read_table(spark, corpus_folder, "documents")),
        DIRTY_DOCUMENTS | CLEAN_DOCUMENTS,
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, DROPPED_BY_STAGE):
        docs_df = written(stage(spark, docs_df.union(docs_df), corpus_folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert (
            docs_df.dtypes == input_dtypes
            and dict(collect_by_id(docs_df.select("doc_id", "text")).values())
            == expected
        )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(
            spark, docs_df, corpus_folder
        ).collect()
    } == set(expected)


@pytest.mark.parametrize("number, kept", [(1, {2}), (2, {1}), (3, {1, 2}), (4, {1, 2})])
def test_downstream_stages_handle_null_and_empty_texts(
    spark, corpus_folder, number, kept
):
    docs_df = add_dirty_data(
        read_table(spark, corpus_folder, "documents").filter("doc_id <= 2")
    )
    assert (
        collect_by_id(
            corpus_pipeline.STAGES[number][1](spark, docs_df, corpus_folder).select(
                "doc_id"
            )
        ).keys()
        == kept
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_folder, name, stage):
    empty_df = read_table(spark, corpus_folder, "documents").filter("doc_id < 0")
    assert stage(spark, empty_df, corpus_folder).collect() == []
