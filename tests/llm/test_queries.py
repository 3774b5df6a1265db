"""Tests for the full-table queries on the sample corpus."""

import html
import re
from hashlib import sha256

import pytest

from hiremarts.llm import queries
from hiremarts.plain_sql import load_job_sql
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id


@pytest.fixture(scope="module")
def texts(sample_folder) -> dict:
    return dict(fetch_sql_rows(sample_folder, "SELECT doc_id, text FROM documents"))


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.repeated_words_removed,
        queries.exact_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(query(spark, sample_folder), sample_folder, load_job_sql(query))


def test_repeated_byte_removal_matches_brute_force(spark, sample_folder, texts):
    assert collect_by_id(queries.repeated_bytes_removed(spark, sample_folder)) == {
        doc_id: (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (
            size,
            spans,
            remaining_bytes,
        ) in brute_force.remove_repeated_byte_spans(texts, 400).items()
    }


def test_near_duplicate_groups_match_brute_force(spark, sample_folder, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.cluster_fingerprints(
            fingerprints, 2
        ).items()
    }
    assert (
        collect_by_id(queries.near_duplicate_groups(spark, sample_folder)) == expected
    )


def test_flags_documents_containing_benchmark_items(spark, sample_folder, texts):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in fetch_sql_rows(sample_folder, "SELECT text FROM benchmark")
    ]
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_folder)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_main_texts_match_article_content(spark, sample_folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = fetch_sql_rows(sample_folder, "SELECT page_id, url, html FROM pages")
    expected = {
        page_id: (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    }
    assert collect_by_id(queries.main_texts(spark, sample_folder)) == expected


def test_language_id_is_accurate_on_held_out_documents(spark, sample_folder):
    langs = dict(fetch_sql_rows(sample_folder, "SELECT doc_id, lang FROM documents"))
    actual = collect_by_id(queries.document_languages(spark, sample_folder))
    is_correct = [
        row.lang_pred == langs[doc_id] and not row.rejected
        for doc_id, row in actual.items()
        if row.held_out
    ]
    assert (
        actual.keys() == langs.keys()
        and sum(is_correct) >= 0.98 * len(is_correct) > len(langs) / 10
    )


def test_url_verdicts_cover_all_pages_and_packing_is_contiguous(
    spark, sample_folder, texts
):
    verdicts = collect_by_id(queries.url_verdicts(spark, sample_folder))
    assert [(len(verdicts),)] == fetch_sql_rows(
        sample_folder, "SELECT count(*) FROM pages"
    )
    assert {row.verdict for row in verdicts.values()} == {"allow", "block"}
    segments = (
        queries.packed_pieces(spark, sample_folder)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    starts = [row.sequence_id * 2048 + row.offset for row in segments]
    assert starts == [
        0,
        *(start + row.length for start, row in zip(starts, segments[:-1])),
    ]
    assert {row.doc_id for row in segments} == texts.keys()
