"""Page labels derived from the labelled documents extracted from those pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from hiremarts.llm.extraction import parse_pages
from hiremarts.llm.tables import texts_by_id, written
from hiremarts.llm.tasks import Columns, map_batches
from hiremarts.operators.joins import join_dimension


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (page_id, bad) for pages whose paragraph text matches a labelled document, ignoring whitespace.

    Documents have no page id, so a content digest is used as the join key. A page is bad if any matching document
    has ``quality`` 0 or ``toxic`` 1. Empty texts and inconclusive labels produce no outcome.
    """
    schema = "doc_id long, digest string"
    doc_outcomes = labels.select(
        "doc_id", F.expr("quality = 0 OR toxic = 1").alias("bad")
    ).dropna()
    doc_digests = map_batches(
        texts_by_id(docs, "doc_id", "text"), _document_digests, schema
    ).join(doc_outcomes, "doc_id")
    page_digests = written(
        map_batches(texts_by_id(pages, "page_id", "html"), _page_digests, schema)
    )
    digest_outcomes = written(
        doc_digests.groupBy("digest").agg(F.max("bad").alias("bad"))
    )
    return join_dimension(
        page_digests, digest_outcomes, "digest", spread_by="doc_id"
    ).select(F.col("doc_id").alias("page_id"), "bad")


def _digest(text: str) -> str | None:
    content = "".join(text.split())
    return xxh3_128_hexdigest(content.encode()) if content else None


def _document_digests(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    return batch["doc_id"], [_digest(text.decode(errors="replace")) for text in texts]


def _page_digests(batch: pa.RecordBatch) -> Columns:
    pages = parse_pages(batch["text"])
    paragraphs = (
        "".join(block.text for block in blocks if block.element.tag == "p")
        for blocks in pages
    )
    return batch["doc_id"], [_digest(text) for text in paragraphs]
