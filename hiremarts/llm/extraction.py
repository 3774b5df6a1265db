"""Main-text extraction: a recurrent network labels each text block of a page as content or boilerplate.

The design follows Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

import random
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hiremarts.llm.arrays import lengths_to_offsets
from hiremarts.llm.html_blocks import Block, parse_blocks
from hiremarts.llm.lstm import BidirectionalLstm
from hiremarts.llm.page_features import block_vectors
from hiremarts.llm.page_layouts import randomize_layout
from hiremarts.llm.page_outline import Outline, Zone
from hiremarts.llm.tables import bounded_sample, column, texts_by_id
from hiremarts.llm.tasks import Columns, map_batches

_TRAINING_BLOCKS = 48
_MIN_LAYOUTS = 1500


def train_block_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = 300,
    hidden: int = 24,
    steps: int = 400,
    id_col: str = "page_id",
    html_col: str = "html",
) -> BidirectionalLstm | None:
    """Train the labeller on 48-block sequences from at most ``sample_pages`` pages. Return None if no page has text.

    No manual labels are needed: weak labels come from article markup such as ``<article>`` or ``class="post"``.
    The sample is also augmented by rendering its text in other common layouts, with and without that markup, so
    the model also learns to identify content from structure, links and neighbouring blocks.
    """
    sample = bounded_sample(
        texts_by_id(pages, id_col, html_col).filter("text != ''"), sample_pages
    )
    layouts_per_page = -(-_MIN_LAYOUTS // max(1, sample.count()))
    repartitioned = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    rows = map_batches(
        repartitioned,
        partial(_build_training_rows, layouts_per_page),
        "inputs binary, labels binary",
    ).collect()
    examples = [
        (
            np.frombuffer(inputs, np.float32).reshape(len(labels), -1),
            np.frombuffer(labels, bool),
        )
        for inputs, labels in sorted(rows)
    ]
    if not examples:
        return None
    labeller = BidirectionalLstm(examples[0][0].shape[1], hidden)
    labeller.fit(examples, steps)
    return labeller


def extract_main_text(
    pages: DataFrame,
    labeller: BidirectionalLstm | None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract the blocks of each page that the labeller classifies as content, in page order and one per line.

    The labeller runs over the whole page in both directions before classifying any block. If it is None, all visible
    text is kept. Returns ``page_id``, ``url``, ``text``, its ``n_chars``, and the page's ``n_blocks`` and ``n_kept``.

    Null, empty and textless pages produce empty text, malformed HTML is parsed on a best-effort basis, and long pages
    are not truncated. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and
    empty input produces no rows.
    """
    htmls = texts_by_id(pages, id_col, html_col, url=column(url_col).cast("string"))
    schema = "page_id long, url string, text string, n_chars long, n_blocks long, n_kept long"
    return map_batches(htmls, partial(_extract_batch, labeller), schema)


def parse_pages(htmls: pa.Array) -> list[list[Block]]:
    return [
        parse_blocks(html.decode(errors="replace"))
        for html in htmls.cast(pa.binary()).to_pylist()
    ]


def _build_training_rows(layouts: int, batch: pa.RecordBatch) -> Columns:
    inputs, labels = [], []
    for page_id, blocks in zip(batch["doc_id"].to_pylist(), parse_pages(batch["text"])):
        rng, weak_labels = (
            random.Random(page_id),
            Outline(blocks).zones() == Zone.ARTICLE,
        )
        augmented = [
            randomize_layout(blocks, rng) for _ in range(layouts if blocks else 0)
        ]
        for page, is_content in (
            [(blocks, weak_labels), *augmented] if weak_labels.any() else augmented
        ):
            start = rng.choice([0, max(0, len(page) - _TRAINING_BLOCKS)])
            inputs.append(
                block_vectors([page])[start : start + _TRAINING_BLOCKS].tobytes()
            )
            labels.append(is_content[start : start + _TRAINING_BLOCKS].tobytes())
    return inputs, labels


def _extract_batch(
    labeller: BidirectionalLstm | None, batch: pa.RecordBatch
) -> Columns:
    pages = parse_pages(batch["text"])
    offsets = lengths_to_offsets([len(blocks) for blocks in pages])
    is_content = np.ones(offsets[-1], bool)
    if labeller and offsets[-1]:
        is_content = labeller.probabilities(block_vectors(pages), offsets) >= 0.5
    content_blocks = [
        list(compress(blocks, mask))
        for blocks, mask in zip(pages, np.split(is_content, offsets[1:-1]))
    ]
    texts = ["\n".join(block.text for block in blocks) for blocks in content_blocks]
    return (
        batch["doc_id"],
        batch["url"],
        texts,
        list(map(len, texts)),
        np.diff(offsets),
        list(map(len, content_blocks)),
    )
