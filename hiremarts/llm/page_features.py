"""Feature vectors for the block labeller."""

import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from hiremarts.llm import arrays
from hiremarts.llm.html_blocks import Block
from hiremarts.llm.page_outline import Outline, Zone, name_words

_MAX_PATH_DEPTH = 12
_TAG_BUCKETS = 56
_NAME_BUCKETS = 8
_WORD_BUCKETS = 32


def block_vectors(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one feature row per block across all pages: hashed tag path, position in the page, and hashed words."""
    blocks = [block for page in pages for block in page]
    position_vectors = np.vstack(
        [_position_vectors(Outline(page)) for page in pages if page]
    )
    return np.hstack([_path_vectors(blocks), position_vectors, _word_vectors(blocks)])


def _path_vectors(blocks: Sequence[Block]) -> np.ndarray:
    vectors = np.zeros((len(blocks), _TAG_BUCKETS + _NAME_BUCKETS), np.float32)
    for row, block in enumerate(blocks):
        steps = tuple(
            (element.tag, element.names)
            for element in block.element.path(_MAX_PATH_DEPTH)
        )
        vectors[row, _path_buckets(steps)] = 0.25
    return vectors


@lru_cache(maxsize=4096)
def _path_buckets(steps: tuple[tuple[str, tuple[str, ...]], ...]) -> np.ndarray:
    """Hash tags and names into separate bucket ranges so that an unseen class name cannot collide with a tag."""
    tags = [tag for tag, _ in steps]
    tag_buckets = (
        zlib.crc32(token.encode()) % _TAG_BUCKETS
        for token in (*tags, f"leaf {tags[0]}")
    )
    words = (word for _, names in steps for name in names for word in name_words(name))
    return np.array(
        [
            *tag_buckets,
            *(
                _TAG_BUCKETS + zlib.crc32(word.encode()) % _NAME_BUCKETS
                for word in words
            ),
        ]
    )


def _position_vectors(outline: Outline) -> np.ndarray:
    blocks, zones = outline.blocks, outline.zones()
    containers = [block.element.parent or block.element for block in blocks]
    features = [
        *(zones == zone for zone in Zone),
        zones < zones.max(initial=Zone.UNMARKED),
        outline.under(outline.densest),
        outline.under(outline.densest_titled),
        [outline.prose[container] / outline.total for container in containers],
        arrays.changes(np.array([id(container) for container in containers])),
        np.log1p([len(block.text) for block in blocks]) / 8,
        [block.link_share for block in blocks],
    ]
    return np.array(features, np.float32).T


def _word_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Return the fraction of each block's words in each hash bucket, smoothed towards zero for short blocks."""
    data, offsets = arrays.flat_bytes(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    words = arrays.find_words(data != 0x20, offsets)
    buckets = (arrays.hash_words(data, words) >> np.uint64(32)).astype(
        np.int64
    ) % _WORD_BUCKETS
    counts = np.bincount(
        arrays.segment_ids(words.bounds) * _WORD_BUCKETS + buckets,
        minlength=len(blocks) * _WORD_BUCKETS,
    )
    return (
        counts.reshape(-1, _WORD_BUCKETS) / (np.diff(words.bounds)[:, None] + 5)
    ).astype(np.float32)
