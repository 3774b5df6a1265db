"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and meet-in-the-middle matching."""

from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hiremarts.llm.tables import texts_by_id, written
from hiremarts.llm.tasks import Columns, map_batches
from hiremarts.operators.graph import connected_components
from hiremarts.operators.joins import join_dimension

SEED = 42
MAX_DISTANCE = 4
_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``fingerprint`` as a signed long, and ``component_id``, the smallest id
    in its group. Identical fingerprints are deduplicated before matching.

    Null and blank texts get fingerprint 0, which is matched like any other, and long texts are not truncated. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input returns
    no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = texts_by_id(docs, id_col, text_col)
    fingerprints = written(
        map_batches(
            texts,
            partial(_fingerprint_batch, shingle_words),
            "doc_id long, fingerprint long",
        )
    )
    nodes = written(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        written(find_near_duplicate_edges(nodes, max_distance))
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return join_dimension(
        fingerprints, groups, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 shingle hashes, including repeated shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with too few words forms one shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    return batch["doc_id"], [
        fingerprint(text, shingle_words)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]


def find_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return (node, hub) edges for distinct (fingerprint, node) rows, with the same components as all-pairs matching.

    Two fingerprints within ``max_distance`` share a variant within half that distance, rounded up. Each fingerprint
    is exploded into that Hamming ball, whose size also bounds the rows per variant. Rows sharing a variant are linked
    to the one nearest to it (the hub) rather than pairwise: if the variant is the midpoint of a matching pair, both
    fingerprints are also within ``max_distance`` of the hub.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}: beyond, a ball has over {comb(64, 3)} variants"
        )
    bit_flips = (
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    mask_array = F.expr(f"array({', '.join(f'{mask}L' for mask in masks.tolist())})")

    variants = nodes.select(
        "node", "fingerprint", F.posexplode(mask_array).alias("flip", "mask")
    ).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "flip", "node"
    )
    variant_window = (
        Window.partitionBy("variant")
        .orderBy("flip")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hub, hub_flip = (F.first(name).over(variant_window) for name in ("node", "flip"))
    candidates = variants.select(
        "node", "flip", hub.alias("hub"), hub_flip.alias("hub_flip")
    )
    distance = F.bit_count(
        F.get(mask_array, "flip").bitwiseXOR(F.get(mask_array, "hub_flip"))
    )
    return (
        candidates.filter((F.col("node") != F.col("hub")) & (distance <= max_distance))
        .select("node", "hub")
        .distinct()
    )
