"""Exact deduplication: counting quotient filters find candidates, which are then verified byte by byte."""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.llm.arrays import changes
from hiremarts.llm.quotient_filter import CountingQuotientFilter
from hiremarts.llm.tables import lower_ascii, texts_by_id, written
from hiremarts.llm.tasks import Batches, Columns, map_batches, map_partitions
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.key_sets import KeySet

_FILTER_ENTRIES = 1 << 20
_FILTERS_PER_MERGE = 256


def exact_duplicates(
    docs: DataFrame,
    *,
    ignore_case: bool = True,
    fingerprint_bits: int = 56,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept.

    With ``ignore_case``, only ASCII letters are lower-cased before comparison. Returns one row per document with
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text.

    Each partition counts its fingerprints in quotient filters, one per fingerprint range. A range's filters are
    merged in a single task, which receives at most one entry per filter for a text, however many duplicates it has.
    Only documents whose fingerprint occurs more than once are compared byte by byte. Lowering
    ``fingerprint_bits`` causes more comparisons but never changes the result.

    Null and empty texts are equal, and long texts are not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces no rows.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be between 1 and 60")
    texts = texts_by_id(docs, id_col, text_col)
    digest_fn = partial(_digest, ignore_case, fingerprint_bits)
    digests = written(
        map_batches(
            texts, digest_fn, "doc_id long, text_sha256 string, fingerprint long"
        )
    )
    duplicate_fingerprints = written(
        find_duplicate_fingerprints(digests, fingerprint_bits)
    )
    candidate_keys = join_dimension(
        digests.select("doc_id", "fingerprint"),
        duplicate_fingerprints,
        "fingerprint",
        spread_by="doc_id",
    )

    normalised = (
        (lower_ascii("text") if ignore_case else F.col("text"))
        .cast("binary")
        .alias("content")
    )
    candidates = written(
        KeySet(candidate_keys.select("doc_id"))
        .narrow(texts, "doc_id")
        .select("doc_id", normalised)
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(_verify_candidates(candidates), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once. The number of ranges scales with the row count."""
    target_ranges = max(
        df.count() // _FILTER_ENTRIES, df.sparkSession.sparkContext.defaultParallelism
    )
    low_bits = max(1, bits - target_ranges.bit_length())
    filters = map_partitions(
        df.select("fingerprint"),
        partial(_build_filters, low_bits),
        "range long, filter binary",
    )
    repartitioned = filters.repartition(
        1 << bits - low_bits, "range"
    ).sortWithinPartitions("range")
    return map_partitions(
        repartitioned, partial(_merge_filters, low_bits), "fingerprint long"
    )


def _digest(ignore_case: bool, bits: int, batch: pa.RecordBatch) -> Columns:
    texts = pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]
    digests = [sha256(text).hexdigest() for text in texts.cast(pa.binary()).to_pylist()]
    return (
        batch["doc_id"],
        digests,
        [int(digest[:16], 16) >> 64 - bits for digest in digests],
    )


def _build_filters(low_bits: int, batches: Batches) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= _FILTER_ENTRIES:
            yield _build_range_filters(np.concatenate(buffer), low_bits)
            buffer = []
    if buffer:
        yield _build_range_filters(np.concatenate(buffer), low_bits)


def _build_range_filters(fingerprints: np.ndarray, low_bits: int) -> Columns:
    range_ids, suffixes = np.divmod(np.sort(fingerprints), 1 << low_bits)
    range_starts = np.flatnonzero(changes(range_ids))
    groups = np.split(suffixes.astype(np.uint64), range_starts[1:])
    return range_ids[range_starts], [
        CountingQuotientFilter.of(low_bits, group).to_bytes() for group in groups
    ]


def _merge_filters(low_bits: int, batches: Batches) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["range"].to_pylist(), batch["filter"].to_pylist())
    )
    for range_id, group in groupby(rows, itemgetter(0)):
        filters = []
        for _, filter_bytes in group:
            filters.append(CountingQuotientFilter.from_bytes(filter_bytes))
            if len(filters) == _FILTERS_PER_MERGE:
                filters = [CountingQuotientFilter.merged(filters)]
        suffixes, counts = CountingQuotientFilter.merged(filters).items()
        yield (suffixes[counts > 1].astype(np.int64) | range_id << low_bits,)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact content, aggregating before the shuffle and salting the join for large groups."""
    join_keys = ["size", "content"]
    with_size = candidates.withColumn("size", F.length("content"))
    groups = with_size.groupBy(*join_keys).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_dimension(with_size, groups, join_keys, spread_by="doc_id").select(
        "doc_id", "keep_id", "group_size"
    )
