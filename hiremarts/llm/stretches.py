"""Co-locate identical text windows for the operators that remove duplicate passages.

A window is a fixed number of units (bytes or words). Its *anchor* is its minimizer: the shorter n-gram inside it with
the smallest hash (Schleimer et al., "Winnowing", 2003), so identical windows have identical anchors. Consecutive
windows with the same anchor form a *stretch*. Stretches are partitioned into blocks by anchor, so all copies of a
window land in the same block and no cross-block comparison is needed.

Hashes are used only for partitioning. Duplicates are detected within each block by comparing the text itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremarts.llm import arrays
from hiremarts.llm.tables import written
from hiremarts.llm.tasks import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    map_partitions,
)
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.skew import is_plain_scan

_CHUNK_UNITS = 1 << 16
_ANCHOR_BUFFER_SIZE = 1 << 19
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)
_STRETCH_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("owner", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("anchors", "i4"),
    ]
)
_STRETCH_SCHEMA = "key long, text binary, copies long, doc_id long, start int"


class ByteUnits:
    """A batch of texts tokenized into bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = arrays.flat_bytes(texts)
        self.bounds = self.offsets

    def symbols(self) -> np.ndarray:
        return self.data

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the unit ranges ``starts:ends`` to byte ranges."""
        return starts, ends


class WordUnits(ByteUnits):
    """A batch of texts tokenized into words on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.words = arrays.find_words(~arrays.is_whitespace(self.data), self.offsets)
        self.bounds = self.words.bounds

    def symbols(self) -> np.ndarray:
        return arrays.hash_words(self.data, self.words)

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.starts[starts], self.words.ends[ends - 1]


@dataclass(frozen=True)
class DedupConfig:
    """Window and block sizes. A block holds ``block_bytes`` plus at most ``crowd`` stretches of a single anchor."""

    units: type[ByteUnits]
    window: int
    anchor: int
    crowd: int
    block_bytes: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window or min(self.crowd, self.block_bytes) < 1:
            raise ValueError(
                f"Sizes must be positive, and the anchor must fit the window: {self}"
            )


def remove_repeats(
    texts_df: DataFrame,
    layout: DedupConfig,
    judge: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Remove from (doc_id, text) rows every unit covered by a window that ``judge`` flags as a duplicate.

    ``judge`` receives a block of distinct stretches sorted by ``key``, with their ``text``, number of ``copies``, and
    the ``doc_id`` and ``start`` of the first occurrence. It returns a duplicate flag for each window of those first
    occurrences. The result has doc_id, n_units, n_removed, the removed ``spans`` and the ``kept`` bytes.
    """
    candidates_df = written(_find_candidates(texts_df, layout))
    stretches = map_batches(
        texts_df.join(candidates_df, "doc_id"),
        partial(_extract_stretches, layout),
        _STRETCH_SCHEMA,
    )
    partitioned_df = (
        _uncrowded(stretches, layout).repartition("key").sortWithinPartitions("key")
    )
    false_positives_df = map_partitions(
        partitioned_df,
        partial(_find_false_positives, layout, judge),
        "doc_id long, start int, windows int",
    )
    per_doc_df = false_positives_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("cleared")
    )
    return map_batches(
        texts_df.join(candidates_df, "doc_id", "left").join(
            written(per_doc_df), "doc_id", "left"
        ),
        partial(_remove_spans, layout),
        "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
    )


def find_stretches(units: ByteUnits, window: int, anchor: int) -> np.ndarray:
    """Group all windows in a batch into stretches. ``anchors`` is the number of anchor positions in each stretch."""
    symbols, bounds = units.symbols(), units.bounds
    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    breakpoints = np.concatenate([bounds, window_ends])
    stretches = [np.empty(0, _STRETCH_DTYPE)]
    for base in range(0, len(symbols) - window + 1, _CHUNK_UNITS):
        chunk = symbols[base : base + _CHUNK_UNITS + window - 1].astype(np.uint64)
        hashes = arrays.mix64(_sliding_reduce(chunk, anchor, _combine_hashes))
        minimizers = _sliding_reduce(
            hashes & _HIGH_32_MASK | np.arange(len(hashes), dtype=np.uint64),
            window - anchor + 1,
            np.minimum,
        )
        is_run_start = arrays.changes(minimizers)
        is_run_start[
            breakpoints[(breakpoints >= base) & (breakpoints < base + len(minimizers))]
            - base
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        keys, lengths = hashes[minimizers[run_starts] & ~_HIGH_32_MASK], np.diff(
            run_starts, append=len(minimizers)
        )
        row_idx = np.searchsorted(bounds, run_starts + base, "right") - 1
        in_bounds = run_starts + base < window_ends[row_idx]
        keys, lengths, starts, row_idx = (
            values[in_bounds]
            for values in (keys, lengths, run_starts + base - bounds[row_idx], row_idx)
        )

        # In periodic text the anchor position shifts every period while its hash stays the same, so merge those runs.
        group_starts = np.flatnonzero(
            arrays.changes(keys, row_idx, starts // (4 * window))
        )
        counts = np.add.reduceat(lengths, group_starts), np.diff(
            group_starts, append=len(keys)
        )
        stretches.append(
            np.rec.fromarrays(
                [
                    keys[group_starts].view(np.int64),
                    row_idx[group_starts],
                    starts[group_starts],
                    *counts,
                ],
                _STRETCH_DTYPE,
            )
        )
    return np.concatenate(stretches)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * arrays.GOLDEN_RATIO_64
    combined ^= combined >> np.uint64(29)
    combined += right
    return combined


def _find_candidates(texts_df: DataFrame, layout: DedupConfig) -> DataFrame:
    """Collect each document's stretches whose anchor repeats in the corpus. Only these can contain duplicates."""
    schema = "key long, salt int, doc_id long, start int, windows int, anchors int"
    # Salts depend on row order, which must be deterministic across task retries.
    ordered_df = (
        texts_df if is_plain_scan(texts_df) else texts_df.sortWithinPartitions("doc_id")
    )
    anchors_df = map_partitions(ordered_df, partial(_emit_anchors, layout), schema)
    counts_df = anchors_df.withColumn(
        "anchors", F.sum("anchors").over(Window.partitionBy("key", "salt"))
    )
    candidate_list = F.collect_list(F.struct("key", "start", "windows"))
    return (
        counts_df.filter("anchors > 1")
        .groupBy("doc_id")
        .agg(candidate_list.alias("suspects"))
    )


def _emit_anchors(layout: DedupConfig, batches: Batches) -> Iterator[Columns]:
    buffer = []
    for batch in slice_batches(batches):
        stretches = find_stretches(
            layout.units(batch["text"]), layout.window, layout.anchor
        )
        stretches["owner"] = batch["doc_id"].to_numpy()[stretches["owner"]]
        buffer.append(stretches)
        if sum(map(len, buffer)) >= _ANCHOR_BUFFER_SIZE:
            yield _count_and_salt_anchors(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _count_and_salt_anchors(np.concatenate(buffer))


def _count_and_salt_anchors(stretches: np.ndarray) -> Columns:
    """Count anchors map-side. One row per key feeds the global count; the rest are known repeats and are salted."""
    _, first_idx, group_ids = np.unique(
        stretches["key"], return_index=True, return_inverse=True
    )
    salt = np.arange(1, len(stretches) + 1)
    salt[first_idx] = 0
    anchor_counts = np.minimum(np.bincount(group_ids, stretches["anchors"]), 2).astype(
        np.int32
    )[group_ids]
    return (
        stretches["key"],
        salt,
        stretches["owner"],
        stretches["start"],
        stretches["windows"],
        anchor_counts,
    )


def _flatten_stretches(
    stretch_lists: pa.ListArray, units: ByteUnits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text (start, windows) lists into row indices, batch-relative unit offsets and window counts."""
    entries = stretch_lists.flatten()
    row_idx = np.repeat(
        np.arange(len(stretch_lists)),
        pc.list_value_length(stretch_lists).fill_null(0).to_numpy(),
    )
    return (
        row_idx,
        units.bounds[row_idx] + entries.field("start").to_numpy(),
        entries.field("windows").to_numpy(),
    )


def _slice_texts(
    units: ByteUnits, unit_starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    content, (starts, ends) = units.data.tobytes(), units.extent(
        unit_starts, unit_starts + lengths
    )
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _extract_stretches(layout: DedupConfig, batch: pa.RecordBatch) -> Columns:
    units = layout.units(batch["text"])
    candidates = batch["suspects"].flatten()
    row_idx, starts, window_counts = _flatten_stretches(batch["suspects"], units)
    texts = _slice_texts(units, starts, window_counts + layout.window - 1)
    return (
        candidates.field("key"),
        texts,
        np.ones_like(row_idx),
        batch["doc_id"].take(row_idx),
        candidates.field("start"),
    )


def _uncrowded(stretches: DataFrame, layout: DedupConfig) -> DataFrame:
    """Deduplicate stretches and split hot keys so that no key has more than ``layout.crowd`` stretches.

    Duplicates are pre-aggregated before the shuffle. A passage shared by many texts still causes skew, because the
    stretches at its two ends differ. These are re-split with longer anchors, up to the full window size.
    """
    non_skewed_dfs, anchor = [], layout.anchor
    while True:
        grouped_df = stretches.groupBy("key", "text").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("doc_id", "start")).alias("first"),
        )
        distinct_df = written(grouped_df.select("key", "text", "copies", "first.*"))
        if anchor == layout.window:
            break
        hot_keys_df = written(
            distinct_df.groupBy("key")
            .count()
            .filter(F.col("count") > layout.crowd)
            .select("key")
        )
        if hot_keys_df.isEmpty():
            break
        non_skewed_dfs.append(
            join_dimension(
                distinct_df, hot_keys_df, "key", spread_by="text", how="left_anti"
            )
        )
        anchor = layout.window - (layout.window - anchor) // 8
        skewed_df = join_dimension(
            distinct_df, hot_keys_df, "key", spread_by="text", how="left_semi"
        )
        stretches = map_batches(
            skewed_df, partial(_split_stretches, layout, anchor), _STRETCH_SCHEMA
        )
    return reduce(DataFrame.unionByName, non_skewed_dfs, distinct_df)


def _split_stretches(
    layout: DedupConfig, anchor: int, batch: pa.RecordBatch
) -> Columns:
    units = layout.units(batch["text"])
    splits = find_stretches(units, layout.window, anchor)
    key, copies, doc_id, start = (
        batch[name].to_numpy()[splits["owner"]]
        for name in ("key", "copies", "doc_id", "start")
    )
    texts = _slice_texts(
        units,
        units.bounds[splits["owner"]] + splits["start"],
        splits["windows"] + layout.window - 1,
    )
    return key ^ splits["key"], texts, copies, doc_id, start + splits["start"]


def _rebatch_by_key(batches: Batches, size: int) -> Batches:
    """Rebatch key-sorted rows so that no key is split across blocks."""
    buffer = []
    for batch in slice_batches(batches, size=size):
        keys = batch["key"].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        if last_key_start or (buffer and buffer[-1]["key"][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_key_start)])
            buffer = []
        buffer.append(batch.slice(last_key_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _find_false_positives(
    layout: DedupConfig, judge: Callable, batches: Batches
) -> Iterator[Columns]:
    """Yield runs of candidate windows that are not duplicates. Only a stretch's first occurrence can have any."""
    for block in _rebatch_by_key(batches, layout.block_bytes):
        offsets = arrays.lengths_to_offsets(
            np.diff(layout.units(block["text"]).bounds) - layout.window + 1
        )
        is_duplicate = judge(block)
        row_idx = arrays.segment_ids(offsets)
        run_starts = np.flatnonzero(arrays.changes(is_duplicate, row_idx))
        window_counts = np.diff(run_starts, append=len(row_idx))[
            ~is_duplicate[run_starts]
        ]
        run_starts = run_starts[~is_duplicate[run_starts]]
        stretch_idx = row_idx[run_starts]
        yield block["doc_id"].take(stretch_idx), block["start"].to_numpy()[
            stretch_idx
        ] + run_starts - offsets[stretch_idx], window_counts


def _remove_spans(layout: DedupConfig, batch: pa.RecordBatch) -> Columns:
    units = layout.units(batch["text"])
    starts, ends = _find_duplicate_spans(batch, units, layout.window)
    row_idx = np.searchsorted(units.bounds, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - units.bounds[row_idx], ends - units.bounds[row_idx]], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, units.bounds)

    byte_starts, byte_ends = units.extent(starts, ends)
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(units.data),
    )
    retained_bytes = units.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return (
        batch["doc_id"],
        np.diff(units.bounds),
        np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets]),
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        arrays.binary_array(
            retained_bytes,
            units.offsets
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ),
    )


def _find_duplicate_spans(
    batch: pa.RecordBatch, units: ByteUnits, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged unit ranges covered by the candidate windows that are not false positives."""
    endpoints, deltas = [], []
    for name, sign in (("suspects", 1), ("cleared", -1)):
        _, starts, window_counts = _flatten_stretches(batch[name], units)
        endpoints += [starts, starts + window_counts]
        deltas += [np.full(len(starts), sign), np.full(len(starts), -sign)]
    positions, net_deltas = arrays.sum_by_key(
        np.concatenate(endpoints), np.concatenate(deltas)
    )
    duplicate_idx = np.flatnonzero(np.cumsum(net_deltas) > 0)
    starts = positions[duplicate_idx]
    ends = positions[duplicate_idx + 1] + window - 1
    is_span_start = arrays.changes(np.searchsorted(units.bounds, starts, "right"))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]
