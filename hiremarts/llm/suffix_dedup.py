"""Exact substring deduplication with suffix arrays, removing every occurrence of long repeated byte strings.

Uses the criterion from Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hiremarts.llm import arrays
from hiremarts.llm.stretches import ByteUnits, DedupConfig, remove_repeats
from hiremarts.llm.suffix_arrays import lcp_array, suffix_array
from hiremarts.llm.tables import texts_by_id

_SHARDS_PER_BLOCK = 8
_SEARCH_BATCH_SIZE = 2048


def remove_repeated_bytes(
    docs_df: DataFrame,
    *,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 18,
    crowd: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in ``docs_df``.

    Texts are compared as UTF-8. Matches may overlap or fall within the same document, but never span two documents.
    All occurrences are removed, so identical texts both become empty. The result has one row per document with
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes. ``kept`` is binary
    because a span boundary may fall inside a multi-byte character.

    Text is partitioned into blocks by content (see ``stretches``), and each block is split into shards of
    ``shard_bytes``. Duplicates within a shard are found with its suffix and LCP arrays. Duplicates across shards are
    found by merging their sorted suffixes with binary search. ``shard_bytes`` and ``crowd`` (the maximum number of
    stretches per key) bound task memory and never affect the result.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows with a null ID are
    dropped, rows are deduplicated by ID, other columns are ignored, and empty input returns no rows.
    """
    config = DedupConfig(
        ByteUnits,
        min_bytes,
        max(1, min_bytes // 4),
        crowd,
        _SHARDS_PER_BLOCK * shard_bytes,
    )
    flag_duplicates = partial(repeated_windows, min_bytes, shard_bytes)
    return remove_repeats(
        texts_by_id(docs_df, id_col, text_col), config, flag_duplicates
    ).withColumnRenamed("n_units", "n_bytes")


def repeated_windows(
    window: int, shard_bytes: int, block: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the windows in a block's stretches whose bytes occur more than once in the corpus."""
    data, offsets = arrays.flat_bytes(block["text"])
    window_counts = np.diff(offsets) - window + 1
    window_starts = arrays.concat_ranges(offsets[:-1], window_counts)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[window_starts] = True

    shards = arrays.chunk_by_size(np.diff(offsets), shard_bytes)
    keys = block["key"].to_numpy()
    cross_shard_keys = [
        keys[start] for start, _ in shards[1:] if keys[start] == keys[start - 1]
    ]
    is_cross_shard = np.repeat(
        np.isin(keys, np.array(cross_shard_keys, np.int64)), np.diff(offsets)
    )

    canonical_pos = np.zeros(len(data), np.int32)
    runs = []
    for start, end in shards:
        shard = data[offsets[start] : offsets[end]]
        order = suffix_array(shard)
        group_ids = np.cumsum(lcp_array(shard, order, window) < window)
        valid_idx = np.flatnonzero(is_window_start[order + offsets[start]])
        suffixes = order[valid_idx] + offsets[start]
        is_group_start = arrays.changes(group_ids[valid_idx])
        representatives = suffixes[is_group_start]
        canonical_pos[suffixes] = representatives[np.cumsum(is_group_start) - 1]
        runs.append(representatives[is_cross_shard[representatives]])

    occurrences = np.bincount(
        canonical_pos[window_starts],
        np.repeat(block["copies"].to_numpy(), window_counts),
        len(data),
    )
    is_duplicate = occurrences > 1
    is_duplicate[
        _merge_sorted_runs(
            np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,)), runs
        )
    ] = True
    return is_duplicate[canonical_pos[window_starts]]


def _merge_sorted_runs(strings: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """Merge the shards' sorted runs of distinct strings pairwise and return the offsets of cross-shard duplicates."""
    duplicates = [np.empty(0, np.int64)]
    runs = [run for run in runs if len(run)]
    while len(runs) > 1:
        shorter, longer = sorted(runs[:2], key=len)
        insert_idx, is_match = _binary_search(strings, longer, shorter)
        duplicates += [shorter[is_match], longer[insert_idx[is_match]]]
        runs = [*runs[2:], np.insert(longer, insert_idx[~is_match], shorter[~is_match])]
    return np.concatenate(duplicates)


def _binary_search(
    strings: np.ndarray, run: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's leftmost insertion point in the sorted ``run`` and whether it has an exact match there."""
    insert_idx = np.zeros(len(probes), np.int64)
    is_match = np.zeros(len(probes), bool)
    for start in range(0, len(probes), _SEARCH_BATCH_SIZE):
        batch_slice = slice(start, start + _SEARCH_BATCH_SIZE)
        targets = strings[probes[batch_slice]]
        lower_bound = insert_idx[batch_slice]
        for bit in reversed(range(len(run).bit_length())):
            next_bound = lower_bound + (1 << bit)
            np.copyto(
                lower_bound,
                next_bound,
                where=(next_bound <= len(run))
                & (strings[run.take(next_bound - 1, mode="clip")] < targets),
            )
        is_match[batch_slice] = strings[run.take(lower_bound, mode="clip")] == targets
    return insert_idx, is_match
