"""NumPy helpers for batches of texts concatenated into one flat array."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of group starts: the first element, and wherever any of ``keys`` changes value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split the items into index ranges whose total size, excluding each range's last item, is below ``limit``."""
    chunk_starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit))
    return list(pairwise([*chunk_starts.tolist(), len(sizes)]))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values per key. Presorted runs are merged, not re-sorted."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(changes(keys[order]))
    return keys[order[group_starts]], np.add.reduceat(values[order], group_starts)


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys`` for ``targets``, returning a match mask and the matching key indices."""
    indices = np.searchsorted(keys, targets)
    found = (
        keys.take(indices, mode="clip") == targets
        if len(keys)
        else np.zeros(len(targets), bool)
    )
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values + GOLDEN_RATIO_64
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including ``len(data)``, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def find_words(in_word: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the spans of maximal runs of ``in_word`` bytes. Spans never cross a text boundary."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a platform-independent 64-bit hash over all bytes of each word."""
    windows = uint64_windows(data)
    lengths = words.ends - words.starts
    hashes = windows[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        windows[words.starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)
