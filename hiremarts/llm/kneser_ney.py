"""Character n-gram extraction and interpolated Kneser-Ney language models (Chen and Goodman, 1998)."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from hiremarts.llm import arrays

MAX_ORDER = 6
_WORD_SEPARATOR = 1
_DIRECT_CODE_POINTS = 0x100


def symbol_bits(order: int) -> int:
    """Return the bits per symbol of an n-gram packed into 64 bits. Larger code points are hashed into this range."""
    return min(21, 64 // order)


@cache
def _build_symbol_table(bits: int) -> np.ndarray:
    """Build a lookup table from code point to lowercase symbol. Non-letters map to the word separator."""
    letters = [code for code in range(sys.maxunicode + 1) if chr(code).isalpha()]
    lower = np.array([ord(chr(code).lower()[0]) for code in letters])
    table = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.uint32)
    table[letters] = np.where(
        lower >> bits,
        _DIRECT_CODE_POINTS + lower % ((1 << bits) - _DIRECT_CODE_POINTS),
        lower,
    )
    return table


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol, and the offsets of each text's n-grams.

    Each text is normalized to lowercase words, each followed by one separator, and is left-padded with separators.
    """
    bits = symbol_bits(order)
    decoded = [
        text.decode(errors="replace") + " "
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    symbols = _build_symbol_table(bits).take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != _WORD_SEPARATOR
    keep_mask[1:] |= symbols[:-1] != _WORD_SEPARATOR
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(
        positions, arrays.lengths_to_offsets([len(text) for text in decoded])
    )

    padded = np.concatenate([np.zeros(order - 1, np.uint32), symbols.take(positions)])
    grams = padded[: len(positions)].astype(np.uint64)
    for shift in range(1, order):
        grams <<= np.uint64(bits)
        grams |= padded[shift : shift + len(positions)]
    for suffix_len in range(1, order):
        boundary_indices = (offsets[:-1] + suffix_len - 1)[
            np.diff(offsets) >= suffix_len
        ]
        padding = sum(
            _WORD_SEPARATOR << bits * slot for slot in range(suffix_len, order)
        )
        grams[boundary_indices] = _ngram_suffix(
            grams[boundary_indices], suffix_len, bits
        ) | np.uint64(padding)
    return grams, offsets


def _ngram_suffix(grams: np.ndarray, length: int, bits: int) -> np.ndarray:
    return grams & np.uint64((1 << bits * length) - 1)


class SortedHashMap:
    """A read-only map from 64-bit keys to floats, stored as parallel arrays sorted by key hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = arrays.mix64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        found, indices = arrays.find_sorted(self._hashes, arrays.mix64(keys))
        values = np.full(len(keys), default)
        values[found] = self._values[indices]
        return values


class KneserNey:
    """An interpolated Kneser-Ney model for one language, built from its distinct highest-order n-grams and counts.

    Lower orders use continuation counts: the number of distinct characters that precede an n-gram. Each order's
    discount is estimated from the number of n-grams with counts of one and two (Ney et al., 1994).
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._bits = symbol_bits(order)
        self._orders: list[tuple[SortedHashMap, SortedHashMap]] = []
        for length in range(order, 0, -1):
            n1 = np.count_nonzero(counts == 1) + 3
            n2 = np.count_nonzero(counts == 2) + 0.5
            discount = n1 / (n1 + 2 * n2)
            prefixes = grams >> np.uint64(self._bits)
            contexts, context_ids, num_successors = np.unique(
                prefixes, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            discounted = (counts - discount) / totals[context_ids]
            backoff = discount * num_successors / totals
            self._orders.insert(
                0, (SortedHashMap(grams, discounted), SortedHashMap(contexts, backoff))
            )
            grams, counts = np.unique(
                _ngram_suffix(grams, length - 1, self._bits), return_counts=True
            )

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probs = np.full(len(grams), 0.5**self._bits)
        for length, (discounted, backoff) in enumerate(self._orders, 1):
            suffixes = _ngram_suffix(grams, length, self._bits)
            probs = (
                discounted.get(suffixes, 0.0)
                + backoff.get(suffixes >> np.uint64(self._bits), 1.0) * probs
            )
        return probs


def cross_entropies(
    models: Sequence[KneserNey], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol by text and model, and text lengths in symbols. Each distinct n-gram is looked up once."""
    grams, offsets = ngrams(texts, order)
    encoded = pa.array(grams).dictionary_encode()
    lengths = np.diff(offsets)
    unique_grams = encoded.dictionary.to_numpy()
    gram_ids = encoded.indices.to_numpy().astype(np.intp)
    entropies = np.zeros((len(texts), len(models)))
    non_empty = np.flatnonzero(lengths)
    for index, model in enumerate(models):
        log_losses = -np.log2(model.probabilities(unique_grams))
        entropies[non_empty, index] = (
            np.add.reduceat(log_losses.take(gram_ids), offsets[non_empty])
            / lengths[non_empty]
        )
    return entropies, lengths
