"""Passage-level deduplication using relative Lempel-Ziv parsing, keeping the first occurrence of each passage.

Applies the parse from Kuruppu et al., "Relative Lempel-Ziv Compression of Genomes" (2010), at the word level, with
the preceding part of the corpus as the reference.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.llm import arrays
from hiremarts.llm.stretches import DedupConfig, WordUnits, remove_repeats
from hiremarts.llm.suffix_arrays import suffix_array
from hiremarts.llm.tables import texts_by_id


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 20,
    block_bytes: int = 1 << 20,
    crowd: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in ``docs``.

    Occurrences are ordered by document id, then by start position, and the first is kept. Words are split on ASCII
    whitespace and compared without normalization. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` (start and end word offsets) and the remaining ``text``, with its
    original whitespace.

    The corpus is partitioned into reference blocks by content (see ``stretches``), so each part of a document is
    factorized against every block that could contain a long match for it. Factors of at least ``min_words`` words are
    duplicates. A greedy parse can miss a match that spans two factors, so every factor boundary is also checked.
    ``block_bytes`` and ``crowd`` bound per-task memory and do not affect the result.

    Null and empty texts have no words, and long texts are not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    config = DedupConfig(
        WordUnits, min_words, max(1, 2 * min_words // 5), crowd, block_bytes
    )
    deduplicated = remove_repeats(
        texts_by_id(docs, id_col, text_col),
        config,
        partial(repeated_windows, min_words),
    )
    remaining_text = F.col("kept").cast("string").alias("text")
    return deduplicated.select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        remaining_text,
    )


class ReferenceBlock:
    """Texts concatenated in corpus order as word ids, indexed to find the longest previous match at any position.

    That match starts at one of the two nearest suffixes in the suffix array with an earlier start (Crochemore and
    Ilie, 2008). Each text ends with a unique sentinel, so matches cannot cross text boundaries.
    """

    def __init__(self, texts: pa.Array):
        batch = WordUnits(texts)
        word_bytes = batch.data[~arrays.is_whitespace(batch.data)]
        words = arrays.binary_array(
            word_bytes, arrays.lengths_to_offsets(batch.words.ends - batch.words.starts)
        )
        encoded = words.dictionary_encode()
        text_indices = np.arange(len(texts))
        self.starts = batch.bounds[:-1] + text_indices
        self.ends = batch.bounds[1:] + text_indices
        self.words = np.insert(
            encoded.indices.to_numpy(),
            batch.bounds[1:],
            len(encoded.dictionary) + text_indices,
        )
        suffixes = suffix_array(self.words)
        self._sources = [
            _previous_smaller_suffixes(suffixes),
            _previous_smaller_suffixes(suffixes[::-1]),
        ]

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each position, the length in words of the longest match that starts earlier."""
        longest = np.zeros(len(positions), np.int64)
        for sources in self._sources:
            candidates = sources[positions]
            lengths = np.zeros_like(longest)
            active = np.flatnonzero(candidates >= 0)
            length = 0
            while len(active):
                active = active[
                    self.words[positions[active] + length]
                    == self.words[candidates[active] + length]
                ]
                length += 1
                lengths[active] = length
            np.maximum(longest, lengths, out=longest)
        return longest

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all texts and return factor starts and lengths in order. Unseen words get length 0."""
        factor_lengths = np.full(len(self.words), -1)
        cursors, ends = self.starts, self.ends
        while len(cursors):
            factor_lengths[cursors] = lengths = self.longest_match(cursors)
            cursors = cursors + np.maximum(lengths, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        starts = np.flatnonzero(factor_lengths >= 0)
        return starts, factor_lengths[starts]


def _previous_smaller_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """For each text position, return the nearest preceding entry in ``suffixes`` with an earlier start, or -1."""
    starts = np.concatenate([[-1], suffixes]).astype(np.int32)
    pointers = np.arange(-1, len(suffixes), dtype=np.int32)
    unresolved = np.flatnonzero(starts[:-1] > starts[1:]) + 1
    while len(unresolved):
        pointers[unresolved] = candidates = pointers[pointers[unresolved]]
        unresolved = unresolved[starts[candidates] > starts[unresolved]]
    nearest = np.empty(len(suffixes), np.int64)
    nearest[suffixes] = starts[pointers[1:]]
    return nearest


def repeated_windows(window: int, block: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the word windows in a block's text segments that also occur earlier in the corpus."""
    corpus_order = np.lexsort([block["start"].to_numpy(), block["doc_id"].to_numpy()])
    reference = ReferenceBlock(block["text"].take(corpus_order))
    starts, lengths = reference.factors()
    is_duplicate = np.zeros(len(reference.words), bool)
    is_duplicate[arrays.concat_ranges(starts, np.maximum(lengths - window + 1, 0))] = (
        True
    )

    # Factors are maximal, so a match that starts inside one factor cannot extend past the end of the next.
    ends = starts + lengths
    first = np.maximum(starts + 1, ends - window + 1)[:-1]
    last = np.minimum(ends[:-1] - 1, ends[1:] - window)
    boundary_windows = arrays.concat_ranges(first, np.maximum(last - first + 1, 0))
    is_duplicate[boundary_windows] = reference.longest_match(boundary_windows) >= window

    input_order = np.argsort(corpus_order)
    window_counts = reference.ends - reference.starts - window + 1
    return is_duplicate[
        arrays.concat_ranges(reference.starts[input_order], window_counts[input_order])
    ]
