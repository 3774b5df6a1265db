"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.llm import arrays
from hiremarts.llm.latent import (
    Passages,
    Vocabulary,
    sum_rows,
    term_vectors,
    word_hashes,
)
from hiremarts.llm.tables import column, texts_by_id, written
from hiremarts.llm.tasks import Columns, map_batches
from hiremarts.session import create_small_dataframe

_LEAK_SCHEMA = "doc_id long, item_id long, overlap double, cosine double, answer_found boolean, near_word long"
_TRAILING_WORDS = 3
_SCORE_BATCH_SIZE = 1 << 18
_NGRAM_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings. Fitting and searching both cover every passage of every text."""

    passage_words: int = 20
    rank: int = 192
    min_cosine: float = 0.6
    block_bytes: int = 1 << 20


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a candidate as a leak.

    The longest common subsequence must cover ``overlap`` of the item's words (``overlap_with_answer`` if the answer
    is nearby), or ``run_words`` consecutive words must match. In either case, at least ``least_words`` words must
    match, or every word of a shorter item.
    """

    overlap: float = 0.6
    overlap_with_answer: float = 0.5
    run_words: int = 13
    least_words: int = 11


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    search: SearchConfig = SearchConfig(),
    evidence: LeakThresholds = LeakThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns one row per document with ``doc_id``, ``contaminated``, the matched item count ``n_items``, and the best
    match: ``item_id``, ``overlap`` (the fraction of its words found in order), ``cosine``, ``answer_found`` and the
    word offset ``near_word``. The match columns are null for clean documents. Ties go to the smaller item id.

    Every passage is projected into a latent space (see ``latent``) and compared with the benchmark's passages. The
    words around each similar passage are then verified against the ``evidence`` thresholds. A short excerpt may not
    make its passage similar enough, so exact matches of ``evidence.run_words`` consecutive words (or all of a shorter
    item) are also verified, regardless of cosine similarity. Only paraphrase detection depends on ``min_cosine``.
    Matching ignores case and punctuation.

    Without an ``answer_col``, an item's trailing words are used as its answer. The benchmark is processed in blocks of
    about ``search.block_bytes``, which bounds the data sent to each task, and the corpus is never shuffled.

    Null and empty texts are clean, long texts are not truncated, and items without words match nothing. Rows with a
    null id are dropped. Documents are deduplicated by id, but items that share an id are all searched for. Other
    columns are ignored, and an empty corpus produces no rows.
    """
    texts = texts_by_id(docs, id_col, text_col).withColumn(
        "text", F.make_valid_utf8("text")
    )
    item_text, answer = (
        column(name).cast("string") if name else F.lit("")
        for name in (item_text_col, answer_col)
    )
    items = benchmark.select(
        column(item_id_col).cast("long").alias("item_id"),
        F.make_valid_utf8(item_text).alias("text"),
        F.make_valid_utf8(F.coalesce(answer, F.lit(""))).alias("answer"),
    ).dropna()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    num_blocks = -(-total_bytes // search.block_bytes)
    leak_dfs = [create_small_dataframe(docs.sparkSession, [], _LEAK_SCHEMA)]
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        sorted_items = block_items.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        index = BenchmarkIndex(sorted_items, search, evidence.run_words)
        if len(index.queries):
            index.fit(texts)
            leak_dfs.append(
                written(
                    map_batches(
                        texts, partial(_search_batch, index, evidence), _LEAK_SCHEMA
                    )
                )
            )

    details = F.struct("item_id", "overlap", "cosine", "answer_found", "near_word")
    best_match = F.max_by(
        details, F.struct("overlap", F.bitwise_not("item_id"), "cosine")
    )
    leaks = (
        reduce(DataFrame.unionByName, leak_dfs)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"), best_match.alias("best"))
    )
    return (
        texts.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n").alias("contaminated"),
            F.zeroifnull("n").alias("n_items"),
            "best.*",
        )
    )


class Item:
    """A benchmark item encoded as term ids for matching against a text region."""

    def __init__(self, words: list[int], answer: list[int]):
        self.words = words
        self.answer = answer or words[-_TRAILING_WORDS:]
        self._places = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position

    def common_words(self, region: Sequence[int]) -> int:
        """Return the longest common subsequence length, using the bit-vector method of Crochemore et al. (2001)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, region)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self.words) - unmatched.bit_count()

    def check(
        self, region: list[int], evidence: LeakThresholds
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if the region leaks this item, otherwise None."""
        lcs_length = self.common_words(region)
        num_words = len(self.words)
        if lcs_length < min(num_words, evidence.least_words):
            return None
        answer_found = _has_common_ngram(self.answer, region, len(self.answer))
        min_overlap = evidence.overlap_with_answer if answer_found else evidence.overlap
        is_paraphrase = lcs_length >= max(min_overlap * num_words, evidence.least_words)
        is_leak = is_paraphrase or _has_common_ngram(
            self.words, region, min(num_words, evidence.run_words)
        )
        return (lcs_length / num_words, answer_found) if is_leak else None


def _has_common_ngram(words: list[int], region: list[int], length: int) -> bool:
    ngrams = {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }
    return any(
        tuple(region[start : start + length]) in ngrams
        for start in range(len(region) - length + 1)
    )


class NgramIndex:
    """An inverted index from the hashes of the n-grams at ``starts`` to the queries in which they start."""

    def __init__(
        self, terms: np.ndarray, starts: np.ndarray, queries: np.ndarray, length: int
    ):
        hashes = _hash_ngrams(terms, length)[starts]
        order = np.lexsort((queries, hashes))
        order = order[arrays.changes(hashes[order], queries[order])]
        self.hashes, self.counts = np.unique(hashes[order], return_counts=True)
        self.length, self.queries, self.offsets = (
            length,
            queries[order],
            arrays.lengths_to_offsets(self.counts),
        )

    def find(
        self, terms: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching positions and queries. ``max_lengths`` caps the n-gram length at each position."""
        positions = np.flatnonzero(max_lengths >= self.length)
        found, ngram_idx = arrays.find_sorted(
            self.hashes, _hash_ngrams(terms, self.length)[positions]
        )
        positions = positions[found]
        starts = self.offsets[ngram_idx]
        counts = self.counts[ngram_idx]
        for start, end in arrays.chunk_by_size(counts, _NGRAM_BATCH_SIZE):
            chunk = slice(start, end)
            yield np.repeat(positions[chunk], counts[chunk]), self.queries[
                arrays.concat_ranges(starts[chunk], counts[chunk])
            ]


def _hash_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive terms."""
    term_hashes = arrays.mix64(terms.astype(np.uint64))
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += term_hashes[offset : offset + len(hashes)]
    return hashes


class BenchmarkIndex:
    """A block of benchmark items split into passage-sized queries, with their latent vectors and n-gram indexes."""

    def __init__(self, items: pa.Table, search: SearchConfig, run_words: int):
        self.search = search
        self.item_ids = items["item_id"].to_pylist()
        texts, answers = (items[name].combine_chunks() for name in ("text", "answer"))
        hashes, _ = word_hashes(pa.concat_arrays([texts, answers]))
        self.vocabulary = Vocabulary(np.unique(hashes), search.passage_words)
        terms, bounds = self.vocabulary.terms(texts)
        self.items = list(
            map(
                Item,
                _split_terms(terms, bounds),
                _split_terms(*self.vocabulary.terms(answers)),
            )
        )

        self.query_words = 3 * search.passage_words // 2
        lengths = np.diff(bounds)
        query_counts = -(-lengths // self.query_words)
        self.query_item = np.repeat(np.arange(len(query_counts)), query_counts)
        chunk_idx = arrays.concat_ranges(0 * query_counts, query_counts)
        num_words = lengths[self.query_item]
        num_chunks = query_counts[self.query_item]
        self.query_start = num_words * chunk_idx // num_chunks
        ends = num_words * (chunk_idx + 1) // num_chunks
        self.queries = np.full(
            (len(chunk_idx), self.query_words), self.vocabulary.size, np.int32
        )
        self.queries.ravel()[
            arrays.concat_ranges(
                np.arange(len(chunk_idx)) * self.query_words, ends - self.query_start
            )
        ] = terms

        term_to_query = np.repeat(np.arange(len(chunk_idx)), ends - self.query_start)
        self.runs = []
        ngram_lengths = lengths.clip(1, run_words)
        for length in np.unique(ngram_lengths).tolist():
            item_idx = np.flatnonzero(ngram_lengths == length)
            starts = arrays.concat_ranges(
                bounds[item_idx], lengths[item_idx] - length + 1
            )
            self.runs.append(NgramIndex(terms, starts, term_to_query[starts], length))

    def fit(self, texts: DataFrame) -> None:
        self.vectors = term_vectors(
            texts, self.queries, self.vocabulary, self.search.rank
        )
        self.query_vectors = _l2_normalize(sum_rows(self.vectors, self.queries))

    def candidates(self, passages: Passages) -> list[tuple[int, int, float]]:
        """Return ``(passage, query, cosine)`` for every pair with a cosine similarity of at least ``min_cosine``."""
        matches = []
        batch_size = max(64, _SCORE_BATCH_SIZE // len(self.queries))
        for start in range(0, len(passages.first_half), batch_size):
            half_idx = passages.first_half[start : start + batch_size]
            half_vectors = sum_rows(
                self.vectors, passages.halves[half_idx[0] : half_idx[-1] + 2]
            )
            cosines = (
                _l2_normalize(
                    (half_vectors[:-1] + half_vectors[1:])[half_idx - half_idx[0]]
                )
                @ self.query_vectors.T
            )
            passage_idx, query_idx = np.divmod(
                np.flatnonzero(cosines >= self.search.min_cosine), len(self.queries)
            )
            matches += zip(
                (passage_idx + start).tolist(),
                query_idx.tolist(),
                cosines[passage_idx, query_idx].tolist(),
            )
        return matches

    def excerpts(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, query, cosine)`` wherever the same n-gram starts in both, regardless of similarity."""
        # An n-gram cannot cross a text boundary or include an out-of-vocabulary word.
        oov_positions = np.flatnonzero(passages.terms == self.vocabulary.size)
        boundaries = np.sort(
            np.concatenate([passages.bounds, oov_positions]), kind="stable"
        )
        max_lengths = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            len(passages.terms)
        )
        passage_starts = passages.bounds[passages.owner] + passages.start
        for positions, queries in chain.from_iterable(
            index.find(passages.terms, max_lengths) for index in self.runs
        ):
            pair_keys = (
                np.searchsorted(passage_starts, positions, side="right") - 1
            ) * len(self.queries) + queries
            passage_idx, query_idx = np.divmod(np.unique(pair_keys), len(self.queries))
            vectors = _l2_normalize(sum_rows(self.vectors, passages.rows(passage_idx)))
            cosines = np.einsum("ij,ij->i", vectors, self.query_vectors[query_idx])
            yield from zip(passage_idx.tolist(), query_idx.tolist(), cosines.tolist())

    def region(self, passages: Passages, passage_idx: int, query_idx: int) -> list[int]:
        """Return a window of terms around the passage, wide enough for the query's whole item plus some insertions."""
        item = self.items[self.query_item[query_idx]]
        text_idx = passages.owner[passage_idx]
        words_before = self.query_start[query_idx]
        words_after = len(item.words) - self.query_start[query_idx] + len(item.answer)
        start = (
            passages.start[passage_idx]
            - 5 * words_before // 4
            - min(len(item.words), self.query_words)
        )
        end = (
            passages.start[passage_idx]
            + 5 * words_after // 4
            + self.search.passage_words
        )
        return passages.terms[
            passages.bounds[text_idx] : passages.bounds[text_idx + 1]
        ][max(start, 0) : end].tolist()


def _split_terms(terms: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    return [terms[start:end].tolist() for start, end in pairwise(bounds)]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-12))[:, None]
    )


def _search_batch(
    index: BenchmarkIndex, evidence: LeakThresholds, batch: pa.RecordBatch
) -> Columns:
    passages = Passages(index.vocabulary, batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    best_matches = {}
    for passage_idx, query_idx, cosine in chain(
        index.candidates(passages), index.excerpts(passages)
    ):
        item_idx = index.query_item[query_idx]
        if result := index.items[item_idx].check(
            index.region(passages, passage_idx, query_idx), evidence
        ):
            key = doc_ids[passages.owner[passage_idx]], index.item_ids[item_idx]
            leak = (
                result[0],
                min(cosine, 1.0),
                result[1],
                int(passages.start[passage_idx]),
            )
            best_matches[key] = max(leak, best_matches.get(key, leak))
    return list(zip(*(key + leak for key, leak in best_matches.items()))) or [()] * 6
