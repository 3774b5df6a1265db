"""Latent semantic analysis of TF-IDF passages over a benchmark's vocabulary, using randomised SVD."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.llm import arrays
from hiremarts.llm.tables import written
from hiremarts.llm.tasks import Batches, Columns, slice_batches, map_partitions

# Pseudocount added to each term's passage count, so a few copies of a leaked passage do not make its terms look common.
_SMOOTHING = 10
_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_TERMS_PER_BLOCK = 1024
_RARE_PAIR_BATCH_SIZE = 1 << 20
# The term-term matrix is stored as sparse square tiles, each holding the 16-bit indices and values of nonzero cells.
_TILE_SIZE = 256
_TILE_CELLS = _TILE_SIZE**2
_TILE_SCHEMA = "tile long, cells binary, sums binary"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase words without punctuation, and return the word hashes and per-text offsets.

    Chinese and Japanese are not space-delimited, so each of their characters is treated as a word.
    """
    data, offsets = arrays.flat_bytes(pc.utf8_lower(texts))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    lead_positions = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE2) < 8))
    lead_byte = data[lead_positions]
    second_byte = data[lead_positions + 1]
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation, and E3 80 for CJK punctuation.
    punctuation = lead_positions[
        (lead_byte == 0xC2) | ((lead_byte <= 0xE3) & (second_byte == 0x80))
    ]
    in_word[
        arrays.concat_ranges(punctuation, np.where(data[punctuation] == 0xC2, 2, 3))
    ] = False
    ideographs = lead_positions[lead_byte >= 0xE3]
    words = arrays.find_words(
        in_word, np.concatenate([offsets, ideographs, ideographs + 3])
    )
    return arrays.hash_words(data, words), words.bounds[: len(offsets)]


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to term ids. Out-of-vocabulary words get the id ``size`` and cannot contribute to a match."""

    hashes: np.ndarray
    passage_words: int

    @property
    def size(self) -> int:
        return len(self.hashes)

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the term id of each word and the per-text offsets."""
        hashes, offsets = word_hashes(texts)
        return (
            pc.index_in(hashes, pa.array(self.hashes)).fill_null(self.size).to_numpy(),
            offsets,
        )


class Passages:
    """Texts split into passages with 50% overlap. Each passage consists of two consecutive half-passage chunks."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        self.terms, self.bounds = vocabulary.terms(texts)
        stride = vocabulary.passage_words // 2
        lengths = np.diff(self.bounds)
        chunk_counts = np.where(lengths > 0, np.maximum(-(-lengths // stride), 2), 0)
        offsets = arrays.lengths_to_offsets(chunk_counts)
        self.halves = np.full((offsets[-1], stride), vocabulary.size, np.int32)
        self.halves.ravel()[
            arrays.concat_ranges(offsets[:-1] * stride, lengths)
        ] = self.terms
        self.per_text = np.maximum(chunk_counts - 1, 0)
        self.first_half = arrays.concat_ranges(offsets[:-1], self.per_text)
        self.owner = np.repeat(np.arange(len(lengths)), self.per_text)
        self.start = (self.first_half - offsets[self.owner]) * stride

    def rows(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the term ids of the selected passages, one row per passage."""
        return np.hstack(
            [self.halves[self.first_half[selection] + step] for step in (0, 1)]
        )


def sum_rows(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of term ids. Equivalent to multiplying a sparse count matrix by ``vectors``."""
    total = np.zeros((len(rows), vectors.shape[1]), np.float32)
    for term_ids in rows.T:
        total += vectors.take(term_ids, axis=0)
    return total


def passage_counts(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the passages containing each term. The last element is the total number of passages."""
    partial_counts = map_partitions(
        texts, partial(_count_passages, vocabulary), "term int, n long"
    )
    totals = written(
        partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    ).toArrow()
    counts = np.zeros(vocabulary.size + 1)
    counts[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return counts


def inverse_frequencies(counts: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed IDF from ``passage_counts``, with a trailing 0 for out-of-vocabulary words."""
    return np.append(
        np.log((counts[-1] + 100 * _SMOOTHING) / (counts[:-1] + _SMOOTHING)), 0
    ).astype(np.float32)


def _count_passages(vocabulary: Vocabulary, batches: Batches) -> Iterator[Columns]:
    """Count a partition's passages containing each term. The entry after the last term is the total passage count."""
    counts = np.zeros(vocabulary.size + 1, np.int64)
    for batch in slice_batches(batches):
        rows = np.sort(Passages(vocabulary, batch["text"]).rows())
        rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = vocabulary.size
        counts += np.append(
            np.bincount(rows.ravel(), minlength=len(counts))[:-1], len(rows)
        )
    yield np.flatnonzero(counts), counts[counts > 0]


def term_vectors(
    texts: DataFrame,
    queries: np.ndarray,
    vocabulary: Vocabulary,
    rank: int,
    common_terms: int = 4096,
) -> np.ndarray:
    """Compute a latent vector per term, such that a passage's embedding is the sum of its words' vectors.

    The latent space is spanned by the leading right singular vectors of a matrix ``A`` of L2-normalized TF-IDF rows:
    the ``queries`` and all passages of all texts, with both groups weighted equally. One pass over the texts
    accumulates the Gram matrix ``A.T @ A``, whose size depends on the vocabulary, and randomised subspace iteration
    (Halko et al., 2011) runs on it. All Gram matrix products run in Spark, and only terms-by-rank matrices are
    collected to the driver.

    Each task aggregates pairs of the ``common_terms`` most frequent terms in a dense array and all other pairs by
    sorting, so this setting only trades memory for runtime.
    """
    spark = texts.sparkSession
    counts = passage_counts(texts, vocabulary)
    idf = inverse_frequencies(counts)
    freq_order = np.argsort(-counts[:-1], kind="stable")
    pairs = TermCooccurrence(
        np.append(np.argsort(freq_order), vocabulary.size),
        idf[freq_order],
        common_terms,
    )
    queries_df = spark.createDataFrame(
        pa.table({"terms": _pack_rows(queries).cast(pa.binary())})
    )
    text_tiles = map_partitions(
        texts,
        partial(_build_passage_tiles, pairs, vocabulary, 1 / max(1, counts[-1])),
        _TILE_SCHEMA,
    )
    partials = text_tiles.union(
        map_partitions(
            queries_df,
            partial(_build_query_tiles, pairs, 1 / len(queries)),
            _TILE_SCHEMA,
        )
    )
    tiles = written(
        map_partitions(
            partials.repartition("tile").sortWithinPartitions("tile"),
            _merge_tiles,
            _TILE_SCHEMA,
        )
    )

    product = np.random.default_rng(0).standard_normal(
        (len(idf), rank + _OVERSAMPLING), np.float32
    )
    for _ in range(_POWER_ITERATIONS + 2):
        basis = np.linalg.qr(product).Q
        product = np.zeros_like(basis)
        product[freq_order] = _gram_product(tiles, pairs.weights, basis[freq_order])
    _, eigenvectors = np.linalg.eigh(basis.T @ product)
    return idf[:, None] * (basis @ eigenvectors[:, -rank:])


@dataclass(frozen=True)
class TermCooccurrence:
    """Accumulates term co-occurrence counts, dividing each row's contribution by its squared TF-IDF norm.

    ``places`` maps term ids to their rank by descending frequency, and ``weights`` is in that rank order. Only the
    lower triangle is stored, with the diagonal halved, so the full matrix is the triangle plus its transpose.
    """

    places: np.ndarray
    weights: np.ndarray
    common_terms: int

    def tiles(self, batches: Iterable[np.ndarray], share: float) -> Iterator[Columns]:
        """Yield partial tiles that add up to the co-occurrence sums of the batched term rows, scaled by ``share``."""
        block, offset = np.divmod(np.arange(len(self.weights)), _TILE_SIZE)
        row_offsets = _tile_row_offset(block) * _TILE_CELLS + offset * _TILE_SIZE
        col_offsets = block * _TILE_CELLS + offset
        dense_sums = np.zeros(
            _tile_row_offset(-(-min(self.common_terms, len(block)) // _TILE_SIZE))
            * _TILE_CELLS
        )
        rare_pairs, num_buffered = [], 0
        for rows in batches:
            for row_ids, col_ids, values in self._pairs(rows):
                cells = row_offsets[row_ids] + col_offsets[col_ids]
                is_rare = row_offsets[row_ids] >= len(dense_sums)
                if is_rare.any():
                    rare_pairs.append(
                        (cells[:, is_rare].ravel(), values[:, is_rare].ravel())
                    )
                    num_buffered += len(rare_pairs[-1][0])
                    cells = cells[:, ~is_rare]
                    values = values[:, ~is_rare]
                np.add.at(dense_sums, cells.ravel(), values.ravel())
                if num_buffered >= _RARE_PAIR_BATCH_SIZE:
                    yield from _build_rare_pair_tiles(rare_pairs, share)
                    rare_pairs, num_buffered = [], 0
        if rare_pairs:
            yield from _build_rare_pair_tiles(rare_pairs, share)
        for tile_id, sums in enumerate(dense_sums.reshape(-1, _TILE_CELLS)):
            if len(cells := np.flatnonzero(sums > 0)):
                yield _serialize_tile(tile_id, cells, share * sums[cells])

    def _pairs(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each n, yield the n-th term, first n terms and pair values of the sorted rows with at least n terms."""
        rows = np.sort(self.places[rows])
        in_vocab = rows < len(self.weights)
        columns = np.ascontiguousarray(
            rows[np.argsort(-in_vocab.sum(axis=1), kind="stable")].T
        )
        prefixes = [
            columns[: position + 1, :count]
            for position, count in enumerate(in_vocab.sum(axis=0))
            if count
        ]
        sq_norms = np.zeros(len(rows))
        for prefix in prefixes:
            # The k-th occurrence of a term increases its squared count by 2k - 1.
            sq_norms[: prefix.shape[1]] += (
                2 * (prefix == prefix[-1]).sum(axis=0) - 1
            ) * self.weights[prefix[-1]] ** 2
        for prefix in prefixes:
            values = np.tile(
                1 / np.maximum(sq_norms[: prefix.shape[1]], 1), (len(prefix), 1)
            )
            values[-1] /= 2
            yield prefix[-1], prefix, values


def _tile_row_offset(tile_row: np.ndarray | int) -> np.ndarray | int:
    """Return the number of tiles before ``tile_row``. Ids are row-major in the triangle, so this is its first tile id."""
    return tile_row * (tile_row + 1) // 2


def _build_rare_pair_tiles(
    pairs: list[tuple[np.ndarray, np.ndarray]], share: float
) -> Iterator[Columns]:
    cells, sums = arrays.sum_by_key(*map(np.concatenate, zip(*pairs)))
    boundaries = np.flatnonzero(arrays.changes(cells // _TILE_CELLS))[1:]
    for tile_cells, values in zip(
        np.split(cells, boundaries), np.split(sums, boundaries)
    ):
        yield _serialize_tile(
            int(tile_cells[0]) // _TILE_CELLS, tile_cells % _TILE_CELLS, share * values
        )


def _serialize_tile(tile_id: int, cells: np.ndarray, sums: np.ndarray) -> Columns:
    return (
        [tile_id],
        [cells.astype(np.uint16).tobytes()],
        [sums.astype(np.float32).tobytes()],
    )


def _accumulate_tiles(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Sum consecutive partial tiles with the same id, and yield each tile id with its dense values."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["tile"].to_pylist(), batch["cells"], batch["sums"])
    )
    for tile_id, partials in groupby(rows, itemgetter(0)):
        total = np.zeros(_TILE_CELLS)
        for _, cells, sums in partials:
            total[np.frombuffer(cells.as_buffer(), np.uint16)] += np.frombuffer(
                sums.as_buffer(), np.float32
            )
        yield tile_id, total


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return arrays.binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _build_passage_tiles(
    pairs: TermCooccurrence, vocabulary: Vocabulary, share: float, batches: Batches
) -> Iterator[Columns]:
    return pairs.tiles(
        (
            Passages(vocabulary, batch["text"]).rows()
            for batch in slice_batches(batches)
        ),
        share,
    )


def _build_query_tiles(
    pairs: TermCooccurrence, share: float, batches: Batches
) -> Iterator[Columns]:
    rows = (
        np.frombuffer(arrays.flat_bytes(batch["terms"])[0], np.int32).reshape(
            len(batch), -1
        )
        for batch in batches
    )
    return pairs.tiles(rows, share)


def _merge_tiles(batches: Batches) -> Iterator[Columns]:
    for tile_id, sums in _accumulate_tiles(batches):
        yield _serialize_tile(tile_id, np.flatnonzero(sums), sums[sums != 0])


def _gram_product(tiles: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``. Each task multiplies its tiles, then partial products are summed per term block."""
    schema = "first int, part binary"
    partials = map_partitions(
        tiles, partial(_multiply_tiles, idf[:, None] * basis), schema
    )
    product = np.zeros_like(basis)
    for start, block in map_partitions(
        partials.repartition("first").sortWithinPartitions("first"),
        _sum_partial_products,
        schema,
    ).collect():
        product[start : start + _TERMS_PER_BLOCK] = np.frombuffer(
            block, np.float32
        ).reshape(-1, basis.shape[1])
    return idf[:, None] * product


def _multiply_tiles(factor: np.ndarray, batches: Batches) -> Iterator[Columns]:
    blocks = np.pad(factor, ((0, -len(factor) % _TILE_SIZE), (0, 0))).reshape(
        -1, _TILE_SIZE, factor.shape[1]
    )
    product = np.zeros(blocks.shape, np.float32)
    for tile_id, sums in _accumulate_tiles(batches):
        tile_row = (isqrt(8 * tile_id + 1) - 1) // 2
        tile_col = tile_id - _tile_row_offset(tile_row)
        tile = sums.astype(np.float32).reshape(_TILE_SIZE, _TILE_SIZE)
        product[tile_row] += tile @ blocks[tile_col]
        product[tile_col] += tile.T @ blocks[tile_row]
    product = product.reshape(-1, factor.shape[1])[: len(factor)]
    for start in range(0, len(product), _TERMS_PER_BLOCK):
        yield [start], [product[start : start + _TERMS_PER_BLOCK].tobytes()]


def _sum_partial_products(batches: Batches) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["first"].to_pylist(), batch["part"])
    )
    for start, partials in groupby(rows, itemgetter(0)):
        yield [start], [
            sum(
                np.frombuffer(block.as_buffer(), np.float32) for _, block in partials
            ).tobytes()
        ]
