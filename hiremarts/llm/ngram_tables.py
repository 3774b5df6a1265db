"""N-gram counts as Spark tables, and distributed Kneser-Ney models that are too large to fit in a single task."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.llm import arrays
from hiremarts.llm.kneser_ney import ngrams, symbol_bits
from hiremarts.llm.tables import written
from hiremarts.llm.tasks import Batches, Columns, slice_batches, map_partitions

_COUNT_BUFFER_SIZE = 1 << 21
# Costs are fixed-point integers so that a text's total does not depend on summation order.
_COST_UNITS_PER_BIT = 1 << 24
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, model int, length long, costs array<long>, rare array<long>"
)

# Maps each model id to its sorted n-grams and a cost matrix with one row per n-gram.
Costs = dict[int, tuple[np.ndarray, np.ndarray]]


def partial_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return partial counts ``n`` of each ``gram`` in ``text``, keyed by the other columns. Sum them for totals."""
    keys = texts.drop("text").schema.toNullable()
    return map_partitions(
        texts,
        partial(_count_ngrams, keys.names, order),
        f"{keys.toDDL()}, gram long, n long",
    )


@dataclass(frozen=True)
class StoredModels:
    """Models stored as a table of ``model`` id, ``gram`` and count ``n``. Each task receives at most ``max_ngrams``."""

    counts: DataFrame
    order: int
    max_ngrams: int

    def cross_entropies(self, texts: DataFrame, width: int) -> DataFrame:
        """Score each ``text`` with ``width`` consecutive models, starting at its ``model`` (a multiple of ``width``).

        Returns ``doc_id``, ``model``, ``length`` in symbols, and ``bits`` per symbol under each model.
        Frequent n-grams are scored map-side. Only the rest are joined to their costs, which avoids join key skew.
        """
        observed_ngrams = written(
            partial_counts(texts.select("model", "text"), self.order)
            .groupBy("model", "gram")
            .agg(F.floor(F.log2(F.sum("n"))).alias("level"))
        )
        costs = written(
            self._costs(observed_ngrams, width).join(observed_ngrams, ["model", "gram"])
        )
        common = _most_frequent_costs(costs, self.max_ngrams // width, width)
        partial_scores = written(
            map_partitions(
                texts,
                partial(_score_frequent_ngrams, common, self.order, width),
                _PARTIAL_SCORE_SCHEMA,
            )
        )

        keys = ["doc_id", "model", "length"]
        rare_costs = partial_scores.select(*keys, F.explode("rare").alias("gram")).join(
            costs, ["model", "gram"]
        )
        total_bits = (
            F.sum(F.col("costs")[index]) / _COST_UNITS_PER_BIT for index in range(width)
        )
        bits = F.array(
            *(total / F.greatest("length", F.lit(1)) for total in total_bits)
        )
        return (
            partial_scores.select(*keys, "costs")
            .union(rare_costs.select(*keys, "costs"))
            .groupBy(*keys)
            .agg(bits.alias("bits"))
        )

    def _costs(self, observed_ngrams: DataFrame, width: int) -> DataFrame:
        model = F.col("model")
        query_ngrams = observed_ngrams.select(
            F.explode(F.sequence(model, model + (width - 1))).alias("model"), "gram"
        )
        cost = (
            F.round(-F.log2("probability") * _COST_UNITS_PER_BIT)
            .cast("long")
            .alias("cost")
        )
        return (
            _probabilities(
                self.counts, query_ngrams, self.order, symbol_bits(self.order)
            )
            .groupBy((model - model % width).alias("first"), "gram")
            .agg(F.sort_array(F.collect_list(F.struct(model, cost)))["cost"])
            .toDF("model", "gram", "costs")
        )


def _probabilities(
    counts: DataFrame, query_ngrams: DataFrame, order: int, bits: int
) -> DataFrame:
    """Compute the ``KneserNey`` ``probability`` of each model and n-gram of ``order`` symbols in ``query_ngrams``."""
    if not order:
        return query_ngrams.withColumn("probability", F.lit(0.5**bits))
    n = F.col("n")
    discount = F.col("discount")
    lower_prob = F.col("lower")
    suffix = F.col("gram").bitwiseAND((1 << bits * (order - 1)) - 1)
    context = F.shiftrightunsigned("gram", bits)
    continuation_counts = counts.groupBy("model", suffix.alias("gram")).agg(
        F.count("*").alias("n")
    )
    suffixes = query_ngrams.select("model", suffix.alias("gram")).distinct()
    lower_order_probs = _probabilities(
        written(continuation_counts), written(suffixes), order - 1, bits
    )

    n1 = F.count_if(n == 1) + 3
    n2 = F.count_if(n == 2) + 0.5
    discounts = counts.groupBy("model").agg((n1 / (n1 + 2 * n2)).alias("discount"))
    contexts = counts.groupBy("model", context.alias("context")).agg(
        F.sum(n).alias("total"), F.count(n).alias("kinds")
    )
    interpolated = (
        F.zeroifnull(n - discount) + discount * F.col("kinds") * lower_prob
    ) / F.col("total")
    return (
        query_ngrams.withColumns({"ending": suffix, "context": context})
        .join(lower_order_probs.toDF("model", "ending", "lower"), ["model", "ending"])
        .join(
            contexts.join(F.broadcast(discounts), "model"), ["model", "context"], "left"
        )
        .join(counts, ["model", "gram"], "left")
        .select(
            "model", "gram", F.coalesce(interpolated, lower_prob).alias("probability")
        )
    )


def _most_frequent_costs(costs: DataFrame, max_ngrams: int, width: int) -> Costs:
    """Collect the costs of the highest frequency levels, up to a total of ``max_ngrams`` n-grams."""
    sizes = dict(costs.groupBy("level").count().collect())
    levels = [
        level
        for level in sizes
        if sum(size for other, size in sizes.items() if other >= level) <= max_ngrams
    ]
    table = (
        costs.filter(F.col("level").isin(levels))
        .select("model", "gram", "costs")
        .toArrow()
    )
    table = table.sort_by([("model", "ascending"), ("gram", "ascending")])
    models, starts = np.unique(table["model"].to_numpy(), return_index=True)
    grams = table["gram"].to_numpy()
    values = table["costs"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return dict(
        zip(
            models.tolist(),
            zip(np.split(grams, starts[1:]), np.split(values, starts[1:])),
        )
    )


def _score_frequent_ngrams(
    common: Costs, order: int, width: int, batches: Batches
) -> Iterator[Columns]:
    empty_costs = np.empty(0, np.int64), np.empty((0, width), np.int64)
    for (model,), rows in _group_batches(batches, ["model"]):
        (grams, offsets), (frequent_grams, costs) = ngrams(
            rows["text"], order
        ), common.get(model, empty_costs)
        found, indices = arrays.find_sorted(frequent_grams, grams.view(np.int64))
        match_offsets = arrays.lengths_to_offsets(found)[offsets]
        sums = np.column_stack(
            [
                np.diff(arrays.lengths_to_offsets(model_costs[indices])[match_offsets])
                for model_costs in costs.T
            ]
        )
        rare_grams = pa.ListArray.from_arrays(
            offsets - match_offsets, grams[~found].view(np.int64)
        )
        yield rows["doc_id"], rows["model"], np.diff(offsets), sums.tolist(), rare_grams


def _group_batches(
    batches: Batches, keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Group each batch by the ``keys`` columns and yield (key, slice of rows) pairs."""
    for batch in batches:
        indices_by_key = defaultdict(list)
        for index, key in enumerate(zip(*(batch[name].to_pylist() for name in keys))):
            indices_by_key[key].append(index)
        yield from (
            (key, rows)
            for key, indices in indices_by_key.items()
            for rows in slice_batches([batch.take(indices)])
        )


def _count_ngrams(keys: list[str], order: int, batches: Batches) -> Iterator[Columns]:
    buffer, buffer_size = defaultdict(list), 0
    for key, rows in _group_batches(batches, keys):
        grams, counts = np.unique(ngrams(rows["text"], order)[0], return_counts=True)
        buffer[key].append((grams.view(np.int64), counts))
        buffer_size += len(grams)
        if buffer_size >= _COUNT_BUFFER_SIZE:
            yield from _merge_counts(buffer)
            buffer, buffer_size = defaultdict(list), 0
    yield from _merge_counts(buffer)


def _merge_counts(buffer: dict[tuple, list]) -> Iterator[Columns]:
    for key, partials in buffer.items():
        grams, counts = arrays.sum_by_key(*map(np.concatenate, zip(*partials)))
        yield *(pa.repeat(value, len(grams)) for value in key), grams, counts
