"""Graph algorithms implemented as iterative joins.

Both need a number of iterations logarithmic in the length of the longest path. Each iteration is
materialized to shared storage, so losing an executor recomputes at most that iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import union_by_name
from hiremarts.storage import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by pointer doubling over (node, parent) edges, at most one per node.

    Returns each child ``node`` with its ``root`` and the ``hops`` to it. Both are null if the path enters a cycle.
    """
    initial = edges.toDF("node", "ahead").withColumns(
        {"hops": F.lit(1).cast("long"), "arrived": F.lit(False)}
    )
    pending = materialize(initial)
    pending_count, resolved = pending.count(), []
    while pending_count:
        pointers = union_by_name([pending, *resolved]).toDF(
            "ahead", "further", "more_hops", "ends_there"
        )
        advanced = materialize(
            join_dimension(
                pending, pointers, "ahead", spread_by="node", how="left"
            ).select(
                "node",
                F.coalesce("further", "ahead").alias("ahead"),
                (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
                F.coalesce("ends_there", F.lit(True)).alias("arrived"),
            )
        )
        resolved.append(advanced.filter("arrived"))
        pending = advanced.filter("NOT arrived")
        previous_count = pending_count
        pending_count = pending.count()
        # A path has a node at every depth, so if an iteration resolves none, all remaining paths enter cycles.
        if pending_count == previous_count:
            break
    result_columns = (
        F.when(F.col("arrived"), F.col(name)) for name in ("ahead", "hops")
    )
    return (
        union_by_name([pending, *resolved])
        .select("node", *result_columns)
        .toDF("node", "root", "hops")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its ``component``. The minimum nodes themselves are omitted.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), using min aggregations and joins instead of adjacency lists.
    """
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current = materialize(oriented.filter("high > low").distinct())
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current), current).distinct())
    return current.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_dimension(edges, min_neighbours, "low", spread_by="high", how="left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_dimension(
        edges, min_neighbours, "high", spread_by="low", keys_like=keys_like
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return nodes.filter("points_down = 1 AND edges > 1").isEmpty()
