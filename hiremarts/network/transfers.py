"""Applications that were transferred from one opening to another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.json_fields import (
    as_exact_integer,
    may_have_field,
    with_json_fields,
)
from hiremarts.operators.graph import find_roots
from hiremarts.operators.joins import join_dimension
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize

MOVED_FROM_FIELD = "movedFromAppId"


def transfer_chain_origins(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Resolve each transferred application to the root of its transfer chain, for source attribution.

    A chain that leads into a cycle has no origin and is marked ``cyclic``.
    """
    applications = open_source(spark, source)["application"]
    origins = applications.select(
        F.col("app_id").alias("origin_app_id"),
        F.col("source_id").alias("origin_source_id"),
        F.col("created_date").alias("origin_created_date"),
    )
    possible_transfers = applications.filter(
        may_have_field("app_meta_data", MOVED_FROM_FIELD)
    )
    parent_refs = materialize(
        with_json_fields(
            possible_transfers, "app_meta_data", [MOVED_FROM_FIELD], as_exact_integer
        )
        .select("app_id", F.col(MOVED_FROM_FIELD).alias("origin_app_id"))
        .filter(F.isnotnull("origin_app_id"))
    )
    transfer_edges = join_dimension(
        parent_refs, origins, "origin_app_id", spread_by="app_id"
    ).select("app_id", "origin_app_id")
    chains = find_roots(transfer_edges).toDF("app_id", "origin_app_id", "moves")
    return join_dimension(
        chains, origins, "origin_app_id", spread_by="app_id", how="left"
    ).select(
        "app_id",
        "origin_app_id",
        "moves",
        "origin_source_id",
        "origin_created_date",
        F.isnull("moves").alias("cyclic"),
    )
