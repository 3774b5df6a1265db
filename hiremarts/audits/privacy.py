"""Privacy audit for stored mart rows that should no longer be exposed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts import CANDIDATE_MARTS
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import union_by_name
from hiremarts.sources import SourceLike, open_source


def confidential_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find rows in the source's stored marts whose opening now has a true or null ``confidential`` flag.

    A refresh stops updating these rows but never deletes them. Use ``plans.purge_confidential`` to delete them.
    """
    tables = open_source(spark, source)
    marts = [mart for mart in CANDIDATE_MARTS if mart.name in tables.stored_marts]
    if not marts:
        raise ValueError(
            "This audit needs a source with stored marts, since a freshly built one has no such rows"
        )
    stored_rows = union_by_name(
        mart.rows(spark, tables).select(
            F.lit(mart.name).alias("mart"), F.col(mart.anchor).alias("ids"), "rid"
        )
        for mart in marts
    )
    openings = tables["opening"].filter(~F.col("confidential").eqNullSafe(False))
    restricted_openings = openings.select(
        F.col("opening_id").alias("rid"), "tenant", "confidential"
    )
    return join_dimension(
        stored_rows, restricted_openings, "rid", spread_by="ids"
    ).select("mart", "ids", "rid", "tenant", "confidential")
