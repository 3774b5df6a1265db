"""Deletion of confidential rows from stored marts. Refreshes never delete rows."""

import logging

from pyspark.sql import SparkSession

from hiremarts.audits import confidential_rows
from hiremarts.marts import CANDIDATE_MARTS, Mart
from hiremarts.session import run_concurrently
from hiremarts.sinks import Warehouse
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize, temporary_tables

log = logging.getLogger(__name__)


def purge_confidential(
    spark: SparkSession, source: SourceLike, warehouse: Warehouse, schema: str
) -> dict[str, int]:
    """Delete the rows flagged by ``confidential_rows`` from the three candidate marts, and return the counts by mart.

    Only openings are read from the source, and unflagged rows are left unchanged. Each mart's delete is atomic.
    If any of the marts does not exist, an error is raised before anything is deleted.
    """
    stored_marts = {
        mart.name: mart.stored(warehouse, schema) for mart in CANDIDATE_MARTS
    }
    tables = open_source(spark, source).replacing()

    def purge_mart(mart: Mart) -> int:
        with temporary_tables():
            confidential_df = confidential_rows(
                spark, tables.with_stored_marts(**{mart.name: stored_marts[mart.name]})
            )
            keys = materialize(confidential_df.select("ids").toDF(mart.anchor))
            mart.table(warehouse, schema).delete(keys)
            return keys.count()

    deleted_counts = dict(
        zip(stored_marts, run_concurrently(spark, purge_mart, CANDIDATE_MARTS))
    )
    log.info("Purged confidential rows from %s: %s", schema, deleted_counts)
    return deleted_counts
