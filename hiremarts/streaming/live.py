"""Incremental maintenance of a stored table from a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hiremarts.functions.times import moment
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.key_sets import KeySet, any_of, compute_covering_ranges
from hiremarts.operators.skew import is_plain_scan, materialize_if_large
from hiremarts.session import session_settings
from hiremarts.sinks import ParquetTable
from hiremarts.sources import Source, SourceLike, open_source
from hiremarts.sources.schemas import get_declared_schema
from hiremarts.storage import StoragePath, materialize, temporary_tables

# State is never evicted, so keep it on disk in RocksDB rather than on the heap, unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(get_declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(StoragePath(spark, folder)))


def filter_static_tables(
    source: SourceLike, app_ids_df: DataFrame, *columns: str
) -> Source:
    """Filter the source to the given applications and their openings, keeping the extra application ``columns``.

    This keeps the static-side shuffle proportional to the batch size while still reading current data.
    """
    tables = open_source(app_ids_df.sparkSession, source)
    applications_df = get_batch_applications(tables, app_ids_df, *columns)
    openings_df = KeySet(applications_df.select("opening_id")).narrow(
        tables["opening"], "opening_id"
    )
    return tables.replacing(
        application=applications_df, opening=materialize_if_large(openings_df)
    )


def get_batch_applications(
    tables: Source, app_ids_df: DataFrame, *columns: str
) -> DataFrame:
    return materialize(
        KeySet(app_ids_df)
        .narrow(tables["application"], "app_id")
        .select("app_id", "opening_id", *columns)
    )


def read_affected_rows(
    table: ParquetTable,
    batch_df: DataFrame,
    is_affected: Callable[[Column, Column], Column],
) -> DataFrame:
    """Read only the stored rows a micro-batch can affect, to avoid scanning, recomputing or rewriting the rest.

    The table's key must start with an ID and a timestamp column, both also present in the batch. ``is_affected``
    builds a predicate on a stored row from the earliest and latest timestamps for its ID in the batch. It is first
    applied to whole ID ranges as a pushdown filter, which enables data skipping on a sorted table.
    """
    id_col, time_col = table.key[:2]
    ranges = compute_covering_ranges(batch_df, id_col, time_col)
    id_filters = [F.col(id_col).between(low, high) for low, high, *_ in ranges]
    range_filters = [
        id_filter & is_affected(*map(moment, bounds[2:]))
        for id_filter, bounds in zip(id_filters, ranges)
    ]
    pruned_df = table.read(any_of(id_filters)).filter(any_of(range_filters))
    if not is_plain_scan(pruned_df):
        pruned_df = materialize_if_large(pruned_df)
    time_bounds_df = batch_df.groupBy(id_col).agg(
        F.min(time_col).alias("earliest"), F.max(time_col).alias("latest")
    )
    joined_df = join_dimension(pruned_df, time_bounds_df, id_col, spread_by=time_col)
    return joined_df.filter(is_affected(F.col("earliest"), F.col("latest"))).select(
        *table.columns.names
    )


@dataclass(frozen=True)
class LiveTable:
    """Upserts each micro-batch of ``changes`` into ``table``, directly or through ``apply(batch_df, batch_id)``.

    The optional ``view`` transforms the stored rows into the result at read time.

    Stream offsets are checkpointed inside the table's folder. Spark may replay the last micro-batch
    after a restart, so ``apply`` must be idempotent.
    """

    table: ParquetTable
    changes: DataFrame
    apply: Callable[[DataFrame, int], None] | None = None
    view: Callable[[DataFrame], DataFrame] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                if self.apply:
                    self.apply(batch_df, batch_id)
                else:
                    self.table.upsert(batch_df)

        writer = self.changes.writeStream.outputMode("update").foreachBatch(apply_batch)
        writer = writer.option(
            "checkpointLocation", str(self.table.path / "_checkpoint")
        )
        spark = self.changes.sparkSession
        with session_settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in _STATE_SETTINGS.items()
            },
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.view(self.table.read()) if self.view else self.table.read()
