"""The refresh job: select the eligible keys, extract, conform, and upsert into a stored mart.

A refresh never deletes, so rows remain after their opening closes or becomes confidential. A failed refresh
raises and leaves the previous version of the mart readable. A refresh with no eligible keys is a no-op.
"""

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hiremarts.marts import (
    NPS,
    ORDER_BOOK,
    POSITION,
    QUALIFIED_APLS,
    REJECTED_APLS,
    Mart,
)
from hiremarts.names import validate_identifier
from hiremarts.operators.conform import conform, get_rejectable_fields
from hiremarts.operators.keyed import deduplicate_by_key, split_by
from hiremarts.sinks import KeyedTable, ParquetWarehouse, Warehouse
from hiremarts.sources import SourceLike, TenantSources, open_source
from hiremarts.storage import StoragePath, materialize, create_scratch_folder

log = logging.getLogger(__name__)

DEFAULT_SCHEMA = "marts"

# A warehouse, the root path of a Parquet warehouse, or None for a trial run that writes to scratch space.
TargetLike = Warehouse | str | os.PathLike | None

_REJECTED_ROWS_SCHEMA = StructType(
    [
        StructField("fingerprint", LongType()),
        StructField("bad_columns", StringType()),
        StructField("raw_row", StringType()),
    ]
)


@dataclass(frozen=True)
class RefreshResult:
    rows_loaded: int
    rows_refused: int = 0


def open_warehouse(spark: SparkSession, target: TargetLike) -> Warehouse:
    if target is None:
        return ParquetWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    return (
        ParquetWarehouse(spark, target)
        if isinstance(target, str | os.PathLike | StoragePath)
        else target
    )


def refresh_mart(
    spark: SparkSession,
    mart: Mart,
    source: SourceLike,
    warehouse: Warehouse,
    schema: str,
    run_column: str | None = None,
) -> RefreshResult:
    """Refresh one mart in the given warehouse schema.

    Rows with an invalid integer are quarantined in the ``<mart>_refused`` table instead of being loaded.
    If the extracts contain multiple runs, pass ``run_column``: the runs are then merged independently
    in a single pass, and upserted one at a time in ascending order.
    """
    table = mart.table(warehouse, schema)
    group_columns = [run_column] if run_column else []
    merged_df = mart.merged(spark, mart.fetch(spark, source), *group_columns)
    if run_column or get_rejectable_fields(merged_df, mart.fields):
        # Sort by run so that each run's upsert can skip the data pages of other runs.
        merged_df = materialize(
            merged_df.sortWithinPartitions(run_column) if run_column else merged_df
        )
    valid_df, rejected_df = conform(merged_df, mart.fields, keep=group_columns)

    rejected_count = (
        0
        if rejected_df is None
        else refused_rows(warehouse, schema, mart.name).upsert(
            _summarize_rejected_rows(rejected_df)
        )
    )
    batches = split_by(valid_df, run_column) if run_column else [valid_df]
    result = RefreshResult(
        sum(table.upsert(batch) for batch in batches), rejected_count
    )
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "Refreshed %s.%s: %s",
        schema,
        mart.name,
        result,
    )
    return result


def refresh_tenant(
    spark: SparkSession,
    mart: Mart,
    sources: TenantSources,
    tenant: str,
    warehouse: Warehouse,
    schema: str,
) -> RefreshResult:
    """Refresh one tenant's mart, validating the tenant and schema names before any read or write."""
    validate_identifier(tenant, "source")
    validate_identifier(schema, "target")
    return refresh_mart(spark, mart, sources.source(tenant), warehouse, schema)


def refresh_and_read(
    spark: SparkSession,
    mart: Mart,
    source: SourceLike,
    target: TargetLike,
    schema: str,
    tenant: str | None = None,
) -> DataFrame:
    """Refresh a mart for one ``tenant`` of a shared folder, or for the whole source, and return the stored table."""
    warehouse = open_warehouse(spark, target)
    if tenant is None:
        refresh_mart(spark, mart, source, warehouse, schema)
    else:
        refresh_tenant(
            spark, mart, open_source(spark, source), tenant, warehouse, schema
        )
    return mart.table(warehouse, schema).read()


def refresh_nps(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    tenant: str | None = None,
) -> DataFrame:
    """Refresh the candidate-feedback mart and return the stored table."""
    return refresh_and_read(spark, NPS, source, target, schema, tenant)


def refresh_position(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    tenant: str | None = None,
) -> DataFrame:
    """Refresh the position mart and return the stored table."""
    return refresh_and_read(spark, POSITION, source, target, schema, tenant)


def refresh_qualified_apls(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    tenant: str | None = None,
) -> DataFrame:
    """Refresh the application-funnel mart and return the stored table."""
    return refresh_and_read(spark, QUALIFIED_APLS, source, target, schema, tenant)


def refresh_rejected_apls(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    tenant: str | None = None,
) -> DataFrame:
    """Refresh the rejections mart and return the stored table."""
    return refresh_and_read(spark, REJECTED_APLS, source, target, schema, tenant)


def refresh_order_book(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Refresh the order book, a mart defined in SQL over its own source tables, and return the stored table."""
    return refresh_and_read(spark, ORDER_BOOK, source, target, schema)


def refused_rows(warehouse: Warehouse, schema: str, mart_name: str) -> KeyedTable:
    """Return a mart's quarantine table. Rows are keyed by content hash, so reruns do not add duplicates."""
    return warehouse.table(
        schema, f"{mart_name}_refused", _REJECTED_ROWS_SCHEMA, ["fingerprint"]
    )


def _summarize_rejected_rows(rejected_df: DataFrame) -> DataFrame:
    raw_row = F.to_json(F.struct(*rejected_df.drop("bad_columns").columns))
    summary_df = rejected_df.select("bad_columns", raw_row.alias("raw_row")).withColumn(
        "fingerprint", F.xxhash64("raw_row")
    )
    return deduplicate_by_key(summary_df, ["fingerprint"])
