"""Partition multi-tenant tables into one landing folder per tenant."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.names import is_safe_name
from hiremarts.operators.joins import join_dimension, row_position
from hiremarts.operators.keyed import collect_distinct_values
from hiremarts.session import run_concurrently
from hiremarts.sources.parquet import TenantFolders, open_source, table_path
from hiremarts.sources.schemas import COMMON_TABLES, PARENT_LINKS, get_declared_schema
from hiremarts.sources.source import Source, SourceLike, select_parent_keys
from hiremarts.storage import StoragePath, create_scratch_folder, write_partitioned

log = logging.getLogger(__name__)

# Holds rows without a valid tenant. Tenant names cannot contain a hyphen, so this never collides with one.
QUARANTINE_FOLDER = "set-aside"


def list_tenants(tables: Source) -> list[str]:
    """Return the sorted names of tenants with at least one opening. Unsafe names are logged and skipped."""
    names = collect_distinct_values(tables["opening"], "tenant")
    if unsafe_names := [name for name in names if not is_safe_name(name)]:
        log.warning("Skipping tenants with unsafe names: %r", unsafe_names)
    return list(filter(is_safe_name, names))


def land_by_tenant(
    spark: SparkSession, source: SourceLike, root: str, table_names: Sequence[str]
) -> TenantFolders:
    """Write the given tables under ``root``, partitioned by tenant, in one pass per table.

    Rows whose opening is unknown or has an unsafe tenant name are quarantined in ``<root>/set-aside``.
    Common tables are written to the root. An existing table raises an error and is never overwritten.
    """
    tables = open_source(spark, source)
    folders = TenantFolders(spark, root, tables.codes)
    tenants = list_tenants(tables)
    run_concurrently(
        spark,
        lambda name: _land_table(tables, name, folders.root, tenants),
        table_names,
    )
    return folders


def scan_tenant_table(
    spark: SparkSession,
    source: SourceLike,
    root: str | None = None,
    table: str = "application",
) -> DataFrame:
    """Land a table in per-tenant folders and read it back across all tenants."""
    return land_by_tenant(
        spark, source, root or create_scratch_folder(spark, "tenants"), [table]
    ).read_all(table)


def _land_table(
    tables: Source, name: str, root: StoragePath, tenants: list[str]
) -> None:
    if name in COMMON_TABLES:
        tables[name].write.parquet(str(table_path(root, name)))
        return
    partition_value = F.when(F.col("tenant").isin(tenants), F.col("tenant")).otherwise(
        QUARANTINE_FOLDER
    )
    staging = root.new_child("_landing")
    try:
        write_partitioned(
            _with_tenant(tables, name).withColumn("tenant", partition_value),
            "tenant",
            len(tenants),
            staging,
        )
        for tenant in [*tenants, QUARANTINE_FOLDER]:
            staged_path, target_path = staging / f"tenant={tenant}", table_path(
                root / tenant, name
            )
            if staged_path.exists():
                staged_path.move_to(target_path)
            else:
                tables[name].select(*get_declared_schema(name).names).filter(
                    F.lit(False)
                ).write.parquet(str(target_path))
    finally:
        staging.remove()


def _with_tenant(tables: Source, name: str) -> DataFrame:
    if name == "opening":
        return tables[name]
    parent, join_key = PARENT_LINKS[name]
    df = tables[name]
    parent_keys = select_parent_keys(name, _with_tenant(tables, parent), "tenant")
    return join_dimension(
        df, parent_keys, join_key, spread_by=row_position(df), how="left"
    ).select(*df.columns, "tenant")
