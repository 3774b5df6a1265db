"""Resumable multi-tenant refresh that loads each tenant into its own schema.

Each mart is built for all pending tenants in one Spark job, so the source is read once regardless of the
number of tenants, and the candidate marts share one join of applications and openings.
The output is partitioned by tenant on write, then published per tenant.
"""

import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts import CANDIDATE_MARTS, CORE_MARTS, Mart, sharing_applications
from hiremarts.names import validate_identifier
from hiremarts.operators.joins import broadcast_if_small
from hiremarts.operators.keyed import union_by_name
from hiremarts.plans.refresh import open_warehouse
from hiremarts.session import create_small_dataframe, run_concurrently
from hiremarts.sinks import ParquetWarehouse
from hiremarts.sources import Source, SourceLike, list_tenants, open_source

log = logging.getLogger(__name__)


class RunLedger:
    """Persists a run's progress: its attempts, and the attempt that completed each mart in each schema."""

    def __init__(self, warehouse: ParquetWarehouse, run_id: str):
        # The hyphen prevents this folder from colliding with any schema name.
        self._folder = (
            warehouse.root / "run-ledger" / validate_identifier(run_id, "run")
        )

    def begin_attempt(self) -> int:
        attempt = 1 + sum(
            name.startswith("attempt-") for name in self._folder.child_names()
        )
        (self._folder / f"attempt-{attempt}").create()
        return attempt

    def record(self, mart: Mart, schema: str, attempt: int) -> None:
        (self._folder / mart.name / f"{schema}.{attempt}.done").create()

    def finished(self, mart: Mart) -> dict[str, int]:
        """Map each schema where the mart is complete to the attempt that completed it."""
        markers = (
            name.split(".")
            for name in (self._folder / mart.name).child_names()
            if name.endswith(".done")
        )
        return {schema: int(attempt) for schema, attempt, _ in markers}


def refresh_tenants(
    spark: SparkSession,
    marts: Collection[Mart],
    source: SourceLike,
    warehouse: ParquetWarehouse,
    run_id: str | None = None,
    schemas: Mapping[str, str] | None = None,
) -> list[str]:
    """Refresh marts for multiple tenants and return the names of their target schemas.

    ``schemas`` maps tenants to schemas. By default, every tenant with a safe name gets a schema of that name.
    Rows are routed by their opening, so a mart's extract must keep the opening's columns, as the core marts do.

    To resume after a failure, call again with the same ``run_id``; completed work is skipped. A schema is marked
    complete only after its mart is published, so at worst one idempotent upsert is repeated.
    """
    ledger = RunLedger(warehouse, run_id or f"run_{uuid.uuid4().hex}")
    tables = open_source(spark, source)
    if schemas is None:
        schemas = {tenant: tenant for tenant in list_tenants(tables)}
    target_schemas = list(
        dict.fromkeys(
            validate_identifier(schema, "target") for schema in schemas.values()
        )
    )
    attempt = ledger.begin_attempt()

    def mark_complete(mart: Mart, schema: str, rows_loaded: int) -> None:
        ledger.record(mart, schema, attempt)
        log.info(
            "Refreshed %s.%s with %d rows in attempt %d",
            schema,
            mart.name,
            rows_loaded,
            attempt,
        )

    completed_by_mart = {mart.name: ledger.finished(mart) for mart in marts}
    pending_by_mart = {
        name: [schema for schema in target_schemas if schema not in completed]
        for name, completed in completed_by_mart.items()
    }
    pending_schemas = set(chain.from_iterable(pending_by_mart.values()))
    tenant_schema_pairs = [
        (tenant, schema)
        for tenant, schema in schemas.items()
        if schema in pending_schemas
    ]
    routes = create_small_dataframe(
        spark, tenant_schema_pairs, "tenant string, target string"
    )
    routed_source = tables.replacing(
        opening=tables["opening"].join(broadcast_if_small(routes), "tenant")
    )

    def build_and_upsert(source: Source, mart: Mart) -> None:
        pending_df = mart.build(spark, source, "target").filter(
            ~F.col("target").isin(list(completed_by_mart[mart.name]))
        )
        warehouse.upsert_by_schema(
            pending_df,
            "target",
            pending_by_mart[mart.name],
            mart.name,
            [mart.anchor],
            partial(mark_complete, mart),
        )

    def refresh_group(group: list[Mart]) -> None:
        source = (
            sharing_applications(spark, routed_source)
            if len(group) > 1
            else routed_source
        )
        run_concurrently(spark, partial(build_and_upsert, source), group)

    pending_marts = [mart for mart in marts if pending_by_mart[mart.name]]
    standalone_groups = [
        [mart] for mart in pending_marts if mart not in CANDIDATE_MARTS
    ]
    run_concurrently(
        spark,
        refresh_group,
        [
            [mart for mart in pending_marts if mart in CANDIDATE_MARTS],
            *standalone_groups,
        ],
    )
    return target_schemas


def read_tenant_marts(
    mart: Mart, warehouse: ParquetWarehouse, tenants: Sequence[str]
) -> DataFrame:
    """Read one stored mart across tenants, with a leading ``tenant`` column naming the schema each row came from."""
    return warehouse.read_by_schema(
        "tenant", tenants, mart.name, mart.schema, [mart.anchor]
    )


def with_tenant_marts(tables: Source, warehouse: ParquetWarehouse) -> Source:
    """Attach every tenant's stored core marts to the source for use in reports. All of them must exist."""
    tenants = list_tenants(tables)
    stored_marts = {
        name: read_tenant_marts(mart, warehouse, tenants)
        for name, mart in CORE_MARTS.items()
    }
    return tables.with_stored_marts(**stored_marts)


def refresh_all_tenants(
    spark: SparkSession,
    source: SourceLike,
    target: ParquetWarehouse | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the nightly refresh of all four marts for every tenant, and return summary statistics per stored mart."""
    warehouse = open_warehouse(spark, target)
    tenants = refresh_tenants(spark, CORE_MARTS.values(), source, warehouse, run_id)
    stored_marts = (
        read_tenant_marts(mart, warehouse, tenants).select(
            "tenant",
            F.lit(mart.name).alias("mart"),
            "rid",
            F.col(mart.anchor).alias("key"),
        )
        for mart in CORE_MARTS.values()
    )
    # Add a null-key placeholder row per tenant and mart so that empty marts still appear in the report.
    placeholders = create_small_dataframe(
        spark, list(product(tenants, CORE_MARTS)), "tenant string, mart string"
    )
    by_mart = union_by_name([*stored_marts, placeholders]).groupBy("tenant", "mart")
    return by_mart.agg(
        F.count("key").alias("row_count"),
        F.count_distinct("rid").alias("opening_count"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )
