"""Handling of refresh requests from a scheduler or a message queue."""

import logging
import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts import CORE_MARTS, Mart
from hiremarts.names import is_safe_name, validate_identifier
from hiremarts.plans.batches import BATCH_SIZE, describe_batches, assign_batches
from hiremarts.plans.refresh import refresh_mart
from hiremarts.session import create_small_dataframe, run_concurrently
from hiremarts.sinks import Warehouse
from hiremarts.sources import SharedFolder, TenantSources
from hiremarts.storage import (
    StoragePath,
    create_scratch_folder,
    temporary_tables,
    write_partitioned,
)

log = logging.getLogger(__name__)

Request = Mapping[str, str]

# Request field names, spelled exactly as callers send them: the client ID, source tenant and target schema.
CLIENT_ID_KEY = "clientId"
SOURCE_SCHEMA_KEY = "scrSchemaName"
TARGET_SCHEMA_KEY = "dstSchemaName"

_OUTCOME_SCHEMA = (
    "request_no int, client_id string, schema_name string, job_status string, rows_loaded bigint, error string, "
    "time_taken double, completed_time string"
)


class Reply(NamedTuple):
    client_id: str | None
    schema_name: str | None
    job_status: str
    rows_loaded: int | None
    error: str | None
    time_taken: float | None
    # Unix epoch seconds, as a string.
    completed_time: str
    # On success, one status per batch of eligible keys, or a single status if there are no keys.
    message: list[Row] | None

    def as_message(self) -> dict[str, object]:
        """Serialize the reply using the callers' field names, omitting fields that do not apply."""
        common_fields = {
            "jobStatus": self.job_status,
            "clientId": self.client_id,
            "schemaName": self.schema_name,
            "completedTime": self.completed_time,
        }
        if self.error:
            return common_fields | {"error": self.error}
        batch_fields = (
            "batchNo",
            "jobStatus",
            "keyCount",
            "firstKey",
            "lastKey",
            "rowsLoaded",
        )
        batches = [
            dict(zip(batch_fields, batch, strict=True)) for batch in self.message
        ]
        return common_fields | {
            "timeTaken": self.time_taken,
            "rowsLoaded": self.rows_loaded,
            "message": batches,
        }


class Answers(NamedTuple):
    """The results of multiple requests. Either DataFrame can be read without computing the other."""

    # One row per request, with the fields of ``Reply``.
    replies: DataFrame
    # One row per ``message`` entry, prefixed with the request's 0-based index ``request_no`` and its ``client_id``.
    batches: DataFrame


class _MultiTenantBuild(NamedTuple):
    """A mart's rows and batched keys for multiple tenants."""

    rows: DataFrame
    keys: DataFrame


class RefreshService:
    """Refreshes marts on request, from one set of tenant sources into one warehouse.

    Each mart is loaded in a single operation. The batches in a reply are for reporting only: they summarize the keys
    in groups of ``batch_size`` and are computed against the target after the load.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: TenantSources,
        warehouse: Warehouse,
        marts: Mapping[str, Mart] = CORE_MARTS,
        batch_size: int = BATCH_SIZE,
    ):
        self.spark = spark
        self.sources = sources
        self.warehouse = warehouse
        self.marts = marts
        self.batch_size = batch_size

    def serve(self, job: str, request: Request) -> Reply:
        """Refresh the mart named ``job``. Errors are returned as a ``Failed`` reply rather than raised."""
        with temporary_tables():
            return Reply(*self.serve_all(job, [request]).first())

    def serve_all(self, job: str, requests: Sequence[Request]) -> DataFrame:
        """Process requests with ``answer_all`` and return one row per request, with the fields of ``Reply``."""
        return self.answer_all(job, requests).replies

    def answer_all(self, job: str, requests: Sequence[Request]) -> Answers:
        """Process requests concurrently. Requests for the same target schema run sequentially.

        A reply collects all its batch statuses into one row. For large tenants, read ``batches`` to avoid that
        aggregation. When requests share one mart build, its duration is included in each request's ``time_taken``.
        """
        status_folder = create_scratch_folder(self.spark, "replies")
        queues_by_target = defaultdict(list)
        for request_no, request in enumerate(requests):
            queues_by_target[str(request.get(TARGET_SCHEMA_KEY))].append(request_no)

        def handle_request(request_no: int) -> tuple:
            request = requests[request_no]
            start_time = time.monotonic() - build_seconds
            echoed_fields = [
                None if request.get(name) is None else str(request[name])
                for name in (CLIENT_ID_KEY, SOURCE_SCHEMA_KEY)
            ]
            try:
                with temporary_tables():
                    rows_loaded = self._refresh(
                        job,
                        request,
                        shared_build,
                        status_folder / f"request_no={request_no}",
                    )
            except Exception as error:
                log.error(
                    "The %s refresh for client %s failed: %s",
                    job,
                    request.get(CLIENT_ID_KEY),
                    error,
                )
                return (
                    request_no,
                    *echoed_fields,
                    "Failed",
                    None,
                    f"{type(error).__name__}: {error}",
                    None,
                    str(time.time()),
                )
            return (
                request_no,
                *echoed_fields,
                "Success",
                rows_loaded,
                None,
                time.monotonic() - start_time,
                str(time.time()),
            )

        with temporary_tables():
            build_start_time = time.monotonic()
            shared_build = self._build_once(job, requests)
            build_seconds = time.monotonic() - build_start_time
            outcomes_by_queue = run_concurrently(
                self.spark,
                lambda queue: list(map(handle_request, queue)),
                queues_by_target.values(),
            )
        outcomes = create_small_dataframe(
            self.spark,
            [outcome for queue in outcomes_by_queue for outcome in queue],
            _OUTCOME_SCHEMA,
        )
        batches = self._batch_statuses(outcomes, self.marts.get(job), status_folder)
        return Answers(_with_messages(outcomes, batches), batches)

    def _refresh(
        self,
        job: str,
        request: Request,
        shared_build: _MultiTenantBuild | None,
        batch_folder: StoragePath,
    ) -> int:
        tenant = validate_identifier(request.get(SOURCE_SCHEMA_KEY), "source")
        schema = validate_identifier(request.get(TARGET_SCHEMA_KEY), "target")
        if job not in self.marts:
            raise ValueError(f"There is no job {job!r}; choose from {list(self.marts)}")
        mart = self.marts[job]
        table = mart.table(self.warehouse, schema)
        if shared_build:
            rows_loaded = table.upsert(
                shared_build.rows.filter(F.col("tenant") == tenant)
            )
            batched_keys = shared_build.keys.filter(F.col("tenant") == tenant)
        else:
            tables = mart.fetch(self.spark, self.sources.source(tenant))
            ids = (
                F.col(mart.anchor)
                .try_cast(mart.schema[mart.anchor].dataType)
                .alias("ids")
            )
            keys = mart.eligible_keys(self.spark, tables).select(
                F.lit(tenant).alias("tenant"), ids
            )
            batched_keys = assign_batches(
                keys.dropna().distinct(), "tenant", self.batch_size
            )
            rows_loaded = refresh_mart(
                self.spark, mart, tables, self.warehouse, schema
            ).rows_loaded
        describe_batches(batched_keys, table.read().select(mart.anchor)).write.parquet(
            str(batch_folder)
        )
        return rows_loaded

    def _build_once(
        self, job: str, requests: Sequence[Request]
    ) -> _MultiTenantBuild | None:
        """Build a core mart once for all tenants with valid requests, if each would otherwise scan the same tables."""
        valid_requests = (
            request
            for request in requests
            if all(
                is_safe_name(request.get(name))
                for name in (SOURCE_SCHEMA_KEY, TARGET_SCHEMA_KEY)
            )
        )
        tenants = {request[SOURCE_SCHEMA_KEY] for request in valid_requests}
        shared_source = self.sources
        mart = self.marts.get(job)
        if (
            not isinstance(shared_source, SharedFolder)
            or mart not in CORE_MARTS.values()
            or len(tenants) < 2
        ):
            return None

        def partition_by_tenant(df: DataFrame) -> DataFrame:
            return write_partitioned(
                df,
                "tenant",
                len(tenants),
                create_scratch_folder(self.spark, "requests"),
            )

        try:
            filtered_source = shared_source.replacing(
                opening=shared_source["opening"].filter(F.col("tenant").isin(*tenants))
            )
            batched_keys = assign_batches(
                mart.keys(self.spark, filtered_source, ["tenant"]),
                "tenant",
                self.batch_size,
            )
            return _MultiTenantBuild(
                partition_by_tenant(mart.build(self.spark, filtered_source, "tenant")),
                partition_by_tenant(batched_keys),
            )
        except Exception as error:
            log.warning(
                "The common %s build failed, so each request will run on its own: %s",
                job,
                error,
            )
            return None

    def _batch_statuses(
        self, outcomes: DataFrame, mart: Mart | None, status_folder: StoragePath
    ) -> DataFrame:
        key_type = (
            mart.schema[mart.anchor].dataType.simpleString() if mart else "bigint"
        )
        batch_schema = f"batch_no long, key_count long, first_key {key_type}, last_key {key_type}, rows_loaded long, request_no int"
        batches = self.spark.read.schema(batch_schema).parquet(str(status_folder))
        successful_requests = outcomes.filter("error IS NULL").select(
            "request_no", "client_id"
        )
        # Broadcast the requests to avoid shuffling all of a tenant's batches into one task.
        successful_batches = batches.join(
            F.broadcast(successful_requests), "request_no"
        )
        # A request with no keys has no batches, so it gets one empty placeholder batch.
        empty_requests = successful_requests.join(
            batches.filter("batch_no = 1"), "request_no", "left_anti"
        )
        return successful_batches.unionByName(
            empty_requests, allowMissingColumns=True
        ).select(
            "request_no",
            "client_id",
            F.coalesce("batch_no", F.lit(1)).alias("batch_no"),
            F.lit("Success").alias("job_status"),
            F.zeroifnull("key_count").alias("key_count"),
            "first_key",
            "last_key",
            F.zeroifnull("rows_loaded").alias("rows_loaded"),
        )


def _with_messages(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    status = F.struct(*batches.drop("request_no", "client_id").columns)
    messages = batches.groupBy("request_no").agg(
        F.sort_array(F.collect_list(status)).alias("message")
    )
    return outcomes.join(messages, "request_no", "left").drop("request_no")
