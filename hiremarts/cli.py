"""Command-line interface. See ``python -m hiremarts --help``."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from hiremarts import catalog, streaming
from hiremarts.jdbc import Database
from hiremarts.marts import CORE_MARTS
from hiremarts.plans import (
    RefreshService,
    purge_confidential,
    refresh_all_tenants,
    with_tenant_marts,
)
from hiremarts.session import build_session
from hiremarts.sinks import DatabaseWarehouse, ParquetWarehouse, Warehouse
from hiremarts.sources import SharedFolder, TenantFolders, TenantSchemas, TenantSources

# Maps each live table to (factory function, streaming input tables, whether it also needs static tables).
LIVE_TABLES = {
    "nps": (streaming.live_nps, ["evaluation"], True),
    "rejections": (streaming.live_rejections, ["application_exit"], True),
    "position_approvals": (
        streaming.live_position_approvals,
        ["open_state_hist"],
        False,
    ),
    "current_steps": (
        streaming.live_current_steps,
        ["application_state_history"],
        False,
    ),
    "daily_transitions": (
        streaming.live_daily_transitions,
        ["application_state_history"],
        False,
    ),
    "sliding_nps": (streaming.live_sliding_nps, ["evaluation"], True),
    "follow_ups": (
        streaming.live_follow_ups,
        ["application_state_history", "evaluation"],
        False,
    ),
    "opening_sessions": (
        streaming.live_opening_sessions,
        ["application_state_history"],
        True,
    ),
    "stalled_applications": (
        streaming.live_stalled_applications,
        ["application_state_history"],
        False,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hiremarts").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hiremarts", description="Recruiting marts, reports and audits on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("mart", choices=CORE_MARTS)
    refresh.add_argument("--client-id", help="echoed in the reply")
    for tenant_parser in (refresh, add_command("purge", _purge)):
        tenant_parser.add_argument(
            "--source", required=True, help="Parquet folder or JDBC URL"
        )
        tenant_parser.add_argument("--tenant", required=True)
        tenant_parser.add_argument(
            "--tenant-folders",
            action="store_true",
            help="the source has one folder per tenant",
        )
        tenant_parser.add_argument(
            "--target", required=True, help="Parquet folder or JDBC URL"
        )
        tenant_parser.add_argument(
            "--schema", help="target schema; by default the tenant's name"
        )
        tenant_parser.add_argument(
            "--source-properties", type=Path, help="JSON file of JDBC properties"
        )
        tenant_parser.add_argument(
            "--target-properties", type=Path, help="JSON file of JDBC properties"
        )

    refresh_all = add_command("refresh-all", _refresh_all)
    refresh_all.add_argument(
        "--source", required=True, help="Parquet folder that all tenants share"
    )
    refresh_all.add_argument("--target", required=True, help="Parquet folder")
    refresh_all.add_argument(
        "--run-id", help="give the same id again to resume a run that stopped"
    )

    run = add_command("run", _run)
    run.add_argument("job", choices=catalog.jobs(), metavar="job")
    run.add_argument(
        "--source", required=True, help="Parquet folder that all tenants share"
    )
    run.add_argument(
        "--marts",
        help="target of refresh-all, to read stored marts instead of building them",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )

    stream = add_command("stream", _stream)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--feeds",
        required=True,
        help="folder with a subfolder of arriving files per streamed table",
    )
    stream.add_argument("--source", help="Parquet folder of the static tables")
    stream.add_argument("--target", required=True, help="Parquet folder")
    stream.add_argument("--schema", default="live")
    stream.add_argument(
        "--every",
        help="batch interval such as '1 minute'; without it, catch up and stop",
    )
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs that 'run' takes."""
    for name, job in catalog.jobs().items():
        print(f"{name:33} {job.__doc__.splitlines()[0]}")


def _refresh(arguments: argparse.Namespace) -> int:
    """Refresh one tenant's mart and print the reply as JSON."""
    spark = build_session(arguments.master)
    request = {
        "clientId": arguments.client_id,
        "scrSchemaName": arguments.tenant,
        "dstSchemaName": (
            arguments.tenant if arguments.schema is None else arguments.schema
        ),
    }
    service = RefreshService(
        spark, _sources(spark, arguments), _create_warehouse(spark, arguments)
    )
    reply = service.serve(arguments.mart, request)
    print(json.dumps(reply.as_message()))
    return 1 if reply.error else 0


def _purge(arguments: argparse.Namespace) -> None:
    """Delete rows of confidential openings from one tenant's candidate marts, and print the counts as JSON."""
    spark = build_session(arguments.master)
    source = _sources(spark, arguments).source(arguments.tenant)
    schema = arguments.tenant if arguments.schema is None else arguments.schema
    print(
        json.dumps(
            purge_confidential(
                spark, source, _create_warehouse(spark, arguments), schema
            )
        )
    )


def _refresh_all(arguments: argparse.Namespace) -> None:
    """Refresh all four marts for every tenant and print a summary as JSON lines."""
    report = refresh_all_tenants(
        build_session(arguments.master),
        arguments.source,
        arguments.target,
        arguments.run_id,
    )
    for row in report.orderBy("tenant", "mart").collect():
        print(json.dumps(row.asDict()))


def _run(arguments: argparse.Namespace) -> None:
    """Run a report, audit, model or other job."""
    job = catalog.jobs()[arguments.job]
    parameters = catalog.parse_parameters(job, arguments.set)
    spark = build_session(arguments.master)
    source = SharedFolder(spark, arguments.source)
    if arguments.marts:
        source = with_tenant_marts(source, ParquetWarehouse(spark, arguments.marts))
    result = job(spark, source, **parameters)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _stream(arguments: argparse.Namespace) -> None:
    """Incrementally update a stored table as new files arrive."""
    create_live_table, input_tables, needs_source = LIVE_TABLES[arguments.table]
    if needs_source and not arguments.source:
        raise ValueError(f"The live table {arguments.table} needs --source")
    spark = build_session(arguments.master)
    feeds = [
        streaming.read_feed(spark, f"{arguments.feeds}/{table}", table)
        for table in input_tables
    ]
    static_sources = [arguments.source] if needs_source else []
    live_table = create_live_table(
        *feeds,
        *static_sources,
        ParquetWarehouse(spark, arguments.target),
        arguments.schema,
    )
    if arguments.every:
        live_table.start(processingTime=arguments.every).awaitTermination()
    else:
        live_table.catch_up()


def _sources(spark: SparkSession, arguments: argparse.Namespace) -> TenantSources:
    if arguments.source.startswith("jdbc:"):
        return TenantSchemas(
            spark, _create_database(arguments.source, arguments.source_properties)
        )
    return (TenantFolders if arguments.tenant_folders else SharedFolder)(
        spark, arguments.source
    )


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.target.startswith("jdbc:"):
        return DatabaseWarehouse(
            spark, _create_database(arguments.target, arguments.target_properties)
        )
    return ParquetWarehouse(spark, arguments.target)


def _create_database(url: str, properties_path: Path | None) -> Database:
    return Database(
        url, json.loads(properties_path.read_text()) if properties_path else {}
    )
