"""Incremental refreshes from source changes since the last run, and tracking of the changes a refresh makes."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.times import moment
from hiremarts.marts import NPS, POSITION, QUALIFIED_APLS, REJECTED_APLS, Mart
from hiremarts.marts.eligibility import (
    applications_for_openings,
    positions_for_openings,
)
from hiremarts.names import validate_identifier
from hiremarts.operators.joins import filter_by_keys
from hiremarts.operators.key_sets import KeySet, any_of
from hiremarts.operators.keyed import classify_changes, union_by_name
from hiremarts.operators.skew import materialize_if_large
from hiremarts.plans.refresh import (
    DEFAULT_SCHEMA,
    TargetLike,
    open_warehouse,
    refresh_and_read,
)
from hiremarts.sinks import Warehouse
from hiremarts.sources import Source, SourceLike, open_source
from hiremarts.storage import materialize

DEFAULT_LAST_RUN = datetime(2025, 10, 1)

# Maps each detail table to its join keys: (column in the application table, column in the detail table).
_APPLICATION_JOIN_KEYS = {
    "application_state_history": ("app_id", "app_id"),
    "application_exit": ("app_id", "application_id"),
    "evaluation": ("app_id", "application_id"),
    "req_positions": ("app_id", "application_id"),
    "applicant_attributes": ("applicant_id", "applicant_id"),
    "opening": ("opening_id", "opening_id"),
    "open_state_hist": ("opening_id", "opening_id"),
}
_FUNNEL_DETAIL_TABLES = tuple(
    name for name in _APPLICATION_JOIN_KEYS if name != "application_exit"
)


def touched_applications(
    spark: SparkSession, source: SourceLike, since: datetime = DEFAULT_LAST_RUN
) -> DataFrame:
    """Return the IDs of applications that changed at or after ``since``.

    Checks the timestamps of the application, its step changes and evaluations, and its opening's state history.
    """
    tables = open_source(spark, source)
    timestamp_columns = (
        "created_date",
        "last_status_change_date",
        "offer_released_date",
        "offer_acceptance_date",
        "joined_date",
    )
    is_opening_level = F.col("position_id") == tables.codes.whole_opening_position
    opening_state_changes = _filter_changed_since(
        tables["open_state_hist"], since, "state_enter_date"
    ).filter(is_opening_level)
    evaluations = _filter_changed_since(
        tables["evaluation"], since, "eval_start_time", "eval_by_time"
    )
    change_dfs = [
        _filter_changed_since(tables["application"], since, *timestamp_columns),
        _filter_changed_since(
            tables["application_state_history"], since, "state_change_date"
        ),
        evaluations.withColumnRenamed("application_id", "app_id"),
        applications_for_openings(
            tables, opening_state_changes.select("opening_id").distinct()
        ),
    ]
    changed_keys = union_by_name(df.select("app_id") for df in change_dfs).distinct()
    return (
        tables["application"].select("app_id").join(changed_keys, "app_id", "left_semi")
    )


def touched_positions(
    spark: SparkSession, source: SourceLike, since: datetime = DEFAULT_LAST_RUN
) -> DataFrame:
    """Return the keys of positions that changed at or after ``since``.

    A change is an update to the position, its opening or the opening's owners, or a state change of the opening.
    """
    tables = open_source(spark, source)
    updates = _filter_changed_since(tables["row_updates"], since, "updated_at")
    updated_employees = updates.select("employee_id").distinct()
    openings_with_updated_owner = filter_by_keys(
        _get_opening_owners(tables["opening"]),
        updated_employees,
        "employee_id",
        "opening_id",
    )
    change_dfs = (
        updates,
        openings_with_updated_owner,
        _filter_changed_since(tables["open_state_hist"], since, "state_enter_date"),
    )
    changed_openings = union_by_name(
        df.select("opening_id") for df in change_dfs
    ).distinct()
    changed_keys = union_by_name(
        df.select("pos_no")
        for df in (updates, positions_for_openings(tables, changed_openings))
    ).distinct()
    return (
        tables["req_positions"]
        .select("pos_no")
        .join(changed_keys, "pos_no", "left_semi")
    )


def filter_source_by_applications(
    tables: Source,
    keys: DataFrame,
    detail_tables: Sequence[str] = _FUNNEL_DETAIL_TABLES,
) -> Source:
    """Filter the application table and ``detail_tables`` to the given applications, so only their rows are aggregated."""
    application_keys = KeySet(keys)
    applications = application_keys.narrow(tables["application"], "app_id")
    foreign_keys = materialize(applications.select("opening_id", "applicant_id"))

    @cache
    def get_key_set(column: str) -> KeySet:
        return (
            application_keys
            if column == "app_id"
            else KeySet(foreign_keys.select(column))
        )

    def filter_table(name: str) -> DataFrame:
        application_column, detail_column = _APPLICATION_JOIN_KEYS[name]
        return get_key_set(application_column).narrow(tables[name], detail_column)

    return tables.replacing(
        application=applications, **{name: filter_table(name) for name in detail_tables}
    )


def filter_source_by_positions(tables: Source, keys: DataFrame) -> Source:
    """Filter the source to the rows that the position mart needs for the given positions."""
    positions = materialize(KeySet(keys).narrow(tables["req_positions"], "pos_no"))
    opening_keys = KeySet(positions.select("req_id"))
    openings = materialize_if_large(
        opening_keys.narrow(tables["opening"], "opening_id")
    )
    return tables.replacing(
        req_positions=positions,
        opening=openings,
        open_state_hist=opening_keys.narrow(tables["open_state_hist"], "opening_id"),
        employee=KeySet(_get_opening_owners(openings).select("employee_id")).narrow(
            tables["employee"], "employee_id"
        ),
    )


def refresh_changed_keys(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    last_run: datetime = DEFAULT_LAST_RUN,
) -> DataFrame:
    """Refresh the funnel mart only for applications changed since ``last_run``, and return the stored table.

    Changed rows are rebuilt from their full history. All other stored rows are left unchanged.
    """
    validate_identifier(schema, "target")
    tables = open_source(spark, source)
    filtered_source = filter_source_by_applications(
        tables, materialize(touched_applications(spark, tables, last_run))
    )
    return refresh_and_read(spark, QUALIFIED_APLS, filtered_source, target, schema)


def refresh_touched_feedback(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    last_run: datetime = DEFAULT_LAST_RUN,
) -> DataFrame:
    """Refresh the feedback mart only for applications changed since ``last_run``, and return the stored table.

    Updating an opening, such as making it public, also marks its applications as changed. Ratings have no timestamp,
    so a rating added without any other change is not picked up until the next full refresh.
    """
    return _refresh_incrementally(
        spark, NPS, "evaluation", source, target, schema, last_run
    )


def refresh_touched_rejections(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    last_run: datetime = DEFAULT_LAST_RUN,
) -> DataFrame:
    """Refresh the rejections mart only for applications changed since ``last_run``, and return the stored table.

    Updating an opening, such as making it public, also marks its applications as changed. Exit records have no
    timestamp, so an exit corrected without any other change is not picked up until the next full refresh.
    """
    return _refresh_incrementally(
        spark, REJECTED_APLS, "application_exit", source, target, schema, last_run
    )


def refresh_touched_positions(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    last_run: datetime = DEFAULT_LAST_RUN,
) -> DataFrame:
    """Refresh the position mart only for positions changed since ``last_run``, and return the stored table.

    ``refreshed`` flags the rows written by this run. All other rows keep their values, even if stale.
    """
    table = POSITION.table(open_warehouse(spark, target), schema)
    tables = open_source(spark, source)
    filtered_source = filter_source_by_positions(
        tables, touched_positions(spark, tables, last_run)
    )
    batch = materialize(POSITION.build(spark, filtered_source))
    table.upsert(batch)
    flagged_df = table.read().join(
        batch.select("pid", F.lit(True).alias("refreshed")), "pid", "left"
    )
    return flagged_df.withColumn("refreshed", F.isnotnull("refreshed"))


def refresh_with_changes(
    spark: SparkSession,
    mart: Mart,
    source: SourceLike,
    warehouse: Warehouse,
    schema: str,
) -> DataFrame:
    """Refresh a mart and return the stored table with each row's ``change_kind``.

    A row is ``inserted``, ``updated`` or ``unchanged``, or ``retained`` if this run did not produce it.
    """
    table = mart.table(warehouse, schema)
    batch = materialize(mart.build(spark, mart.fetch(spark, source)))
    changes = materialize(classify_changes(table.read(), batch, [mart.anchor]))
    table.upsert(batch)
    return (
        table.read()
        .join(changes, mart.anchor)
        .select(*mart.schema.names, "change_kind")
    )


def _refresh_incrementally(
    spark: SparkSession,
    mart: Mart,
    detail_table: str,
    source: SourceLike,
    target: TargetLike,
    schema: str,
    since: datetime,
) -> DataFrame:
    """Incrementally refresh a mart built from applications, their openings and one ``detail_table``."""
    validate_identifier(schema, "target")
    tables = open_source(spark, source)
    updated_openings = (
        _filter_changed_since(tables["row_updates"], since, "updated_at")
        .select("opening_id")
        .distinct()
    )
    changed_keys = touched_applications(spark, tables, since).union(
        applications_for_openings(tables, updated_openings).select("app_id")
    )
    filtered_source = filter_source_by_applications(
        tables, materialize(changed_keys), ["opening", detail_table]
    )
    return refresh_and_read(spark, mart, filtered_source, target, schema)


def _filter_changed_since(
    df: DataFrame, since: datetime, *timestamp_columns: str
) -> DataFrame:
    return df.filter(
        any_of([F.col(column) >= moment(since) for column in timestamp_columns])
    )


def _get_opening_owners(openings: DataFrame) -> DataFrame:
    owner_ids = F.array("hiring_manager_emp_id", "coordinator_employee_id")
    return openings.select("opening_id", F.explode(owner_ids).alias("employee_id"))
