"""Position mart: the owners, location and approval dates of each position."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.text import full_name
from hiremarts.functions.times import moment
from hiremarts.marts.declaration import Mart
from hiremarts.marts.eligibility import (
    active_openings,
    eligible_positions,
    positions_for_openings,
)
from hiremarts.marts.matches import Lookup, join_lookups, status_lookup
from hiremarts.marts.milestones import position_approvals, requisition_approvals
from hiremarts.marts.needs import position_needs
from hiremarts.operators.conform import Field
from hiremarts.sources import Source, SourceLike, open_source

REQUIRED_MATCHES = (
    "business_unit",
    "office_location",
    "job_level",
    "career_stream",
    "hiring_manager",
    "coordinator",
    "opening_status",
    "position_status",
)


def employee_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each employee's full name as displayed in the position mart."""
    employees = open_source(spark, source)["employee"]
    return employees.select(
        "employee_id", full_name("first_name", "last_name").alias("full_name")
    )


def matched_positions(
    spark: SparkSession, tables: Source, how: str = "inner"
) -> DataFrame:
    """Join eligible positions to their lookups. Opening lookups are joined once, before the fan-out to positions."""
    employees = employee_names(spark, tables)
    opening_lookups = [
        Lookup(
            "business_unit",
            tables.code_table("business_unit").toDF("bu_id", "org_unit_name"),
        ),
        Lookup("job_level", tables.code_table("job_level")),
        Lookup(
            "career_stream",
            tables.code_table("career_stream").toDF("cr_stream_id", "cs_name"),
        ),
        status_lookup(tables, "opening_status", "status_id", "req_current_step"),
        Lookup(
            "hiring_manager",
            employees.toDF("hiring_manager_emp_id", "hm_name"),
            grows=True,
        ),
        Lookup(
            "coordinator",
            employees.toDF("coordinator_employee_id", "ta_spoc_name"),
            grows=True,
        ),
    ]
    position_lookups = [
        Lookup(
            "office_location",
            tables.code_table("office_location").withColumnRenamed(
                "office", "location"
            ),
        ),
        status_lookup(tables, "position_status", "approved_status", "pos_current_step"),
    ]
    openings = join_lookups(
        active_openings(spark, tables), opening_lookups, tables["opening"], how
    )
    approvals = requisition_approvals(spark, tables).withColumnRenamed(
        "req_id", "opening_id"
    )
    positions = positions_for_openings(
        tables, openings.join(approvals, "opening_id", "left")
    )
    return join_lookups(positions, position_lookups, tables["req_positions"], how)


def _extract(spark: SparkSession, tables: Source) -> DataFrame:
    positions = matched_positions(spark, tables).join(
        position_approvals(spark, tables), ["req_id", "pos_no"], "left"
    )
    return positions.withColumnsRenamed(
        {
            "pos_no": "pid",
            "req_id": "rid",
            "req_approved_at": "req_approved_on",
            "pos_approved_at": "pos_approved_on",
            "archival_reason": "closure_reason",
        }
    )


POSITION = Mart(
    name="position",
    anchor="pid",
    # Output columns in order, each with its type and default for nulls.
    fields=(
        Field("pid", "int", 0),
        Field("rid", "int", 0),
        Field("org_unit_name", "str", ""),
        Field("location_group", "str", ""),
        Field("location", "str", ""),
        Field("employment_type", "str", ""),
        Field("jl_name", "str", ""),
        Field("cs_name", "str", ""),
        Field("skill_family", "str", ""),
        Field("hm_name", "str", ""),
        Field("ta_spoc_name", "str", ""),
        Field("req_approved_on", "date"),
        Field("pos_approved_on", "date"),
        Field("req_current_step", "str", ""),
        Field("pos_current_step", "str", ""),
        Field("closure_reason", "str"),
    ),
    keys=eligible_positions,
    extracts=(_extract,),
    premerged=True,
    needs=position_needs,
)


def position_mart(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per position of an active opening, with its business unit, location, owners and approval dates."""
    return POSITION.rows(spark, source)


def position_as_of(
    spark: SparkSession, source: SourceLike, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Build a point-in-time snapshot of the position mart just before ``cutoff``, for backfills.

    Statuses and approvals are reconstructed from the state history; the highest status ID breaks timestamp ties.
    Names and locations have no history, so their current values are used.
    """
    return POSITION.build(
        spark, with_statuses_as_of(open_source(spark, source), cutoff)
    )


def with_statuses_as_of(tables: Source, cutoff: datetime) -> Source:
    """Return the source with opening and position statuses and history as of ``cutoff``; unset statuses are null."""
    history = tables["open_state_hist"].filter(
        F.isnotnull("status_id") & (F.col("state_enter_date") < moment(cutoff))
    )
    statuses = history.groupBy("opening_id", "position_id").agg(
        F.max(F.struct("state_enter_date", "status_id"))["status_id"].alias("status_id")
    )
    opening_statuses = statuses.filter(
        F.col("position_id") == tables.codes.whole_opening_position
    ).drop("position_id")
    position_statuses = statuses.toDF("req_id", "pos_no", "approved_status")
    return tables.replacing(
        opening=tables["opening"]
        .drop("status_id")
        .join(opening_statuses, "opening_id", "left"),
        req_positions=tables["req_positions"]
        .drop("approved_status")
        .join(position_statuses, ["pos_no", "req_id"], "left"),
        open_state_hist=history,
    )
