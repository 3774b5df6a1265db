"""Declared schemas for the applicant tracking tables. Timestamps are timezone-naive and represent UTC."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()
_AMOUNT = DoubleType()


class SchemaMismatchError(ValueError):
    """Raised when a stored table is missing columns from its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "opening": _build_schema(
        opening_id=_ID,
        status_id=_ID,
        confidential=_FLAG,
        bu_id=_ID,
        jl_id=_ID,
        cr_stream_id=_ID,
        hiring_manager_emp_id=_ID,
        coordinator_employee_id=_ID,
        employment_type=_TEXT,
        skill_family=_TEXT,
    ),
    "req_positions": _build_schema(
        pos_no=_ID,
        req_id=_ID,
        location_id=_ID,
        approved_status=_ID,
        archival_reason=_TEXT,
        application_id=_ID,
    ),
    "open_state_hist": _build_schema(
        opening_id=_ID, position_id=_ID, status_id=_ID, state_enter_date=_TIME
    ),
    "application": _build_schema(
        app_id=_ID,
        opening_id=_ID,
        applicant_id=_ID,
        source_id=_ID,
        status_id=_ID,
        step_id=_ID,
        app_meta_data=_TEXT,
        created_date=_TIME,
        last_status_change_date=_TIME,
        offer_released_date=_TIME,
        offer_acceptance_date=_TIME,
        joined_date=_TIME,
    ),
    "application_state_history": _build_schema(
        app_id=_ID, from_step=_ID, to_step=_ID, state_change_date=_TIME
    ),
    "application_exit": _build_schema(
        application_id=_ID, from_step=_ID, exit_code=_TEXT, exit_reason_category=_TEXT
    ),
    "evaluation": _build_schema(
        eval_id=_ID,
        application_id=_ID,
        associated_step_id=_ID,
        status_id=_ID,
        applicant_nps=_ID,
        eval_start_time=_TIME,
        eval_by_time=_TIME,
    ),
    "applicant_attributes": _build_schema(applicant_id=_ID, gender=_TEXT),
    "employee": _build_schema(employee_id=_ID, first_name=_TEXT, last_name=_TEXT),
    "offer_extracts": _build_schema(
        row_no=_ID,
        run_no=_ID,
        extract_no=_ID,
        apl_id=_ID,
        grade=_TEXT,
        annual_pay=_AMOUNT,
        bonus=_AMOUNT,
        notice_days=_TEXT,
        relocation=_TEXT,
        start_date=_TEXT,
        remarks=_TEXT,
    ),
    "row_updates": _build_schema(
        update_no=_ID,
        updated_at=_TIME,
        opening_id=_ID,
        pos_no=_ID,
        employee_id=_ID,
        applicant_id=_ID,
    ),
    # Code tables, one per kind, as stored in the tracking system's database.
    "status": _build_schema(status_id=_ID, status_name=_TEXT),
    "business_unit": _build_schema(bu_id=_ID, bu_name=_TEXT),
    "office_location": _build_schema(
        location_id=_ID, office=_TEXT, location_group=_TEXT
    ),
    "job_level": _build_schema(jl_id=_ID, jl_name=_TEXT),
    "career_stream": _build_schema(cr_stream_id=_ID, cr_stream_name=_TEXT),
    "applicant_source_details": _build_schema(
        applicant_source_id=_ID, applicant_source_title=_TEXT, app_source_cat_id=_ID
    ),
    "applicant_source_cat": _build_schema(
        app_source_cat_id=_ID, app_source_cat_name=_TEXT
    ),
    # Exports consolidate the same code tables into these two.
    "status_codes": _build_schema(status_id=_ID, status_name=_TEXT),
    "lookups": _build_schema(
        lookup_id=_ID,
        kind=_TEXT,
        lookup_name=_TEXT,
        location_group=_TEXT,
        category_id=_ID,
    ),
}

# In multi-tenant tables, an opening's tenant column determines the owner of the opening and all its child rows.
SHARED_OPENING_SCHEMA = StructType([*SCHEMAS["opening"], StructField("tenant", _TEXT)])

# Maps each code table to its ``kind`` value and source columns in ``lookups``, in declared schema order.
PACKED_CODE_TABLES = {
    "business_unit": ("business_unit", ["lookup_id", "lookup_name"]),
    "office_location": (
        "office_location",
        ["lookup_id", "lookup_name", "location_group"],
    ),
    "job_level": ("job_level", ["lookup_id", "lookup_name"]),
    "career_stream": ("career_stream", ["lookup_id", "lookup_name"]),
    "applicant_source_details": ("source", ["lookup_id", "lookup_name", "category_id"]),
    "applicant_source_cat": ("source_category", ["lookup_id", "lookup_name"]),
}

CODE_TABLES = ("status", "status_codes", "lookups", *PACKED_CODE_TABLES)


class ParentLink(NamedTuple):
    """The parent table that determines a row's tenant, and the child column used as the join key."""

    parent: str
    link: str


PARENT_LINKS = {
    "req_positions": ParentLink("opening", "req_id"),
    "open_state_hist": ParentLink("opening", "opening_id"),
    "application": ParentLink("opening", "opening_id"),
    "application_state_history": ParentLink("application", "app_id"),
    "application_exit": ParentLink("application", "application_id"),
    "evaluation": ParentLink("application", "application_id"),
    "offer_extracts": ParentLink("application", "apl_id"),
    "applicant_attributes": ParentLink("application", "applicant_id"),
}

# Tables that are not tenant-specific.
COMMON_TABLES = (*CODE_TABLES, "employee", "row_updates")

# Large tables whose first column is their primary key.
KEYED_TABLES = (
    "opening",
    "req_positions",
    "application",
    "evaluation",
    "employee",
    "offer_extracts",
    "row_updates",
)


def get_declared_schema(table: str) -> StructType:
    if table not in SCHEMAS:
        raise ValueError(f"No schema is declared for the table {table!r}")
    return SCHEMAS[table]


def require_columns(
    location: str, declared_schema: StructType, actual_columns: list[str]
) -> None:
    present = {name.lower() for name in actual_columns}
    missing = [name for name in declared_schema.names if name.lower() not in present]
    if missing:
        raise SchemaMismatchError(f"{location} lacks the declared columns {missing}")
