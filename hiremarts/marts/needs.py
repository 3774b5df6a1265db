"""Column pruning and predicate pushdown for the core marts, so relational sources filter ineligible rows in the database.

The predicates are only an optimization. Each mart still applies its own eligibility filter to its input.
"""

from hiremarts.codes import Codes
from hiremarts.sources import Need
from hiremarts.sources.schemas import get_declared_schema

_IS_PUBLIC = "{opening}.confidential = FALSE"
_JOIN_TABLES = "{schema}.application a, {schema}.opening o"
# When many applications can share a join key, Derby runs the subquery once per row, so a hash join would do a full
# table scan each time. These hints force key lookups instead. Other databases treat them as comments.
_NESTED_LOOP_JOIN_TABLES = f"--DERBY-PROPERTIES joinOrder=FIXED\n{_JOIN_TABLES} --DERBY-PROPERTIES joinStrategy=NESTEDLOOP\n"


def feedback_needs(codes: Codes) -> dict[str, Need]:
    predicate = _reportable_predicate(codes)
    evaluation_cols = (
        "eval_id",
        "application_id",
        "associated_step_id",
        "applicant_nps",
        "eval_by_time",
    )
    return {
        "opening": Need(
            ("opening_id", "status_id", "confidential"), predicate.format(opening="own")
        ),
        "application": Need(
            ("app_id", "opening_id"), _opening_exists_predicate(predicate)
        ),
        "evaluation": Need(
            evaluation_cols, _application_exists_predicate(predicate, "application_id")
        ),
    }


def position_needs(codes: Codes) -> dict[str, Need]:
    predicate = _active_predicate(codes)
    is_approval = f"own.status_id = {codes.approved_status:d}"
    return {
        "opening": Need(
            _columns_except("opening", but="confidential"),
            predicate.format(opening="own"),
        ),
        "req_positions": Need(
            _columns_except("req_positions", but="application_id"),
            _opening_exists_predicate(predicate, "req_id"),
        ),
        "open_state_hist": Need(
            _columns_except("open_state_hist"),
            f"{is_approval} AND {_opening_exists_predicate(predicate)}",
        ),
    }


def funnel_needs(codes: Codes) -> dict[str, Need]:
    predicate = _reportable_predicate(codes)
    is_qualifying = f"own.from_step = {codes.applied_step:d} AND own.to_step = {codes.qualified_step:d}"
    is_approval = f"own.status_id = {codes.approved_status:d} AND own.position_id = {codes.whole_opening_position:d}"
    evaluation_cols = (
        "eval_id",
        "application_id",
        "status_id",
        "eval_start_time",
        "eval_by_time",
    )
    return {
        "opening": Need(
            ("opening_id", "status_id", "confidential"), predicate.format(opening="own")
        ),
        "application": Need(
            _columns_except("application"), _opening_exists_predicate(predicate)
        ),
        "evaluation": Need(
            evaluation_cols, _application_exists_predicate(predicate, "application_id")
        ),
        "req_positions": Need(
            ("pos_no", "application_id"),
            _application_exists_predicate(predicate, "application_id"),
        ),
        "application_state_history": Need(
            _columns_except("application_state_history"),
            f"{is_qualifying} AND {_application_exists_predicate(predicate, 'app_id')}",
        ),
        "applicant_attributes": Need(
            ("applicant_id", "gender"),
            _application_exists_predicate(predicate, "applicant_id", "applicant_id"),
        ),
        "open_state_hist": Need(
            _columns_except("open_state_hist"),
            f"{is_approval} AND {_application_exists_predicate(predicate, 'opening_id', 'opening_id')}",
        ),
    }


def rejection_needs(codes: Codes) -> dict[str, Need]:
    predicate = (
        f"{_IS_PUBLIC} AND {{application}}.status_id = {codes.rejected_status:d}"
    )
    return {
        "opening": Need(
            ("opening_id", "confidential"), _IS_PUBLIC.format(opening="own")
        ),
        "application": Need(
            ("app_id", "opening_id", "status_id", "last_status_change_date"),
            _opening_exists_predicate(predicate),
        ),
        "application_exit": Need(
            _columns_except("application_exit"),
            _application_exists_predicate(predicate, "application_id"),
        ),
    }


def _active_predicate(codes: Codes) -> str:
    return f"{{opening}}.status_id IN ({', '.join(f'{status:d}' for status in codes.active_statuses)})"


def _reportable_predicate(codes: Codes) -> str:
    return f"{_active_predicate(codes)} AND {_IS_PUBLIC}"


def _opening_exists_predicate(predicate: str, join_key: str = "opening_id") -> str:
    condition = predicate.format(opening="o", application="own")
    return f"EXISTS (SELECT 1 FROM {{schema}}.opening o WHERE o.opening_id = own.{join_key} AND {condition})"


def _application_exists_predicate(
    predicate: str, join_key: str, application_key: str = "app_id"
) -> str:
    from_clause = (
        _JOIN_TABLES if application_key == "app_id" else _NESTED_LOOP_JOIN_TABLES
    )
    return (
        f"EXISTS (SELECT 1 FROM {from_clause} WHERE o.opening_id = a.opening_id "
        f"AND a.{application_key} = own.{join_key} AND {predicate.format(opening='o', application='a')})"
    )


def _columns_except(table: str, but: str | None = None) -> list[str]:
    return [name for name in get_declared_schema(table).names if name != but]
