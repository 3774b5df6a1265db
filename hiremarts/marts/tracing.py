"""Debugging views that apply one mart rule at a time, to trace an unexpected value back to its inputs.

They reuse the marts' own transformations, and most include all source rows regardless of eligibility.
"""

from pyspark.sql import DataFrame, SparkSession

from hiremarts.functions import times
from hiremarts.functions.numbers import clamp_at_zero
from hiremarts.marts import eligibility, milestones, nps
from hiremarts.marts.last_step import with_last_step_id
from hiremarts.marts.matches import join_lookups, status_lookup
from hiremarts.marts.offers import OFFERS
from hiremarts.marts.position import matched_positions
from hiremarts.marts.qualified_apls import QUALIFIED_APLS, source_lookups
from hiremarts.marts.rejected_apls import REJECTED_APLS, exits_with_step_names
from hiremarts.operators.conform import conform
from hiremarts.operators.joins import join_dimension, filter_by_keys
from hiremarts.operators.keyed import union_by_name
from hiremarts.sources import SourceLike, open_source

# Feedback


def evaluation_parents(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the parent application, opening and tenant that make each evaluation eligible."""
    return eligibility.reportable_evaluations(spark, source).select(
        "eval_id", "application_id", "opening_id", "tenant"
    )


def feedback_flags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag whether each evaluation's rating counts as filled in."""
    return open_source(spark, source)["evaluation"].select(
        "eval_id", "applicant_nps", nps.is_filled().alias("filled")
    )


def feedback_days(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each evaluation's feedback submission date, if any."""
    evaluations = open_source(spark, source)["evaluation"]
    return evaluations.select(
        "eval_id", "applicant_nps", nps.submitted_on().alias("submitted_on")
    )


def feedback_before_defaults(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the feedback mart's declared columns before null ratings default to 0."""
    return nps.NPS.merged(spark, source).select(*nps.NPS.schema.names)


# Positions


def seat_organisation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the business unit, office, job level and career stream IDs and names for each position in the mart."""
    return matched_positions(spark, open_source(spark, source)).select(
        "pos_no",
        "bu_id",
        "org_unit_name",
        "location_id",
        "location",
        "jl_id",
        "jl_name",
        "cr_stream_id",
        "cs_name",
    )


def seat_roles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the hiring manager, coordinator and statuses of each position in the mart; IDs disambiguate names."""
    return matched_positions(spark, open_source(spark, source)).select(
        "pos_no",
        "hiring_manager_emp_id",
        "hm_name",
        "coordinator_employee_id",
        "ta_spoc_name",
        "req_current_step",
        "pos_current_step",
    )


def seat_approvals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each position's first approval, which must match on both opening ID and position number."""
    tables = open_source(spark, source)
    positions = tables["req_positions"].join(
        milestones.position_approvals(spark, tables), ["req_id", "pos_no"], "left"
    )
    return positions.select("pos_no", "req_id", "pos_approved_at")


# Funnel


def sorted_funnel_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the funnel mart's eligible keys in ascending order."""
    return eligibility.eligible_applications(spark, source).orderBy("ids")


def application_sources(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the source and source category names for applications that match both lookups."""
    tables = open_source(spark, source)
    matched = join_lookups(
        tables["application"], source_lookups(tables), tables["application"]
    )
    return matched.select("app_id", "source_id", "src", "src_cat")


def metadata_last_steps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Parse the last step ID from each application's metadata, known step or not; null if missing or non-numeric."""
    return with_last_step_id(open_source(spark, source)["application"]).select(
        "app_id", "last_step_id"
    )


def named_last_steps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the applications whose metadata references a known last step."""
    tables = open_source(spark, source)
    step_lookup = status_lookup(tables, "last_step", "last_step_id", "last_step_name")
    matched = join_lookups(
        with_last_step_id(tables["application"]), [step_lookup], tables["application"]
    )
    return matched.select("app_id", "last_step_id", "last_step_name")


def application_seats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application with its assigned position, or null if it has none."""
    tables = open_source(spark, source)
    return (
        tables["application"]
        .select("app_id")
        .join(milestones.held_positions(spark, tables), "app_id", "left")
    )


def application_pids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application's ``pid`` as in the funnel mart, defaulting to 0 if no position is assigned."""
    return application_seats(spark, source).fillna({"pid": 0})


def application_approvals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the first opening-level approval time for each application, or null if there is none."""
    return milestones.application_milestones(spark, source).select(
        "app_id", "approved_at"
    )


def first_evaluations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group evaluations by application ID and return the earliest start time of a scheduled or completed one."""
    return milestones.evaluation_spans(open_source(spark, source)).select(
        "app_id", "first_eval_at"
    )


def get_last_evaluation_times(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group evaluations by application ID and return the latest end time, regardless of status."""
    return milestones.evaluation_spans(open_source(spark, source)).select(
        "app_id", "last_eval_at"
    )


def get_evaluation_periods(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the evaluation period of each application that has evaluations."""
    tables = open_source(spark, source)
    return (
        tables["application"]
        .select("app_id", "created_date")
        .join(milestones.evaluation_spans(tables), "app_id")
    )


def get_stage_timestamps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the eight timestamps used to compute the six stage durations in each funnel mart row."""
    timestamp_cols = dict.fromkeys(
        name
        for stage in milestones.STAGES.values()
        for name in (stage.start, stage.end)
    )
    return QUALIFIED_APLS.merged(spark, source).select("apl_id", *timestamp_cols)


def compute_arrival_to_approval(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each application's ``tts``: the time from its creation to its opening's approval."""
    return milestones.funnel_durations(spark, source).select("app_id", "tts")


def compute_arrival_to_qualified(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each application's ``ttq``: the time from its creation to its latest qualification."""
    return milestones.funnel_durations(spark, source).select("app_id", "ttq")


def compute_evaluation_to_qualified(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Compute each application's ``tte``: the time from its first evaluation to its latest qualification."""
    return milestones.funnel_durations(spark, source).select("app_id", "tte")


def compute_evaluation_to_offer(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each application's ``tto``: the time from its last evaluation to its offer."""
    return milestones.funnel_durations(spark, source).select("app_id", "tto")


def offer_to_acceptance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each application's ``ttob``: the time from offer to acceptance."""
    return milestones.funnel_durations(spark, source).select("app_id", "ttob")


def compute_acceptance_to_joining(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each application's ``ttj``: the time from offer acceptance to joining."""
    return milestones.funnel_durations(spark, source).select("app_id", "ttj")


# Timestamp arithmetic, illustrated with handling time (application creation to last status change)


def get_fractional_arrival_millis(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application's creation time in fractional epoch milliseconds."""
    millis = (times.epoch_micros("created_date").cast("decimal(20,0)") / 1000).cast(
        "decimal(20,3)"
    )
    return open_source(spark, source)["application"].select(
        "app_id", millis.alias("epoch_ms")
    )


def get_integer_arrival_millis(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application's creation time in integer epoch milliseconds."""
    millis = times.epoch_millis("created_date")
    return open_source(spark, source)["application"].select(
        "app_id", millis.alias("epoch_ms")
    )


def compute_clamped_handling_micros(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Compute handling time in microseconds, both signed and with negative or null durations set to 0."""
    micros = times.micros_between("created_date", "last_status_change_date")
    applications = open_source(spark, source)["application"]
    return applications.select(
        "app_id", micros.alias("signed_us"), clamp_at_zero(micros).alias("clamped_us")
    )


def compute_handling_millis(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute handling time in milliseconds, using the same calculation as the first four stages."""
    millis = times.elapsed_millis("created_date", "last_status_change_date")
    return open_source(spark, source)["application"].select(
        "app_id", millis.alias("elapsed_ms")
    )


def compute_handling_millis_from_rounded_timestamps(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Compute handling time in milliseconds from rounded timestamps, as the two offer stages do."""
    millis = times.elapsed_millis_of_rounded_ends(
        "created_date", "last_status_change_date"
    )
    return open_source(spark, source)["application"].select(
        "app_id", millis.alias("elapsed_ms")
    )


# Rejections


def get_candidate_exits(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all exits with a known step for each eligible rejection, before deduplication."""
    tables = open_source(spark, source)
    rejections = eligibility.public_rejections(spark, tables).select(
        "app_id", "opening_id"
    )
    exits = join_dimension(exits_with_step_names(tables), rejections, "app_id")
    return exits.select(
        "app_id",
        "opening_id",
        "exit_step_id",
        "from_step",
        "rejection_code",
        "rejection_reason",
    )


def get_rejections_before_defaults(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Return source values under the rejections mart's column names, preserving nulls and full timestamps."""
    return REJECTED_APLS.merged(spark, source).select(*REJECTED_APLS.schema.names)


def get_status_change_dates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each application's last status change date as a string, formatted like a rejection date."""
    change_date = times.format_date("last_status_change_date")
    return open_source(spark, source)["application"].select(
        "app_id", change_date.alias("changed_on")
    )


# Offers


def get_eligible_offer_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Filter the extracted offer rows to eligible applications."""
    tables = open_source(spark, source)
    return filter_by_keys(
        tables["offer_extracts"],
        OFFERS.keys(spark, tables),
        OFFERS.anchor,
        spread_by="row_no",
    )


def apply_offer_defaults(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each extracted row's string and float columns, with defaults for nulls and missing columns."""
    fields = [field for field in OFFERS.fields if field.tag in ("str", "float")]
    return conform(
        open_source(spark, source)["offer_extracts"], fields, keep=["row_no"]
    ).rows


def convert_offer_integers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each extracted row's converted integers, or the ``bad_columns`` that make it fail validation."""
    fields = [field for field in OFFERS.fields if field.tag == "int"]
    valid_rows, invalid_rows = conform(
        open_source(spark, source)["offer_extracts"], fields, keep=["row_no"]
    )
    return union_by_name([valid_rows, invalid_rows.select("row_no", "bad_columns")])


def convert_offer_booleans(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each extracted row's boolean columns after type conversion."""
    return _convert_offer_fields(spark, source, "boolean")


def convert_offer_dates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each extracted row's date columns after type conversion."""
    return _convert_offer_fields(spark, source, "date")


def get_offer_strings_and_floats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each extracted row's string and float columns, which type conversion leaves unchanged."""
    return _convert_offer_fields(spark, source, "str", "float")


def _convert_offer_fields(
    spark: SparkSession, source: SourceLike, *type_tags: str
) -> DataFrame:
    extracts = open_source(spark, source)["offer_extracts"]
    fields = [
        field
        for field in OFFERS.fields
        if field.tag in type_tags and field.name in extracts.columns
    ]
    return extracts.select(
        "row_no",
        *(field.converted(extracts.schema).alias(field.name) for field in fields)
    )
