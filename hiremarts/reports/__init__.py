"""Reports for recruiting teams. Mart-based reports read the stored marts when the source provides them."""

from hiremarts.reports.cohorts import (
    funnel_step_conversion,
    offer_cohorts,
    time_to_decision_curve,
)
from hiremarts.reports.feedback import (
    nps_by_outcome,
    nps_by_step_month,
    nps_rolling_by_unit,
)
from hiremarts.reports.positions import (
    headcount_cube,
    open_position_aging,
    opening_scorecard,
    time_to_fill,
)
from hiremarts.reports.reach import (
    approx_applicant_reach,
    approx_busiest_openings,
    approx_rolling_applicants,
)
from hiremarts.reports.rejections import rejection_audit_sample, rejection_reason_pareto
from hiremarts.reports.sourcing import (
    gender_selection_rates,
    source_effectiveness,
    stage_duration_percentiles,
    top_sources_per_opening,
)

__all__ = [
    "approx_applicant_reach",
    "approx_busiest_openings",
    "approx_rolling_applicants",
    "funnel_step_conversion",
    "gender_selection_rates",
    "headcount_cube",
    "nps_by_outcome",
    "nps_by_step_month",
    "nps_rolling_by_unit",
    "offer_cohorts",
    "open_position_aging",
    "opening_scorecard",
    "rejection_audit_sample",
    "rejection_reason_pareto",
    "source_effectiveness",
    "stage_duration_percentiles",
    "time_to_decision_curve",
    "time_to_fill",
    "top_sources_per_opening",
]
