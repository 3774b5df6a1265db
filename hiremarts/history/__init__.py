"""Analyses of time-ordered event history."""

from hiremarts.history.point_in_time import (
    opening_status_at_application,
    reapplications_after_rejection,
)
from hiremarts.history.stays import (
    application_step_intervals,
    approx_step_dwell_quantiles,
    daily_step_backlog,
    hiring_path_variants,
)
from hiremarts.history.workload import evaluation_peak_load

__all__ = [
    "application_step_intervals",
    "approx_step_dwell_quantiles",
    "daily_step_backlog",
    "evaluation_peak_load",
    "hiring_path_variants",
    "opening_status_at_application",
    "reapplications_after_rejection",
]
