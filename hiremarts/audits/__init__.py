"""Data-quality audits for the source tables and the marts built from them."""

from hiremarts.audits.bookings import double_booked_evaluations, seat_holder_conflicts
from hiremarts.audits.freshness import source_freshness
from hiremarts.audits.privacy import confidential_rows
from hiremarts.audits.quality import (
    mart_column_profile,
    orphan_references,
    split_labels,
)
from hiremarts.audits.reconciliation import (
    ambiguous_winner_audit,
    dropped_key_audit,
    duration_zero_causes,
)
from hiremarts.audits.staleness import stale_rows
from hiremarts.audits.step_history import current_step_mismatches, step_history_breaks

__all__ = [
    "ambiguous_winner_audit",
    "confidential_rows",
    "current_step_mismatches",
    "double_booked_evaluations",
    "dropped_key_audit",
    "duration_zero_causes",
    "mart_column_profile",
    "orphan_references",
    "seat_holder_conflicts",
    "source_freshness",
    "split_labels",
    "stale_rows",
    "step_history_breaks",
]
