"""Data marts and the transformations used to build them."""

from hiremarts.marts.declaration import Mart
from hiremarts.marts.eligibility import (
    active_openings,
    eligible_applications,
    eligible_evaluations,
    eligible_positions,
    eligible_rejections,
    public_openings,
)
from hiremarts.marts.last_step import last_step_reached
from hiremarts.marts.milestones import (
    application_milestones,
    approval_dates,
    funnel_durations,
    position_approvals,
    qualifying_transitions,
    requisition_approvals,
)
from hiremarts.marts.nps import NPS, nps_mart
from hiremarts.marts.order_book import ORDER_BOOK
from hiremarts.marts.position import (
    POSITION,
    employee_names,
    position_as_of,
    position_mart,
)
from hiremarts.marts.qualified_apls import (
    QUALIFIED_APLS,
    qualified_apls_mart,
    sharing_applications,
)
from hiremarts.marts.rejected_apls import REJECTED_APLS, rejected_apls_mart
from hiremarts.operators.conform import Field

CORE_MARTS = {
    mart.name: mart for mart in (NPS, POSITION, QUALIFIED_APLS, REJECTED_APLS)
}
# These marts cover applications to public openings. The position mart also includes confidential openings.
CANDIDATE_MARTS = (NPS, QUALIFIED_APLS, REJECTED_APLS)

__all__ = [
    "CANDIDATE_MARTS",
    "CORE_MARTS",
    "NPS",
    "ORDER_BOOK",
    "POSITION",
    "QUALIFIED_APLS",
    "REJECTED_APLS",
    "Field",
    "Mart",
    "active_openings",
    "application_milestones",
    "approval_dates",
    "eligible_applications",
    "eligible_evaluations",
    "eligible_positions",
    "eligible_rejections",
    "employee_names",
    "funnel_durations",
    "last_step_reached",
    "nps_mart",
    "position_approvals",
    "position_as_of",
    "position_mart",
    "public_openings",
    "qualified_apls_mart",
    "qualifying_transitions",
    "rejected_apls_mart",
    "requisition_approvals",
    "sharing_applications",
]
