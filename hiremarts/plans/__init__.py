"""End-to-end pipelines from source tables to stored marts."""

from hiremarts.plans.batches import eligible_key_batches
from hiremarts.plans.incremental import (
    refresh_changed_keys,
    refresh_touched_feedback,
    refresh_touched_positions,
    refresh_touched_rejections,
    refresh_with_changes,
    touched_applications,
    touched_positions,
)
from hiremarts.plans.purge import purge_confidential
from hiremarts.plans.refresh import (
    RefreshResult,
    refresh_mart,
    refresh_nps,
    refresh_order_book,
    refresh_position,
    refresh_qualified_apls,
    refresh_rejected_apls,
    refresh_tenant,
    refused_rows,
)
from hiremarts.plans.requests import Answers, RefreshService, Reply
from hiremarts.plans.row_history import history_table, mart_row_history, record_versions
from hiremarts.plans.tenants import (
    RunLedger,
    read_tenant_marts,
    refresh_all_tenants,
    refresh_tenants,
    with_tenant_marts,
)

__all__ = [
    "Answers",
    "RefreshResult",
    "RefreshService",
    "Reply",
    "RunLedger",
    "eligible_key_batches",
    "history_table",
    "mart_row_history",
    "purge_confidential",
    "read_tenant_marts",
    "record_versions",
    "refresh_all_tenants",
    "refresh_changed_keys",
    "refresh_mart",
    "refresh_nps",
    "refresh_order_book",
    "refresh_position",
    "refresh_qualified_apls",
    "refresh_rejected_apls",
    "refresh_tenant",
    "refresh_tenants",
    "refresh_touched_feedback",
    "refresh_touched_positions",
    "refresh_touched_rejections",
    "refresh_with_changes",
    "refused_rows",
    "touched_applications",
    "touched_positions",
    "with_tenant_marts",
]
