"""Readers for applicant-tracking tables in Parquet folders and relational databases."""

from hiremarts.sources.landing import land_by_tenant, list_tenants, scan_tenant_table
from hiremarts.sources.parquet import SharedFolder, TenantFolders, open_source
from hiremarts.sources.source import Need, Source, SourceLike, TenantSources

__all__ = [
    "Need",
    "SharedFolder",
    "Source",
    "SourceLike",
    "TenantFolders",
    "TenantSources",
    "land_by_tenant",
    "list_tenants",
    "open_source",
    "scan_tenant_table",
]
