"""The set of applicant tracking tables that a job reads."""

from __future__ import annotations

import copy
import os
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.codes import Codes
from hiremarts.operators.joins import broadcast_if_small
from hiremarts.sources.schemas import (
    PARENT_LINKS,
    PACKED_CODE_TABLES,
    get_declared_schema,
)


class Need(NamedTuple):
    """The columns a job reads from a table, and a SQL predicate satisfied by every row the job can use.

    In the predicate, the table is aliased as ``own``, and ``{schema}`` is a placeholder for the other tables' schema.
    """

    columns: Sequence[str]
    condition: str


class Source:
    """A collection of named tables with their declared schemas and code values.

    The base class holds only the DataFrames passed to it. Subclasses read other tables from storage.
    """

    def __init__(self, codes: Codes = Codes(), **tables: DataFrame):
        self.codes = codes
        self.stored_marts: dict[str, DataFrame] = {}
        self.shared_steps: dict[str, DataFrame] = {}
        self.own_schemas: dict[str, StructType] = {}
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self._tables or self._is_stored(name)

    def code_table(self, name: str) -> DataFrame:
        """Return a code table from its standalone or consolidated form, with a broadcast hint if it is small."""
        if name in self:
            return broadcast_if_small(self[name])
        if name == "status":
            return broadcast_if_small(self["status_codes"])
        kind, columns = PACKED_CODE_TABLES[name]
        lookup_df = self["lookups"].filter(F.col("kind") == kind).select(*columns)
        return broadcast_if_small(lookup_df.toDF(*get_declared_schema(name).names))

    def replacing(self, **tables: DataFrame) -> Source:
        """Return a copy with the given tables replaced or added, clearing the now-stale marts and shared steps."""
        updated = copy.copy(self)
        updated.stored_marts, updated.shared_steps = {}, {}
        updated._tables = {**self._tables, **tables}
        return updated

    def with_stored_marts(self, **marts: DataFrame) -> Source:
        """Return a copy with precomputed marts, which reports read instead of rebuilding them."""
        updated = copy.copy(self)
        updated.stored_marts = {**self.stored_marts, **marts}
        return updated

    def with_shared_steps(self, **steps: DataFrame) -> Source:
        """Return a copy with intermediate results, which marts share instead of recomputing them."""
        updated = copy.copy(self)
        updated.shared_steps = {**self.shared_steps, **steps}
        return updated

    def declaring(self, schemas: Mapping[str, StructType]) -> Source:
        """Return a copy with additional schemas registered so that their tables can be read."""
        updated = copy.copy(self)
        updated.own_schemas = {**self.own_schemas, **schemas}
        updated._tables = dict(self._tables)
        return updated

    def fetching(self, requirements: Mapping[str, Need]) -> Source:
        """Return a source with at least the required rows and columns. A no-op here, as Spark prunes file scans."""
        return self

    def schema_of(self, name: str) -> StructType:
        return self.own_schemas.get(name) or get_declared_schema(name)

    def _read(self, name: str) -> DataFrame:
        raise KeyError(f"The source has no table {name!r}")

    def _is_stored(self, name: str) -> bool:
        return False


def select_parent_keys(name: str, parent_df: DataFrame, *columns: str) -> DataFrame:
    """Select the join key from ``parent_df``, named as in the child table ``name``, plus any extra ``columns``."""
    parent_table, join_key = PARENT_LINKS[name]
    if join_key == "applicant_id":
        # An applicant who applied to several tenants is visible to each of them.
        return parent_df.select(join_key, *columns).distinct()
    return parent_df.select(
        F.col(get_declared_schema(parent_table).names[0]).alias(join_key), *columns
    )


class TenantSources(Protocol):
    """A multi-tenant data store that provides a source for each tenant."""

    def source(self, tenant: str) -> Source:
        """Return one tenant's tables. Empty or unsafe names are rejected before any data is read."""


# The input accepted by every job: a source, or the path to a Parquet folder shared by all tenants.
SourceLike = Source | str | os.PathLike
