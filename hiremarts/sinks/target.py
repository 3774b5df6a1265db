"""Interfaces that jobs require from mart storage backends."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class AbsentTableError(FileNotFoundError):
    """Raised when a table that a job must read has never been loaded."""


class KeyedTable(Protocol):
    """A stored table with one row per key."""

    def exists(self) -> bool:
        """Return whether the table has ever been loaded, even with an empty batch."""

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame before the first load."""

    def upsert(self, batch: DataFrame) -> int:
        """Insert new keys and overwrite existing rows, including with null values. Return the batch's row count.

        Null or duplicate keys raise ``InvalidKeysError``; use ``deduplicate_by_key`` to prevent this.
        The upsert is atomic and idempotent, and never deletes rows.
        """

    def delete(self, keys: DataFrame) -> None:
        """Atomically delete the rows with these keys. Unknown keys are ignored."""


class Warehouse(Protocol):
    """Keyed tables in named schemas, usually one schema per tenant."""

    def table(
        self, schema: str, name: str, columns: StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Return a handle to a table that is created on its first load. Unsafe names are rejected immediately."""
