"""Keyed tables that support idempotent upserts, in Parquet or a relational database."""

from hiremarts.sinks.parquet import ParquetTable, ParquetWarehouse
from hiremarts.sinks.target import AbsentTableError, KeyedTable, Warehouse

__all__ = [
    "AbsentTableError",
    "KeyedTable",
    "ParquetTable",
    "ParquetWarehouse",
    "Warehouse",
]
