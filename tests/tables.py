"""Small source tables for tests. All names and values are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hiremarts.codes import Codes
from hiremarts.sources import Source
from hiremarts.sources.schemas import SCHEMAS, SHARED_OPENING_SCHEMA

at = datetime.fromisoformat

OPENING = {
    "opening_id": 10,
    "status_id": 4,
    "confidential": False,
    "bu_id": 1,
    "jl_id": 1,
    "cr_stream_id": 1,
    "hiring_manager_emp_id": 1,
    "coordinator_employee_id": 2,
    "employment_type": "FT",
    "tenant": "acme",
}

APPLICATION = {
    "app_id": 1000,
    "opening_id": 10,
    "applicant_id": 1,
    "source_id": 1,
    "status_id": 13,
    "step_id": 702,
    "app_meta_data": '{"lastStepReached": 701}',
    "created_date": at("2024-01-01"),
    "last_status_change_date": at("2024-02-05 23:59:59"),
    "offer_released_date": at("2024-01-10 00:00:00.000400"),
    "offer_acceptance_date": at("2024-01-10 00:00:00.001600"),
}

# One opening with one position and one application, small enough to compute every expected mart row by hand.
ONE_TENANT = {
    "opening": [OPENING],
    "req_positions": [(100, 10, 1, 3, None, 1000)],
    "open_state_hist": [
        (10, 0, 2, at("2023-12-20")),
        (10, 100, 3, at("2024-01-02")),
        (10, 0, 3, at("2024-01-03")),
        (10, 0, 3, at("2024-01-09")),
    ],
    "application": [APPLICATION],
    "application_state_history": [(1000, 701, 702, at("2024-01-05"))],
    "application_exit": [(1000, 702, "X1", None)],
    "evaluation": [
        (1, 1000, 702, 9001, 9, at("2024-01-04"), at("2024-01-06 10:00")),
        (2, 1000, 702, 9003, 0, at("2024-01-02"), at("2024-01-07")),
    ],
    "status": [(3, "Approved"), (4, "Open"), (701, "Applied"), (702, "Qualified")],
    "business_unit": [(1, "Eng")],
    "office_location": [(1, "Berlin", "EU")],
    "job_level": [(1, "L3")],
    "career_stream": [(1, "IC")],
    "employee": [(1, "Ada", "Ng"), (2, "Sam", None)],
    "applicant_source_details": [(1, "Staff", 1)],
    "applicant_source_cat": [(1, "Referral")],
    "applicant_attributes": [(1, None)],
}


def arrow_table(name: str, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table from rows given as tuples of all columns or dicts of the non-null columns."""
    schema = to_arrow_schema(
        SHARED_OPENING_SCHEMA if name == "opening" else SCHEMAS[name]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: list[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows),
        SHARED_OPENING_SCHEMA if name == "opening" else SCHEMAS[name],
    )


class SingleTenantSource(Source):
    """In-memory source backed by ONE_TENANT, with optional per-table row overrides."""

    def __init__(self, spark: SparkSession, codes: Codes = Codes(), **overrides: list):
        super().__init__(codes)
        self.spark = spark
        self.rows = ONE_TENANT | overrides

    def _read(self, name: str) -> DataFrame:
        return table(self.spark, name, self.rows[name])

    def _is_stored(self, name: str) -> bool:
        return name in self.rows


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
