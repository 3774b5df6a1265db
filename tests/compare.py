"""Helpers for comparing a job's output with a reference SQL query run by DuckDB over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hiremarts.session import session_settings


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per source table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(folder: str | Path, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats come last in the sort key, as they may differ by rounding error."""

    def sort_key(row):
        exact_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, column types and rows as the reference query."""
    actual = result_df.toArrow()
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual_columns, expected_columns = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} instead of {expected_columns}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def plan_nodes(plan) -> list:
    """Return the nodes of a Spark query plan in pre-order."""
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return [plan, *(node for child in children for node in plan_nodes(child))]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` with adaptive query execution disabled and count the shuffle records written."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    shuffles = (
        node
        for node in plan_nodes(execution.executedPlan())
        if node.nodeName() == "Exchange"
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
