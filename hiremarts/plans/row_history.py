"""SCD Type 2 history of mart rows, with validity tracked by run number. A plain upsert overwrites earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hiremarts.marts import OFFERS, Mart
from hiremarts.names import validate_identifier
from hiremarts.operators.conform import conform
from hiremarts.operators.keyed import collect_distinct_values
from hiremarts.plans.refresh import DEFAULT_SCHEMA, TargetLike, open_warehouse
from hiremarts.sinks import KeyedTable, Warehouse
from hiremarts.sources import SourceLike
from hiremarts.storage import materialize


def history_table(mart: Mart, warehouse: Warehouse, schema: str) -> KeyedTable:
    """Return the ``<mart>_history`` table of row versions, keyed by the mart's key column and ``version_no``."""
    version_fields = (
        StructField(name, LongType())
        for name in ("version_no", "valid_from_run", "valid_to_run")
    )
    table_schema = StructType(
        [
            mart.schema[mart.anchor],
            *version_fields,
            *(mart.schema[name] for name in _values(mart)),
        ]
    )
    key_columns = [mart.anchor, "version_no"]
    return warehouse.table(
        validate_identifier(schema, "target"),
        f"{mart.name}_history",
        table_schema,
        key_columns,
    )


def record_versions(
    mart: Mart, history: KeyedTable, df: DataFrame, run_no: int
) -> None:
    """Merge one run's conformed rows into the history table.

    A changed row closes its key's current version and inserts a new one in a single upsert. Keys missing from the run
    stay open. A run no later than the start of a key's current version leaves it unchanged, so reruns are idempotent.
    """
    value_struct = F.struct(*_values(mart))
    current_run = F.lit(run_no).cast("long")
    current_versions = history.read().filter(F.isnull("valid_to_run"))
    existing_df = current_versions.select(
        mart.anchor, "version_no", "valid_from_run", value_struct.alias("old")
    )
    changed_df = (
        df.select(mart.anchor, value_struct.alias("new"))
        .join(existing_df, mart.anchor, "left")
        .filter(
            F.isnull("old")
            | ((F.col("old") != F.col("new")) & (F.col("valid_from_run") < current_run))
        )
    )
    closed_version = (
        F.col("version_no"),
        F.col("valid_from_run"),
        current_run,
        F.col("old"),
    )
    new_version = (
        F.zeroifnull("version_no") + 1,
        current_run,
        F.lit(None).cast("long"),
        F.col("new"),
    )
    stacked_versions = F.stack(F.lit(2), *closed_version, *new_version).alias(
        "version_no", "valid_from_run", "valid_to_run", "values"
    )
    history.upsert(
        changed_df.select(mart.anchor, stacked_versions)
        .filter(F.isnotnull("version_no"))
        .select("*", "values.*")
    )


def mart_row_history(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    schema: str = DEFAULT_SCHEMA,
    mart: Mart = OFFERS,
) -> DataFrame:
    """Replay each run logged in the offer extracts into the mart's history, and return the stored history table."""
    history = history_table(mart, open_warehouse(spark, target), schema)
    conformed_df = conform(
        mart.merged(spark, source, "run_no"), mart.fields, keep=["run_no"]
    ).rows
    runs_df = materialize(conformed_df.sortWithinPartitions("run_no"))
    for run_no in collect_distinct_values(runs_df, "run_no"):
        record_versions(
            mart, history, runs_df.filter(F.col("run_no") == run_no), run_no
        )
    return history.read()


def _values(mart: Mart) -> list[str]:
    return [name for name in mart.schema.names if name != mart.anchor]
