"""A dry run of the refresh that compares the stored marts with a rebuild from the current source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts import CORE_MARTS, Mart, sharing_applications
from hiremarts.operators.keyed import classify_changes, union_by_name
from hiremarts.sinks import AbsentTableError
from hiremarts.sources import SourceLike, open_source


def stale_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the keys that a refresh would insert, update or leave orphaned in the source's stored marts.

    ``changed_columns`` lists the columns an update would change. The audit is read-only and needs all four marts stored.
    """
    tables = open_source(spark, source)
    if missing_marts := [
        name for name in CORE_MARTS if name not in tables.stored_marts
    ]:
        raise AbsentTableError(
            f"This audit needs a source with stored marts, and it lacks {missing_marts}"
        )
    shared_source = sharing_applications(spark, tables)

    def diff_mart(mart: Mart) -> DataFrame:
        changes = classify_changes(
            mart.rows(spark, tables),
            mart.build(spark, shared_source),
            [mart.anchor],
            "changed_columns",
        )
        return changes.select(F.lit(mart.name).alias("mart"), "*").withColumnRenamed(
            mart.anchor, "ids"
        )

    return union_by_name(map(diff_mart, CORE_MARTS.values())).filter(
        "change_kind != 'unchanged'"
    )
