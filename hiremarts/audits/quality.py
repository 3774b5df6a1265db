"""Data-quality checks to run on the source before a refresh, and on the marts after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.text import normalize_label
from hiremarts.marts import CORE_MARTS, Mart
from hiremarts.operators.keyed import union_by_name
from hiremarts.operators.profiling import count_orphans, profile_columns
from hiremarts.session import create_small_dataframe
from hiremarts.sources import SourceLike, open_source

# Maps each large table's key to the foreign keys that reference it.
FOREIGN_KEYS = {
    "opening.opening_id": (
        "application.opening_id",
        "req_positions.req_id",
        "open_state_hist.opening_id",
    ),
    "application.app_id": (
        "evaluation.application_id",
        "application_exit.application_id",
        "application_state_history.app_id",
        "req_positions.application_id",
    ),
    "applicant_attributes.applicant_id": ("application.applicant_id",),
    "employee.employee_id": (
        "opening.hiring_manager_emp_id",
        "opening.coordinator_employee_id",
    ),
    "req_positions.pos_no": ("open_state_hist.position_id",),
}


def orphan_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count null and orphaned references for each foreign key between the large tables."""
    tables = open_source(spark, source)

    def select_column(qualified_name: str) -> DataFrame:
        table, column_name = qualified_name.split(".")
        return tables[table].select(column_name)

    parent_keys = {name: select_column(name) for name in FOREIGN_KEYS}
    sentinel_position = create_small_dataframe(
        spark, [(tables.codes.whole_opening_position,)], "pos_no bigint"
    )
    parent_keys["req_positions.pos_no"] = parent_keys["req_positions.pos_no"].union(
        sentinel_position
    )
    return union_by_name(
        count_orphans({fk: select_column(fk) for fk in fks}, parent_keys[key])
        for key, fks in FOREIGN_KEYS.items()
    )


def mart_column_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count null, default and distinct values in every mart column to identify uninformative columns."""
    tables = open_source(spark, source)
    return union_by_name(
        profile_columns(mart.rows(spark, tables)).select(F.lit(name).alias("mart"), "*")
        for name, mart in CORE_MARTS.items()
    )


def split_labels(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find mart labels with inconsistent spellings, which appear as separate groups on a dashboard.

    Spellings normalize to the same ``label`` if they differ only in leading or trailing spaces and ASCII case.
    """
    tables = open_source(spark, source)

    def count_spellings(mart: Mart) -> DataFrame:
        string_columns = [field.name for field in mart.fields if field.tag == "str"]
        unpivoted = mart.rows(spark, tables).unpivot(
            [], string_columns, "column_name", "spelling"
        )
        return unpivoted.groupBy(
            F.lit(mart.name).alias("mart"), "column_name", "spelling"
        ).count()

    return (
        union_by_name(map(count_spellings, CORE_MARTS.values()))
        .groupBy("mart", "column_name", normalize_label("spelling").alias("label"))
        .agg(
            F.count("*").alias("spellings"),
            F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias(
                "usual_spelling"
            ),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("stray_rows"),
        )
        .filter("spellings > 1")
    )
