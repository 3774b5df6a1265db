"""Helpers for normalizing operator input and materializing intermediate DataFrames."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremarts.session import session_settings
from hiremarts.storage import materialize

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def column(name: str) -> Column:
    """Return the top-level column ``name``, quoted to allow dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and return a scan of it. Upstream shuffle files are cleaned up."""
    with session_settings(df.sparkSession, _LOW_RESOURCE_SETTINGS):
        return materialize(df)


def deduplicate_by_id(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Drop null IDs and keep the row with the greatest text per ID, breaking ties on the other columns.

    Checks for duplicate IDs first to avoid shuffling the text when the key is already unique.
    """
    non_null_df = df.filter(column(id_col).isNotNull())
    if (
        non_null_df.groupBy(column(id_col).alias("id"))
        .count()
        .filter("count > 1")
        .count()
        == 0
    ):
        return non_null_df
    row_struct = F.struct(*map(column, df.columns))
    max_row = F.max_by(row_struct, F.struct(column(text_col), F.to_json(row_struct)))
    return (
        non_null_df.groupBy(column(id_col).alias("id"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def texts_by_id(
    df: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select a unique long ``doc_id``, a non-null ``text``, and any ``extra_cols`` aliased by keyword."""
    selected_df = df.select(
        column(id_col).cast("long").alias("doc_id"),
        F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"),
        *(expr.alias(name) for name, expr in extra_cols.items()),
    )
    return deduplicate_by_id(selected_df, "doc_id", "text")


def bounded_sample(texts_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, selected deterministically by a hash of ``doc_id``."""
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62))
    candidates_df = texts_df.filter(
        sample_hash < 2 * max_rows / max(1, texts_df.count()) * (1 << 62)
    )
    return candidates_df.orderBy(sample_hash, "doc_id").limit(max_rows)
