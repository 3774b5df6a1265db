"""Application features for the prediction models.

Only data available at application time is used: the source, the opening and three numeric screening features.
Gender, steps and statuses are excluded. Categorical features are hashed into a fixed-size vector, so no
vocabulary has to be collected and values unseen in training are handled safely.
"""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.functions.json_fields import as_double, with_json_fields
from hiremarts.functions.text import normalize_label
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.skew import repartition_if_small
from hiremarts.sources import Source

# Numeric fields in the application metadata, each mapped to the size of its typical range.
SCREENING_FEATURE_SCALES = {
    "screenScore": 100,
    "yearsExperience": 40,
    "noticeDays": 365,
}
OPENING_CATEGORIES = ("bu_id", "jl_id", "employment_type", "skill_family")
ARRIVAL_CATEGORIES = ("source_id", "app_source_cat_id", *OPENING_CATEGORIES)

_NUM_HASHED_FEATURES = 512
# Same order of magnitude as the numeric features, so that a ridge penalty treats the indicator comparably.
_MISSING_INDICATOR_VALUE = 10


def normalize_opening_labels(tables: Source) -> DataFrame:
    """Return the openings with their free-text labels normalized."""
    return tables["opening"].withColumns(
        {name: normalize_label(name) for name in ("employment_type", "skill_family")}
    )


def with_arrival_features(tables: Source, applications: DataFrame) -> DataFrame:
    """Add the opening's categorical features, the source category and the screening features; null where unknown."""
    openings = normalize_opening_labels(tables).select(
        "opening_id", *OPENING_CATEGORIES
    )
    sources = tables.code_table("applicant_source_details").withColumnRenamed(
        "applicant_source_id", "source_id"
    )
    enriched = with_screening_features(applications).join(sources, "source_id", "left")
    return join_dimension(
        enriched,
        openings,
        "opening_id",
        spread_by="app_id",
        how="left",
        keys_like=tables["application"],
    )


def with_screening_features(applications: DataFrame) -> DataFrame:
    """Add the numeric screening features; null where missing or non-numeric.

    An arctangent transform leaves typical values nearly unchanged and compresses outliers while preserving their
    order, so that a single extreme value cannot dominate a model.
    """
    repartitioned = repartition_if_small(applications, "app_id")
    parsed = with_json_fields(
        repartitioned, "app_meta_data", list(SCREENING_FEATURE_SCALES), as_double
    )
    return parsed.withColumns(
        {
            name: 2 * scale * F.atan(F.col(name) / (2 * scale))
            for name, scale in SCREENING_FEATURE_SCALES.items()
        }
    )


def with_feature_vector(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Add the ``features`` vector column.

    Each numeric column gets two slots that hashed categories cannot collide with: its value and a missing indicator.
    """
    categorical_exprs = {
        f"_{name}": F.col(name).cast("string") for name in categorical_cols
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_exprs),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    hashed = hasher.transform(df.withColumns(categorical_exprs)).drop(
        *categorical_exprs
    )
    numeric_exprs = {f"_{name}": F.coalesce(name, F.lit(0.0)) for name in numeric_cols}
    numeric_exprs |= {
        f"_{name}_missing": F.isnull(name).cast("double") * _MISSING_INDICATOR_VALUE
        for name in numeric_cols
    }
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, "_hashed"], outputCol="features"
    )
    inputs = hashed.withColumnRenamed("features", "_hashed").withColumns(numeric_exprs)
    return assembler.transform(inputs).drop(*numeric_exprs, "_hashed")
