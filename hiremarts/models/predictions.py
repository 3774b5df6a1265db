"""Per-application predictions from models trained in Spark on all historical rows.

Each model is trained on data before ``cutoff`` and scores data from ``cutoff`` onward. The actual outcome is
returned with each prediction where it is known, so accuracy can be evaluated on held-out rows.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.text import normalize_label
from hiremarts.functions.times import calendar_days_between, day_of
from hiremarts.marts import REJECTED_APLS
from hiremarts.marts.milestones import with_qualified_flag
from hiremarts.models.features import (
    ARRIVAL_CATEGORIES,
    OPENING_CATEGORIES,
    SCREENING_FEATURE_SCALES,
    normalize_opening_labels,
    with_arrival_features,
    with_feature_vector,
    with_screening_features,
)
from hiremarts.models.naive_bayes import predict_classes
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize

DEFAULT_CUTOFF = date(2025, 1, 1)

# Number of bins across a numeric screening feature's typical range. Values outside it fall into additional bins.
_NUM_BINS = 20

# Ridge penalties, divided by the number of training rows: they stabilize small training sets and weaken as data grows.
_PROBABILITY_PRIOR = 80
_DAYS_PRIOR = 1000


def predict_qualification(
    spark: SparkSession, source: SourceLike, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each new application qualifies, for planning screening and interview capacity."""
    tables = open_source(spark, source)
    applications = with_arrival_features(
        tables, drop_null_rows(tables["application"], "created_date")
    )
    labelled = with_qualified_flag(spark, tables, applications)
    return _predict_probabilities(
        labelled, "qualified", is_past=day_of("created_date") < cutoff
    )


def predict_offer_acceptance(
    spark: SparkSession, source: SourceLike, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each new offer is accepted, so that a backup candidate can be kept ready."""
    tables = open_source(spark, source)
    offers = with_arrival_features(
        tables, drop_null_rows(tables["application"], "offer_released_date")
    )
    labelled = offers.withColumn("accepted", F.isnotnull("offer_acceptance_date"))
    return _predict_probabilities(
        labelled, "accepted", is_past=day_of("offer_released_date") < cutoff
    )


def predict_days_to_join(
    spark: SparkSession, source: SourceLike, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the days from offer acceptance to joining, training only on hires who joined before ``cutoff``."""
    tables = open_source(spark, source)
    days_to_join = calendar_days_between("offer_acceptance_date", "joined_date")
    examples = _materialize_arrival_features(
        with_arrival_features(
            tables, drop_null_rows(tables["application"], "offer_acceptance_date")
        ),
        F.when(days_to_join >= 0, days_to_join).alias("actual_days"),
        ((days_to_join >= 0) & (day_of("joined_date") < cutoff)).alias("is_past"),
        (day_of("offer_acceptance_date") >= cutoff).alias("is_new"),
    )
    train_df = examples.filter("is_past")
    inference_df = examples.filter("is_new")
    if num_train_rows := train_df.count():
        reg_param = _DAYS_PRIOR / num_train_rows
        ridge = LinearRegression(
            labelCol="actual_days",
            solver="normal",
            regParam=reg_param,
            standardization=False,
        )
        scored = ridge.fit(train_df).transform(inference_df)
    else:
        scored = inference_df.withColumn("prediction", F.lit(0.0))
    return scored.select(
        "app_id",
        "actual_days",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_days"),
    )


def predict_rejection_reason(
    spark: SparkSession, source: SourceLike, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted and recorded reason for each new rejection, so that missing reasons can be imputed."""
    tables = open_source(spark, source)
    rejected = tables["application"].filter(
        F.col("status_id") == tables.codes.rejected_status
    )
    screening_features = with_screening_features(rejected).select(
        F.col("app_id").alias("apl_id"), *SCREENING_FEATURE_SCALES
    )
    mart = REJECTED_APLS.build(
        spark,
        tables.replacing(opening=normalize_opening_labels(tables)),
        *OPENING_CATEGORIES,
    )
    rejections = materialize(
        drop_null_rows(mart, "rejected_on")
        .withColumn("reason", F.nullif(normalize_label("rejection_reason"), F.lit("")))
        .drop("rid", "rejection_code", "rejection_reason")
        .join(screening_features, "apl_id", "left")
    )
    is_new = F.col("rejected_on") >= cutoff
    # Bin the numeric features because rejection reasons depend on thresholds, such as a long notice period.
    binned_features = [
        F.floor(F.col(name) * _NUM_BINS / scale)
        for name, scale in SCREENING_FEATURE_SCALES.items()
    ]
    features = [*map(F.col, ("from_step", *OPENING_CATEGORIES)), *binned_features]
    train_df = rejections.filter(~is_new & F.isnotnull("reason"))
    predictions = predict_classes(
        train_df, rejections.filter(is_new), "apl_id", "reason", features
    )
    return predictions.select(
        "apl_id", "reason", F.col("predicted").alias("predicted_reason")
    )


def _predict_probabilities(
    labelled: DataFrame, label_col: str, is_past: Column
) -> DataFrame:
    examples = _materialize_arrival_features(
        labelled, F.col(label_col), is_past.alias("is_past")
    )
    train_df = examples.filter("is_past")
    inference_df = examples.filter("NOT is_past")
    num_train_rows, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_train_rows):
        return inference_df.select(
            "app_id",
            label_col,
            F.lit((num_positives + 1) / (num_train_rows + 2)).alias("probability"),
        )
    # Iteratively reweighted least squares (IRLS) needs a few passes over the data, while gradient methods need dozens.
    logistic = GeneralizedLinearRegression(
        family="binomial", regParam=_PROBABILITY_PRIOR / num_train_rows, tol=0.01
    )
    model = logistic.fit(train_df.withColumn("label", F.col(label_col).cast("double")))
    return model.transform(inference_df).select(
        "app_id", label_col, F.col("prediction").alias("probability")
    )


def _materialize_arrival_features(
    applications: DataFrame, *columns: Column
) -> DataFrame:
    """Materialize the feature vectors so that training passes do not recompute the joins, JSON parsing or hashing."""
    examples = with_feature_vector(
        applications, ARRIVAL_CATEGORIES, list(SCREENING_FEATURE_SCALES)
    )
    return materialize(examples.select("app_id", *columns, "features"))
