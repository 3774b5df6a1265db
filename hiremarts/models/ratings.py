"""Regression analysis of the factors associated with candidate ratings."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.functions.ratings import is_rating
from hiremarts.functions.times import days_between
from hiremarts.marts.eligibility import evaluations_for_applications, known_applications
from hiremarts.sources import SourceLike, open_source

_PREDICTORS = ("rejected", "wait", "length")
_VARIABLES = (*_PREDICTORS, "rating")

# The predictors are treated as collinear when the determinant of their correlation matrix is below this value.
_SINGULARITY_TOLERANCE = 1e-11


def rating_driver_regression(
    spark: SparkSession, source: SourceLike, min_responses: int = 30
) -> DataFrame:
    """Fit a least-squares regression per tenant of the rating on rejection, days waited and days of evaluation.

    A single aggregation computes each tenant's means and covariances, from which the normal equations are solved
    in closed form. The fit is null where the solution is not unique.
    """
    tables = open_source(spark, source)
    is_rejected = F.col("application_status_id").eqNullSafe(
        tables.codes.rejected_status
    )
    responses = evaluations_for_applications(tables, known_applications(tables)).select(
        "tenant",
        is_rejected.cast("double").alias("rejected"),
        days_between("created_date", "eval_start_time").alias("wait"),
        days_between("eval_start_time", "eval_by_time").alias("length"),
        F.col("applicant_nps").alias("rating"),
    )
    moments = (
        responses.filter(
            is_rating("rating") & (F.col("wait") >= 0) & (F.col("length") >= 0)
        )
        .groupBy("tenant")
        .agg(
            F.count("*").alias("responses"),
            *(F.avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            *(
                (F.min(name) < F.max(name)).alias(f"{name}_varies")
                for name in _VARIABLES
            ),
            *(
                F.covar_pop(*pair).alias(_covariance_column_name(*pair))
                for pair in combinations_with_replacement(_VARIABLES, 2)
            ),
        )
        .filter(F.col("responses") >= min_responses)
        .withColumn("determinant", _determinant(_PREDICTORS))
    )

    all_predictors_vary = " AND ".join(f"{name}_varies" for name in _PREDICTORS)
    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in _PREDICTORS
    )
    has_unique_solution = F.expr(
        f"{all_predictors_vary} AND determinant > {_SINGULARITY_TOLERANCE} * {variance_product}"
    )
    coefficients = {
        f"{predictor}_effect": F.when(
            has_unique_solution,
            _determinant(
                ["rating" if name == predictor else name for name in _PREDICTORS]
            )
            / F.col("determinant"),
        )
        for predictor in _PREDICTORS
    }
    effect_at_means = sum(
        F.col(f"{name}_effect") * F.col(f"mean_{name}") for name in _PREDICTORS
    )
    explained_variance = sum(
        F.col(f"{name}_effect") * F.col(_covariance_column_name(name, "rating"))
        for name in _PREDICTORS
    )
    return moments.withColumns(coefficients).select(
        "tenant",
        "responses",
        (F.col("mean_rating") - effect_at_means).alias("intercept"),
        *coefficients,
        F.when(
            F.col("rating_varies"),
            explained_variance / F.col(_covariance_column_name("rating", "rating")),
        ).alias("r_squared"),
    )


def _covariance_column_name(left: str, right: str) -> str:
    return "_".join(["covariance", *sorted([left, right])])


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix between the predictors and ``columns``, for Cramer's rule."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(_covariance_column_name(row, column)) for column in columns]
        for row in _PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
