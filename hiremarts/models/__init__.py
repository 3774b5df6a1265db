"""Models that are fitted on the source tables each time they run."""

from hiremarts.models.anomalies import detect_unusual_histories
from hiremarts.models.clusters import cluster_opening_funnels
from hiremarts.models.outcomes import step_outcome_probabilities
from hiremarts.models.predictions import (
    predict_days_to_join,
    predict_offer_acceptance,
    predict_qualification,
    predict_rejection_reason,
)
from hiremarts.models.ratings import rating_driver_regression
from hiremarts.models.suggestions import recommend_openings
from hiremarts.models.volume import forecast_daily_applications

__all__ = [
    "cluster_opening_funnels",
    "detect_unusual_histories",
    "forecast_daily_applications",
    "predict_days_to_join",
    "predict_offer_acceptance",
    "predict_qualification",
    "predict_rejection_reason",
    "rating_driver_regression",
    "recommend_openings",
    "step_outcome_probabilities",
]
