"""Test models for holdout accuracy, agreement with reference solutions, and data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hiremarts import models
from hiremarts.models.features import with_screening_features
from hiremarts.models.naive_bayes import predict_classes
from hiremarts.session import create_small_dataframe
from hiremarts.sources import SharedFolder
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.tables import APPLICATION, OPENING, SingleTenantSource, at

VISITS_SQL = """
    SELECT applicant_id, opening_id
    FROM application SEMI JOIN opening USING (opening_id)
    WHERE applicant_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY ALL
    ORDER BY min(created_date), opening_id
"""


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_qualification_model_meets_auc_and_calibration_thresholds(spark, sample_folder):
    predictions = to_sorted_pandas(models.predict_qualification(spark, sample_folder))
    assert area_under_curve(predictions.qualified, predictions.probability) >= 0.65
    assert abs(predictions.probability.mean() - predictions.qualified.mean()) <= 0.05


def test_acceptance_model_meets_auc_threshold_without_label_leakage(
    spark, sample_folder
):
    predictions = to_sorted_pandas(
        models.predict_offer_acceptance(spark, sample_folder)
    )
    assert area_under_curve(predictions.accepted, predictions.probability) >= 0.6

    tables = SharedFolder(spark, sample_folder)
    masked_date = F.when(
        F.year("offer_released_date") < 2025, F.col("offer_acceptance_date")
    )
    masked_tables = tables.replacing(
        application=tables["application"].withColumn(
            "offer_acceptance_date", masked_date
        )
    )
    assert np.allclose(
        to_sorted_pandas(
            models.predict_offer_acceptance(spark, masked_tables)
        ).probability,
        predictions.probability,
    )


def test_days_to_join_model_beats_median_baseline(spark, sample_folder):
    predictions = to_sorted_pandas(models.predict_days_to_join(spark, sample_folder))
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert (
        mae
        <= 0.6
        * (predictions.actual_days - predictions.actual_days.median()).abs().mean()
    )


def test_rejection_reason_model_beats_majority_class_baseline(spark, sample_folder):
    predictions = to_sorted_pandas(
        models.predict_rejection_reason(spark, sample_folder)
    )
    assert predictions.predicted_reason.notna().all()
    labelled = predictions.dropna()
    assert (
        labelled.reason == labelled.predicted_reason
    ).mean() >= labelled.reason.value_counts(normalize=True).max() + 0.1


@pytest.mark.parametrize(
    "cutoff",
    [date(2025, 1, 1), date(2000, 1, 1)],
    ids=["trained", "nothing to learn from"],
)
@pytest.mark.parametrize(
    "model, scored_by, highest",
    [
        (models.predict_qualification, "created_date", 1),
        (models.predict_offer_acceptance, "offer_released_date", 1),
        (models.predict_days_to_join, "offer_acceptance_date", 10_000),
    ],
)
def test_every_holdout_row_gets_an_in_range_prediction_on_messy_data(
    spark, messy_folder, model, scored_by, highest, cutoff
):
    predictions = collect_sorted_rows(model(spark, messy_folder, cutoff))
    expected = fetch_sql_rows(
        messy_folder,
        f"SELECT app_id FROM application WHERE {scored_by} >= '{cutoff}' ORDER BY 1",
    )
    assert [row[:1] for row in predictions] == expected
    assert all(0 <= prediction <= highest for *_, prediction in predictions)


def test_predicted_reason_is_null_without_training_data(spark):
    assert collect_sorted_rows(
        models.predict_rejection_reason(
            spark, SingleTenantSource(spark), date(2024, 1, 1)
        )
    ) == [(1000, None, None)]


def test_rating_regression_matches_numpy_least_squares(spark, folder):
    responses_sql = """
        SELECT tenant, applicant_nps, 1, (application.status_id IS NOT DISTINCT FROM 13)::INT,
            (epoch_us(eval_start_time) - epoch_us(created_date)) / 86400e6 AS wait,
            (epoch_us(eval_by_time) - epoch_us(eval_start_time)) / 86400e6 AS span
        FROM evaluation JOIN application ON app_id = application_id JOIN opening USING (opening_id)
        WHERE applicant_nps BETWEEN 1 AND 10 AND wait >= 0 AND span >= 0
    """
    by_tenant = defaultdict(list)
    for tenant, *values in fetch_sql_rows(folder, responses_sql):
        by_tenant[tenant].append(values)
    fits = collect_sorted_rows(models.rating_driver_regression(spark, folder))
    assert [fit[:2] for fit in fits] == sorted(
        (name, len(rows)) for name, rows in by_tenant.items() if len(rows) >= 30
    )
    for tenant, _, *fit in fits:
        values = np.array(by_tenant[tenant])
        coefficients, (rss,), *_ = np.linalg.lstsq(values[:, 1:], values[:, 0])
        assert fit == pytest.approx(
            [*coefficients, 1 - rss / (values[:, 0].var() * len(values))], rel=1e-7
        )


@pytest.mark.parametrize(
    "length, rejected, fit",
    [
        (lambda n: 3 * n + 1, lambda n: n % 2, [None] * 5),
        (lambda n: n % 7, lambda n: 0, [None] * 5),
        (lambda n: n % 7, lambda n: n % 2, [8, 0, 0, 0, None]),
    ],
    ids=["length follows the wait", "nobody is rejected", "ratings are constant"],
)
def test_rating_regression_handles_degenerate_inputs(spark, length, rejected, fit):
    start_times = {
        n: APPLICATION["created_date"] + timedelta(hours=n) for n in range(30)
    }
    source = SingleTenantSource(
        spark,
        application=[
            APPLICATION | {"app_id": 0, "status_id": None},
            APPLICATION | {"app_id": 1},
        ],
        evaluation=[
            (n, rejected(n), 702, 9002, 8, start, start + timedelta(hours=length(n)))
            for n, start in start_times.items()
        ],
    )
    assert collect_sorted_rows(models.rating_driver_regression(spark, source)) == [
        ("acme", 30, *fit)
    ]


def test_outcome_probabilities_handle_cycles_dead_ends_and_closed_loops(spark):
    transitions = [
        (701, 702),
        (701, 710),
        (702, 701),
        (702, 709),
        (703, 704),
        (704, 703),
        (705, 799),
        (705, 711),
        (709, 701),
    ]
    history = (
        [(1000, *transition, None) for transition in transitions]
        + [(1000, 701, 702, at("2024-01-01"))] * 5
        + [(7, 701, 711, None)]
    )
    actual = collect_sorted_rows(
        models.step_outcome_probabilities(
            spark, SingleTenantSource(spark, application_state_history=history)
        )
    )
    expected = {
        701: (1 / 3, 2 / 3, 0),
        702: (2 / 3, 1 / 3, 0),
        703: (0, 0, 0),
        704: (0, 0, 0),
        705: (0, 0, 0.5),
    }
    assert [row[1:] for row in actual] == [
        pytest.approx((step, *probabilities), abs=0, rel=1e-12)
        for step, probabilities in expected.items()
    ]


def test_outcome_probabilities_match_fixed_point_iteration(spark, folder):
    transition_counts_sql = """
        SELECT tenant, from_step, to_step, count(DISTINCT app_id)
        FROM application_state_history JOIN application USING (app_id) JOIN opening USING (opening_id)
        WHERE from_step <> to_step AND from_step NOT IN (709, 710, 711)
        GROUP BY ALL
    """
    transitions = defaultdict(Counter)
    for tenant, from_step, to_step, weight in fetch_sql_rows(
        folder, transition_counts_sql
    ):
        transitions[tenant, from_step][tenant, to_step] = weight
    probabilities = {
        state: np.array([709, 710, 711]) == state[1]
        for targets in transitions.values()
        for state in targets
    }
    for _ in range(200):
        for state, targets in transitions.items():
            probabilities[state] = (
                sum(
                    probabilities[target] * weight for target, weight in targets.items()
                )
                / targets.total()
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(models.step_outcome_probabilities(spark, folder))
    }
    assert actual == {
        state: pytest.approx(tuple(probabilities[state])) for state in transitions
    }


def test_clustering_converges_with_low_inertia(spark, sample_folder):
    funnels = to_sorted_pandas(models.cluster_opening_funnels(spark, sample_folder))
    features_sql = """
        SELECT opening_id, count(*),
            avg(EXISTS (FROM application_state_history
                        WHERE app_id = own.app_id AND from_step = 701 AND to_step = 702)::INT),
            avg((status_id IS NOT DISTINCT FROM 13)::INT), count(offer_released_date) / count(*)
        FROM application own WHERE opening_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1
    """
    assert np.allclose(funnels.iloc[:, :5], fetch_sql_rows(sample_folder, features_sql))

    points = np.column_stack([np.log(funnels.applications), funnels.iloc[:, 2:5]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [
            points[funnels.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == funnels.cluster_no).mean() >= 0.95
    assert (
        squared_distances[funnels.index, funnels.cluster_no].sum()
        <= 0.6 * (points**2).sum()
    )


def test_zero_variance_features_form_one_cluster(spark):
    clustered_df = models.cluster_opening_funnels(
        spark, SingleTenantSource(spark), least_applications=1
    )
    assert collect_sorted_rows(clustered_df) == [(10, 1, 1.0, 1.0, 1.0, 0)]


def test_forecast_beats_mean_baseline_without_lookahead(spark, sample_folder):
    forecast = to_sorted_pandas(
        models.forecast_daily_applications(spark, sample_folder)
    )
    counts_sql = """
        SELECT tenant, count(*) FILTER (DATE '2025-12-04' - created_date::DATE BETWEEN 1 AND 56) / 56,
            count(*) FILTER (created_date::DATE BETWEEN '2025-12-04' AND '2025-12-31')
        FROM application JOIN opening USING (opening_id) GROUP BY 1
    """
    tenants = pd.DataFrame(
        fetch_sql_rows(sample_folder, counts_sql), columns=["tenant", "flat", "actual"]
    ).set_index("tenant")
    assert len(forecast) == 28 * len(tenants)
    assert forecast.groupby("tenant").actual.sum().to_dict() == tenants.actual.to_dict()
    baseline_error = (forecast.actual - forecast.tenant.map(tenants.flat)).abs().sum()
    assert (forecast.actual - forecast.forecast).abs().sum() <= baseline_error

    tables = SharedFolder(spark, sample_folder)
    train_tables = tables.replacing(
        application=tables["application"].where("created_date < '2025-12-04'")
    )
    assert np.allclose(
        to_sorted_pandas(
            models.forecast_daily_applications(spark, train_tables)
        ).forecast,
        forecast.forecast,
    )


def get_visits_and_suggestions(spark, folder):
    visits = defaultdict(list)
    recommendations = defaultdict(list)
    for applicant, opening in fetch_sql_rows(folder, VISITS_SQL):
        visits[applicant].append(opening)
    for applicant, rank, opening, is_held_out in collect_sorted_rows(
        models.recommend_openings(spark, folder)
    ):
        recommendations[applicant].append(opening)
        assert (rank, is_held_out) == (
            len(recommendations[applicant]),
            opening == visits[applicant][-1],
        )
    return visits, recommendations


def test_recommends_up_to_ten_unseen_openings_to_returning_applicants(
    spark, messy_folder
):
    visits, recommendations = get_visits_and_suggestions(spark, messy_folder)
    openings = {
        opening
        for (opening,) in fetch_sql_rows(messy_folder, "SELECT opening_id FROM opening")
    }
    assert recommendations.keys() == {
        applicant for applicant in visits if len(visits[applicant]) > 1
    }
    for applicant, recommended in recommendations.items():
        unseen = openings - set(visits[applicant][:-1])
        assert (
            len(recommended)
            == len(unseen.intersection(recommended))
            == min(10, len(unseen))
        )
    assert any(len(recommended) < 10 for recommended in recommendations.values())


def test_recommendations_beat_popularity_baseline(spark, sample_folder):
    visits, recommendations = get_visits_and_suggestions(spark, sample_folder)
    popular = dict(
        Counter(
            opening for seen in visits.values() for opening in seen[:-1] or seen
        ).most_common(10)
    )
    hits = sum(
        visits[applicant][-1] in recommended
        for applicant, recommended in recommendations.items()
    )
    assert (
        hits
        >= 1.5 * sum(visits[applicant][-1] in popular for applicant in recommendations)
        > 0
    )


def test_injected_anomalies_rank_first_with_correct_signal(spark):
    def day(offset):
        return APPLICATION["created_date"] + timedelta(offset)

    normal_history = [(None, 701, day(0)), (701, 702, day(2)), (702, 707, day(9))]
    anomalies = {
        "repeated_steps": normal_history[:2]
        + [(702 - n % 2, 701 + n % 2, day(4 + 2 * n)) for n in range(40)],
        "back_dated": [
            (from_step, to_step, time - timedelta(300))
            for from_step, to_step, time in normal_history
        ],
        "rare_move": [normal_history[0], (701, 707, day(9))],
        "odd_timing": [*normal_history[:2], (702, 707, day(900))],
        "broken_chain": [*normal_history[:2], (705, 707, day(9))],
        "bypassed_interviews": normal_history,
        "no_history": [],
    }
    histories = [*anomalies.values(), *[normal_history] * 200]
    unevaluated_key = list(anomalies).index("bypassed_interviews")
    source = SingleTenantSource(
        spark,
        application=[APPLICATION | {"app_id": key} for key in range(len(histories))],
        application_state_history=[
            (key, *transition)
            for key, history in enumerate(histories)
            for transition in history
        ],
        evaluation=[
            (key, key, 703, 9002, 8, day(4), day(5))
            for key in range(len(histories))
            if key != unevaluated_key
        ],
    )
    ranked = collect_sorted_rows(
        models.detect_unusual_histories(spark, source).select(
            "anomaly_rank", "app_id", "main_signal"
        )
    )
    assert [rank for rank, *_ in ranked] == list(range(1, len(histories) + 1))
    assert sorted(row[1:] for row in ranked[: len(anomalies)]) == list(
        enumerate(anomalies)
    )


def test_classifies_hundreds_of_reasons_determined_by_two_features(spark):
    keys = range(400 * 4)
    days = [at("2024-06-01")] * 3 + [at("2025-06-01")]
    source = SingleTenantSource(
        spark,
        opening=[
            OPENING | {"opening_id": key, "bu_id": key // 20, "jl_id": key % 20}
            for key in range(400)
        ],
        application=[
            APPLICATION
            | {
                "app_id": key,
                "opening_id": key // 4,
                "last_status_change_date": days[key % 4],
            }
            for key in keys
        ],
        application_exit=[(key, 702, "X", f"reason {key // 4}") for key in keys],
    )
    predictions = to_sorted_pandas(models.predict_rejection_reason(spark, source))
    assert (
        len(predictions) == 400
        and (predictions.reason == predictions.predicted_reason).all()
    )


def classify(spark, train_rows: list[tuple], test_rows: list[tuple]) -> list[str]:
    train_df = create_small_dataframe(
        spark, train_rows, "label string, a int, b int, c int"
    )
    test_df = create_small_dataframe(
        spark,
        [(key, *row) for key, row in enumerate(test_rows)],
        "key int, a int, b int, c int",
    )
    predictions_df = predict_classes(
        train_df, test_df, "key", "label", [F.col(name) for name in "abc"]
    )
    return to_sorted_pandas(predictions_df).predicted.tolist()


def test_class_ranked_second_on_every_feature_can_have_highest_posterior(spark):
    top_class_rows = [("a", 1, 0, 0), ("b", 0, 1, 0), ("c", 0, 0, 1)]
    train_rows = (
        top_class_rows * 40
        + [("second", *row[1:]) for row in top_class_rows] * 30
        + [("commonest", 0, 0, 0)] * 100
    )
    assert classify(spark, train_rows, [(1, 1, 1)]) == ["second"]


def test_predicted_class_matches_brute_force_scoring(unfriendly_session):
    rng = random.Random(0)
    labels = [
        f"class {key}"
        for key, size in enumerate([90, 40, 25, 12, 10, 5, 3, 2] + [1] * 30)
        for _ in range(size)
    ]
    train_rows = [
        (label, *(min(int(rng.expovariate(0.6)), 7) for _ in range(3)))
        for label in labels
    ]
    class_counts = Counter(labels)
    value_counts = Counter(value for _, *row in train_rows for value in enumerate(row))
    joint_counts = Counter(
        (label, value) for label, *row in train_rows for value in enumerate(row)
    )

    def posterior(label: str, row: tuple) -> Fraction:
        score = Fraction(class_counts[label])
        for value in enumerate(row):
            score *= (
                joint_counts[label, value]
                + 20 * Fraction(value_counts[value] or 1, len(train_rows))
            ) / (class_counts[label] + 20)
        return score

    test_rows = list(product(range(9), repeat=3))
    expected = [
        min((-posterior(label, row), label) for label in class_counts)[1]
        for row in test_rows
    ]
    assert classify(unfriendly_session, train_rows, test_rows) == expected


def test_screening_feature_scaling_is_monotonic_for_large_values(spark):
    notice_days = [-5, 30, 365, 366, 5000, 1e300]
    rows = [
        APPLICATION | {"app_id": key, "app_meta_data": f'{{"noticeDays": {n}}}'}
        for key, n in enumerate(notice_days)
    ]
    values = to_sorted_pandas(
        with_screening_features(
            SingleTenantSource(spark, application=rows)["application"]
        )
    ).noticeDays
    assert (
        (values.diff()[1:] > 0).all()
        and values[1] == pytest.approx(30, rel=0.01)
        and values.max() < 2000
    )
