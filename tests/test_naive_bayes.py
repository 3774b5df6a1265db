"""Test the shuffle cost of naive Bayes classification on large inputs."""

from pyspark.sql import functions as F

from hiremarts.models import naive_bayes
from hiremarts.storage import materialize
from tests.compare import count_shuffled_rows


def test_shuffles_only_rows_with_minority_class_candidates(spark, monkeypatch):
    shuffle_counts, num_rows = [], 30_000

    def materialize_spy(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df)

    def make_dataset(num_majority_rows: int):
        """Build ten majority classes determined by digit_0 and thirty minority classes with unique feature values."""
        digit_exprs = (
            f"id DIV {10**place} % 10 AS digit_{place}" for place in range(5)
        )
        majority_df = spark.range(num_majority_rows).selectExpr(
            "id", "concat('large ', id % 10) AS label", *digit_exprs
        )
        minority_df = spark.range(300).selectExpr(
            "-1 - id", "concat('small ', id % 30)", *["10 + id % 30"] * 5
        )
        return majority_df.union(minority_df)

    monkeypatch.setattr(naive_bayes, "materialize", materialize_spy)
    train_df = make_dataset(2000)
    test_df = make_dataset(num_rows)
    predictions_df = naive_bayes.predict_classes(
        train_df, test_df, "id", "label", [F.col(name) for name in test_df.columns[2:]]
    )
    assert (
        tuple(
            predictions_df.selectExpr("count(*)", "count_if(predicted = label)").first()
        )
        == (num_rows + 300,) * 2
    )
    assert sum(shuffle_counts) + count_shuffled_rows(predictions_df) < num_rows / 2
