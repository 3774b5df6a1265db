"""Categorical Naive Bayes built on distributed count tables. Supports any number of classes.

Each row is assigned the class with the highest posterior, without a cross join against all classes. The few largest
classes (the top classes) are scored in an array column on each row. The row is resolved at that stage if an upper bound
shows that no other class can match the best of them.

Only unresolved rows are searched further. Each feature value, each pair of values, and the full feature vector
contribute their most frequent non-top class in the training data as a candidate. The best score so far becomes the
pruning threshold, and a class is pruned only if its upper bound is below that threshold.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import union_by_name
from hiremarts.storage import materialize

# Smoothing strength: the global feature distribution dominates until a class has about this many rows of its own.
_PRIOR_ROWS = 20
# Added to upper bounds so that rounding error never prunes a class that ties with the best.
_SCORE_TOLERANCE = 1e-6
# Number of classes scored for every row. Does not affect the predictions.
_NUM_TOP_CLASSES = 16


def predict_classes(
    train_df: DataFrame,
    inference_df: DataFrame,
    key: str,
    label: str,
    features: Sequence[Column],
) -> DataFrame:
    """Train on ``train_df`` and add the ``predicted`` class to ``inference_df``, which must be unique on ``key``.

    Null is treated as its own category, and ties go to the class that sorts first. The prediction is null only if
    ``train_df`` is empty.
    """
    feature_hashes = F.array(
        *(F.xxhash64(F.lit(index), feature) for index, feature in enumerate(features))
    )
    train_counts = materialize(
        train_df.groupBy(
            feature_hashes.alias("values"), F.col(label).alias("class")
        ).count()
    )
    gains, base_scores = _compute_weights(train_counts, len(features))
    top_classes = _get_top_classes(base_scores)
    if top_classes.isEmpty():
        return inference_df.withColumn(
            "predicted", F.lit(None).cast(train_counts.schema["class"].dataType)
        )

    def exclude_top_classes(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(top_classes), "class", "left_anti")

    bounds = _compute_upper_bounds(exclude_top_classes(gains), base_scores)
    scored = _with_best_top_class(
        inference_df.withColumn("values", feature_hashes),
        key,
        len(features),
        top_classes,
        gains,
        bounds,
    )
    max_other_base = (
        exclude_top_classes(base_scores)
        .agg(F.max("base") + _SCORE_TOLERANCE)
        .first()[0]
    )
    is_unresolved = F.greatest("_reach", F.lit(max_other_base)) >= F.col("_score")
    scored = materialize(
        scored.select(
            *inference_df.columns,
            "predicted",
            "_score",
            F.when(is_unresolved, F.col("values")).alias("values"),
        )
    )
    resolved = scored.filter("values IS NULL").drop("_score", "values")
    unresolved = scored.filter("values IS NOT NULL")
    if unresolved.isEmpty():
        return resolved

    current_best = materialize(
        unresolved.select("values", "predicted", "_score")
        .toDF("values", "class", "score")
        .distinct()
    )

    def score_and_group(candidates: DataFrame) -> GroupedData:
        return current_best.unionByName(
            _score_candidates(materialize(candidates), gains, base_scores).select(
                *current_best.columns
            )
        ).groupBy("values")

    initial_candidates = _get_initial_candidates(
        current_best.select("values"), exclude_top_classes(train_counts), len(features)
    )
    thresholds = materialize(
        score_and_group(initial_candidates).agg(F.max("score").alias("to_beat"))
    )
    best_classes = score_and_group(
        _select_candidates_by_bound(
            thresholds, bounds, exclude_top_classes(base_scores)
        )
    ).agg(_argmax_class(F.round("score", 9)))
    predictions_by_hash = best_classes.select(
        F.xxhash64("values").alias("profile"), F.col("class").alias("predicted")
    )
    unresolved_with_hash = unresolved.select(
        *inference_df.columns, F.xxhash64("values").alias("profile")
    )
    deduplicated = predictions_by_hash.groupBy("profile").agg(
        F.min("predicted").alias("predicted")
    )
    return resolved.unionByName(
        join_dimension(
            unresolved_with_hash, deduplicated, "profile", spread_by=key, how="left"
        ).drop("profile")
    )


def _compute_weights(
    train_counts: DataFrame, num_features: int
) -> tuple[DataFrame, DataFrame]:
    """Return the positive ``gain`` per observed (value, class) and the per-class ``base`` score that gains add to."""
    total_rows = train_counts.agg(F.sum("count")).first()[0] or 0
    exploded = train_counts.select(
        "class", "count", F.posexplode("values").alias("place", "value")
    )
    joint_counts = materialize(
        exploded.groupBy("place", "value", "class").agg(F.sum("count").alias("both"))
    )
    value_counts = joint_counts.groupBy("value").agg(F.sum("both").alias("with_value"))
    gain = F.log1p(F.col("both") / F.col("with_value") * (total_rows / _PRIOR_ROWS))
    gains = join_dimension(
        joint_counts, value_counts, "value", spread_by="class"
    ).select("place", "value", "class", gain.alias("gain"))
    class_size = F.sum("count")
    base_score = F.log(class_size) - num_features * F.log(class_size + _PRIOR_ROWS)
    base_scores = train_counts.groupBy("class").agg(
        class_size.alias("size"), base_score.alias("base")
    )
    return materialize(gains), materialize(base_scores)


def _get_top_classes(base_scores: DataFrame) -> DataFrame:
    """Return the largest classes with their base scores and a 1-based ``slot`` index in class order."""
    largest = (
        base_scores.filter(F.isnotnull("class"))
        .orderBy(F.desc("size"), "class")
        .limit(_NUM_TOP_CLASSES)
    )
    collected = largest.agg(
        F.sort_array(F.collect_list(F.struct("class", "base"))).alias("leaders")
    )
    return materialize(
        collected.select(F.posexplode("leaders")).select(
            (F.col("pos") + 1).alias("slot"), "col.*"
        )
    )


def _with_best_top_class(
    inference_df: DataFrame,
    key: str,
    num_features: int,
    top_classes: DataFrame,
    gains: DataFrame,
    bounds: DataFrame,
) -> DataFrame:
    """Add the best top class as ``predicted``, its ``_score``, and the row's highest upper bound as ``_reach``."""
    base_scores = [
        base_score
        for _, base_score in sorted(top_classes.select("slot", "base").collect())
    ]
    slot_gains = (
        F.zeroifnull(F.max(F.when(F.col("slot") == slot + 1, F.col("gain"))))
        for slot in range(len(base_scores))
    )
    grouped_by_value = union_by_name(
        [gains.join(F.broadcast(top_classes), "class"), bounds]
    ).groupBy(F.col("value").alias("_value"))
    value_lookup = materialize(
        grouped_by_value.agg(
            F.array(*slot_gains).alias("_gains"), F.max("bound").alias("_bound")
        )
    )

    scored = inference_df.withColumns(
        {"_scores": F.lit(base_scores), "_reach": F.lit(None).cast("double")}
    )
    column_updates = {
        "_scores": F.zip_with(
            "_scores",
            F.coalesce("_gains", F.lit([0.0] * len(base_scores))),
            lambda a, b: a + b,
        ),
        "_reach": F.greatest("_reach", "_bound"),
    }
    for index in range(num_features):
        value = F.col("values")[index].alias("_value")
        join_keys = inference_df.select(value)
        scored = join_dimension(
            scored.select("*", value),
            value_lookup,
            "_value",
            spread_by=key,
            how="left",
            keys_like=join_keys,
        )
        scored = scored.withColumns(column_updates).drop(*value_lookup.columns)
    # Rounding is slow and only matters for near-ties, so round only the scores close to the maximum.
    rounded = F.transform(
        "_scores",
        lambda score: F.when(
            score + _SCORE_TOLERANCE >= F.col("_score"), F.round(score, 9)
        ),
    )
    return (
        scored.withColumn("_score", F.array_max("_scores"))
        .withColumn("_rounded", rounded)
        .withColumn("_slot", F.array_position("_rounded", F.array_max("_rounded")))
        .join(
            F.broadcast(top_classes.toDF("_slot", "predicted", "_base")),
            "_slot",
            "left",
        )
    )


def _get_initial_candidates(
    feature_vectors: DataFrame, train_counts: DataFrame, num_features: int
) -> DataFrame:
    """Return (values, class) candidates whose class is the most frequent for one of the feature subsets checked."""
    indices = range(num_features)
    subsets = dict.fromkeys(
        [(), *combinations(indices, 1), *combinations(indices, 2), tuple(indices)]
    )
    hash_exprs = (
        f"xxhash64(0{''.join(f', values[{index}]' for index in subset)})"
        for subset in subsets
    )
    context = F.explode(F.expr(f"array({', '.join(hash_exprs)})"))
    context_counts = (
        train_counts.withColumn("context", context)
        .groupBy("context", "class")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent_classes = materialize(
        context_counts.groupBy("context").agg(_argmax_class(F.col("count")))
    )
    contexts = feature_vectors.withColumn("context", context)
    return (
        join_dimension(contexts, most_frequent_classes, "context", spread_by="values")
        .drop("context")
        .distinct()
    )


def _compute_upper_bounds(gains: DataFrame, base_scores: DataFrame) -> DataFrame:
    """Compute a score upper bound per (value, class), valid for rows where that value has the class's largest gain."""
    max_gains = gains.groupBy("class", "place").agg(F.max("gain").alias("peak"))
    class_stats = (
        max_gains.groupBy("class")
        .agg(F.collect_list("peak").alias("peaks"))
        .join(base_scores, "class")
    )
    bound = F.aggregate(
        "peaks",
        F.col("base") + _SCORE_TOLERANCE,
        lambda acc, max_gain: acc + F.least(max_gain, F.col("gain")),
    )
    bounds = join_dimension(gains, class_stats, "class", spread_by="value").withColumn(
        "bound", bound
    )
    return materialize(bounds.select("value", "class", "bound"))


def _select_candidates_by_bound(
    thresholds: DataFrame, bounds: DataFrame, base_scores: DataFrame
) -> DataFrame:
    """Return every (values, class) that could score highest, given that some class already scores ``to_beat``."""
    # Adding the floored score to the join key avoids joining all rows of a frequent value to all of its rare classes.
    exploded = thresholds.withColumn("value", F.explode("values")).withColumn(
        "level", F.floor("to_beat")
    )
    score_buckets = exploded.select("value", "level").distinct()
    eligible_bounds = materialize(
        join_dimension(bounds, score_buckets, "value", spread_by="class").filter(
            "bound >= level"
        )
    )
    matched_candidates = join_dimension(
        exploded, eligible_bounds, ["value", "level"], spread_by="values"
    ).filter("bound >= to_beat")

    # A class that shares no value with a row gets just its base score, so only the highest base can win that way.
    best_base_class = base_scores.agg(_argmax_class(F.round("base", 9)))
    fallback_candidates = thresholds.select("values").crossJoin(
        F.broadcast(best_base_class)
    )
    return (
        matched_candidates.select("values", "class")
        .unionByName(fallback_candidates)
        .distinct()
    )


def _score_candidates(
    candidates: DataFrame, gains: DataFrame, base_scores: DataFrame
) -> DataFrame:
    """Compute the unnormalized log posterior of each (values, class). Values never seen with a class contribute 0."""
    value = F.explode("values")
    value_gains = join_dimension(
        candidates.withColumn("value", value),
        gains,
        ["value", "class"],
        spread_by="values",
        how="left",
    )
    total_gains = value_gains.groupBy("values", "class").agg(
        F.zeroifnull(F.sum("gain")).alias("gain")
    )
    with_base_scores = join_dimension(
        total_gains, base_scores, "class", spread_by="values", keys_like=candidates
    )
    return with_base_scores.withColumn("score", F.col("base") + F.col("gain"))


def _argmax_class(score: Column) -> Column:
    return F.min(F.struct(-score, "class"))["class"].alias("class")
