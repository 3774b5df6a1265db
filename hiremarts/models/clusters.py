"""Cluster openings by application volume and funnel conversion rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.marts.milestones import with_qualified_flag
from hiremarts.operators.keyed import drop_null_rows
from hiremarts.session import run_concurrently
from hiremarts.sources import SourceLike, open_source
from hiremarts.storage import materialize


def cluster_opening_funnels(
    spark: SparkSession,
    source: SourceLike,
    num_clusters: int = 4,
    least_applications: int = 10,
    num_restarts: int = 3,
) -> DataFrame:
    """Cluster openings with k-means so that each can be compared with similar openings.

    The features are the log application count and the qualification, rejection and offer rates, all
    standardized. Models are fitted with several seeds, and the one with the lowest training cost is used.
    """
    tables = open_source(spark, source)
    rate_conditions = {
        "qualified_share": F.col("qualified"),
        "rejected_share": F.col("status_id") == tables.codes.rejected_status,
        "offer_share": F.isnotnull("offer_released_date"),
    }
    app_count = F.count("*")
    funnels = materialize(
        with_qualified_flag(
            spark, tables, drop_null_rows(tables["application"], "opening_id")
        )
        .groupBy("opening_id")
        .agg(
            app_count.alias("applications"),
            *(
                (F.count_if(condition) / app_count).alias(name)
                for name, condition in rate_conditions.items()
            )
        )
        .filter(F.col("applications") >= least_applications)
    )

    feature_cols = [F.log("applications"), *map(F.col, rate_conditions)]
    stat_exprs = (
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in feature_cols
    )
    stats = funnels.agg(*stat_exprs).first()
    z_scores = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(feature_cols, stats)
        if has_variance
    ]
    if not z_scores:
        return funnels.withColumn("cluster_no", F.lit(0).cast("long"))

    features = funnels.withColumn("features", array_to_vector(F.array(*z_scores)))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01)
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        *funnels.columns, F.col("prediction").cast("long").alias("cluster_no")
    )
