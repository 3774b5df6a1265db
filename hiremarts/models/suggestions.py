"""Opening recommendations for returning applicants.

Openings are ranked in five kinds of candidate lists, from most to least specific:

- per opening, by the number of people who applied to them immediately before or after it;
- per tenant, skill family and month, by applicant count from that month onward, with later months down-weighted;
- per tenant and skill family, per tenant, and overall, by total applicant count.

An opening's score is its share of a list, weighted by how often applicants transition within that kind of
list. Each applicant is recommended the top-scoring openings they have not applied to, taken from the lists of their
latest opening and from the following month's list.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremarts.functions.text import normalize_label
from hiremarts.functions.times import month_no
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import drop_null_rows, union_by_name
from hiremarts.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningTotal,
    rank_rows,
    with_window_measures,
    slice_hot_groups,
)
from hiremarts.operators.skew import materialize_if_large
from hiremarts.sources import Source, SourceLike, open_source
from hiremarts.storage import materialize

# Key columns that identify a list of each kind.
_LIST_KEYS = {
    "neighbours": ("from_id",),
    "month": ("tenant", "family", "month_no"),
    "family": ("tenant", "family"),
    "tenant": ("tenant",),
    "all": (),
}
# Added to every list's applicant total to shrink scores that are based on very few applicants.
_SCORE_SMOOTHING = 3
_PAGE_SIZE = 16
_CANDIDATES_PER_TASK = 500_000
# Candidates are sharded across tasks for applicants with more than this many openings in their history.
_VISITS_PER_SHARD = 1000


def recommend_openings(
    spark: SparkSession, source: SourceLike, top_k: int = 10
) -> DataFrame:
    """Recommend openings to everyone who applied to more than one, with built-in leave-last-out evaluation.

    Each such applicant's latest opening is held out from the model, and ``is_hidden`` marks a hit.
    """
    tables = open_source(spark, source)
    openings = tables["opening"].select(
        "opening_id", "tenant", normalize_label("skill_family").alias("family")
    )
    visits = materialize(_build_visit_history(tables, openings))
    is_holdout = F.col("is_last") & (F.col("visit_no") > 1)
    train_visits = visits.filter(~is_holdout)

    holdout_visits = visits.filter(is_holdout).select(
        "applicant_id",
        F.col("opening_id").alias("hidden_id"),
        (F.col("visit_no") - 1).alias("visits"),
        "before.*",
    )
    latest_visits = holdout_visits.withColumnRenamed("opening_id", "from_id")
    recommendations = _recommend_unseen_openings(
        latest_visits, train_visits, _build_ranked_lists(train_visits, openings), top_k
    )
    return recommendations.select(
        "applicant_id",
        "suggestion_rank",
        "opening_id",
        (F.col("opening_id") == F.col("hidden_id")).alias("is_hidden"),
    )


def _build_visit_history(tables: Source, openings: DataFrame) -> DataFrame:
    """Number each applicant's distinct openings by first application time, with the previous visit in ``before``."""
    applications = drop_null_rows(tables["application"], "applicant_id", "created_date")
    enriched = join_dimension(
        applications,
        openings,
        "opening_id",
        spread_by="app_id",
        keys_like=tables["application"],
    )
    first_applications = enriched.groupBy("applicant_id", *openings.columns).agg(
        F.min("created_date").alias("at")
    )
    order_by = ["at", "opening_id"]
    sliced = slice_hot_groups(
        materialize_if_large(first_applications), "applicant_id", order_by
    )
    visits = with_window_measures(
        sliced.withColumn(
            "visit", F.struct(*openings.columns, month_no("at").alias("month_no"))
        ),
        ["applicant_id"],
        order_by,
        visit_no=RunningTotal(F.lit(1)),
        before=PreviousValue("visit"),
        next_id=NextValue("opening_id"),
    )
    return visits.select(
        "applicant_id",
        "visit.*",
        "visit_no",
        "before",
        F.isnull("next_id").alias("is_last"),
    )


def _build_ranked_lists(train_visits: DataFrame, openings: DataFrame) -> DataFrame:
    transitions = train_visits.filter(F.col("visit_no") > 1)
    symmetric_pairs_expr = "stack(2, before.opening_id, opening_id, opening_id, before.opening_id) AS (from_id, opening_id)"
    lookahead_window = Window.partitionBy("opening_id").orderBy(F.desc("month_no"))
    decayed_count = F.aggregate(
        "onward",
        F.lit(0.0),
        lambda acc, month: acc
        + month["count"] / (1 + month["month_no"] - F.col("month_no")),
    )
    monthly_counts = (
        train_visits.groupBy(*openings.columns, "month_no")
        .count()
        .withColumn(
            "onward",
            F.collect_list(F.struct("month_no", "count")).over(lookahead_window),
        )
        .withColumn("count", F.round(decayed_count, 6))
    )
    overall_counts = openings.join(
        train_visits.groupBy("opening_id").count(), "opening_id", "left"
    ).fillna({"count": 0})
    counts_by_kind = {
        "neighbours": transitions.selectExpr(symmetric_pairs_expr)
        .groupBy("from_id", "opening_id")
        .count(),
        "month": monthly_counts,
        "family": overall_counts,
        "tenant": overall_counts,
        "all": overall_counts,
    }

    weights = _estimate_list_weights(transitions)
    entries = materialize(
        union_by_name(
            counts.select(
                _list_name(kind).alias("list"),
                "opening_id",
                "count",
                F.lit(weights[kind]).alias("weight"),
            )
            for kind, counts in counts_by_kind.items()
        )
    )
    totals = materialize_if_large(
        entries.groupBy("list").agg(F.sum("count").alias("total"))
    )
    ranked = rank_rows(entries, ["list"], [F.desc("count"), "opening_id"], "place")
    score = F.col("weight") * F.col("count") / (F.col("total") + _SCORE_SMOOTHING)
    with_totals = join_dimension(
        ranked, totals, "list", spread_by="place", keys_like=entries
    )
    return with_totals.select("list", "place", "opening_id", score.alias("score"))


def _estimate_list_weights(transitions: DataFrame) -> dict[str, float]:
    """Estimate the weight of each list kind from smoothed transition frequencies.

    A transition stays in its skill family (by the next month, or later), stays only in its tenant, or crosses tenants.
    """
    transition_kind = (
        F.when(F.col("tenant") != F.col("before.tenant"), "all")
        .when(~F.col("family").eqNullSafe(F.col("before.family")), "tenant")
        .when(F.col("month_no") > F.col("before.month_no") + 1, "family")
        .otherwise("month")
    )
    counts = dict(transitions.groupBy(transition_kind).count().collect())
    kinds = ("month", "family", "tenant", "all")
    return {
        "neighbours": 1.0,
        **{
            kind: (counts.get(kind, 0) + 1) / (sum(counts.values()) + len(kinds))
            for kind in kinds
        },
    }


def _recommend_unseen_openings(
    latest_visits: DataFrame,
    train_visits: DataFrame,
    ranked_lists: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return each applicant's ``top_k`` highest-scoring openings that are not in their training history.

    For an applicant with n visited openings, the first n + ``top_k`` entries of a list contain enough unseen ones.
    Only the pages holding those entries are joined, which gives the same result as reading the full lists. Pages are
    exploded after their last shuffle, with the partition count scaled to the number of entries.
    """
    last_page = _page_index(F.col("visits") + top_k)
    pages_per_list, max_page = latest_visits.agg(
        F.sum(last_page + 1), F.max(last_page)
    ).first()
    pages = materialize(
        ranked_lists.withColumn("page", _page_index(F.col("place")))
        .filter(F.col("page") <= (max_page or 0))
        .groupBy("list", "page")
        .agg(F.collect_list(F.struct("opening_id", "score")).alias("entries"))
    )

    next_month_list = F.concat_ws(
        "/", F.lit("month"), "tenant", "family", F.col("month_no") + 1
    )
    list_names = [*map(_list_name, _LIST_KEYS), next_month_list]
    num_shards = F.ceil(F.col("visits") / _VISITS_PER_SHARD).alias("shares")
    required_pages = latest_visits.withColumn(
        "page", F.explode(F.sequence(F.lit(0), last_page))
    ).select(
        "applicant_id",
        "hidden_id",
        num_shards,
        "page",
        F.explode(F.array(*list_names)).alias("list"),
    )
    candidates = join_dimension(
        required_pages, pages, ["list", "page"], spread_by="applicant_id"
    ).drop("list", "page")
    shard_counts = latest_visits.select("applicant_id", "hidden_id", num_shards)
    visited = join_dimension(
        train_visits.select("applicant_id", "opening_id"),
        shard_counts,
        "applicant_id",
        spread_by="opening_id",
    )
    # Each visited opening is added as a null-score entry, which excludes it from the applicant's candidates.
    exclusion_entries = F.array(
        F.struct("opening_id", F.lit(None).cast("double").alias("score"))
    )
    packed_entries = candidates.unionByName(
        visited.select(*shard_counts.columns, exclusion_entries.alias("entries"))
    )

    max_candidates = (pages_per_list or 0) * len(list_names) * _PAGE_SIZE
    num_partitions = max(
        -(-max_candidates // _CANDIDATES_PER_TASK),
        latest_visits.sparkSession.sparkContext.defaultParallelism,
    )
    scored = (
        _assign_shards(packed_entries)
        .repartition(num_partitions, "applicant_id", "share")
        .select("applicant_id", "share", "hidden_id", F.inline("entries"))
        .groupBy("applicant_id", "share", "hidden_id", "opening_id")
        .agg(
            F.max("score").alias("score"), F.every(F.isnotnull("score")).alias("is_new")
        )
        .filter("is_new")
    )
    return _select_top_suggestions(
        _select_top_suggestions(scored, top_k, "applicant_id", "share"),
        top_k,
        "applicant_id",
    )


def _page_index(rank: Column) -> Column:
    return F.floor((rank - 1) / _PAGE_SIZE)


def _assign_shards(packed_entries: DataFrame) -> DataFrame:
    """Add the shard ID as ``share``. For applicants with multiple shards, entries are hash-partitioned by opening."""

    def build_shard_struct(shard_id: Column, entries: Column) -> Column:
        return F.struct(shard_id.cast("long").alias("share"), entries.alias("entries"))

    sharded_entries = F.transform(
        "entries",
        lambda entry: build_shard_struct(
            F.pmod(F.xxhash64(entry.opening_id), "shares"), F.array(entry)
        ),
    )
    shard_structs = F.when(F.col("shares") > 1, sharded_entries).otherwise(
        F.array(build_shard_struct(F.lit(0), F.col("entries")))
    )
    return packed_entries.select("applicant_id", "hidden_id", F.inline(shard_structs))


def _select_top_suggestions(
    scored: DataFrame, top_k: int, *partition_cols: str
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "opening_id")
    )
    top_ranked = scored.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return top_ranked.withColumn("suggestion_rank", F.col("rank").cast("long")).drop(
        "rank"
    )


def _list_name(kind: str) -> Column:
    return F.concat_ws("/", F.lit(kind), *_LIST_KEYS[kind])
