"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Bad-page rates use hierarchical beta priors: a host's prior is centred on its registered domain's rate, a domain's on
its public suffix's rate, and a suffix's on the global rate. Prior strengths are estimated from the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremarts.llm.tables import column, lower_ascii, texts_by_id, written
from hiremarts.operators.joins import join_dimension

# Second-level labels under which country-code registries assign domains, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

_LEVELS = ("host", "domain", "suffix", "everything")
_WEAKEST_PRIOR = 2.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 100.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page as allowed or blocked. ``labels_df`` provides a ``bad`` label for a subset of page IDs.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its host's bad rate exceeds ``max_bad_rate`` at the given ``confidence``. The result has ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, and the host's posterior ``bad_rate`` and its lower bound ``bad_rate_at_least``.

    URLs that are null or lack ``://`` get an empty host and path and are scored as a single host. Null labels are
    ignored, and a page with several labels is bad if any of them is. Rows with a null ID are dropped, rows are
    deduplicated by ID, other columns are ignored, and empty input returns no rows.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    parsed_df = written(
        texts_by_id(pages_df, id_col, url_col).select(
            F.col("doc_id").alias("page_id"),
            lower_ascii(F.regexp_extract("text", url_pattern, 1)).alias("host"),
            F.regexp_extract("text", url_pattern, 2).alias("path"),
        )
    )
    page_labels_df = labels_df.groupBy(column(id_col).alias("page_id")).agg(
        F.max(F.col("bad").cast("boolean")).alias("bad")
    )
    counts_df = (
        parsed_df.join(page_labels_df, "page_id", "left")
        .groupBy("host")
        .agg(F.count("bad"), F.count_if("bad"))
    )
    reputation_df = written(
        host_reputation(counts_df, confidence=confidence, suffixes=suffixes)
    )

    matched_rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(
        F.col("bad_rate_at_least") > max_bad_rate, "block"
    ).otherwise("allow")
    return join_dimension(parsed_df, reputation_df, "host", spread_by="page_id").select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_at_least",
    )


def host_reputation(
    counts_df: DataFrame, *, confidence: float = 0.95, suffixes: Sequence[str] = ()
) -> DataFrame:
    """Compute each host's ``domain``, ``bad_rate`` and ``bad_rate_at_least`` from (host, labelled pages, bad pages).

    Counts are first aggregated bottom-up, with each group's effective sample size capped just above its prior
    strength so that one large host cannot dominate its siblings. Priors are then propagated top-down, leaving out
    each group's own contribution. ``suffixes`` lists additional public suffixes, such as those of blog platforms.
    """
    groups_df = counts_df.toDF("host", "n", "bad").withColumns(
        _host_ancestors(F.col("host"), suffixes)
    )
    levels = []
    for depth, parent_col in enumerate(_LEVELS[1:], 1):
        groups_df = written(groups_df)
        strength = _estimate_prior_strength(groups_df, parent_col)
        weight = (strength + 1) / (F.col("n") + strength)
        groups_df = groups_df.withColumns(
            {"n_up": F.col("n") * weight, "bad_up": F.col("bad") * weight}
        )
        levels.append((_LEVELS[depth - 1], parent_col, strength, groups_df))
        groups_df = groups_df.groupBy(*_LEVELS[depth:]).agg(
            F.sum("n_up").alias("n"), F.sum("bad_up").alias("bad")
        )

    posterior_df = groups_df.withColumns(
        {"alpha": F.col("bad") + 1, "total": F.col("n") + 2}
    )
    for level_col, parent_col, strength, groups_df in reversed(levels):
        parent_df = posterior_df.select(parent_col, "alpha", "total")
        prior_mean = (F.col("alpha") - F.col("bad_up")) / (
            F.col("total") - F.col("n_up")
        )
        posterior_df = join_dimension(
            groups_df, parent_df, parent_col, spread_by=level_col
        ).withColumns(
            {
                "alpha": F.col("bad") + strength * prior_mean,
                "total": F.col("n") + strength,
            }
        )
    alpha, total = F.col("alpha"), F.col("total")
    lower_bound = F.least(
        beta_quantile(alpha, total - alpha, 1 - confidence), alpha / total
    )
    return posterior_df.select(
        "host",
        "domain",
        (alpha / total).alias("bad_rate"),
        lower_bound.alias("bad_rate_at_least"),
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a beta quantile (Abramowitz and Stegun 26.5.22), clamping shapes to the formula's minimum of 1."""
    alpha = F.greatest(alpha, F.lit(1.0))
    beta = F.greatest(beta, F.lit(1.0))
    z_score = NormalDist().inv_cdf(1 - probability)
    shift = (z_score**2 - 3) / 6
    alpha_term = 1 / (2 * alpha - 1)
    beta_term = 1 / (2 * beta - 1)
    harmonic_mean = 2 / (alpha_term + beta_term)
    exponent = z_score * F.sqrt(harmonic_mean + shift) / harmonic_mean - (
        beta_term - alpha_term
    ) * (shift + 5 / 6 - 2 / 3 / harmonic_mean)
    return alpha / (alpha + beta * F.exp(2 * exponent))


def _host_ancestors(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive a host's ancestor columns, ignoring user info, port and trailing dot. An IP address is its own domain."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
    custom_depths = [
        F.when(hostname.endswith(f".{suffix}"), suffix.count(".") + 1)
        for suffix in suffixes
    ]
    registry_depth = F.when(
        hostname.rlike(rf"\.({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z"), 2
    )
    suffix_depth = F.greatest(F.lit(1), registry_depth, *custom_depths)
    suffix, domain = (
        F.call_function(
            "substring_index", hostname, F.lit("."), -suffix_depth - extra_labels
        )
        for extra_labels in (0, 1)
    )
    return {
        "domain": F.when(is_ip_address, hostname).otherwise(domain),
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "everything": F.lit(0),
    }


def _estimate_prior_strength(groups_df: DataFrame, parent_col: str) -> float:
    """Estimate prior strength, as a page pseudo-count, from the variance of sibling rates (method of moments)."""
    n = F.col("n").cast("double")
    bad = F.col("bad").cast("double")
    by_parent = groups_df.filter(n > 0).groupBy(parent_col)
    rate = F.sum(bad) / F.sum(n)
    variance = rate * (1 - rate)
    dof = F.count("*") - 1
    moments_df = by_parent.agg(
        (F.sum(bad * bad / n) - F.sum(bad) * rate - variance * dof).alias("excess"),
        (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("room"),
    )
    excess_var, max_excess_var = moments_df.agg(F.sum("excess"), F.sum("room")).first()
    if max_excess_var is None or max_excess_var < 1:
        return _USUAL_PRIOR
    return (
        min(max(max_excess_var / excess_var - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess_var > 0
        else _STRONGEST_PRIOR
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
