"""URL filtering by explicit rules, falling back to an empirical-Bayes host reputation when no rule matches.

A host's bad-page rate has a beta prior centred on the rate of its registered domain, the domain's on that of its
public suffix, and the suffix's on the global rate. The prior strength at each level is estimated from the labels.
The implementation uses only DataFrame operations.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.columns import bind_once, prefix_scan, unwrap, wrap
from classmill.llm.urls import (
    MULTI_LABEL_SUFFIXES,
    bare_host,
    extract_host,
    path_of,
    public_suffix,
    registered_domain,
)
from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import stored

ALLOW, BLOCK = "allow", "block"

_LEVELS = ("web", "suffix", "domain", "site")
# Prior strength in pseudo-counts: at least that of a uniform prior, and capped so evidence can still outweigh it.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0
# Pages from one host are correlated, so the effective sample size they contribute to its domain stays below this.
_MAX_EFFECTIVE_COUNT = 20
_QUANTILE_STEPS = 128


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    url: str = "url",
    suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add a ``verdict`` to every page, learning from ``outcomes``: labelled pages with ``url`` and boolean ``is_bad``.

    The longest matching rule applies, with ties going to the first. If none matches, a page is blocked when its
    host's bad-page rate exceeds ``max_bad_share`` with the given posterior ``confidence``. Also adds ``host``,
    ``path``, the ``rule`` (null if none matches), the posterior mean ``bad_share`` and its lower bound
    ``bad_share_bound``. Columns with these names are overwritten.

    A null URL, or one without ``://``, has an empty host and path. A host without labels is scored from its domain
    and suffix; with no labels at all, only rules block. Null outcomes are ignored, duplicate outcomes each count,
    duplicate pages are preserved, and empty input returns an empty DataFrame.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    rows = wrap(
        pages, host=extract_host(F.col(url)), path=path_of(F.col(url))
    ).withColumn("site", bare_host(F.col("host")))
    unlabelled = pages.select(
        F.col(url).cast("string").alias("url"),
        F.lit(None).cast("boolean").alias("is_bad"),
    )
    reputation = host_reputation(
        outcomes.select("url", "is_bad").union(unlabelled), confidence, suffixes
    )
    site_lookup = Lookup.of(
        stored(reputation.select("site", "bad_share", "bad_share_bound")), ["site"]
    )

    scored = site_lookup.attach(rows).withColumn(
        "fitting", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    fallback_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    scored = scored.select(
        "*",
        "fitting.rule",
        F.coalesce("fitting.verdict", fallback_verdict).alias("verdict"),
    )
    return unwrap(
        scored, "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return the counts and the beta posterior's parameters, mean and lower bound for each ``site`` (bare host)."""
    site = bare_host(extract_host(F.col("url"))).alias("site")
    sites = outcomes.groupBy(site).agg(
        F.count("is_bad").alias("n_pages"), F.count_if("is_bad").alias("n_bad")
    )
    hierarchy = {
        "web": F.lit(0),
        "suffix": public_suffix(F.col("site"), suffixes),
        "domain": registered_domain(F.col("site"), suffixes),
    }
    levels = [stored(sites.withColumns(hierarchy))]
    for depth in range(len(_LEVELS) - 1, 0, -1):
        effective_counts = [
            F.sum(_effective_count(name)).alias(name) for name in ("n_pages", "n_bad")
        ]
        levels.insert(0, levels[0].groupBy(*_LEVELS[:depth]).agg(*effective_counts))

    level = levels[0].withColumns(
        {"prior_mean": F.lit(0.5), "strength": F.lit(_MIN_STRENGTH)}
    )
    for depth in range(1, len(_LEVELS)):
        level = _with_priors(levels[depth], level, _LEVELS[:depth])

    alpha = F.col("strength") * F.col("prior_mean") + F.col("n_bad")
    weight = F.col("strength") + F.col("n_pages")
    posteriors = level.withColumns(
        {"alpha": alpha, "beta": weight - alpha, "bad_share": alpha / weight}
    )
    lower_bound = beta_quantile(F.col("alpha"), F.col("beta"), 1 - confidence).alias(
        "bad_share_bound"
    )
    return posteriors.select(
        *reversed(_LEVELS[1:]),
        "n_pages",
        "n_bad",
        "alpha",
        "beta",
        "bad_share",
        lower_bound,
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the quantile of a beta distribution at ``probability``, accurate to about three decimal places.

    The density is integrated over the log-odds, on a grid that is fine near the mode and coarser in the tails.
    """
    mode = F.log(alpha / beta)
    stddev = F.sqrt(1 / alpha + 1 / beta)
    scale = F.least(stddev, F.lit(1.0))
    half_width = F.asinh((6 * stddev + 10 / F.least(alpha, beta)) / scale)

    def to_grid_point(step: Column) -> Column:
        return half_width * (2 * step / _QUANTILE_STEPS - 1)

    def log_density(log_odds: Column) -> Column:
        return F.least(alpha * log_odds, -beta * log_odds) - (alpha + beta) * F.log1p(
            F.exp(-F.abs(log_odds))
        )

    def mass(midpoint: Column) -> Column:
        return F.exp(
            bind_once(mode + scale * F.sinh(midpoint), log_density) - log_density(mode)
        ) * F.cosh(midpoint)

    def invert_cdf(cumulative_mass: Column) -> Column:
        target = probability * F.element_at(cumulative_mass, -1)
        n_below = F.size(F.filter(cumulative_mass, lambda x: x < target))
        mass_below = F.coalesce(F.get(cumulative_mass, n_below - 1), F.lit(0.0))
        return n_below + (target - mass_below) / (
            F.get(cumulative_mass, n_below) - mass_below
        )

    steps = F.sequence(F.lit(0), F.lit(_QUANTILE_STEPS - 1))
    step = bind_once(
        prefix_scan(
            F.transform(steps, lambda i: bind_once(to_grid_point(i + 0.5), mass))
        ),
        invert_cdf,
    )
    return 1 / (1 + F.exp(-mode - scale * F.sinh(to_grid_point(step))))


def _effective_count(count_col: str) -> Column:
    """Scale a count to the effective sample size, to account for correlation between pages."""
    return F.col(count_col) / (
        1 + F.greatest(F.col("n_pages") - 1, F.lit(0)) / _MAX_EFFECTIVE_COUNT
    )


def _with_priors(
    children: DataFrame, parents: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Add priors centred on the parent's posterior mean, excluding the child's own pages to avoid double counting."""
    n_pages = F.col("n_pages")
    n_bad = F.col("n_bad")
    mean = F.col("prior_mean")
    posteriors = parents.select(
        *parent_keys,
        (F.col("strength") * mean + n_bad).alias("alpha"),
        (F.col("strength") + n_pages).alias("weight"),
    )
    other_weight = F.col("weight") - _effective_count("n_pages")
    joined = Lookup.of(posteriors, parent_keys).attach(children)
    children = stored(
        joined.withColumn(
            "prior_mean", (F.col("alpha") - _effective_count("n_bad")) / other_weight
        )
    )

    # Method of moments: estimate the intraclass correlation from overdispersion relative to the binomial.
    variance = mean * (1 - mean)
    excess_variance = ((n_bad - n_pages * mean) ** 2 - n_pages * variance) / (
        n_pages * (n_pages - 1)
    )
    moments = [
        F.sum(_effective_count("n_pages") * moment)
        for moment in (excess_variance, variance)
    ]
    [(correlation,)] = (
        children.where(n_pages >= 2).select(F.try_divide(*moments)).collect()
    )
    strength = (
        _MIN_STRENGTH
        if correlation is None
        else 1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1
    )
    return children.withColumn(
        "strength", F.least(F.lit(max(strength, _MIN_STRENGTH)), other_weight)
    ).drop("alpha", "weight")


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
