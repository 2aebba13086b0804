"""Allow or block URLs using explicit rules, falling back to host reputation when no rule matches.

Reputation is estimated with empirical Bayes. A host's bad-page rate has a beta prior centred on the
rate of the other hosts in its registered domain. Likewise, the domain's prior comes from its suffix,
and the suffix's from all pages. Prior strength at each level is estimated from the variance between
its groups. A host is blocked only if the lower credible bound of its rate exceeds the threshold, so
one bad page alone does not block a host, while a new host under a bad domain inherits a high prior.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from reachweave.llm.tables import wrap_rows, unwrap_rows
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized, Workspace, aggregate

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)

# Prior strength as a pseudo-count of labelled pages. The default applies when there are too few labels to estimate it.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0


class UrlRule(NamedTuple):
    """Matches `host` and its subdomains when the URL path starts with `path`. `verdict` is allow or block."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    workspace: Workspace,
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.3,
    credible_level: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign a verdict to each `url` in `pages`, learning reputation from labelled `outcomes` (url, bad boolean).

    Adds `host`, `path`, `rule`, `verdict`, the posterior mean `bad_share` and its lower bound
    `bad_share_bound`, replacing input columns with those names. The longest matching rule applies, and
    block rules win ties. A null URL, or one without `://`, has an empty host and path; all such URLs
    share one reputation. Null outcomes are ignored, and duplicate rows are counted separately.
    Without outcomes, only the rules can block a URL.
    """
    parsed_pages = wrap_rows(
        pages, host=extract_host(col("url")), path=extract_path(col("url"))
    )
    host_outcomes = outcomes.select(
        extract_host(col("url")).alias("host"), col("bad").cast("boolean").alias("bad")
    )
    observations = host_outcomes.unionByName(
        parsed_pages.select("host"), allowMissingColumns=True
    )
    reputation = _compute_site_reputation(
        workspace, observations, credible_level, multi_label_suffixes
    )
    with_reputation = lookup(
        workspace.measure(
            parsed_pages.withColumn("site", _normalise_host(col("host")))
        ),
        reputation,
        ["site"],
        "left",
    ).df
    with_rule = with_reputation.withColumn("fit", _match_best_rule(rules))
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return unwrap_rows(
        with_rule,
        host=col("host"),
        path=col("path"),
        rule=col("fit.rule"),
        verdict=coalesce("fit.verdict", reputation_verdict),
        bad_share=col("bad_share"),
        bad_share_bound=col("bad_share_bound"),
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing A-Z."""
    raw_host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(raw_host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def beta_lower_bound(a: Column, b: Column, credible_level: float) -> Column:
    """Approximate the value that a Beta(a, b) variable exceeds with probability `credible_level`.

    The variable's odds are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson,
    1942), so the cube root of the bound's odds solves a quadratic. With very little data, the result can
    be up to 0.015 too low. The approximation requires `b` >= 0.25; clamping `b` only lowers the bound.
    """
    z = NormalDist().inv_cdf(credible_level)
    b = greatest(b, lit(0.25))
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant_term = mean_a * mean_a - z * z * var_a
    root = constant_term / (
        mean_a * mean_b + z * sqrt(var_b * constant_term + mean_b * mean_b * var_a)
    )
    odds = F.pow(root, 3) * a / b
    return when((mean_a > 0) & (constant_term > 0), odds / (1 + odds)).otherwise(0.0)


def _normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _match_best_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the highest-priority `rule` matching `host` and `path` with its `verdict`, or null if none matches."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _compute_site_reputation(
    workspace: Workspace,
    observations: DataFrame,
    credible_level: float,
    multi_label_suffixes: Sequence[str],
) -> Sized:
    """Compute the posterior bad-page rate per `site`. An IP address is treated as its own domain."""
    with_site = observations.withColumn("site", _normalise_host(col("host")))
    counts = aggregate(
        with_site, ["site"], "count(bad) AS seen", "count_if(bad) AS bad"
    )
    suffix_label_count = lit(1)
    for num_labels in sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}
    ):
        suffix_label_count = when(
            substring_index("site", ".", -num_labels).isin(*multi_label_suffixes),
            num_labels,
        ).otherwise(suffix_label_count)
    sites = workspace.save(
        counts.withColumns(
            {
                "labels": suffix_label_count,
                "numeric": col("site").rlike(r"^([0-9.]+|\[.*\])\z"),
            }
        ).selectExpr(
            "0 AS web",
            "if(numeric, '', substring_index(site, '.', -labels)) AS suffix",
            "if(numeric, site, substring_index(site, '.', -labels - 1)) AS domain",
            "site",
            "seen",
            "bad",
        ),
        name_bytes="coalesce(sum(octet_length(site)), 0)",
    )
    name_bytes = sites.metrics["name_bytes"]
    posteriors = sites.aggregate(
        ["web"], "1D + sum(bad) AS a", "1D + sum(seen - bad) AS b"
    )
    for parent, level in (("web", "suffix"), ("suffix", "domain"), ("domain", "site")):
        groups = sites.aggregate(
            [parent, level], "sum(seen) AS seen", "sum(bad) AS bad"
        )
        posteriors = _apply_shrinkage(
            lookup(groups, posteriors, [parent]), level
        ).with_payload(name_bytes)
    lower_bound = beta_lower_bound(col("a"), col("b"), credible_level).alias(
        "bad_share_bound"
    )
    reputation = posteriors.df.select(
        "site", expr("a / (a + b) AS bad_share"), lower_bound
    )
    return Sized(
        reputation, sites.rows, workspace, is_scan=True, payload_bytes=name_bytes
    )


def _apply_shrinkage(groups: Sized, level: str) -> Sized:
    """Compute each group's Beta(a, b) posterior from its counts and its parent's posterior.

    The prior mean excludes the group's own pages to avoid double counting. Prior strength is estimated
    by the method of moments: a beta-binomial count has variance n * m * (1 - m) * (1 + (n - 1) / (strength + 1)).
    """
    with_prior_mean = groups.select(
        level,
        "seen",
        "bad",
        "least(greatest((a - bad) / (a + b - seen), 1E-6), 1 - 1E-6) AS mean",
    )
    group_stats = with_prior_mean.save(
        excess="sum(pow(bad - seen * mean, 2) - seen * mean * (1 - mean))",
        most="sum(seen * (seen - 1D) * mean * (1 - mean))",
        labelled="count_if(seen > 1)",
    )
    excess_variance, max_excess_variance, num_labelled_groups = (
        group_stats.metrics[name] for name in ("excess", "most", "labelled")
    )
    if num_labelled_groups < 2:
        strength = DEFAULT_STRENGTH
    else:
        strength = (
            min(
                max(max_excess_variance / excess_variance - 1, MIN_STRENGTH),
                MAX_STRENGTH,
            )
            if excess_variance > 0
            else MAX_STRENGTH
        )
    return group_stats.select(
        level,
        f"{strength:.6f}D * mean + bad AS a",
        f"{strength:.6f}D * (1 - mean) + seen - bad AS b",
    )
