"""Judges URLs by explicit rules and by the empirical-Bayes reputation of their hosts. All native.

The share of good pages is modelled as a beta-distributed rate for each public suffix, each registered
domain within it and each host within that. A host with few labels is so judged mostly by its domain and
suffix, and one with many by its own pages. How alike the members of a level are is learned from the data.
"""

from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from chatsieve.functions import named_exprs
from chatsieve.llm.documents import materialize_summary, unpack_rows
from chatsieve.operators.joins import join_skewed

# A last label, or one of the usual second levels under a country code, as in co.uk.
PUBLIC_SUFFIX_PATTERN = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*"

# Prior strengths, in pages: the limits of an estimate, and the value where the labels allow none.
_WEAKEST, _STRONGEST, _UNKNOWN = 2.0, 1000.0, 20.0

_DOMAIN_COLUMNS = ["suffix", "domain"]
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Gives the verdict `allow` or `block` to the paths that start with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    good: Column,
    rules: Sequence[UrlRule] = (),
    min_good_rate: float = 0.7,
    confidence: float = 0.95,
    public_suffix: str = PUBLIC_SUFFIX_PATTERN,
) -> DataFrame:
    """Add a `verdict` on the `url` of each page. `good` is a page's label, and null if it has none.

    The longest fitting rule decides; of equally long ones, the first. Without one, a page is blocked if
    its host's rate of good pages is below `min_good_rate` with the given `confidence`, that is, if the
    posterior's `upper_bound` is. So a host is never blocked for mere lack of labels.

    Every row comes back with its columns and `host`, `path`, `rule`, `verdict`, `reputation` (the
    posterior mean) and `upper_bound`, which replace input columns of those names. The host runs from the
    first `://` to a `/`, `?` or `#`, with A-Z in lower case. If the URL is null or has no `://`, host and
    path are empty, and all such pages share one reputation. Every labelled row counts, a repeated one too.
    """
    parts = [
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    parsed = pages.select(
        struct("*").alias("row"),
        good.cast("boolean").alias("good"),
        translate(parts[0], _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        parts[1].alias("path"),
    ).withColumn("site", regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", ""))
    sites = estimate_site_reputations(
        parsed.select("site", "good"), confidence, public_suffix
    )
    return unpack_rows(
        join_skewed(parsed, sites, ["site"]).withColumn(
            "fit", _longest_matching_rule(rules)
        ),
        host="host",
        path="path",
        rule="fit.name",
        verdict=f"coalesce(fit.verdict, if(upper_bound < {min_good_rate!r}D, 'block', 'allow'))",
        reputation="reputation",
        upper_bound="upper_bound",
    )


def estimate_site_reputations(
    outcomes: DataFrame, confidence: float, public_suffix: str
) -> DataFrame:
    """The posterior mean `reputation` and `upper_bound` of each host name `site`, from outcomes `good`.

    Evidence goes up the levels, where a member's labels tell its parent only as much as siblings are alike,
    so that one large host does not speak for its domain. A uniform belief then walks down. At each level it
    takes in the evidence outside the host's own branch, so that no label counts twice, and is widened by
    the next level's spread. The bound is that of a normal distribution with the posterior's mean and variance.
    """

    def ending(pattern: str) -> Column:
        return regexp_extract("site", rf"(?:^|\.)({pattern})\z", 1)

    address = col("site").rlike(r"^[\d.]*\z|^\[")
    sites = outcomes.groupBy("site").agg(
        *named_exprs(n="count(good)", good="count_if(good)")
    )
    sites = sites.withColumns(
        {
            "domain": when(address, col("site")).otherwise(
                ending(rf"(?:[^.]*\.)?(?:{public_suffix})")
            ),
            "suffix": when(address, "").otherwise(ending(public_suffix)),
        }
    )
    sites = materialize_summary(sites, "sites")
    (rate,) = sites.selectExpr("coalesce((sum(good) + 1) / (sum(n) + 2), 0.5D)").first()
    site_likeness = _estimate_prior_strength(sites, _DOMAIN_COLUMNS, rate)
    domains = materialize_summary(
        sites.groupBy(*_DOMAIN_COLUMNS).agg(*_evidence_aggregates(site_likeness)),
        "domains",
    )
    domain_likeness = _estimate_prior_strength(domains, ["suffix"], rate)
    suffixes = materialize_summary(
        domains.groupBy("suffix").agg(*_evidence_aggregates(domain_likeness)),
        "suffixes",
    )
    suffix_likeness = _estimate_prior_strength(suffixes, [], rate)
    all_n, all_good = (
        lit(count or 0.0)
        for count in suffixes.agg(*_evidence_aggregates(suffix_likeness)).first()
    )

    beliefs = join_skewed(
        sites,
        domains.toDF(*_DOMAIN_COLUMNS, "domain_n", "domain_good"),
        _DOMAIN_COLUMNS,
    )
    beliefs = join_skewed(
        beliefs, suffixes.toDF("suffix", "suffix_n", "suffix_good"), ["suffix"]
    )
    beliefs = beliefs.withColumns(
        {"all_n": all_n, "all_good": all_good, "mean": lit(0.5), "strength": lit(2.0)}
    )
    levels = pairwise(["all_", "suffix_", "domain_", ""])
    for (parent, own), likeness in zip(
        levels, (suffix_likeness, domain_likeness, site_likeness)
    ):
        others = (
            f"({parent}{count} - {_effective_count_sql(own, count, likeness)})"
            for count in ("n", "good")
        )
        beliefs = _update_beta_posterior(beliefs, *others).withColumn(
            "strength", expr(f"1 / (1 / strength + 1 / {likeness!r}D)")
        )
    spread = f"{NormalDist().inv_cdf(confidence)!r}D * sqrt(mean * (1 - mean) / (strength + 1))"
    posteriors = _update_beta_posterior(beliefs, "n", "good").selectExpr(
        "site", "mean AS reputation", f"least(mean + {spread}, 1D) AS upper_bound"
    )
    return materialize_summary(posteriors, "reputations")


def _effective_count_sql(level: str, count: str, likeness: float) -> str:
    """SQL for what a count of a member is worth to its parent: all of it if small, and `likeness` at most."""
    return f"{level}{count} / (1 + {level}n / {likeness!r}D)"


def _evidence_aggregates(likeness: float) -> list[Column]:
    return named_exprs(
        **{
            count: f"sum({_effective_count_sql('', count, likeness)})"
            for count in ("n", "good")
        }
    )


def _update_beta_posterior(beliefs: DataFrame, n: str, good: str) -> DataFrame:
    """The beta distributions (mean, strength) after `n` more labels of which `good` are good."""
    strength = f"(strength + {n})"
    mean = f"(strength * mean + {good}) / {strength}"
    return beliefs.withColumns({"mean": expr(mean), "strength": expr(strength)})


def _estimate_prior_strength(
    members: DataFrame, parent: list[str], rate: float
) -> float:
    """The beta-binomial strength of a level, by moments: how far siblings differ beyond sampling noise."""
    families = (
        members.filter("n > 0")
        .groupBy(*parent)
        .agg(
            *named_exprs(
                scatter="sum(pow(good, 2) / n) - pow(sum(good), 2) / sum(n)",
                noise="greatest(count(*) - 1, 0)",
                size="sum(n) - sum(pow(n, 2)) / sum(n)",
            )
        )
    )
    scatter, noise, size = (
        total or 0
        for total in families.groupBy().sum("scatter", "noise", "size").first()
    )
    if size - noise < 1:
        return _UNKNOWN
    correlation = (scatter / (rate * (1 - rate)) - noise) / (size - noise)
    return max(1 / max(correlation, 1 / (_STRONGEST + 1)) - 1, _WEAKEST)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The `name` and `verdict` of the longest rule that fits `host` and `path`, or null."""
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    fits = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*fits, lit(None).cast("struct<name: string, verdict: string>"))
