"""Classify URLs by explicit rules, falling back to host reputation when no rule matches.

A host's reputation is the fraction of its pages that are bad. Most hosts have few or no labelled
pages, so the estimate is shrunk through a hierarchy of beta priors: global, public suffix,
registered domain and host. The overdispersion of each level relative to its parent is also
estimated from the data. All computation uses built-in functions over per-host counts.
"""

import string
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from commitsift.operators.skew import skew_join
from commitsift.storage import materialize, materialize_with_cleanup

# Common two-label public suffixes. For other hosts, the last label is used as the suffix.
COMPOUND_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

_LEVELS = ("suffix", "domain", "host")

# Minimum, default and maximum intraclass correlation added by a level. The default applies when no
# two siblings have enough labels to estimate it.
_LEAST_CORRELATION = 0.01
_USUAL_CORRELATION = 0.1
_MOST_CORRELATION = 0.5


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path after the first ``://``, or empty strings."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _normalize_host(url: Column | str) -> Column:
    """Return the host without userinfo, port or trailing dot, so variants share a reputation."""
    return regexp_replace(parse_host_and_path(url)[0], r"(?s)\A.*@|\.?(:\d*)?\z", "")


def _with_suffix_and_domain(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add each host's ``suffix`` and registered ``domain``. An IP address is its own domain."""
    host, suffix_labels = col("host"), lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = substring_index(host, ".", -n_labels).isin(list(suffixes))
        suffix_labels = when(is_known_suffix, n_labels).otherwise(suffix_labels)
    suffix, domain = (
        call_function("substring_index", host, lit("."), -suffix_labels - extra_labels)
        for extra_labels in (0, 1)
    )
    is_ip_address = host.rlike(r"\A([\d.]+\z|\[)")
    return hosts.withColumns(
        {
            "suffix": when(is_ip_address, "").otherwise(suffix),
            "domain": when(is_ip_address, host).otherwise(domain),
        }
    )


def _estimate_overdispersion(counts: DataFrame, parent_key: Sequence[str]) -> float:
    """Estimate beta-binomial overdispersion among siblings using the method of moments."""
    bad = col("bad").cast("double")
    labelled = col("seen").cast("double")
    parent_stats = (
        counts.filter(labelled > 0)
        .groupBy(*parent_key)
        .agg(
            F.sum(bad).alias("bad"),
            F.sum(labelled).alias("seen"),
            F.sum(bad * bad / labelled).alias("squares"),
            F.sum(labelled * labelled).alias("sizes"),
            (count("*") - 1).alias("freedom"),
        )
    )
    variance = bad / labelled * (1 - bad / labelled)
    excess, scale = parent_stats.agg(
        F.sum(col("squares") - bad * bad / labelled - variance * col("freedom")),
        F.sum(variance * (labelled - col("sizes") / labelled - col("freedom"))),
    ).first()
    if not scale or scale < 1e-9:
        return _USUAL_CORRELATION
    return min(max(excess / scale, _LEAST_CORRELATION), _MOST_CORRELATION)


def _compute_posteriors(hosts: DataFrame) -> DataFrame:
    """Compute each host's beta posterior top-down, as a mean ``rate`` and pseudo-count ``weight``.

    Each level contributes only the pages outside the child group, so every page counts once. Moving
    down a level preserves the mean and widens the distribution by that level's overdispersion.
    """
    totals = [F.sum(name).alias(name) for name in ("bad", "seen")]
    bad, labelled = (lit(total or 0) for total in hosts.agg(*totals).first())
    rate, weight = col("rate"), col("weight")

    def update_posterior(priors: DataFrame, bad: Column, labelled: Column) -> DataFrame:
        updated = {
            "rate": (rate * weight + bad) / (weight + labelled),
            "weight": weight + labelled,
        }
        return priors.withColumns(updated)

    parent_priors = None
    for depth in range(len(_LEVELS)):
        parent_key = list(_LEVELS[:depth])
        key = _LEVELS[: depth + 1]
        counts = (
            hosts if key == _LEVELS else materialize(hosts.groupBy(*key).agg(*totals))
        )
        if parent_key:
            with_priors = skew_join(counts, materialize(parent_priors), parent_key)
        else:
            uniform_prior = {"rate": lit(0.5), "weight": lit(2.0)}
            with_priors = counts.withColumns(
                {**uniform_prior, "all_bad": bad, "all_seen": labelled}
            )
        sibling_counts = col("all_bad") - col("bad"), col("all_seen") - col("seen")
        correlation = _estimate_overdispersion(counts, parent_key)
        parent_priors = update_posterior(with_priors, *sibling_counts).select(
            *key,
            "rate",
            (1 / (correlation + (1 - correlation) / (weight + 1)) - 1).alias("weight"),
            col("bad").alias("all_bad"),
            col("seen").alias("all_seen"),
        )
    priors = parent_priors.withColumnsRenamed({"all_bad": "bad", "all_seen": "seen"})
    return update_posterior(priors, col("bad"), col("seen"))


def host_reputation(
    outcomes: DataFrame,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
    z_score: float = 1.645,
) -> DataFrame:
    """Estimate the posterior bad-page rate for each host in ``outcomes`` (``url``, ``is_bad``).

    A row with null ``is_bad`` adds no evidence, but its host is still scored, so include the pages
    to be classified. Rows are not deduplicated, and those without a host are grouped under ``""``.
    The result has each host's ``suffix``, ``domain``, ``bad`` and labelled (``seen``) page counts,
    posterior mean ``bad_rate``, ``lower_bound`` and ``upper_bound``. The bounds are the Wilson
    approximation of the posterior quantiles at ``z_score``, by default 5 and 95 percent.
    """

    def build() -> DataFrame:
        hosts = outcomes.groupBy(_normalize_host("url").alias("host")).agg(
            count_if("is_bad").alias("bad"), count("is_bad").alias("seen")
        )
        rate = col("rate")
        correction = z_score**2 / (col("weight") + 1)
        margin = sqrt(correction * rate * (1 - rate) + correction * correction / 4)
        return _compute_posteriors(
            materialize(_with_suffix_and_domain(hosts, suffixes))
        ).select(
            *("host", "domain", "suffix", "bad", "seen"),
            rate.alias("bad_rate"),
            ((rate + correction / 2 - margin) / (1 + correction)).alias("lower_bound"),
            ((rate + correction / 2 + margin) / (1 + correction)).alias("upper_bound"),
        )

    return materialize_with_cleanup(outcomes.sparkSession, build)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest host and path match as a (``rule``, ``verdict``) struct, or null."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")
    dotted_host = concat(lit("."), "host")
    ranked = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )
    matches = (
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in ranked
    )
    return coalesce(*matches, lit(None)).cast("struct<rule: string, verdict: string>")


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.3,
) -> DataFrame:
    """Add a ``verdict`` for each ``url``. Output columns overwrite existing ones of the same name.

    The longest rule matching ``host`` and ``path`` applies and is reported in ``rule``; block rules
    win ties. If no rule matches, a page is blocked when its host's ``lower_bound`` exceeds
    ``max_bad_rate``. Pages with no host or no host reputation are allowed by default.
    """
    host, path = parse_host_and_path("url")
    host_scores = reputation.filter("host != ''").select(
        "host", "bad_rate", "lower_bound"
    )
    pages_with_host = pages.drop("bad_rate", "lower_bound").withColumn(
        "host", _normalize_host("url")
    )
    rule = _longest_matching_rule(rules)
    fallback_verdict = when(col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    # The reputation table is materialized, so AQE can split the skewed partition of a hot host.
    return (
        pages_with_host.join(host_scores, "host", "left")
        .withColumns({"host": host, "path": path})
        .withColumns(
            {
                "rule": rule["rule"],
                "verdict": coalesce(rule["verdict"], fallback_verdict),
            }
        )
    )
