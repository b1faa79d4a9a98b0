"""Keyword and phrase extraction from performance commits, for building new patterns."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from commitsift.functions import text
from commitsift.functions.patterns import PERFORMANCE_SET, PatternSets
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    candidates,
    find_performance_matches,
)
from commitsift.operators.skew import skew_join
from commitsift.storage import checkpoint, materialize


def frequent_phrases(
    commits: DataFrame,
    patterns: PatternSets,
    min_support: Fraction = Fraction(1, 100),
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return the bigrams found in at least a ``min_support`` fraction of performance matches.

    Common bigrams are partially aggregated before the shuffle, so exact counts cost little more
    than a sketch.
    """
    matched_commits = find_performance_matches(
        commits, patterns, "message", gate=candidate_filter
    )
    messages = checkpoint(matched_commits.select("message"))
    total_matches = messages.agg(count("*")).scalar()
    return (
        messages.select(explode(text.bigram_set("message")).alias("phrase"))
        .groupBy("phrase")
        .agg(count("*").alias("matches"))
        .filter(
            col("matches") * min_support.denominator
            >= total_matches * min_support.numerator
        )
    )


def _explode_terms(word_sets: DataFrame) -> DataFrame:
    return word_sets.select(
        "wording_id", "commits", "is_selected", explode("words").alias("term")
    )


def expand_keywords(
    commits: DataFrame,
    patterns: PatternSets,
    min_commits: int = 5,
    min_confidence: Fraction = Fraction(3, 5),
    max_iterations: int = 10,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Suggest keywords by iteratively expanding a selection seeded with the performance matches.

    Each iteration accepts a term if it occurs in at least ``min_commits`` selected candidates and
    those make up at least ``min_confidence`` of all candidates containing it. Every candidate with
    an accepted term is then selected. Candidates with the same word set are aggregated into one
    weighted row, and counts are updated incrementally, so each iteration processes only newly
    accepted terms and newly selected candidates.
    """
    is_seed = coalesce(patterns.matches(PERFORMANCE_SET), lit(False)).alias(
        "is_selected"
    )
    word_sets = materialize(
        candidates(commits, "message", gate=candidate_filter)
        .groupBy(text.word_set("message").alias("words"), is_seed)
        .agg(count("*").alias("commits"))
        .withColumn("wording_id", monotonically_increasing_id())
    )
    selected_count = col("selected_commits")
    total_count = col("all_commits")
    seed_count = F.sum(when(col("is_selected"), col("commits")).otherwise(0))
    meets_thresholds = (selected_count >= min_commits) & (
        selected_count * min_confidence.denominator
        >= total_count * min_confidence.numerator
    )
    terms = materialize(
        _explode_terms(word_sets)
        .groupBy("term")
        .agg(
            seed_count.alias("selected_commits"), F.sum("commits").alias("all_commits")
        )
        .filter(total_count >= min_commits)
        .select(
            "term",
            when(meets_thresholds, 1).alias("round_no"),
            selected_count,
            total_count,
        )
    )
    non_seeds = word_sets.filter(~col("is_selected"))
    visited_ids = word_sets.select("wording_id").limit(0)
    is_pending = col("round_no").isNull()
    for iteration in range(2, max_iterations + 1):
        new_terms = terms.filter(col("round_no") == iteration - 1).select("term")
        matching_ids = skew_join(
            _explode_terms(non_seeds), new_terms, ["term"], "left_semi"
        ).select("wording_id")
        new_ids = materialize(matching_ids.subtract(visited_ids))
        if new_ids.isEmpty():
            break
        visited_ids = visited_ids.union(new_ids)
        count_deltas = (
            _explode_terms(non_seeds.join(new_ids, "wording_id"))
            .groupBy("term")
            .agg(F.sum("commits").alias("gain"))
        )
        updated_count = coalesce(
            when(is_pending, selected_count + col("gain")), selected_count
        )
        terms = materialize(
            terms.join(count_deltas, "term", "left")
            .withColumn("selected_commits", updated_count)
            .withColumn(
                "round_no", coalesce("round_no", when(meets_thresholds, iteration))
            )
            .drop("gain")
        )
    return terms.filter(~is_pending)
