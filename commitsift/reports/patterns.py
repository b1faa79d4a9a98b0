"""Pattern quality reports covering hits, misses and overlap between patterns.

Several reports pre-aggregate commits by their combination of hits. There are few distinct
combinations, so per-pattern and pairwise computations run on a small number of rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    posexplode,
    replace,
    sha2,
    struct,
    substring_index,
    try_divide,
    when,
)

from commitsift.frames import evaluate_once, create_literal_df
from commitsift.functions import changes, regex, text, urls
from commitsift.functions.logic import any_of
from commitsift.functions.patterns import PatternSets
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    candidates,
    distinct_commits,
    find_pattern_set_hits,
)
from commitsift.operators.ordering import top_per_group
from commitsift.operators.prefilter import bloom_filter
from commitsift.operators.reviews import get_reviewed_commits, compute_majority_verdicts
from commitsift.schemas import COMMIT_KEY, HASH_FIRST_KEY, MATCH_KEY
from commitsift.storage import checkpoint, materialize


def tag_commits(commits: DataFrame, patterns: PatternSets) -> DataFrame:
    """Return the hit count and first pattern ID for each commit and matching pattern set.

    Commits are not filtered by size or language.
    """
    return find_pattern_set_hits(commits, patterns).select(
        *MATCH_KEY,
        array_size("pattern_ids").cast("bigint").alias("patterns_hit"),
        array_min("pattern_ids").alias("first_pattern_id"),
    )


def explain_matches(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """For each match, return the set's first matching pattern and the line where its hit starts."""
    pattern_id = array_min("pattern_ids")
    explanations = [
        when(
            pattern_id == pattern.pattern_id,
            struct(
                lit(pattern.text).alias("pattern"),
                regex.lead_up(col("message"), pattern.text).alias("lead_up"),
            ),
        )
        for pattern in patterns.patterns
    ]
    null_explanation = lit(None).cast("struct<pattern: string, lead_up: string>")
    explained_matches = evaluate_once(
        find_pattern_set_hits(
            commits.filter(candidate_filter.admits()), patterns, "message"
        ),
        explanation=coalesce(*explanations, null_explanation),
    )
    line_no = array_size(text.lines("explanation.lead_up"))
    return explained_matches.select(
        *MATCH_KEY,
        pattern_id.alias("pattern_id"),
        "explanation.pattern",
        line_no.alias("line_no"),
        element_at(text.lines("message"), line_no).alias("line_text"),
    )


def pattern_yield(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count each pattern's hits, repositories, and times it is its set's only or first hit."""
    hits = find_pattern_set_hits(
        commits.filter(candidate_filter.admits()), patterns
    ).select(
        "repo_url",
        (array_size("pattern_ids") == 1).alias("is_sole"),
        posexplode("pattern_ids").alias("place", "pattern_id"),
    )
    totals = hits.groupBy("pattern_id").agg(
        count("*").alias("hits"),
        count_distinct("repo_url").alias("repos"),
        count_if("is_sole").alias("sole_hits"),
        count_if(col("place") == 0).alias("first_hits"),
    )
    return (
        patterns.frame(commits.sparkSession)
        .join(totals, "pattern_id", "left")
        .fillna(0)
    )


def pattern_overlap(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Compute the Jaccard similarity of each pair of patterns that match a common candidate."""
    tagged_commits = evaluate_once(
        commits.filter(candidate_filter.admits()), pattern_ids=patterns.hit_ids()
    )
    matched_commits = distinct_commits(
        tagged_commits.filter(array_size("pattern_ids") > 0), "pattern_ids"
    )
    pattern_a = col("pattern_a")
    pattern_b = col("pattern_b")
    pair_counts = checkpoint(
        matched_commits.groupBy("pattern_ids")
        .count()
        .withColumn("pattern_a", explode("pattern_ids"))
        .withColumn("pattern_b", explode("pattern_ids"))
        .filter(pattern_a <= pattern_b)
        .groupBy(pattern_a, pattern_b)
        .agg(F.sum("count").alias("shared_hits"))
    )
    pattern_counts = pair_counts.filter(pattern_a == pattern_b).drop("pattern_b")
    union_size = col("hits_a") + col("hits_b") - col("shared_hits")
    return (
        pair_counts.filter(pattern_a < pattern_b)
        .join(pattern_counts.toDF("pattern_a", "hits_a"), "pattern_a")
        .join(pattern_counts.toDF("pattern_b", "hits_b"), "pattern_b")
        .select(pattern_a, pattern_b, "hits_a", "hits_b", "shared_hits")
        .withColumn("overlap", col("shared_hits") / union_size)
    )


def near_misses(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Find candidates that a set misses only because of ``case``, a ``line_break`` or ``both``."""
    message = col("message")
    lowered = col("lowered")
    normalized_commits = evaluate_once(
        commits.filter(candidate_filter.admits()), lowered=text.ascii_lower(message)
    )
    single_line_columns = {
        f"unbroken_{name}": when(
            message.contains("\n"), replace(name, lit("\n"), lit(" "))
        )
        for name in ("message", "lowered")
    }

    def get_miss_reason(set_name: str) -> Column:
        def matches_any(
            matcher: Callable[[Column, str], Column], column: Column
        ) -> Column:
            return any_of(
                [
                    matcher(column, pattern.text)
                    for pattern in patterns.members(set_name)
                ]
            )

        return (
            when(patterns.matches(set_name), None)
            .when(matches_any(regex.occurs_in_any_case, lowered), "case")
            .when(matches_any(regex.occurs, col("unbroken_message")), "line_break")
            .when(
                matches_any(regex.occurs_in_any_case, col("unbroken_lowered")), "both"
            )
        )

    reasons = array(
        *(struct(lit(name), get_miss_reason(name)) for name in patterns.names)
    )
    misses = F.filter(
        reasons.cast("array<struct<pattern_set: string, reason: string>>"),
        lambda miss: miss["reason"].isNotNull(),
    )
    subject = substring_index(message, "\n", 1).alias("subject")
    missed_commits = distinct_commits(
        evaluate_once(normalized_commits, **single_line_columns),
        inline(misses),
        subject,
    )
    return missed_commits.select(*MATCH_KEY, "reason", "subject")


def compare_drafts(
    commits: DataFrame,
    drafts: PatternSets,
    current: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count the matches gained, kept and lost if a draft pattern set replaced a current one."""
    tagged_commits = evaluate_once(
        commits.filter(candidate_filter.admits()),
        drafted=drafts.matched_sets(),
        now=current.matched_sets(),
    )
    matched_commits = tagged_commits.filter(
        array_size("drafted") + array_size("now") > 0
    )
    combination_counts = (
        distinct_commits(matched_commits, "drafted", "now")
        .groupBy("drafted", "now")
        .count()
    )
    # A zero-count placeholder row keeps every pair of sets in the report when nothing matches.
    placeholder = create_literal_df(
        commits.sparkSession, [([], [], 0)], combination_counts.schema.toDDL()
    )
    in_draft = array_contains("drafted", col("draft_set"))
    in_current = array_contains("now", col("current_set"))

    def count_commits_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        combination_counts.unionByName(placeholder)
        .withColumn("draft_set", explode(drafts.all_names()))
        .withColumn("current_set", explode(current.all_names()))
        .groupBy("draft_set", "current_set")
        .agg(
            count_commits_if(in_draft & ~in_current).alias("gained"),
            count_commits_if(in_draft & in_current).alias("kept"),
            count_commits_if(~in_draft & in_current).alias("lost"),
        )
    )


def estimate_rates(
    commits: DataFrame,
    drafts: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Estimate each set's match rate over all candidates in one pass, without persisting data."""
    tagged_commits = candidates(
        commits, drafts.matched_sets().alias("sets"), gate=candidate_filter
    )
    rates = [
        struct(
            lit(name),
            lit(len(drafts.members(name))),
            coalesce(avg(array_contains("sets", name).cast("int")), lit(0.0)),
        )
        for name in drafts.names
    ]
    report_schema = "array<struct<pattern_set: string, usable_patterns: bigint, approx_rate: double>>"
    return tagged_commits.agg(array(*rates).cast(report_schema).alias("rates")).select(
        inline("rates")
    )


def size_gate_sweep(
    commits: DataFrame,
    patterns: PatternSets,
    file_limits: Sequence[int] = (2, 5, 10, 20, 50, 100),
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Report each set's matches, lines changed and fraction of hits retained per file limit."""
    hits = distinct_commits(
        commits.filter(candidate_filter.touches_source()),
        explode(patterns.matched_sets()).alias("pattern_set"),
        changes.files_changed().alias("files"),
        changes.lines_changed().alias("lines"),
    )
    hits_by_size = hits.groupBy("pattern_set", "files").agg(
        count("*").alias("hits"), F.sum("lines").alias("lines")
    )

    def sum_below_limit(column_name: str) -> Column:
        return F.sum(
            when(col("files") < col("file_limit"), col(column_name)).otherwise(0)
        )

    return (
        hits_by_size.unionByName(
            patterns.names_frame(commits.sparkSession), allowMissingColumns=True
        )
        .withColumn("file_limit", explode(lit(list(file_limits))))
        .groupBy("pattern_set", "file_limit")
        .agg(
            sum_below_limit("hits").alias("matches"),
            sum_below_limit("lines").alias("lines_changed"),
            try_divide(sum_below_limit("hits"), F.sum("hits")).alias("kept_share"),
        )
    )


def sample_for_review(
    commits: DataFrame,
    patterns: PatternSets,
    reviews: DataFrame,
    sample_size: int = 20,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Sample up to ``sample_size`` unreviewed hits per pattern, ranked by the SHA-256 of their URL.

    Only keys are ranked. Messages are joined afterwards, for the sampled rows only.
    """
    pattern_id = explode(patterns.hit_ids()).alias("pattern_id")
    hits = candidates(commits, pattern_id, gate=candidate_filter)
    unreviewed = materialize(
        hits.join(distinct_commits(reviews), HASH_FIRST_KEY, "left_anti")
    )
    order_by = [sha2(urls.commit_url(), 256), "repo_url"]
    sample = materialize(
        top_per_group(unreviewed, sample_size, "sample_rank", order_by, ["pattern_id"])
    )
    messages = distinct_commits(
        bloom_filter(commits, sample, HASH_FIRST_KEY), "message"
    )
    sample = sample.join(messages, HASH_FIRST_KEY)
    population_sizes = unreviewed.groupBy("pattern_id").agg(
        count("*").alias("population")
    )
    return sample.join(population_sizes, "pattern_id").select(
        "pattern_id",
        "sample_rank",
        *COMMIT_KEY,
        urls.commit_url().alias("commit_url"),
        "population",
        "message",
    )


def pattern_precision(
    commits: DataFrame, patterns: PatternSets, reviews: DataFrame
) -> DataFrame:
    """Compute each pattern's precision and recall on manually labeled commits."""
    combination_counts = checkpoint(
        get_reviewed_commits(commits, reviews, "message")
        .join(compute_majority_verdicts(reviews), HASH_FIRST_KEY)
        .groupBy(patterns.hit_ids().alias("pattern_ids"))
        .agg(count("*").alias("reviewed"), count_if("verdict").alias("confirmed"))
    )
    total_confirmed = combination_counts.agg(F.sum("confirmed")).scalar()
    totals = (
        combination_counts.withColumn("pattern_id", explode("pattern_ids"))
        .groupBy("pattern_id")
        .agg(
            F.sum("reviewed").alias("reviewed_hits"),
            F.sum("confirmed").alias("confirmed_hits"),
        )
    )
    return (
        patterns.frame(commits.sparkSession)
        .drop("pattern")
        .join(totals, "pattern_id", "left")
        .fillna(0)
        .withColumn("hit_precision", try_divide("confirmed_hits", "reviewed_hits"))
        .withColumn("hit_recall", try_divide("confirmed_hits", total_confirmed))
    )
