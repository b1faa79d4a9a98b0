"""Overall and per-repository results of a mining run over a catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    try_divide,
    when,
)

from commitsift.frames import evaluate_once
from commitsift.functions import changes
from commitsift.functions.dates import run_stamp
from commitsift.functions.patterns import PatternSets
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    distinct_commits,
    filter_by_catalog,
    get_catalog_urls,
    matches,
)
from commitsift.operators.ordering import with_running_totals
from commitsift.storage import checkpoint


def match_totals(
    catalog: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count each set's matches, repositories, lines changed and matches shared with other sets."""
    tagged_commits = evaluate_once(
        commits.filter(candidate_filter.admits()), sets=patterns.matched_sets()
    )
    matched_commits = distinct_commits(
        tagged_commits,
        explode("sets").alias("pattern_set"),
        (array_size("sets") > 1).alias("is_shared"),
        changes.lines_changed().alias("lines_changed"),
    )
    repo_totals = matched_commits.groupBy("pattern_set", "repo_url").agg(
        count("*").alias("matches"),
        count_if("is_shared").alias("shared"),
        F.sum("lines_changed").alias("lines_changed"),
    )
    totals = (
        filter_by_catalog(repo_totals, catalog)
        .groupBy("pattern_set")
        .agg(
            F.sum("matches").alias("matches"),
            count("*").alias("repos"),
            F.sum("shared").alias("also_in_other_sets"),
            F.sum("lines_changed").alias("lines_changed"),
        )
    )
    return (
        patterns.names_frame(commits.sparkSession)
        .join(totals, "pattern_set", "left")
        .fillna(0)
    )


def running_match_totals(
    catalog: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count matches per catalog row and pattern set, with a running total by ``serial_no``.

    If a URL is listed more than once, its matches are attributed to the first row only.
    """
    first_listings = catalog.groupBy("repo_url").agg(
        F.min("serial_no").alias("serial_no")
    )
    first_listing_counts = (
        matches(commits, patterns, gate=candidate_filter)
        .groupBy("repo_url", "pattern_set")
        .agg(count("*").alias("matches"))
        .join(first_listings, "repo_url")
        .drop("repo_url")
    )
    catalog_by_set = catalog.select(
        explode(patterns.all_names()).alias("pattern_set"), "serial_no", "repo_url"
    )
    match_counts = catalog_by_set.join(
        first_listing_counts, ["pattern_set", "serial_no"], "left"
    ).fillna(0, "matches")
    return with_running_totals(
        match_counts,
        {"running_total": col("matches")},
        ["serial_no"],
        within=["pattern_set"],
    )


def mining_funnel(
    catalog: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count the commits left after each filter per catalog repository, and rank by match count."""
    stage_if_small = when(patterns.matches_any(), 3).otherwise(2)
    stage_if_source = when(candidate_filter.is_small(), stage_if_small).otherwise(1)
    filters_passed = (
        when(candidate_filter.touches_source(), stage_if_source)
        .otherwise(0)
        .alias("passed")
    )
    stages = ["commit_number", "with_source", "small", "matched"]
    stage_counts = (
        distinct_commits(commits, filters_passed)
        .groupBy("repo_url")
        .agg(
            *(
                count_if(col("passed") >= n).alias(stage)
                for n, stage in enumerate(stages)
            )
        )
    )
    funnel = checkpoint(
        get_catalog_urls(catalog).join(stage_counts, "repo_url", "left").fillna(0)
    )

    # Rank only the distinct match counts: N total matches yield at most sqrt(2N) + 1 of them.
    histogram = funnel.groupBy("matched").count()
    ranks = with_running_totals(
        histogram, {"so_far": col("count")}, [desc("matched")]
    ).select("matched", (col("so_far") - col("count") + 1).alias("match_rank"))
    match_rate = try_divide("matched", "commit_number").alias("match_rate")
    return funnel.join(broadcast(ranks), "matched").select(
        "repo_url", *stages, match_rate, "match_rank"
    )


def summarize_runs(match_table: DataFrame) -> DataFrame:
    """Count the stored matches, repositories and lines changed per run date and pattern set."""
    return match_table.groupBy("run_date", "pattern_set").agg(
        run_stamp("run_date").alias("run_stamp"),
        count("*").alias("matches"),
        count_distinct("repo_url").alias("repos"),
        F.sum("lines_changed").alias("lines_changed"),
    )
