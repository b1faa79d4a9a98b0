"""Reports on matching commits by author, repository, date and size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    lpad,
    struct,
    trim,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from commitsift.functions import changes, text, urls
from commitsift.functions.dates import to_utc_date
from commitsift.functions.patterns import PatternSets
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    candidates,
    distinct_commits,
    is_performance_match,
    matches,
)
from commitsift.operators.ordering import top_per_group
from commitsift.operators.search import deduplicate_by_url
from commitsift.operators.skew import skew_join

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def monthly_trend(
    commits: DataFrame,
    patterns: PatternSets,
    trailing_months: int = 12,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Compute each pattern set's monthly and trailing match rates among candidate commits."""
    month = trunc(to_utc_date("commit_date"), "month").alias("month_start")
    is_match = array_contains("sets", col("pattern_set"))
    monthly_counts = (
        candidates(
            commits, month, patterns.matched_sets().alias("sets"), gate=candidate_filter
        )
        .groupBy("month_start", "sets")
        .count()
        .withColumn("pattern_set", explode(patterns.all_names()))
        .groupBy("pattern_set", "month_start")
        .agg(
            F.sum("count").alias("candidates"),
            F.sum(when(is_match, col("count")).otherwise(0)).alias("matches"),
        )
    )
    trailing_window = (
        Window.partitionBy("pattern_set")
        .orderBy(F.year("month_start") * 12 + F.month("month_start"))
        .rangeBetween(1 - trailing_months, Window.currentRow)
    )
    return monthly_counts.withColumns(
        {
            "match_rate": col("matches") / col("candidates"),
            "trailing_rate": F.sum("matches").over(trailing_window)
            / F.sum("candidates").over(trailing_window),
        }
    )


def rate_by_popularity(
    repos: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Compute the performance match rate over all commits, by language and star count bucket."""
    repo_counts = (
        distinct_commits(
            commits, is_performance_match(patterns, candidate_filter).alias("is_match")
        )
        .groupBy(col("repo_url").alias("html_url"))
        .agg(count("*").alias("commit_number"), count_if("is_match").alias("matches"))
    )
    stars = col("stargazers_count")
    star_band = (
        when(stars <= 20, "low").when(stars <= 100, "mid").when(stars <= 1000, "high")
    )
    deduplicated_repos = deduplicate_by_url(
        repos.select("repo_id", "html_url", "language", stars)
    )
    return (
        repo_counts.join(deduplicated_repos, "html_url")
        .withColumn("star_band", explode(array(star_band.otherwise("top"), lit("all"))))
        .groupBy(
            coalesce(lower("language"), lit("unknown")).alias("language"), "star_band"
        )
        .agg(
            count("*").alias("repos"),
            count_if(col("matches") > 0).alias("matched_repos"),
            F.sum("commit_number").alias("commit_number"),
            F.sum("matches").alias("matches"),
        )
        .withColumn("match_rate", col("matches") / col("commit_number"))
    )


def size_comparison(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Compute exact size statistics per pattern set, with unmatched candidates under ``(none)``.

    Percentiles come from a histogram of line counts, which avoids sorting individual commits.
    A group with L total lines has at most sqrt(2L) + 1 distinct counts.
    """
    commit_sizes = candidates(
        commits,
        patterns.matched_sets().alias("sets"),
        changes.additions().alias("additions"),
        changes.deletions().alias("deletions"),
        changes.files_changed().alias("files"),
        gate=candidate_filter,
    ).withColumn("pattern_set", explode_outer("sets"))
    histogram = commit_sizes.groupBy(
        coalesce("pattern_set", lit("(none)")).alias("commit_group"),
        (col("additions") + col("deletions")).alias("lines"),
    ).agg(
        count("*").alias("commits"),
        F.sum("files").alias("files"),
        count_if(col("deletions") > col("additions")).alias("shrinking"),
    )
    group_window = Window.partitionBy("commit_group")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("commits").over(group_window.orderBy("lines")),
            "size": F.sum("commits").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("size") * percent, col("lines")))

    commit_count = F.sum("commits")
    return cumulative_histogram.groupBy("commit_group").agg(
        commit_count.alias("commit_number"),
        (F.sum("files") / commit_count).alias("mean_files"),
        (F.sum(col("lines") * col("commits")) / commit_count).alias("mean_lines"),
        percentile(50).alias("median_lines"),
        percentile(90).alias("p90_lines"),
        F.max("lines").alias("max_lines"),
        F.sum("shrinking").alias("shrinking"),
    )


def churn_by_file_type(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count the files and lines changed per matching commit for all, source and Python files."""

    def build_churn_columns(prefix: str, suffixes: tuple[str, ...]) -> list[Column]:
        files = F.filter(
            "entries", lambda entry: changes.has_suffix(entry["path"], suffixes)
        )
        return [
            array_size(files).cast("bigint").alias(f"{prefix}_files"),
            changes.total(files["lines"]).alias(f"{prefix}_lines"),
        ]

    matched_commits = commits.filter(candidate_filter.admits() & patterns.matches_any())
    return distinct_commits(
        matched_commits.withColumn("entries", changes.lines_changed_per_file()),
        changes.files_changed().alias("files_changed"),
        changes.total("entries.lines").alias("lines_changed"),
        *build_churn_columns("source", candidate_filter.suffixes),
        *build_churn_columns("python", (".py",)),
    ).withColumns(
        {
            "source_ratio": try_divide("source_lines", "lines_changed"),
            "python_ratio": try_divide("python_lines", "lines_changed"),
        }
    )


def top_authors(
    commits: DataFrame,
    patterns: PatternSets,
    limit: int = 20,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return each pattern set's top authors by match count. Commits shared by clones count once."""
    author_stats = (
        matches(commits, patterns, "author_name", "commit_date", gate=candidate_filter)
        .filter(trim("author_name") != "")
        .groupBy("pattern_set", text.ascii_lower(trim("author_name")).alias("author"))
        .agg(
            count_distinct("commit_hash").alias("matches"),
            count_distinct("repo_url").alias("repos"),
            F.min("commit_date").alias("first_match_date"),
            F.max("commit_date").alias("last_match_date"),
        )
    )
    order_by = [desc("matches"), "author"]
    return top_per_group(
        author_stats, limit, "author_rank", order_by, ["pattern_set"]
    ).select("pattern_set", "author", "author_rank", *author_stats.columns[2:])


def unique_matches(
    commits: DataFrame,
    patterns: PatternSets,
    repos: DataFrame,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Deduplicate matches by pattern set and commit hash, keeping the most-starred repository."""
    repo_stars = repos.groupBy(col("html_url").alias("repo_url")).agg(
        F.max("stargazers_count").alias("stars")
    )
    stars = col("stars")
    sort_key = struct(stars.isNull(), -stars, "repo_url", "stars")
    return (
        skew_join(
            matches(commits, patterns, gate=candidate_filter),
            repo_stars,
            ["repo_url"],
            "left",
        )
        .groupBy("pattern_set", "commit_hash")
        .agg(F.min(sort_key).alias("best"), count("*").alias("copies"))
        .select(
            "pattern_set",
            "commit_hash",
            "best.repo_url",
            "best.stars",
            urls.commit_url("best.repo_url").alias("commit_url"),
            "copies",
        )
    )


def estimate_reach(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Estimate distinct authors and repositories per pattern set, by year and for ``all`` years.

    The overall estimates merge the yearly HyperLogLog sketches to avoid rescanning the matches.
    """
    year = lpad(F.year(to_utc_date("commit_date")).cast("string"), 4, "0").alias("year")

    def build_hll_sketch(column_name: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed_value = when(col(column_name).isNotNull(), xxhash64(column_name))
        return hll_sketch_agg(hashed_value, _SKETCH_BITS).alias(column_name)

    return (
        matches(commits, patterns, "commit_date", "author_name", gate=candidate_filter)
        .groupBy("pattern_set", year)
        .agg(
            count("*").alias("matches"),
            build_hll_sketch("author_name"),
            build_hll_sketch("repo_url"),
        )
        .withColumn("period", explode(array("year", lit("all"))))
        .groupBy("pattern_set", "period")
        .agg(
            F.sum("matches").alias("matches"),
            hll_sketch_estimate(hll_union_agg("author_name")).alias("approx_authors"),
            hll_sketch_estimate(hll_union_agg("repo_url")).alias("approx_repos"),
        )
    )
