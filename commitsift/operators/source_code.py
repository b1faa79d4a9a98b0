"""Extract source code changes from commits: whole files, functions and lines with keywords."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from commitsift.frames import evaluate_once
from commitsift.functions import changes, code
from commitsift.functions.patterns import PatternSets
from commitsift.functions.text import empty_to_null
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    distinct_commits,
)
from commitsift.operators.prefilter import bloom_filter
from commitsift.schemas import COMMIT_KEY, FILE_KEY, HASH_FIRST_KEY
from commitsift.storage import materialize

CONCURRENCY_KEYWORDS = ("mutex", "atomic", "barrier", "thread")


def get_matched_sources(
    commits: DataFrame,
    patterns: PatternSets,
    file_versions: DataFrame,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return the before and after text of each source file in each matching commit.

    ``skip_reason`` is null if the pair is usable, ``missing`` if no version was stored, and
    otherwise the file's read error. Source text of other commits is not shuffled.
    """
    paths = col("files.path").alias("paths")
    candidates = commits.filter(candidate_filter.admits()).select(
        *COMMIT_KEY, "message", paths
    )
    tagged = evaluate_once(candidates, sets=patterns.matched_sets())
    matched_files = distinct_commits(
        tagged.filter(array_size("sets") > 0),
        explode(F.filter("paths", candidate_filter.is_source)).alias("path"),
        array_join("sets", ",").alias("pattern_sets"),
    )
    matched_files = materialize(matched_files)
    join_key = [*HASH_FIRST_KEY, "path"]
    versions = (
        bloom_filter(
            file_versions.filter(candidate_filter.is_source(col("path"))),
            matched_files,
            join_key,
        )
        .dropDuplicates(join_key)
        .withColumn("is_stored", lit(True))
    )
    return matched_files.join(versions, join_key, "left").select(
        *FILE_KEY,
        changes.file_name("path").alias("file_name"),
        "pattern_sets",
        "source_before",
        "source_after",
        when(col("is_stored"), col("read_error"))
        .otherwise("missing")
        .alias("skip_reason"),
    )


def filter_usable_pairs(sources: DataFrame) -> DataFrame:
    """Keep the rows from :func:`get_matched_sources` that were read successfully."""
    return sources.filter(col("skip_reason").isNull()).drop("skip_reason")


def extract_changed_functions(pairs: DataFrame) -> DataFrame:
    """Return one row per added, deleted or modified function, with its before and after text.

    Functions are matched by qualified name within a file. When several share a name, such as
    overloads, the unchanged ones are excluded and the rest are reported together. Moving a function
    or changing line endings does not count as a change. If either side has unbalanced braces,
    ``is_balanced`` is false and the results are best effort.
    """
    sides = ("before", "after")
    segmented = evaluate_once(
        pairs, **{f"cut_{s}": code.split_code_segments(f"source_{s}") for s in sides}
    )
    parsed = evaluate_once(
        segmented, **{side: code.functions(f"cut_{side}") for side in sides}
    )

    def digest(function: Column) -> Column:
        return xxhash64(
            function["name"], replace(function["text"], lit("\r\n"), lit("\n"))
        )

    digests = (transform(f"{side}.functions", digest) for side in sides)
    parsed = evaluate_once(parsed, unchanged=array_intersect(*digests))

    def filter_changed(side: str) -> Column:
        return F.filter(
            f"{side}.functions", lambda f: ~array_contains("unchanged", digest(f))
        )

    def collect_text(side: str) -> Column:
        side_entry = when(col("side") == side, struct("place", "text"))
        return empty_to_null(
            array_join(sort_array(collect_list(side_entry))["text"], "\n")
        )

    before = collect_text("before")
    after = collect_text("after")
    change_type = when(before.isNull(), "added").when(after.isNull(), "deleted")
    changed_by_side = map_from_arrays(
        lit(list(sides)), array(*map(filter_changed, sides))
    )
    is_balanced = (col("before.is_balanced") & col("after.is_balanced")).alias(
        "is_balanced"
    )
    file_cols = [*FILE_KEY, "pattern_sets"]
    return (
        parsed.select(
            *file_cols, is_balanced, explode(changed_by_side).alias("side", "functions")
        )
        .select("*", posexplode("functions").alias("place", "function"))
        .withColumn("text", col("function.text"))
        .groupBy(*file_cols, "is_balanced", col("function.name").alias("method_name"))
        .agg(
            change_type.otherwise("modified").alias("change_type"),
            before.alias("method_before"),
            after.alias("method_after"),
        )
    )


def count_keyword_line_changes(
    file_versions: DataFrame,
    keywords: Sequence[str] = CONCURRENCY_KEYWORDS,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count each commit's changed source lines and how many of them contain a keyword.

    Changes are measured as the difference in each line's occurrence count, so moved lines are not
    counted. Each file is reduced to two counts map-side, so no source text is shuffled.
    """
    readable = file_versions.filter(
        col("read_error").isNull() & candidate_filter.is_source(col("path"))
    )
    counts = code.line_changes("source_before", "source_after", keywords)
    counts_df = evaluate_once(readable, counts=counts)
    files = counts_df.select(
        *FILE_KEY, "counts.changed_lines", "counts.keyword_lines"
    ).distinct()
    return (
        files.groupBy(*COMMIT_KEY)
        .agg(
            count("*").alias("files_read"),
            F.sum("changed_lines").alias("changed_lines"),
            F.sum("keyword_lines").alias("keyword_lines"),
            count_if(col("keyword_lines") > 0).alias("keyword_files"),
        )
        .withColumn("keyword_ratio", try_divide("keyword_lines", "changed_lines"))
    )
