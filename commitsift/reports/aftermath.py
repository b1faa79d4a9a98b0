"""Reports on reverts of matching commits and follow-up changes to their files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    explode,
    left,
    lit,
    regexp_extract_all,
    struct,
)

from commitsift.functions.dates import seconds_between
from commitsift.functions.patterns import PatternSets
from commitsift.operators.follow_ups import follow_ups
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    is_performance_match,
    matches,
)
from commitsift.operators.skew import skew_join
from commitsift.schemas import MATCH_KEY
from commitsift.storage import materialize

_REVERT_PHRASE = "This reverts commit "
_REVERTED_HASH_REGEX = _REVERT_PHRASE + "([0-9a-f]{7,40}+)(?![0-9a-f])"


def find_reverted_matches(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return matches reverted by another commit in the same repository, with the earliest revert.

    Reverts are detected from commit messages, which may abbreviate the hash. To allow an equi-join,
    each match's hash is exploded into one prefix per length in use (at most 34).
    """
    reverted_hash = explode(regexp_extract_all("message", lit(_REVERTED_HASH_REGEX)))
    revert = struct("commit_date", "commit_hash")
    revert_refs = materialize(
        commits.filter(col("message").contains(_REVERT_PHRASE))
        .select("repo_url", reverted_hash.alias("named_hash"), revert.alias("revert"))
        .distinct()
    )
    (prefix_lengths,) = revert_refs.agg(collect_set(F.length("named_hash"))).first()
    hash_prefixes = array(
        *(left("commit_hash", lit(length)) for length in prefix_lengths)
    )
    matches_by_prefix = matches(
        commits, patterns, "commit_date", gate=candidate_filter
    ).withColumn("named_hash", explode(hash_prefixes.cast("array<string>")))
    return (
        skew_join(revert_refs, matches_by_prefix, ["repo_url", "named_hash"])
        .filter(col("revert.commit_hash") != col("commit_hash"))
        .groupBy(*MATCH_KEY, "commit_date")
        .agg(count_distinct("revert").alias("reverts"), F.min("revert").alias("first"))
        .select(
            *MATCH_KEY,
            "reverts",
            col("first.commit_hash").alias("revert_hash"),
            seconds_between("commit_date", "first.commit_date").alias(
                "seconds_to_revert"
            ),
        )
    )


def measure_follow_ups(
    commits: DataFrame,
    patterns: PatternSets,
    hours: int = 720,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Measure how often and how soon each performance match's source files change again."""
    return follow_ups(
        commits,
        candidate_filter.source_paths(),
        is_performance_match(patterns, candidate_filter),
        hours,
    )
