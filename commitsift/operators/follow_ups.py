"""Count follow-up commits that touch a watched commit's files within a time window.

Joining a commit to every later change to its files is quadratic for hot files, so the self-join is
used only for cold files, which produce few pairs per commit. Changes to hot files are counted with
running totals over a timeline: the count within a window is the difference of two totals. A
follow-up may share several hot files with the commit but must count once, so totals are tracked for
sets of hot files and combined by inclusion-exclusion. Only sets found in a watched commit of the
period are tracked, and sets that occur in exactly the same commits share a timeline.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    arrays_overlap,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from commitsift.functions.dates import MICROS_PER_HOUR, seconds_between
from commitsift.operators.mining import distinct_commits
from commitsift.operators.ordering import with_running_totals
from commitsift.operators.prefilter import bloom_filter
from commitsift.operators.skew import skew_join
from commitsift.schemas import COMMIT_KEY
from commitsift.storage import materialize

# A repository's file is hot if it has more than this many changes in any period of length ``span``.
HOT_FILE_THRESHOLD = 256

_FILE_KEY = ["path", "repo_url"]
_FILE_SET_KEY = ["file_set", "period"]

# Timeline event types: a file change, or a lookup of the running total at a window's start or end.
_START, _TOUCH, _END = -1, 0, 1


def _subsets(ids: Column | str) -> Column:
    """Return all non-empty subsets of an id array as strings of sorted, comma-terminated ids."""

    def extend(subsets: Column, member: Column) -> Column:
        with_member = transform(
            subsets, lambda subset: concat(subset, member, lit(","))
        )
        return concat(subsets, with_member)

    members = sort_array(ids).cast("array<string>")
    return array_remove(aggregate(members, lit([""]), extend), "")


def _period_start(span: int) -> Column:
    return col("clock") - pmod("clock", lit(span))


def _explode_paths(commits: DataFrame) -> DataFrame:
    return commits.select(
        "commit_id", "repo_url", "clock", explode("paths").alias("path")
    )


def _find_hot_files(commits: DataFrame, span: int, busy_touches: int) -> DataFrame:
    return materialize(
        _explode_paths(commits)
        .groupBy(*_FILE_KEY, _period_start(span))
        .count()
        .filter(col("count") > busy_touches)
        .groupBy(*_FILE_KEY)
        .agg(F.max("count").alias("peak"))
        .withColumn("file_id", monotonically_increasing_id())
    )


def _with_hot_files(commits: DataFrame, hot_files: DataFrame) -> DataFrame:
    """Remove hot files from each commit's ``paths`` and store their sorted ids in ``busy``."""
    per_commit = (
        skew_join(_explode_paths(commits), hot_files, _FILE_KEY)
        .groupBy("commit_id")
        .agg(sort_array(collect_list("file_id")), collect_list("path"))
        .toDF("commit_id", "busy", "busy_paths")
    )
    cold_paths = coalesce(array_except("paths", "busy_paths"), "paths")
    joined = commits.join(per_commit, "commit_id", "left")
    return materialize(joined.withColumn("paths", cold_paths).drop("busy_paths"))


def _paired(commits: DataFrame, span: int) -> DataFrame:
    """Join each watched commit to every ``follower`` within ``span`` that shares a path."""
    period = _period_start(span)
    watched_paths = _explode_paths(commits.filter("is_watched")).withColumn(
        "period", explode(array(period, period + span))
    )
    changes = commits.select(
        "repo_url",
        col("commit_id").alias("follower"),
        struct("clock", "commit_hash").alias("first"),
        period.alias("period"),
        explode("paths").alias("path"),
    )
    delay = col("first.clock") - col("clock")
    return (
        skew_join(watched_paths, changes, ["period", *_FILE_KEY])
        .filter((delay > 0) & (delay <= span))
        .select("commit_id", "follower", "first")
        .distinct()
        .withColumn("follow_ups", lit(1).cast("bigint"))
    )


def _drop_hot_file_pairs(pairs: DataFrame, commits: DataFrame) -> DataFrame:
    """Drop pairs that share a hot file, since the timelines already count them."""
    hot_file_ids = commits.select("commit_id", "busy").dropna()
    joined = pairs.join(hot_file_ids, "commit_id", "left").join(
        hot_file_ids.toDF("follower", "also_busy"), "follower", "left"
    )
    shares_hot_file = coalesce(arrays_overlap("busy", "also_busy"), lit(False))
    return joined.filter(~shares_hot_file).select("commit_id", "follow_ups", "first")


def _expand_shared_subsets(file_groups: DataFrame) -> DataFrame:
    """Expand each file group into the subsets it shares with a watched group in the same period.

    Subsets grow by one file at a time and are pruned if no watched group contains them, which
    avoids enumerating the full power set of a large group.
    """
    watched = file_groups.filter("is_watched")
    watched_subsets = materialize(
        watched.select(explode(_subsets("busy")).alias("file_set"), "period").distinct()
    )
    (max_size,) = watched.agg(F.max(array_size("busy"))).first()
    levels = [
        file_groups.select("shape_id", lit("").alias("file_set"), lit(-1).alias("last"))
    ]
    for _ in range(max_size or 1):
        next_id = explode(
            F.filter("busy", lambda file_id: file_id > col("last"))
        ).alias("last")
        candidates = (
            levels[-1]
            .drop("period")
            .join(file_groups, "shape_id")
            .select("shape_id", *_FILE_SET_KEY, next_id)
            .withColumn(
                "file_set", concat("file_set", col("last").cast("string"), lit(","))
            )
        )
        matched = bloom_filter(candidates, watched_subsets, _FILE_SET_KEY).join(
            watched_subsets, _FILE_SET_KEY, "left_semi"
        )
        levels.append(materialize(matched))
    return reduce(DataFrame.unionByName, levels[1:])


def _assign_timelines(commits: DataFrame, span: int) -> DataFrame:
    """Return one row per commit and timeline (``line_id``), with the timeline's ``weight``.

    A commit belongs to its own period and, as a possible follow-up, to the previous one. A file
    group (``shape_id``) is a distinct set of hot files changed by a commit in a period. A
    timeline's weight is the sum of the inclusion-exclusion signs of its file sets.
    """
    periods = posexplode(array(_period_start(span), _period_start(span) - span)).alias(
        "back", "period"
    )
    commit_periods = (
        commits.dropna(subset="busy")
        .select("commit_id", "commit_hash", "clock", "busy", "is_watched", periods)
        .withColumn("is_watched", col("is_watched") & (col("back") == 0))
    )
    file_groups = materialize(
        commit_periods.groupBy("period", "busy")
        .agg(bool_or("is_watched").alias("is_watched"))
        .withColumn("shape_id", monotonically_increasing_id())
    )
    subsets = _expand_shared_subsets(file_groups)
    set_size = regexp_count("file_set", lit(","))
    membership_hash = array(
        *(bit_xor(xxhash64(lit(seed), "shape_id")) for seed in (0, 1))
    )
    timelines = materialize(
        subsets.groupBy(*_FILE_SET_KEY)
        .agg(membership_hash.alias("holders"))
        .groupBy("period", "holders")
        .agg(
            F.min("file_set").alias("file_set"),
            F.sum(set_size % 2 * 2 - 1).alias("weight"),
            bool_or(set_size == 1).alias("is_of_one_file"),
        )
        .filter("weight != 0 OR is_of_one_file")
        .withColumn("line_id", monotonically_increasing_id())
    )
    group_timelines = subsets.join(timelines, _FILE_SET_KEY).join(
        file_groups.select("shape_id", "busy"), "shape_id"
    )
    return skew_join(commit_periods, materialize(group_timelines), ["period", "busy"])


def _build_timelines(assignments: DataFrame, span: int) -> DataFrame:
    """Build each timeline's change and window boundary events, with a running change count."""
    event_types = when(col("is_watched"), lit([_TOUCH, _START, _END])).otherwise(
        lit([_TOUCH])
    )
    event_type = col("side")
    events = assignments.select(
        *("line_id", "weight", "is_of_one_file", "commit_id", "commit_hash", "clock"),
        explode(event_types).alias("side"),
    ).withColumn("clock", col("clock") + when(event_type == _END, span).otherwise(0))
    order = ["clock", event_type != _TOUCH, "commit_hash", event_type]
    increments = {"touches_so_far": (event_type == _TOUCH).cast("int")}
    return materialize(
        with_running_totals(events, increments, order, within=["line_id"])
    )


def _count_hot_file_follow_ups(commits: DataFrame, span: int) -> DataFrame:
    """Count hot-file follow-ups by inclusion-exclusion and find the first follow-up per file."""
    events = _build_timelines(_assign_timelines(commits, span), span)
    event_type = col("side")
    running_total = col("touches_so_far")
    counts = (
        events.filter(event_type != _TOUCH)
        .groupBy("commit_id")
        .agg(F.sum(event_type * col("weight") * running_total).alias("follow_ups"))
    )
    file_events = events.filter("is_of_one_file")
    next_changes = file_events.filter(event_type == _TOUCH).select(
        "line_id",
        (running_total - 1).alias("touches_so_far"),
        struct("clock", "commit_hash").alias("first"),
    )
    earliest = skew_join(
        file_events.filter(event_type == _START),
        next_changes,
        ["touches_so_far", "line_id"],
    )
    earliest = earliest.filter(col("first.clock") - col("clock") <= span)
    return counts.unionByName(
        earliest.select("commit_id", "first"), allowMissingColumns=True
    )


def follow_ups(
    commits: DataFrame,
    paths: Column,
    is_watched: Column,
    hours: int,
    busy_touches: int = HOT_FILE_THRESHOLD,
) -> DataFrame:
    """For each watched commit, count the later commits that touch any of its ``paths``.

    A follow-up is in the same repository, strictly later and at most ``hours`` later. The result
    has the commit key, the number of ``follow_ups``, and the earliest one's ``first_hash`` and
    ``seconds_to_first``. Watched commits should have only a few paths.
    """
    span = hours * MICROS_PER_HOUR
    with_paths = commits.withColumn("paths", array_distinct(array_compact(paths)))
    commits = materialize(
        distinct_commits(
            with_paths.filter(array_size("paths") > 0),
            unix_micros("commit_date").alias("clock"),
            "paths",
            is_watched.alias("is_watched"),
        ).withColumn("commit_id", monotonically_increasing_id())
    )
    hot_files = _find_hot_files(commits, span, busy_touches)
    if hot_files.isEmpty():
        matches = _paired(commits, span)
    else:
        commits = _with_hot_files(commits, hot_files)
        matches = _drop_hot_file_pairs(_paired(commits, span), commits)
        matches = matches.unionByName(_count_hot_file_follow_ups(commits, span))

    totals = matches.groupBy("commit_id").agg(
        F.sum("follow_ups").alias("follow_ups"), F.min("first").alias("first")
    )
    delay = seconds_between(timestamp_micros("clock"), timestamp_micros("first.clock"))
    return (
        commits.filter("is_watched")
        .join(totals, "commit_id", "left")
        .select(
            *COMMIT_KEY,
            coalesce("follow_ups", lit(0)).alias("follow_ups"),
            col("first.commit_hash").alias("first_hash"),
            delay.alias("seconds_to_first"),
        )
    )
