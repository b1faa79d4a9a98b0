"""Load patterns from tables or from the first column of headerless CSV files."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    transform,
    when,
)

from commitsift.frames import collect_config_rows
from commitsift.functions import csv, regex
from commitsift.functions.patterns import Pattern, PatternSets

# Patterns are compiled into the query plan, which limits how many a run can use.
MAX_PATTERNS = 5_000


def load_patterns(message_patterns: DataFrame) -> PatternSets:
    """Load a ``pattern_id, pattern_set, pattern`` table, raising on any invalid pattern."""
    table = message_patterns.select("pattern_id", "pattern_set", "pattern")
    return PatternSets(
        Pattern(*row) for row in collect_config_rows(table, MAX_PATTERNS, "patterns")
    )


def read_pattern_files(
    spark: SparkSession, paths_by_set: Mapping[str, str]
) -> DataFrame:
    """Read each pattern set's file into a single row, including empty files."""
    files = [
        spark.read.text(path, wholetext=True).select(
            lit(file_id).cast("bigint").alias("file_id"),
            lit(name).alias("pattern_set"),
            lit(path).alias("file_name"),
            coalesce(first("value"), lit("")).alias("content"),
        )
        for file_id, (name, path) in enumerate(paths_by_set.items(), 1)
    ]
    return reduce(lambda acc, df: acc.unionByName(df), files)


def _first_cells() -> Column:
    return transform(csv.records("content"), csv.first_cell)


def _find_pattern_errors(patterns: pa.Array) -> pa.Array:
    return pa.array(map(regex.problem, patterns.to_pylist()), pa.string())


def parse_pattern_files(files: DataFrame) -> DataFrame:
    """Return one row per record with its ``pattern_status``: empty, malformed, repeat or ok."""
    records = (
        files.select("*", posexplode(_first_cells()).alias("record_no", "pattern"))
        .drop("content")
        .withColumn("record_no", col("record_no") + 1)
        .withColumn("problem", arrow_udf(_find_pattern_errors, "string")("pattern"))
    )
    dedup_window = Window.partitionBy("pattern_set", "pattern").orderBy(
        "file_id", "record_no"
    )
    dedup_status = when(row_number().over(dedup_window) > 1, "repeat").otherwise("ok")
    return records.withColumn("pattern_status", coalesce("problem", dedup_status)).drop(
        "problem"
    )


def load_pattern_files(files: DataFrame, skip_unusable: bool = True) -> PatternSets:
    """Load and deduplicate each set's patterns. A set with no patterns matches nothing.

    Empty and malformed patterns are skipped, or raise an error if ``skip_unusable`` is False.
    """
    entries = files.select("file_id", "pattern_set", posexplode_outer(_first_cells()))
    rows = sorted(collect_config_rows(entries, MAX_PATTERNS, "patterns"))
    patterns_by_set = {name: [] for _, name, _, _ in rows}
    for name, pattern in dict.fromkeys((name, pattern) for _, name, _, pattern in rows):
        if pattern is not None and not (skip_unusable and regex.problem(pattern)):
            patterns_by_set[name].append(pattern)
    return PatternSets.of(patterns_by_set)
