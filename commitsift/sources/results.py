"""Parse result CSV files collected from mining runs.

Older runs wrote six fields (project, commit URL and four metrics) under the ten-column header.
These legacy records are realigned, so both layouts produce the same schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    replace,
    struct,
    try_url_decode,
    when,
)

from commitsift.frames import evaluate_once
from commitsift.functions import csv, urls
from commitsift.functions.dates import parse_iso_timestamp
from commitsift.functions.logic import all_of
from commitsift.functions.text import empty_to_null
from commitsift.schemas import CHANGE_METRICS, RESULT_HEADERS
from commitsift.sources.csv_files import (
    QUARANTINE_COLUMNS,
    explode_raw_records,
    split_records,
    with_cells,
)

_COLUMNS = list(RESULT_HEADERS)
_LEGACY_COLUMNS = ["project_name", "commit_url", *CHANGE_METRICS]

# Matches the common forms of a valid full or legacy record without splitting it into cells.
_METRIC_CELLS_REGEX = f"(?:,{csv.COUNT_PATTERN}){{4}}"
_FAST_PATH_RECORD_REGEX = (
    rf'\A{csv.ANY_CELL},[^",]*{urls.COMMIT_URL_ENDING}'
    rf"(?:(?:,{csv.ANY_CELL}){{4}}{_METRIC_CELLS_REGEX}|{_METRIC_CELLS_REGEX}(?:,,,,)?)\z"
)


def with_pattern_set(files: DataFrame) -> DataFrame:
    """Add ``pattern_set`` from a file name suffix like ``_p2.csv``, defaulting to ``'unknown'``.

    If there is a ``path`` column, the value can also come from a ``pattern_set=NAME`` partition
    directory, as written by this library.
    """
    candidates = [regexp_extract("file_name", r"_(p[0-9]+)\.csv\z", 1)]
    if "path" in files.columns:
        partition_value = regexp_extract("path", "/pattern_set=([^/]+)/", 1)
        candidates.append(
            try_url_decode(replace(partition_value, lit("+"), lit("%2B")))
        )
    return files.withColumn(
        "pattern_set", coalesce(*map(empty_to_null, candidates), lit("unknown"))
    )


def _is_header(record: Column) -> Column:
    return record.rlike(rf'\A("?){RESULT_HEADERS[_COLUMNS[0]]}\1(,|\z)')


def _is_data(record: Column, _: Column) -> Column:
    return ~_is_header(record)


def _cell(name: str) -> Column:
    return csv.cell("cells", _COLUMNS.index(name))


def _with_layout(records: DataFrame) -> DataFrame:
    num_cells = array_size("cells")
    padding_checks = [
        get("cells", index) == ""
        for index in range(len(_LEGACY_COLUMNS), len(_COLUMNS))
    ]
    is_legacy = (num_cells == len(_LEGACY_COLUMNS)) | (
        (num_cells == len(_COLUMNS)) & all_of(padding_checks)
    )
    first_metric_index = when(is_legacy, _LEGACY_COLUMNS.index(CHANGE_METRICS[0])).when(
        num_cells == len(_COLUMNS), _COLUMNS.index(CHANGE_METRICS[0])
    )
    metrics = {
        name: csv.parse_count(get("cells", col("first_figure") + offset))
        for offset, name in enumerate(CHANGE_METRICS)
    }
    metrics_df = evaluate_once(
        records.withColumn("first_figure", first_metric_index), **metrics
    )
    is_valid = all_of(
        col(name).isNotNull() for name in CHANGE_METRICS
    ) & urls.is_commit_url(_cell("commit_url"))
    layout = (
        when(_is_header(col("record")), "header")
        .when(is_valid, when(is_legacy, "legacy").otherwise("full"))
        .otherwise("bad")
    )
    return evaluate_once(metrics_df, layout=layout).drop("first_figure")


def is_valid_record() -> Column:
    """Return whether a parsed record is valid in either the full or legacy layout."""
    return col("layout").isin("full", "legacy")


def _parse_records(records: DataFrame) -> DataFrame:
    commit_url = _cell("commit_url")
    common_columns = {
        "repo_url": urls.extract_repo_url(commit_url),
        "commit_hash": urls.extract_commit_hash(commit_url),
        "project_name": _cell("project_name"),
        "commit_url": commit_url,
        **{name: col(name) for name in CHANGE_METRICS},
    }
    full_layout_columns = {
        "message": _cell("message"),
        "commit_date": parse_iso_timestamp(_cell("commit_date")),
        "author_name": _cell("author_name"),
    }
    is_valid = is_valid_record()
    is_full = col("layout") == "full"
    parsed_df = _with_layout(records).withColumns(
        {name: when(is_valid, value) for name, value in common_columns.items()}
        | {name: when(is_full, value) for name, value in full_layout_columns.items()}
    )
    return parsed_df.drop("cells")


def parse_result_files(files: DataFrame, keep_headers: bool = False) -> DataFrame:
    """Return one row per record with its ``layout``: ``full``, ``legacy``, ``bad`` or ``header``.

    The match columns are populated for valid records and null otherwise; the repository and hash
    come from the commit URL. Headers are detected by value at any position, and only count
    towards ``record_no`` when ``keep_headers`` is set.
    """
    return _parse_records(
        split_records(with_pattern_set(files), None if keep_headers else _is_data)
    )


def parse_with_partial_dedup(files: DataFrame) -> DataFrame:
    """Parse like :func:`parse_result_files`, for when valid records need no source position.

    Records matching the fast-path regex carry no file or record number, so duplicates within a
    pattern set are dropped before the shuffle and parsing. All other records keep their source
    position and are not deduplicated.
    """
    source_position = struct("file_id", "file_name", "record_no")
    origin = when(~col("record").rlike(_FAST_PATH_RECORD_REGEX), source_position).alias(
        "origin"
    )
    records = explode_raw_records(with_pattern_set(files), _is_data).select(
        "pattern_set", "record", origin
    )
    return _parse_records(
        with_cells(records.distinct().select("pattern_set", "record", "origin.*"))
    )


def parse_valid_result_records(files: DataFrame) -> DataFrame:
    """Return the valid records from result files, including duplicates."""
    return parse_result_files(files).filter(is_valid_record())


def get_invalid_records(parsed_records: DataFrame) -> DataFrame:
    """Return the raw invalid records with their source file and position."""
    return parsed_records.filter(col("layout") == "bad").select(QUARANTINE_COLUMNS)
