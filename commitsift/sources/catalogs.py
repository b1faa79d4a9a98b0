"""Read and parse catalog CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, regexp_extract, when

from commitsift.frames import evaluate_once
from commitsift.functions import csv
from commitsift.functions.dates import parse_iso_timestamp, parse_run_date
from commitsift.schemas import CATALOG_COLUMNS, ENRICHED_CATALOG_HEADERS
from commitsift.sources.csv_files import (
    read_csv_files,
    split_records,
    is_file_start,
    with_header,
)

_FILE_NAME_REGEX = r"(?s)\Arepositories_(.+)_(\d{8})\.csv\z"
_COUNT_COLUMNS = ("serial_no", "stars", "forks", "commit_number")


def file_run_date() -> Column:
    """Parse the date from a ``file_name`` like ``repositories_LANGUAGE_MMddyyyy.csv``, or null."""
    return parse_run_date(regexp_extract("file_name", _FILE_NAME_REGEX, 2))


def catalog_cell(name: str) -> Column:
    """Return the raw value of a catalog column, looked up in ``cells`` by position."""
    return csv.cell("cells", list(ENRICHED_CATALOG_HEADERS).index(name))


def split_catalog_records(files: DataFrame) -> DataFrame:
    """Split catalog files into records with their ``cells``, skipping each file's header."""
    return split_records(
        files, keep=lambda _, index: (index > 0) | ~is_file_start(files)
    )


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Parse hand-edited catalog files into typed records; unparseable cells become null.

    A record ``is_valid`` if it has a serial number, stars, forks and a URL, and its date is empty
    or parseable. ``language`` and ``run_date`` are extracted from the file name.
    """
    language = when(
        file_run_date().isNotNull(), regexp_extract("file_name", _FILE_NAME_REGEX, 1)
    )
    records = split_catalog_records(
        files.withColumns({"language": language, "run_date": file_run_date()})
    )
    exprs = {name: catalog_cell(name) for name in ENRICHED_CATALOG_HEADERS}
    exprs |= {name: csv.parse_count(exprs[name]) for name in _COUNT_COLUMNS}
    exprs["last_commit"] = parse_iso_timestamp(exprs["last_commit"])
    is_valid = (
        col("serial_no").isNotNull()
        & col("stars").isNotNull()
        & col("forks").isNotNull()
        & col("repo_url").isNotNull()
        & (col("last_commit").isNotNull() | catalog_cell("last_commit").isNull())
    )
    return (
        evaluate_once(records, **exprs).withColumn("is_valid", is_valid).drop("cells")
    )


def read_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Read the CSV catalog at ``location``; ``commit_number`` is null unless it was enriched.

    The commit count is looked up by header, since extra columns may precede it.
    """
    count_position = array_position("header", ENRICHED_CATALOG_HEADERS["commit_number"])
    files = with_header(read_csv_files(spark, location))
    files = files.withColumn("count_index", count_position.cast("int") - 1)
    exprs = {name: catalog_cell(name) for name in CATALOG_COLUMNS}
    exprs["commit_number"] = csv.cell("cells", col("count_index"))
    exprs |= {name: exprs[name].try_cast("bigint") for name in _COUNT_COLUMNS}
    exprs["last_commit"] = parse_iso_timestamp(exprs["last_commit"])
    return split_catalog_records(files).select(
        *(expr.alias(name) for name, expr in exprs.items())
    )


def read_catalog_text(
    spark: SparkSession, location: str
) -> tuple[DataFrame, dict[str, str]]:
    """Read a CSV catalog verbatim, including extra columns, for jobs that rewrite it.

    Returns the rows and a mapping from each string column to its header. The rows also have a typed
    ``serial_no`` and ``repo_url``, looked up by header.
    """
    files = read_csv_files(spark, location)
    distinct_headers = with_header(files).select("header").distinct().take(2)
    if len(distinct_headers) != 1:
        raise ValueError(f"The files of {location} must have one and the same header")
    (header,) = distinct_headers[0]

    def get_cell_by_header(name: str) -> Column:
        if ENRICHED_CATALOG_HEADERS[name] not in header:
            raise ValueError(
                f"{location} has no column {ENRICHED_CATALOG_HEADERS[name]!r}"
            )
        return csv.cell("cells", header.index(ENRICHED_CATALOG_HEADERS[name]))

    headers = {f"cell_{index}": text for index, text in enumerate(header)}
    rows = split_catalog_records(files).select(
        get_cell_by_header("serial_no").try_cast("bigint").alias("serial_no"),
        get_cell_by_header("repo_url").alias("repo_url"),
        *(csv.cell("cells", index).alias(name) for index, name in enumerate(headers)),
    )
    return rows, headers
