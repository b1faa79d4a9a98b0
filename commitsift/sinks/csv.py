"""CSV writers for sorted catalogs, result files and size-capped exports."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from commitsift import storage
from commitsift.functions import csv
from commitsift.functions.dates import format_iso_timestamp
from commitsift.operators.skew import salt_buckets_per_key
from commitsift.schemas import CATALOG_HEADERS, ENRICHED_CATALOG_HEADERS, RESULT_HEADERS
from commitsift.sinks.replacing import replacing, staging_for, replace_with_backup

DEFAULT_SIZE_CAP = 49 * 1024 * 1024

# Write standard CSV. By default Spark escapes quotes with a backslash and trims whitespace. It also
# quotes a first cell that starts with the comment character. Carriage returns are quoted anyway,
# so using one as the comment character avoids special handling of '#'.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "comment": "\r",
}

# These files are edited by hand, and a stale checksum file would make them unreadable.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Approximate number of files each task writes in a size-capped export.
_FILES_PER_BUCKET = 4


def _format_cell(rows: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
    return format_iso_timestamp(name) if is_timestamp else col(name).cast("string")


def write_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str], split_by: Sequence[str] = ()
) -> None:
    """Write the columns in ``headers`` under their display names, without repartitioning."""
    cells = [_format_cell(rows, name).alias(header) for name, header in headers.items()]
    writer = rows.select(*cells, *split_by).write.options(
        **_CSV_OPTIONS, **_NO_LOCAL_CHECKSUMS
    )
    writer.partitionBy(*split_by).csv(path)


def write_headers_only(
    partitions: DataFrame, path: str, headers: Mapping[str, str]
) -> None:
    """Append a header-only file for each row of ``partitions``, partitioned by all its columns."""
    cells = [lit(header).alias(header) for header in headers.values()]
    writer = (
        partitions.select(*cells, "*")
        .write.options(**_NO_LOCAL_CHECKSUMS)
        .mode("append")
    )
    writer.partitionBy(partitions.columns).csv(path)


def publish_csv(
    rows: DataFrame,
    location: str,
    headers: Mapping[str, str],
    split_by: Sequence[str] = (),
) -> str:
    """Overwrite ``location`` with a directory of CSV files and return the location."""
    with replacing(rows.sparkSession, location) as staging_dir:
        write_csv(rows, staging_dir, headers, split_by)
    return location


def publish_csv_file(
    rows: DataFrame, location: str, headers: Mapping[str, str], order_by: Sequence[str]
) -> str:
    """Overwrite a single CSV file. This runs in one task, so use a directory for large outputs."""
    spark = rows.sparkSession
    with staging_for(spark, location) as staging_dir:
        write_csv(
            rows.repartition(1).sortWithinPartitions(*order_by), staging_dir, headers
        )
        (part_file,) = storage.list_names(spark, staging_dir, "part-*.csv")
        replace_with_backup(spark, f"{staging_dir}/{part_file}", location)
    return location


def catalog_headers(catalog: DataFrame) -> Mapping[str, str]:
    """Return the catalog's display headers, including the commit count if present."""
    return (
        ENRICHED_CATALOG_HEADERS
        if "commit_number" in catalog.columns
        else CATALOG_HEADERS
    )


def publish_catalog(catalog: DataFrame, location: str, is_sorted: bool = False) -> str:
    """Overwrite a CSV catalog. Rows are sorted by ``serial_no`` across files in name order."""
    sorted_catalog = catalog if is_sorted else catalog.orderBy("serial_no")
    return publish_csv(sorted_catalog, location, catalog_headers(catalog))


def publish_results(matches: DataFrame, location: str) -> str:
    """Overwrite the result files, partitioned by pattern set."""
    return publish_csv(matches, location, RESULT_HEADERS, ["pattern_set"])


def _record_bytes(
    rows: DataFrame, headers: Mapping[str, str], size_fn: Callable[[Column], Column]
) -> Column:
    """Return a row's size in bytes, including delimiters and the trailing newline."""
    sizes = (coalesce(size_fn(_format_cell(rows, name)), lit(0)) for name in headers)
    return sum(sizes, lit(len(headers)).cast("bigint"))


def assign_file_parts(
    rows: DataFrame,
    headers: Mapping[str, str],
    size_cap: int,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``part`` column so that each part's rows plus a header fit in ``size_cap`` bytes.

    Rows are hashed into buckets of a few files each. Within a bucket, rows are grouped by starting
    byte offset into fixed-size ranges, leaving enough headroom for the bucket's largest row to
    run past the end of a range. A row larger than half a file gets its own part, so one outlier
    does not shrink the range for all other rows.
    """
    capacity = size_cap - len(",".join(headers.values()).encode()) - 1
    if capacity <= 0:
        raise ValueError(f"A cap of {size_cap} bytes leaves no room after the header")
    row_size = col("_bytes")
    sized = rows.withColumn("_bytes", _record_bytes(rows, headers, csv.cell_bytes))
    row_hash = xxhash64(*headers)
    estimated_size = _record_bytes(rows, headers, octet_length)
    num_buckets = salt_buckets_per_key(
        rows, split_by, estimated_size, _FILES_PER_BUCKET * size_cap
    )
    bucketed = sized.withColumns(
        {"_order": row_hash, "_bucket": pmod(row_hash, num_buckets)}
    )

    window = Window.partitionBy(*split_by, "_bucket").orderBy("_order")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_large = row_size > capacity // 2
    packed_size = when(is_large, 0).otherwise(row_size)
    offset = F.sum(packed_size).over(running_window) - packed_size
    range_size = capacity + 1 - F.max(packed_size).over(full_window)
    single_row_part = concat(lit("wide"), row_number().over(window).cast("string"))
    part = when(is_large, single_row_part).otherwise(
        floor(offset / range_size).cast("string")
    )
    return bucketed.select(*rows.columns, concat_ws("_", "_bucket", part).alias("part"))


def publish_size_capped(
    rows: DataFrame,
    location: str,
    size_cap: int = DEFAULT_SIZE_CAP,
    split_by: Sequence[str] = (),
    headers: Mapping[str, str] = RESULT_HEADERS,
) -> str:
    """Overwrite a CSV output with files of at most ``size_cap`` bytes, each with a header.

    Records are never split, so a record larger than the cap gets its own file. ``rows`` is scanned
    twice: once to estimate the output size and once to write it.
    """
    parts = assign_file_parts(
        rows.select(*headers, *split_by), headers, size_cap, split_by
    )
    return publish_csv(parts, location, headers, [*split_by, "part"])
