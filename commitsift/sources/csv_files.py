"""Read CSV files into a DataFrame with one row per file, and explode it to one row per record.

The parsers take this DataFrame as input, so they handle files the same way whether they come from
a directory or were packed into Parquet. Very large files in a directory get one row per chunk.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from commitsift.frames import evaluate_once
from commitsift.functions import csv
from commitsift.session import get_parallelism
from commitsift.sources.large_csv import read_in_chunks
from commitsift.storage import is_within

# Columns retained for a quarantined record: its source position and raw text.
QUARANTINE_COLUMNS = ["file_id", "file_name", "record_no", "record"]

MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024

_LINES_PER_BLOCK = 4_096
_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SPARK_PART_FILE_REGEX = r"(/[^/=]+=[^/]*)*/part-\d{5,}-[^/]+\.csv\z"

_RecordPredicate = Callable[[Column, Column], Column]


def _uri_to_path(uri: str) -> Column:
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A(\w+):///", "$1:/")


def _read_whole_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        col("_metadata.file_path").alias("uri"),
        col("modificationTime").alias("modified"),
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )


def _list_empty_files(binary_files: DataFrame) -> DataFrame:
    """Find empty files, which scans skip, using the file listing. The listing stays in the JVM."""
    spark = binary_files.sparkSession
    to_scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    uris = to_scala_seq(binary_files._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listed = DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")
    scanned = binary_files.select(col("_metadata.file_path").alias("scanned"))
    empty_files = listed.join(
        scanned, _uri_to_path("uri") == _uri_to_path("scanned"), "left_anti"
    )
    return empty_files.withColumn("text", lit(""))


def _with_file_metadata(texts: DataFrame) -> DataFrame:
    output_path = regexp_replace(_uri_to_path("uri"), _SPARK_PART_FILE_REGEX, ".csv")
    return texts.select(
        xxhash64(_uri_to_path("uri")).alias("file_id"),
        _uri_to_path("uri").alias("path"),
        regexp_replace(output_path, "/[^/]*$", "").alias("folder"),
        substring_index(output_path, "/", -1).alias("file_name"),
        col("modified").alias("collected_at"),
        col("text").alias("content"),
        *texts.drop("uri", "modified", "text").columns,
    )


def read_csv_files(
    spark: SparkSession, *locations: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Recursively read ``*.csv`` files into one row per file, including empty files.

    The columns are ``file_id``, ``path``, ``folder``, ``file_name``, ``collected_at`` and
    ``content``. Spark part files take their folder and name from their output directory.
    A file larger than ``whole_file_bytes`` is read in parallel as record-aligned chunks, one row
    each, indexed from 0 by ``piece``. That column is present only if there is such a file.
    """
    files = spark.read.format("binaryFile").load(
        list(locations), **_CSV_LISTING_OPTIONS
    )
    is_large = col("length") > whole_file_bytes
    texts = _read_whole_files(files.filter(~is_large))
    texts = texts.unionByName(_list_empty_files(files), allowMissingColumns=True)
    if not files.filter(is_large).isEmpty():
        chunks = read_in_chunks(
            spark, locations, _CSV_LISTING_OPTIONS, whole_file_bytes, _LINES_PER_BLOCK
        )
        texts = texts.unionByName(chunks, allowMissingColumns=True)
    return _with_file_metadata(texts)


def read_csv_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream CSV files under ``folder``, one row per file. Files must arrive fully written."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.load(
        folder, maxFilesPerTrigger=files_per_batch, **_CSV_LISTING_OPTIONS
    )
    return _with_file_metadata(_read_whole_files(file_stream))


def is_file_start(files: DataFrame) -> Column:
    """Return whether a row's ``content`` is a whole file or a file's first chunk."""
    return coalesce("piece", lit(0)) == 0 if "piece" in files.columns else lit(True)


def with_header(files: DataFrame) -> DataFrame:
    """Drop empty files and add a ``header`` column with the cells of each file's first record."""
    files = files.filter(col("content") != "")
    header = csv.cells(csv.first_record("content"))
    if "piece" not in files.columns:
        return files.withColumn("header", header)
    file_headers = files.filter("piece = 0").select("file_id", header.alias("header"))
    later_chunks = files.filter("piece > 0").join(file_headers, "file_id")
    return (
        files.filter(is_file_start(files))
        .withColumn("header", header)
        .unionByName(later_chunks)
    )


def read_input_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Read the CSV files in ``folder``.

    Raises ``ValueError`` if ``output_dir`` is inside it, since a rerun would ingest its own output.
    """
    if is_within(spark, output_dir, folder):
        raise ValueError(f"The output {output_dir} must lie outside the input {folder}")
    return read_csv_files(spark, folder)


def _with_record_offsets(files: DataFrame, records: Column) -> DataFrame:
    zero_offset = files.withColumn("records_before", lit(0))
    if "piece" not in files.columns:
        return zero_offset
    chunks = files.filter("piece IS NOT NULL")
    count = col("count")
    running_count = F.sum(count).over(Window.partitionBy("file_id").orderBy("piece"))
    offsets = chunks.select(
        "file_id", "piece", array_size(records).alias("count")
    ).select(
        "file_id", "piece", (running_count - count).cast("int").alias("records_before")
    )
    return zero_offset.filter("piece IS NULL").unionByName(
        chunks.join(offsets, ["file_id", "piece"])
    )


def explode_raw_records(
    files: DataFrame, keep: _RecordPredicate | None = None
) -> DataFrame:
    """Explode each file's ``content`` into one row per unparsed ``record``.

    ``keep(record, index)`` filters records before the 1-based ``record_no`` is assigned.
    """
    records = csv.records("content")
    if keep is not None:
        records = F.filter(records, keep)
    return (
        _with_record_offsets(files, records)
        .select("*", posexplode(records).alias("record_no", "record"))
        .withColumn("record_no", col("records_before") + col("record_no") + 1)
        .drop("content", "piece", "records_before")
    )


def with_cells(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into a ``cells`` array column."""
    return evaluate_once(records, cells=csv.cells(col("record")))


def split_records(files: DataFrame, keep: _RecordPredicate | None = None) -> DataFrame:
    """Split files into records with :func:`explode_raw_records` and parse their ``cells``.

    Only record boundary detection processes a whole file or chunk at once. Records are then
    repartitioned, so a very large file is parsed in parallel.
    """
    num_partitions = get_parallelism(files.sparkSession)
    return with_cells(
        explode_raw_records(files, keep).repartition(
            num_partitions, "file_id", "record_no"
        )
    )
