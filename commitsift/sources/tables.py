"""Read input tables from a data directory, each stored as a ``NAME.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commitsift import schemas
from commitsift.functions.patterns import PatternSets
from commitsift.sinks.versions import resolve_location
from commitsift.sources.patterns import load_patterns

SCHEMAS = {
    "repos": schemas.REPOS,
    "search_pages": schemas.SEARCH_PAGES,
    "repo_catalog": schemas.CATALOG,
    "catalog_files": schemas.CATALOG_FILES,
    "commits": schemas.COMMITS,
    "repo_bundles": schemas.REPO_BUNDLES,
    "file_versions": schemas.FILE_VERSIONS,
    "code_versions": schemas.FILE_VERSIONS,
    "result_files": schemas.RESULT_FILES,
    "commit_reviews": schemas.COMMIT_REVIEWS,
    "message_patterns": schemas.MESSAGE_PATTERNS,
    "pattern_files": schemas.PATTERN_FILES,
}


@dataclass(frozen=True)
class Tables:
    """The input tables of one data directory, read with declared schemas: ``tables["commits"]``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def location(self, name: str) -> str:
        """Return the path of a table, or of its current version if a job has replaced it."""
        return resolve_location(self.spark, f"{self.data_dir}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        # Braces make the path a glob, which the streaming source accepts even for a single file.
        parent, _, basename = self.location(name).rpartition("/")
        return read_parquet_stream(
            self.spark, f"{parent}/{{{basename}}}", SCHEMAS[name]
        )

    def patterns(self) -> PatternSets:
        """Load the pattern sets from the ``message_patterns`` table."""
        return load_patterns(self["message_patterns"])


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files arriving at ``path``, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema``, or raise an error listing the missing or mistyped ones."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("Unexpected schema: " + "; ".join(mismatches))
    return df.select(expected_schema.names)
