"""Test helpers for comparing results and building small tables of synthetic rows."""

import csv
import hashlib
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commitsift.sources.tables import SCHEMAS

HOST = "https://git.example.com"
REPO_URL = f"{HOST}/owner/repo"


@contextmanager
def planned_as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sha(name) -> str:
    return hashlib.sha1(str(name).encode()).hexdigest()


def entry(path, additions=1, deletions=0, old_path=None) -> dict:
    return {
        "path": path,
        "old_path": old_path,
        "change_type": "renamed" if old_path else "modified",
        "additions": additions,
        "deletions": deletions,
    }


def commit(name, message="tidy up", paths=("a.c",), parents=(), **overrides) -> dict:
    return {
        "repo_url": REPO_URL,
        "commit_hash": sha(name),
        "parents": [None if parent is None else sha(parent) for parent in parents],
        "message": message,
        "commit_date": parse_utc("2020-01-01"),
        "author_name": "Ada",
        "files": [entry(path) for path in paths],
        "ingested_at": parse_utc("2024-03-01"),
    } | overrides


def repo(repo_id: int, **overrides) -> dict:
    return {
        "repo_id": repo_id,
        "name": f"repo{repo_id}",
        "description": None,
        "stargazers_count": 21,
        "forks_count": 1,
        "pushed_at": parse_utc("2020-01-01"),
        "html_url": f"{HOST}/owner/repo{repo_id}",
        "language": "Python",
        "created_at": parse_utc("2010-01-01"),
        "fork": False,
        "fetched_at": parse_utc("2024-03-01"),
    } | overrides


def make_arrow_table(rows: list[dict], ddl: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[name]))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_column(df: DataFrame, name: str) -> list:
    return sorted(row[name] for row in collect_dicts(df))


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return repr(value) if isinstance(value, list | dict) else value


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected), (
        actual.schema,
        expected.schema,
    )
    actual_counts, expected_counts = (
        Counter(
            tuple(map(_to_comparable, row.values())) for row in arrow_table.to_pylist()
        )
        for arrow_table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(sql).to_arrow_table()


def list_csv_paths(location) -> list[Path]:
    """Recursively list the CSV files in an output directory, sorted by path."""
    return sorted(Path(location).rglob("*.csv"))


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_csv_records(location) -> list[list[str]]:
    """Read all records in a CSV output directory in order, skipping each file's header."""
    return [row for path in list_csv_paths(location) for row in read_csv_rows(path)[1:]]
