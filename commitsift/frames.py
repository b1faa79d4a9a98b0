"""Small DataFrame utilities shared by all layers."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_ROWS = 4096
_MAX_BATCH_CHARACTERS = 32 * 1024 * 1024


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, but never does so
    through a generator, so the columns are produced by a one-row ``inline``.
    """
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(fields)))


def collect_config_rows(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a config table to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"More than {limit} {description}; split them over several runs"
        )
    return rows


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame of literal rows whose size is known to the planner."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_batches([_to_record_batch(rows, to_arrow_schema(schema))])
    return spark.createDataFrame(table, schema)


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_integer or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, emitting Arrow batches of bounded size."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_list, batch.columns))
        )
        buffer, char_count = [], 0
        for row in func(input_rows):
            buffer.append(row)
            char_count += sum(len(value) for value in row if isinstance(value, str))
            if len(buffer) >= _MAX_BATCH_ROWS or char_count >= _MAX_BATCH_CHARACTERS:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, char_count = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
