"""Apply vectorised functions to a DataFrame's text column in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake.llm.arrays import slice_by_size

SLICE_BYTES = 2 * 2**20
BATCH_BYTES = 2 * SLICE_BYTES

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ComputeFn = Callable[..., Sequence[Any]]


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def compute_columns(
    df: DataFrame,
    schema: str,
    compute_fn: ComputeFn,
    slice_size: int = SLICE_BYTES,
    input_col: Column | None = None,
) -> dict[str, Column]:
    """Return a column expression for each field of `schema`, computed by `compute_fn` in an Arrow UDF.

    `compute_fn` receives slices of the `text` column, or of `input_col` (e.g. an array column) if given. Only that
    column is sent to Python, and no shuffle is needed.
    """
    spark_schema = StructType.fromDDL(schema)
    broadcast_fn = _broadcast_function(df, compute_fn)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_nested(values.type)
                else pc.binary_length(values)
            )
            for row_slice in slice_by_size(sizes.to_numpy(), slice_size):
                yield _to_record_batch(
                    broadcast_fn.value(values[row_slice]), arrow_schema
                ).to_struct_array()

    result = F.arrow_udf(run, spark_schema)(
        sanitized_text() if input_col is None else input_col
    )
    return {name: result[name] for name in spark_schema.names}


def map_texts(
    df: DataFrame, columns: Sequence[str | Column], schema: str, compute_fn: ComputeFn
) -> DataFrame:
    """Apply `compute_fn` to slices of `text` and `columns`, producing any number of rows with the given schema."""
    spark_schema = StructType.fromDDL(schema)
    broadcast_fn = _broadcast_function(df, compute_fn)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch.column(0)).to_numpy(), SLICE_BYTES
            ):
                yield _to_record_batch(
                    broadcast_fn.value(*batch[row_slice].columns), arrow_schema
                )

    return df.select(sanitized_text().alias("text"), *columns).mapInArrow(
        run, spark_schema
    )


class _PickleByValue:
    """Wrapper that pickles a function by value instead of by reference, and unpickles as the function itself."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _broadcast_function(df: DataFrame, function: Callable) -> Broadcast:
    """Broadcast a function along with any model it captures. All models are bounded in size.

    Also sets a small Arrow batch size unless the session already configures one, because executors hold several
    off-heap copies of each batch.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return spark.sparkContext.broadcast(_PickleByValue(function))


def _to_record_batch(columns: Sequence[Any], arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Convert a slice's output columns to a record batch.

    Releases unused Arrow memory first, which the pool would otherwise retain on top of numpy's allocations.
    """
    pa.default_memory_pool().release_unused()
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, arrow_schema)
