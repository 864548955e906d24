"""Running NumPy code over a DataFrame in Arrow batches of bounded size.

A session that leaves the size of Arrow transfers open gets a small one. No result depends on it.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.llm.arrays import lengths_to_offsets, iter_bounded_slices
from feedlake.operators.frames import unused_column_name

# The most bytes of the column ``text`` in one batch, unless a single text is longer. Texts are never cut.
BATCH_BYTES = 3 << 20

# By default Spark fills batches of 64 MB, and both the JVM and the Python worker then keep several such buffers.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2 << 20

# Takes the batches of one task, and yields the columns of its results by name.
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, object]]]


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """The rows that ``function`` makes of the batches of ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_batch_function(function, batches, arrow_schema)

    run.__name__ = function.__name__
    _set_default_transfer_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def add_batch_columns(
    rows: DataFrame, function: BatchFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name. ``function`` yields one result for each row.

    Only the ``inputs`` travel to Python, so the other columns may be of any type and can still be pruned.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, structs)
        return (
            batch.to_struct_array()
            for batch in _apply_batch_function(function, batches, arrow_schema)
        )

    run.__name__ = function.__name__
    _set_default_transfer_size(rows.sparkSession)
    # Spark would otherwise run the function a second time for a filter on one of its results.
    udf = arrow_udf(run, fields).asNondeterministic()
    result = unused_column_name(rows, "result")
    annotated = rows.withColumn(
        result, udf(struct(*(value.alias(name) for name, value in inputs.items())))
    )
    return annotated.withColumns(
        {name: col(result)[name] for name in fields.names}
    ).drop(result)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries without nulls, not copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary for each list of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive ``values`` as lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES``, so that more of them can be summed before a shuffle."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(part.nbytes for part in waiting) >= BATCH_BYTES:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _split_large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            yield from (
                batch[part]
                for part in iter_bounded_slices(
                    pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
                )
            )
        elif batch.num_rows:
            yield batch


def _apply_batch_function(
    function: BatchFunction, batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in function(_split_large_batches(batches)):
        yield pa.record_batch({name: columns[name] for name in schema.names}).cast(
            schema
        )
    # The worker outlives its task, and would keep the memory that Arrow has pooled.
    pa.default_memory_pool().release_unused()


def _set_default_transfer_size(spark: SparkSession) -> None:
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
