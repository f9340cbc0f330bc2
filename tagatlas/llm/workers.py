"""Run vectorised Python on the executors in Arrow sub-batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagatlas.llm.arrays import split_by_budget, is_run_start
from tagatlas.llm.text import unpack_record
from tagatlas.tasks import distribute_package

# Maps a record batch to output columns, keyed by name.
Kernel = Callable[[pa.RecordBatch], Mapping[str, object]]

SUB_BATCH_SIZE = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_session(spark: SparkSession) -> None:
    """Distribute the package to the executors and set the Arrow batch size unless already set."""
    distribute_package(spark)
    # Each task holds several copies of a batch off-heap, where executor memory is limited.
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SUB_BATCH_SIZE)


def _split_batch(
    batch: pa.RecordBatch, size_col: str, max_size: int
) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[size_col].type)
        else pc.binary_length
    )
    for row_slice in split_by_budget(
        length_fn(batch[size_col]).fill_null(0).to_numpy(), max_size
    ):
        yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(
            np.flatnonzero(is_run_start(*(batch[key].to_numpy() for key in keys)))[-1]
        )
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, object]]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``partition_fn``, which yields ``schema`` columns by name."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_sub_batches(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    size_col: str = "text",
    max_size: int = SUB_BATCH_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to sub-batches of at most ``max_size`` bytes or elements of ``size_col``.

    A row that exceeds the limit gets its own sub-batch.
    """

    def apply_kernel(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, object]]:
        for batch in batches:
            yield from map(kernel, _split_batch(batch, size_col, max_size))

    return map_batches(df, apply_kernel, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, with each group's rows contiguous.

    Keys must be numeric, and the caller must split any large group. Unlike ``applyInArrow``, this
    has no per-group overhead, which matters when most groups have one or two rows.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        grouped, lambda batches: map(kernel, _rebatch_by_group(batches, keys)), schema
    )


def with_computed_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    max_size: int = SUB_BATCH_SIZE,
    **inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, which ``kernel`` computes for each row from ``inputs``.

    Only the input columns are sent to Python. Sub-batches are sized by the first input column.
    """
    _configure_session(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    input_names = list(inputs)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        sub_batches = _split_batch(
            pa.record_batch(list(columns), input_names), input_names[0], max_size
        )
        results = [
            pa.RecordBatch.from_pydict(kernel(batch), arrow_schema)
            for batch in sub_batches
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Spark cannot duplicate it into a later filter or projection.
    computed = compute_columns.asNondeterministic()(*inputs.values())
    records = df.select(F.struct("*").alias("record"), computed.alias("computed"))
    return unpack_record(records.select("record", "computed.*"))
