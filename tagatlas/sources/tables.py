"""Batch and streaming readers for Parquet input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tagatlas.files import escape_glob
from tagatlas.sinks.log import BatchLog, is_batch_log
from tagatlas.sinks.table import Table
from tagatlas.sources.schemas import SCHEMAS

_BATCH_BYTES_PER_CORE = 256 << 20


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that never skips old files and caps batch size to fit the cluster."""
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "365000d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * cores)


def _to_glob_pattern(location: str) -> str:
    """Convert a path to a glob so that a stream also accepts a single file or missing directory."""
    parent, separator, name = location.rstrip("/").rpartition("/")
    return parent + separator + "{" + escape_glob(name) + "}"


def stream_batch_log(log: BatchLog, files_per_batch: int | None = None) -> DataFrame:
    """Stream existing and newly appended rows from another job's batch log."""
    reader = (
        file_stream_reader(log.spark, files_per_batch)
        .format(log.format)
        .schema(log.schema)
    )
    return reader.load(_to_glob_pattern(log.location), recursiveFileLookup=True)


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the named input table from a Parquet file or directory, or from another job's output."""
    if (versioned_table := Table(spark, location)).version:
        return versioned_table.read().to(StructType.fromDDL(SCHEMAS[table]))
    if is_batch_log(spark, location):
        return BatchLog(spark, location, SCHEMAS[table]).read()
    return spark.read.schema(SCHEMAS[table]).parquet(location)


def stream_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a directory that receives new Parquet files."""
    if Table(spark, location).version:
        raise ValueError(
            f"{location} is rewritten; a stream would see its replaced files too"
        )
    if is_batch_log(spark, location):
        return stream_batch_log(
            BatchLog(spark, location, SCHEMAS[table]), files_per_batch
        )
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(_to_glob_pattern(location))
    )


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    location: str

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.location.rstrip('/')}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return read_table(self.spark, self.path(table), table)

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return stream_table(self.spark, self.path(table), table)
