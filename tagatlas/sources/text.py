"""Readers that load UTF-8 lines into ``value`` from files, a watched directory or a socket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.sources.tables import file_stream_reader

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 9001


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a text file, or from all files in a directory."""
    return spark.read.text(location)


def stream_folder_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from existing and newly added text files in a directory."""
    return file_stream_reader(spark, files_per_batch).text(location)


def stream_socket_lines(
    spark: SparkSession, abbr: str, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Stream one region's lines from a socket, adding an arrival timestamp.

    The socket source is not replayable, so lines that arrive during a crash are lost. For fault
    tolerance, land the lines in files and stream the directory instead.
    """
    options = {"host": host, "port": port, "includeTimestamp": True}
    lines = spark.readStream.format("socket").options(**options).load()
    return lines.select(
        F.lit(abbr).alias("abbr"), F.col("timestamp").alias("received_at"), "value"
    )
