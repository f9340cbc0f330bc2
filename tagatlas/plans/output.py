"""Default output location for queries."""

from pyspark.sql import SparkSession

from tagatlas.scratch import new_scratch_folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path under the shared checkpoint directory."""
    return output or new_scratch_folder(spark, "output")
