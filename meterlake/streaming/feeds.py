"""Streaming reads of Parquet files from a table's landing directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.files import KNOWN_TABLES

# Micro-batch size for processing a backlog. It also caps how much data one key can send to a task.
DEFAULT_BATCH_BYTES = 4 * 2**30


def read_feed(
    spark: SparkSession, path: str, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files in `path` using the declared schema of `table`."""
    reader = spark.readStream.schema(KNOWN_TABLES[table])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
