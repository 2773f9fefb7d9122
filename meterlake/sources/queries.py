"""Type normalization query that runs against a source or a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.files import SourceLike, read_table
from meterlake.sources.normalize import with_typed_values


def source_type_normalize(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Parse each activity's manually entered meter reading as an integer, a decimal or text."""
    readings = read_table(spark, data, "activities").select(
        "order_activity_id", "reading_text"
    )
    return with_typed_values(readings, "reading_text").drop("reading_text")
