"""Shared column expressions for the status and ordering of attempts in the load log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.codes import FAILED, SUCCEEDED

# Order attempts by start time. Ids can be out of order, so they only break ties.
START_ORDER = ["fecha_inicio", "id_log"]


def succeeded() -> Column:
    """Return whether the attempt's status exactly matches `SUCCEEDED`."""
    return F.col("estado") == SUCCEEDED


def failed() -> Column:
    """Return whether the attempt's status exactly matches `FAILED`."""
    return F.col("estado") == FAILED


def start_order_struct(*extra_columns: str) -> Column:
    """Return a struct of `START_ORDER` and `extra_columns` whose maximum is the latest attempt."""
    return F.struct(*START_ORDER, *extra_columns)
