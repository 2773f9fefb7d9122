"""Test helpers for building consumption history DataFrames from lists of values."""

from decimal import Decimal

from meterlake.sources.schemas import BILLING_TABLES
from tests.support import create_df


def create_history_df(spark, series):
    """Create a history DataFrame with one product per list in `series`, in consecutive periods."""
    rows = [
        (product, 1, period, Decimal(f"{value:.3f}"))
        for product, values in enumerate(series)
        for period, value in enumerate(values)
    ]
    return create_df(spark, BILLING_TABLES["consumption_history"], *rows)
