"""Audit the join keys used by the baselines, since the source declares no key constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.bags import union_all
from meterlake.operators.heavy_hitters import find_heavy_hitters
from meterlake.session import literal_frame
from meterlake.sources import Source

# Expected unique key of each table. Duplicate keys cause fan-out in the baseline joins.
EXPECTED_KEYS = {
    "reviews": ["orcrsesu", "orcracti", "orcrpeco", "orcrtico"],
    "billing_periods": ["pefacicl", "pefapecs"],
    "peer_stats": [
        "cpscubge",
        "cpsccate",
        "cpscsuca",
        "cpsctcon",
        "cpscanco",
        "cpscmeco",
    ],
    "consumption_history": ["hcppsesu", "hcpptico", "hcpppeco"],
}

# Maps each child column to its parent column. The baseline joins drop orphaned rows.
FOREIGN_KEYS = {
    "activities.order_id": "work_orders.order_id",
    "activities.product_id": "subscriptions.sesunuse",
    "reviews.orcracti": "activities.order_activity_id",
    "reviews.orcrsesu": "subscriptions.sesunuse",
    "reviews.orcrpeco": "consumption_periods.pecscons",
    "subscriptions.sesunuse": "products.product_id",
    "subscriptions.sesucicl": "billing_periods.pefacicl",
    "products.address_id": "addresses.address_id",
    "consumption_history.hcppsesu": "subscriptions.sesunuse",
    "consumption_history.hcpppeco": "billing_periods.pefapecs",
}

# The product id column of each large table.
PRODUCT_COLUMNS = {
    "activities": "product_id",
    "reviews": "orcrsesu",
    "consumption_history": "hcppsesu",
}

# A product is a hot key if it accounts for at least 1 / HOT_KEY_DENOMINATOR of a table's rows.
HOT_KEY_DENOMINATOR = 100


def repeated_keys(
    source: Source, keys: Mapping[str, Sequence[str]] = EXPECTED_KEYS
) -> DataFrame:
    """Count null-key rows, duplicate keys and duplicates with conflicting values in each table."""
    return union_all(
        _audit_key(name, source.table(name), key) for name, key in keys.items()
    )


def audit_foreign_keys(
    source: Source, foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Count the child rows with a null or orphaned value for each foreign key.

    All child and parent columns are unioned and aggregated once by foreign key and value. This
    avoids a join that a bulk account could skew: each task shuffles only one row per value.
    """
    fk_metadata, side_dfs = [], []
    for fk_id, (child, parent) in enumerate(foreign_keys.items()):
        fk_metadata.append({"link": fk_id, "child": child, "parent": parent})
        side_dfs.append(_select_foreign_key_side(source, fk_id, child, is_child=True))
        side_dfs.append(_select_foreign_key_side(source, fk_id, parent, is_child=False))
    value_counts_df = (
        union_all(side_dfs)
        .groupBy("link", "value")
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_and("is_child").alias("parentless"),
        )
    )
    row_count = F.col("rows")
    is_orphan = F.col("parentless") & F.isnotnull("value")
    stats_df = value_counts_df.groupBy("link").agg(
        F.sum(row_count).alias("child_rows"),
        F.sum(F.when(F.isnull("value"), row_count)).alias("null_rows"),
        F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )
    metadata_df = literal_frame(
        stats_df.sparkSession, fk_metadata, "link INT, child STRING, parent STRING"
    )
    return metadata_df.join(stats_df, "link", "left").drop("link").fillna(0)


def find_hot_products(
    source: Source, denominator: int = HOT_KEY_DENOMINATOR
) -> DataFrame:
    """Find the products frequent enough in a large table to skew its extracts and joins."""
    return union_all(
        find_heavy_hitters(source.table(table), column, denominator)
        .select(F.lit(table), "value", "value_rows", "total_rows")
        .toDF("table_name", "product_id", "row_estimate", "total_rows")
        for table, column in PRODUCT_COLUMNS.items()
    )


def _audit_key(table_name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in key_columns]
    has_conflict = reduce(or_, map(_has_multiple_values, non_key_columns), F.lit(False))
    key_stats_df = df.groupBy(*key_columns).agg(
        F.count("*").alias("rows"), has_conflict.alias("disagree")
    )
    key_not_null = reduce(and_, map(F.isnotnull, key_columns))
    row_count = F.col("rows")
    return key_stats_df.agg(
        F.lit(table_name).alias("table_name"),
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(~key_not_null, row_count)).alias("null_key_rows"),
        F.count_if(key_not_null).alias("distinct_keys"),
        F.count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
        F.count_if(key_not_null & F.col("disagree")).alias("conflicting_keys"),
        F.max(F.when(key_not_null, row_count)).alias("max_rows_per_key"),
    ).fillna(0)


def _has_multiple_values(name: str) -> Column:
    """Check whether a column has multiple values within a group, without a distinct count.

    Null counts as a value.
    """
    non_null_count = F.count(name)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(name) != F.max(name))
    )


def _select_foreign_key_side(
    source: Source, fk_id: int, qualified_column: str, is_child: bool
) -> DataFrame:
    table, column = qualified_column.split(".")
    side_df = source.table(table).select(F.lit(fk_id), column, F.lit(is_child))
    return side_df.toDF("link", "value", "is_child")
