"""Cumulative tables that persist across daily overwrites, built by merging successive extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.keyed import nulls_highest
from meterlake.plans.baselines.individual import HISTORY_KEY, RECALCULATION_ORDER
from meterlake.warehouse import mutations
from meterlake.warehouse.catalog import Warehouse
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.table import Table

READINGS_TABLE = "reviewed_readings"
READINGS_KEY = ["orcrsesu", "orcrpeco", "orcrtico"]
READINGS_SPEC = TableSpec(
    """orcrsesu BIGINT NOT NULL, orcrpeco BIGINT NOT NULL, orcrtico INT NOT NULL,
    created_at TIMESTAMP, measured DECIMAL(15,3), _run_id STRING""",
    comment="Every reading that was ever reviewed, as it was first seen.",
)

# Daily recalculations span only a few periods, so most of these partitions are not rewritten.
PERIOD_BUCKET = "period_bucket"
_PERIOD_BUCKETS = 16

AVERAGES_TABLE = "standing_averages"
AVERAGES_SPEC = TableSpec(
    f"""hcppsesu BIGINT NOT NULL, hcpptico INT NOT NULL, hcpppeco BIGINT NOT NULL,
    hcppcopr DECIMAL(15,3), created_at TIMESTAMP, modified_at TIMESTAMP,
    created_run STRING, modified_run STRING, {PERIOD_BUCKET} INT""",
    comment="Every stored average as it was last recalculated.",
    partition_by=(PERIOD_BUCKET,),
)


def register_readings(
    warehouse: Warehouse, reviews_df: DataFrame, run_id: str
) -> Table:
    """Insert new readings from an extract, keeping the earliest review of each.

    Existing readings are never updated, so overlapping or repeated extracts are safe.
    """
    table = warehouse.table(READINGS_TABLE).ensure(READINGS_SPEC)
    value_cols = ["created_at", "measured"]
    extract_df = reviews_df.dropna(subset=READINGS_KEY).select(
        *READINGS_KEY, *value_cols, F.lit(run_id).alias("_run_id")
    )
    mutations.insert_missing(
        table, extract_df, READINGS_KEY, first_by=nulls_highest(*value_cols)
    )
    return table


def merge_averages(warehouse: Warehouse, history_df: DataFrame, run_id: str) -> Table:
    """Upsert a batch of history rows, preserving `created_at` and `created_run` on update."""
    table = warehouse.table(AVERAGES_TABLE).ensure(AVERAGES_SPEC)
    timestamp = F.col("recorded_at")
    run = F.lit(run_id)
    batch_df = history_df.dropna(subset=HISTORY_KEY).withColumns(
        {
            "created_at": timestamp,
            "modified_at": timestamp,
            "created_run": run,
            "modified_run": run,
        }
    )
    bucket = F.pmod(F.hash(F.col("hcpppeco").cast("bigint")), F.lit(_PERIOD_BUCKETS))
    mutations.upsert(
        table,
        batch_df.withColumn(PERIOD_BUCKET, bucket),
        keys=[*HISTORY_KEY, PERIOD_BUCKET],
        update=["hcppcopr", "modified_at", "modified_run"],
        last_by=RECALCULATION_ORDER,
    )
    return table
