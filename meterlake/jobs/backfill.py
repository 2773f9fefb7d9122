"""Backfill of the peer baseline for all past reviews, partitioned by month."""

from pyspark.sql import functions as F

from meterlake.operators.repeats import replicate_rows
from meterlake.plans.baselines.cohort import EVER_REVIEWED, READING_KEY, counted_cohort
from meterlake.plans.baselines.peer import match_peer_baselines
from meterlake.sources import Source
from meterlake.warehouse.catalog import Warehouse
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.table import Table

PEER_HISTORY_TABLE = "peer_baseline_by_month"
PEER_HISTORY_SPEC = TableSpec(
    """prom DECIMAL(20,6), sesunuse BIGINT NOT NULL, orcrpeco BIGINT NOT NULL,
    orcrtico INT NOT NULL, _run_id STRING, anno INT, mes INT""",
    comment="The peer baseline of every review so far, by the month of its period.",
    partition_by=("anno", "mes"),
)


def backfill_peer_baseline(
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    month: tuple[int, int] | None = None,
) -> Table:
    """Rebuild the whole table, or only the partition for `month`, given as (year, month).

    For a single month, the filter is pushed down to the calendar and peer totals scans, and all
    other partitions are left untouched.
    """
    table = warehouse.table(PEER_HISTORY_TABLE).ensure(PEER_HISTORY_SPEC)
    matched_df = match_peer_baselines(counted_cohort(source, EVER_REVIEWED), source)
    baseline_df = replicate_rows(
        matched_df, ["prom", *READING_KEY, "anno", "mes"]
    ).withColumn("_run_id", F.lit(run_id))
    table.replace(baseline_df, dict(zip(PEER_HISTORY_SPEC.partition_by, month or ())))
    return table
