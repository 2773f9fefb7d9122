"""Streaming baselines for incoming reviews, and the latest average for each subscription.

Reviews go through the same joins as in the daily job. Joins that do not depend on the review run
once at stream startup; restart the stream to pick up newer orders. Each micro-batch reads only the
months of peer totals or periods of history that its reviews need.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.narrowing import filter_by_values
from meterlake.operators.repeats import apply_per_distinct_key
from meterlake.plans.baselines import individual, peer, periods
from meterlake.plans.baselines.cohort import (
    READING_KEY,
    match_reviews,
    review_tasks,
    with_subscription,
)
from meterlake.session import checkpointed
from meterlake.sources import Source
from meterlake.sources.schemas import BILLING_TABLES
from meterlake.streaming.sinks import BatchSink, TriggerInterval, KeyedSink
from meterlake.warehouse.catalog import Warehouse

# Broadcast batches of up to this many reviews, so the static tables are scanned but not
# shuffled. A review has at most one task, so the same bound holds after that join.
SMALL_BATCH_ROWS = 200_000

_REVIEW_COLUMNS = "orcracti BIGINT, created_at TIMESTAMP"

# Applies a broadcast hint to the readings, or returns them unchanged.
_JoinHint = Callable[[DataFrame], DataFrame]


def peer_average_sink(warehouse: Warehouse) -> BatchSink:
    """Return the sink that `start_peer_average` appends to."""
    columns = "prom DECIMAL(20,6), sesunuse BIGINT, orcrpeco BIGINT, orcrtico INT"
    return BatchSink(
        warehouse.table("live_peer_average"), f"{columns}, {_REVIEW_COLUMNS}"
    )


def start_peer_average(
    reviews: DataFrame,
    source: Source,
    warehouse: Warehouse,
    every: TriggerInterval = None,
) -> list[StreamingQuery]:
    """Start a stream that appends the peer baseline for each incoming review."""
    peer_columns = ["sesucate", "sesusuca", "geograp_location_id"]
    tasks = _enrich_tasks(
        peer_columns, source, lambda rows: peer.with_location(rows, source)
    )

    def compute_baselines(batch_df: DataFrame) -> DataFrame:
        months = peer.with_peer_month(batch_df, source)
        totals = filter_by_values(
            peer.read_peer_totals(source), months, ["anno", "mes"]
        )

        def add_baseline(readings: DataFrame, join_hint: _JoinHint) -> DataFrame:
            return peer.with_peer_average(
                join_hint(peer.with_peer_month(readings, source)), totals
            )

        return _enrich_batch(batch_df, tasks, peer_columns, add_baseline)

    return [peer_average_sink(warehouse).start(reviews, compute_baselines, every)]


def individual_average_sink(warehouse: Warehouse) -> BatchSink:
    """The table that `start_individual_average` fills."""
    columns = "hcppcopr DECIMAL(15,3), sesunuse BIGINT, hcpppeco BIGINT, hcpptico INT"
    return BatchSink(
        warehouse.table("live_individual_average"), f"{columns}, {_REVIEW_COLUMNS}"
    )


def start_individual_average(
    reviews: DataFrame,
    source: Source,
    warehouse: Warehouse,
    every: TriggerInterval = None,
) -> list[StreamingQuery]:
    """Start a stream that appends the individual baseline for each incoming review."""
    tasks = _enrich_tasks(["sesucicl"], source)

    def add_baseline(readings: DataFrame, join_hint: _JoinHint) -> DataFrame:
        period_df = periods.with_previous_period(
            readings, source.table("billing_periods")
        )
        keyed_df = checkpointed(individual.with_history_key(period_df))
        history = filter_by_values(
            source.table("consumption_history"), keyed_df, ["hcpppeco"]
        )
        return individual.with_stored_average(join_hint(keyed_df), history)

    def compute_baselines(batch_df: DataFrame) -> DataFrame:
        return _enrich_batch(batch_df, tasks, ["sesucicl"], add_baseline)

    return [individual_average_sink(warehouse).start(reviews, compute_baselines, every)]


def current_average_sink(warehouse: Warehouse) -> KeyedSink:
    """Return the sink that `start_current_average` upserts into."""
    columns = f"{BILLING_TABLES['consumption_history']}, rows_seen BIGINT"
    return KeyedSink(warehouse.table("current_average"), columns, individual.SERIES)


def start_current_average(
    history: DataFrame, warehouse: Warehouse, every: TriggerInterval = None
) -> list[StreamingQuery]:
    """Upsert the latest recalculation of the highest period for each product and type.

    Rows are ordered by period first, so a late recalculation never overwrites a newer period.
    """
    latest_record = F.max(F.struct("hcpppeco", *individual.RECALCULATION_ORDER))
    updates_df = (
        history.dropna(subset=individual.HISTORY_KEY)
        .groupBy(individual.SERIES)
        .agg(latest_record.alias("newest"), F.count("*").alias("rows_seen"))
        .select("*", "newest.*")
    )
    return [current_average_sink(warehouse).start(updates_df, every)]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _enrich_tasks(
    columns: list[str],
    source: Source,
    enrich: Callable[[DataFrame], DataFrame] = _identity,
) -> DataFrame:
    """Return the review tasks with `columns` taken from their subscription or added by `enrich`."""
    tasks = apply_per_distinct_key(
        review_tasks(source),
        ["sesunuse"],
        lambda keys: enrich(with_subscription(keys, source)),
    )
    return checkpointed(tasks.select("order_activity_id", "sesunuse", *columns))


def _enrich_batch(
    batch_df: DataFrame,
    tasks: DataFrame,
    task_columns: list[str],
    add_baseline: Callable[[DataFrame, _JoinHint], DataFrame],
) -> DataFrame:
    """Apply `add_baseline` by broadcast join for small batches, else once per distinct reading."""
    if batch_df.count() <= SMALL_BATCH_ROWS:
        return add_baseline(match_reviews(F.broadcast(batch_df), tasks), F.broadcast)
    keys = [*READING_KEY, *task_columns]
    return apply_per_distinct_key(
        match_reviews(batch_df, tasks), keys, lambda rows: add_baseline(rows, _identity)
    )
