"""Registry for starting streams by name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.sources import Source
from meterlake.streaming import baselines, monitoring, reviews
from meterlake.streaming.feeds import DEFAULT_BATCH_BYTES, read_feed
from meterlake.streaming.sinks import TriggerInterval
from meterlake.warehouse.catalog import LOG_TABLE, Warehouse


class NoInboxError(ValueError):
    """Raised when a stream reads a table that has no landing directory configured."""


@dataclass(frozen=True)
class Inbox:
    """A landing zone at `folder` with one subdirectory per table; `source` provides static tables.

    Without `folder`, only the warehouse's own load log can be streamed.
    """

    folder: str | None
    source: Source
    warehouse: Warehouse
    batch_bytes: int = DEFAULT_BATCH_BYTES

    def path(self, table: str) -> str:
        """Return the table's landing directory."""
        if self.folder is not None:
            return f"{self.folder}/{table}"
        if table != LOG_TABLE:
            raise NoInboxError(f"{table} needs a folder to be delivered to")
        return self.warehouse.log.feed()

    def feed(self, table: str) -> DataFrame:
        """Read the table's incoming files as a stream."""
        return read_feed(
            self.warehouse.spark, self.path(table), table, self.batch_bytes
        )

    def start(self, name: str, every: TriggerInterval = None) -> list[StreamingQuery]:
        """Start or resume the stream `name`."""
        return STREAMS[name](self)(self.warehouse, every)


# Maps each stream name to a factory that binds its start function to an inbox's inputs.
STREAMS: Mapping[
    str, Callable[[Inbox], Callable[[Warehouse, TriggerInterval], list[StreamingQuery]]]
] = {
    "peer_average": lambda inbox: partial(
        baselines.start_peer_average, inbox.feed("reviews"), inbox.source
    ),
    "individual_average": lambda inbox: partial(
        baselines.start_individual_average, inbox.feed("reviews"), inbox.source
    ),
    "current_average": lambda inbox: partial(
        baselines.start_current_average, inbox.feed("consumption_history")
    ),
    "review_ingest": lambda inbox: partial(reviews.start_ingest, inbox.feed("reviews")),
    "review_match": lambda inbox: partial(
        reviews.start_matching, inbox.feed("activities"), inbox.feed("reviews")
    ),
    "failure_windows": lambda inbox: partial(
        monitoring.start_failure_windows,
        inbox.feed("load_log"),
        inbox.source.table("load_control"),
    ),
    "load_status": lambda inbox: partial(
        monitoring.start_load_status, inbox.feed("load_log")
    ),
}
