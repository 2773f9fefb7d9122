"""Named queries. Control rows store only a key, so the query logic stays under version control."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from meterlake.session import checkpointed
from meterlake.sources import Source
from meterlake.sources.conditions import Condition, all_of
from meterlake.sources.jdbc import JdbcSource

# SQL for the source to evaluate, or a function that builds a Spark plan over its tables.
Query = str | Callable[[Source], DataFrame]


@dataclass(frozen=True)
class TwoStepQuery:
    """A query that applies `rest` to the result of `first`, a step other queries may share.

    The optional `statement` builds equivalent SQL to push down to a JDBC source instead.
    """

    first: Callable[[Source], DataFrame]
    rest: Callable[[DataFrame, Source], DataFrame]
    statement: Callable[[JdbcSource], str] | None = None

    def __call__(self, source: Source) -> DataFrame:
        return self.rest(self.first(source), source)

    def for_source(self, source: Source) -> Query:
        """Return the pushdown SQL if defined and enabled for `source`, otherwise this query."""
        if self.statement and isinstance(source, JdbcSource) and source.joins_at_source:
            return self.statement(source)
        return self


@dataclass(frozen=True)
class TableQuery:
    """A query that reads a whole source table. Incremental loads filter it to new rows."""

    name: str

    def __call__(self, source: Source, *where: Condition) -> DataFrame:
        return source.table(self.name, *where)


class UnknownQueryError(LookupError):
    """Raised when a control row references an unregistered query."""


class QueryRegistry:
    """A registry of queries, looked up by exact key."""

    def __init__(self) -> None:
        self._queries: dict[str, Query] = {}

    def register(self, key: str, query: Query) -> None:
        """Register `query` for use by control rows. Raise if `key` maps to a different query."""
        if self._queries.setdefault(key, query) != query:
            raise ValueError(f"another query is already registered as {key!r}")

    def evaluator(self, source: Source) -> Callable[..., DataFrame]:
        """Return a function, scoped to one run, that evaluates a query by key with filters.

        A shared first step is computed once, which also gives its queries consistent input.
        """
        first_steps = [
            q.first for q in self._queries.values() if isinstance(q, TwoStepQuery)
        ]
        compute_once = cache(lambda step: checkpointed(step(source)))

        def evaluate(key: str, *where: Condition) -> DataFrame:
            query = self._queries.get(key)
            if query is None:
                raise UnknownQueryError(
                    f"unknown query {key!r}; known: {sorted(self._queries)}"
                )
            if isinstance(query, TwoStepQuery):
                query = query.for_source(source)
            if isinstance(query, str):
                return source.query(query, *where)
            if isinstance(query, TableQuery):
                return query(source, *where)
            is_shared = (
                isinstance(query, TwoStepQuery) and first_steps.count(query.first) > 1
            )
            df = (
                query.rest(compute_once(query.first), source)
                if is_shared
                else query(source)
            )
            return df.where(all_of(where))

        return evaluate
