"""Simple filter predicates that can be pushed down to any source, including into database SQL."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.names import quoted

_COMPARISON_OPERATORS = {"=": operator.eq, "<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Condition:
    """A predicate comparing `column` to `value` using `operator`; `or_null` also matches nulls."""

    column: str
    operator: Literal["=", "<=", ">"]
    value: Any
    or_null: bool = False

    def __post_init__(self) -> None:
        if self.operator not in _COMPARISON_OPERATORS:
            raise ValueError(
                f"the operator must be one of {list(_COMPARISON_OPERATORS)}"
            )

    def in_spark(self) -> Column:
        """Convert the condition to a Spark column expression."""
        column = F.col(quoted(self.column))
        value = self.value
        if isinstance(value, datetime) and value.tzinfo is None:
            # Cast from a string so that a naive datetime is not converted via the local time zone.
            value = F.lit(str(value)).cast("timestamp_ntz")
        predicate = _COMPARISON_OPERATORS[self.operator](column, value)
        return predicate | column.isNull() if self.or_null else predicate


def all_of(conditions: Iterable[Condition]) -> Column:
    """Combine `conditions` with AND, returning a literal true if there are none."""
    return reduce(
        operator.and_, (condition.in_spark() for condition in conditions), F.lit(True)
    )
