"""The cohort of readings under quality review, which is the input to both baselines.

A single bulk account can hold a third of all reviews. To handle this skew, reviews are joined to
their activities first, then aggregated into counts before any join on product.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.codes import ASSIGNED_STATUS, QUALITY_REVIEW
from meterlake.operators.keyed import lookup
from meterlake.operators.repeats import counted, apply_per_distinct_key
from meterlake.operators.skew import may_have_large_group
from meterlake.sources import Source
from meterlake.sources.conditions import Condition

# A reading is identified by subscription, metering period and consumption type.
READING_KEY = ["sesunuse", "orcrpeco", "orcrtico"]


@dataclass(frozen=True)
class ReviewScope:
    """Filter criteria for the work orders and activities that count as reviews.

    An `order_status` of None matches any status. If `open_at` is set, only orders open at that
    time are included.
    """

    order_status: int | None = ASSIGNED_STATUS
    activity_type: int = QUALITY_REVIEW
    open_at: datetime | None = None

    def order_conditions(self) -> list[Condition]:
        """Return the filter conditions for work orders in scope."""
        conditions = [] if self.open_at is None else order_is_open(self.open_at)
        if self.order_status is not None:
            conditions.append(Condition("order_status_id", "=", self.order_status))
        return conditions


UNDER_REVIEW = ReviewScope()
EVER_REVIEWED = ReviewScope(order_status=None)


def order_is_open(as_of: datetime) -> list[Condition]:
    """Return conditions matching work orders that were created and not yet closed at `as_of`."""
    not_closed = Condition("closed_at", ">", as_of, or_null=True)
    return [Condition("created_at", "<=", as_of), not_closed]


def review_activities(source: Source, scope: ReviewScope = UNDER_REVIEW) -> DataFrame:
    """Return the review activities of orders in scope, pushing both filters down to the source."""
    orders = source.table("work_orders", *scope.order_conditions()).select("order_id")
    activities = source.table(
        "activities", Condition("activity_id", "=", scope.activity_type)
    )
    return activities.join(orders, "order_id").select(
        "order_id", "order_activity_id", "product_id"
    )


def review_tasks(source: Source, scope: ReviewScope = UNDER_REVIEW) -> DataFrame:
    """Return each review activity's ID and its product ID, aliased as `sesunuse`.

    This data is available before a review arrives, so streaming jobs prepare it once.
    """
    activities = review_activities(source, scope)
    return activities.select("order_activity_id", F.col("product_id").alias("sesunuse"))


def match_reviews(reviews: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build the cohort by joining reviews to tasks on activity and product."""
    join_condition = [
        F.col("orcracti") == F.col("order_activity_id"),
        F.col("orcrsesu") == F.col("sesunuse"),
    ]
    return reviews.join(tasks, join_condition).drop("order_activity_id")


def reviews_in_scope(
    source: Source, scope: ReviewScope = UNDER_REVIEW, details: Sequence[str] = ()
) -> DataFrame:
    """Return the activity, `READING_KEY` and `details` of reviews in scope, keeping duplicates."""
    join_keys = ["orcracti", "orcrsesu"]
    reviews = source.table("reviews").select(
        *join_keys, "orcrpeco", "orcrtico", *details
    )
    reviews = reviews.dropna(subset=join_keys)
    tasks = review_tasks(source, scope)
    if may_have_large_group(reviews, join_keys):
        return apply_per_distinct_key(
            reviews, join_keys, lambda df: match_reviews(df, tasks)
        )
    return match_reviews(reviews, tasks)


def with_subscription(readings: DataFrame, source: Source) -> DataFrame:
    """Inner-join readings to subscriptions to add the service, class and billing cycle."""
    return lookup(readings, source.table("subscriptions"), ["sesunuse"], "inner")


def counted_cohort(source: Source, scope: ReviewScope = UNDER_REVIEW) -> DataFrame:
    """Count reviews in scope per `READING_KEY` into `COUNT_COLUMN` and join the subscription."""
    return with_subscription(
        counted(reviews_in_scope(source, scope), READING_KEY), source
    )


def reviews_open_at(source: Source, as_of: datetime) -> DataFrame:
    """Return the product, period and type of each review whose order was open at `as_of`."""
    reviews = reviews_in_scope(source, ReviewScope(order_status=None, open_at=as_of))
    return reviews.select("orcrsesu", "orcrpeco", "orcrtico")
