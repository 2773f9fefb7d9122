"""User-defined jobs for tests.

A separate process also loads these jobs, so this module imports only library code.
"""

from dataclasses import replace

from meterlake.codes import INCREMENTAL
from meterlake.jobs.definition import Job, LoadDefinition

ORDERS = Job(
    "orders_daily",
    [
        LoadDefinition(
            "orders", "order_id BIGINT", "orders", "SELECT * FROM work_orders"
        )
    ],
)

NEW_ORDERS = Job(
    "new_orders",
    [replace(ORDERS.loads[0], load_type=INCREMENTAL, filter_column="order_id")],
)
