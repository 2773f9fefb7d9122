"""Small random edge-case tables that satisfy only their key constraints.

Values are sampled from low-cardinality domains, so nulls, ties, duplicates, orphaned foreign keys
and boundary values co-occur far more often than in real data. All data, including error messages,
is synthetic.
"""

import random
from datetime import timedelta
from decimal import Decimal

from meterlake.clock import EXTRACT_TIME, utc

PRODUCT_IDS = [-3, *range(1, 14), 2**62]
PERIOD_IDS = list(range(10, 34, 2))
MICROSECOND = timedelta(microseconds=1)

# Cutoff timestamps that jobs filter their input on, plus one microsecond either side.
TIMESTAMPS = [
    utc(year, month, 1) + offset * MICROSECOND
    for year, month in [
        (2024, 11),
        (2024, 12),
        (2025, 1),
        (2025, 4),
        (2025, 5),
        (2025, 6),
    ]
    for offset in (-1, 0, 1)
]
AMOUNTS = [Decimal(text) for text in "0 0.001 1 3 9 -7.5 10.5 999999999999.999".split()]
READINGS = [
    *"7 007 -3.5 +.5 5. 1e2 1E-2 0e99 -0 1e18 1e100 12,5 NaN . 1.2.3 ٣ 0.0005 -0.0000005".split(),
    *[
        "",
        " ",
        " 12 ",
        "12\n",
        "\t12",
        "999999999999.9995",
        "9" * 18 + ".9999999",
        "9" * 45,
    ],
    "0." + "9" * 50,
]
ERROR_MESSAGES = [
    "Traceback:\n  File 'a.py', line 1\nTimeout: after 30 s\n",
    "Traceback:\r\n  File 'b.py', line 22\r\n\t Timeout: after 999 s \r\n \r\n",
    "Fallo: número ٣ y 12 \N{GRINNING FACE}" + "x" * 400,
    "",
    " \n\t",
]
STATES = (
    ["EXITOSO"] * 4 + ["FALLIDO"] * 4 + ["INICIADO", "INICIADO", "exitoso", "FALLIDO "]
)
TARGET_TABLES = ["t", "T", "t ", "é", "É", "saldos_en_linea", "promedio_subcategoria"]


class _RandomSampler:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one(self, values):
        return self.random.choice(list(values))

    def maybe(self, values, null_rate=0.08):
        return None if self.random.random() < null_rate else self.one(values)

    def most(self, values):
        return [value for value in values if self.random.random() < 0.88]

    def with_repeats(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 4)


def generate_edge_case_tables(seed=7):
    """Generate rows for every table, keyed by table name."""
    rng = _RandomSampler(seed)
    return (
        _generate_work_order_tables(rng)
        | _generate_customer_tables(rng)
        | _generate_consumption_tables(rng)
        | _generate_metadata_tables(rng)
    )


def _generate_work_order_tables(rng):
    orders = [
        (
            order_id,
            rng.maybe([5, 5, 5, 8]),
            rng.maybe(TIMESTAMPS),
            rng.maybe(TIMESTAMPS, 0.4),
        )
        for order_id in rng.most(range(60))
    ]
    activities = [
        (
            activity_id,
            rng.maybe(range(60)),
            rng.maybe([102010] * 5 + [102011, 102001]),
            rng.maybe(PRODUCT_IDS + [1] * 7),
            rng.maybe(TIMESTAMPS),
            rng.maybe(READINGS),
            rng.maybe(["", ' it\'s "año"\n\t ', "\N{GRINNING FACE}" * 3, "x" * 4000]),
        )
        for activity_id in range(240)
    ]
    delays = [
        timedelta(days) + offset * MICROSECOND
        for days in (0, 1)
        for offset in (-1, 0, 1)
    ]
    reviews = [
        (
            rng.maybe([product_id] * 9 + [2]),
            rng.maybe([activity_id] * 9 + [999]),
            rng.maybe([*PERIOD_IDS, 15, 99]),
            rng.maybe([1, 2]),
            rng.maybe([(registered_at or TIMESTAMPS[0]) + delay for delay in delays]),
            rng.maybe(AMOUNTS),
            rng.maybe([True, False]),
        )
        for activity_id, _, _, product_id, registered_at, _, _ in rng.random.choices(
            activities, k=600
        )
    ]
    return {
        "work_orders": orders,
        "activities": activities,
        "reviews": rng.with_repeats(reviews),
    }


def _generate_customer_tables(rng):
    return {
        "subscriptions": [
            (
                product_id,
                1,
                rng.maybe([1, 2]),
                rng.maybe([1]),
                rng.maybe([1, 1, 2, 2, 3]),
            )
            for product_id in rng.most(PRODUCT_IDS)
        ],
        "products": [
            (product_id, rng.maybe(range(7))) for product_id in rng.most(PRODUCT_IDS)
        ],
        "addresses": [
            (0, None),
            *((address_id, rng.one([1, 2])) for address_id in range(1, 6)),
        ],
    }


def _generate_consumption_tables(rng):
    starts = [
        utc(2025, 1, 1) + timedelta(days=day)
        for day in (-12, -1, 0, 15, 19, 30, 58, 62, 89)
    ]
    periods = []
    for period_id in rng.most(PERIOD_IDS):
        start = rng.one(starts) + timedelta(hours=rng.one([0, 23]))
        end = start + timedelta(days=rng.one([29, 30, 30, 31, -5, 70]))
        periods.append((period_id, rng.maybe([start], 0.15), rng.maybe([end])))
    months = [
        (2024, 10),
        (2024, 11),
        (2024, 12),
        *((2025, month) for month in range(1, 5)),
    ]
    peer_stats = [
        (
            *(rng.maybe(values, 0.02) for values in ([1, 2], [1, 2], [1], [1, 2])),
            *rng.one(months),
            rng.maybe(AMOUNTS, 0.2),
            rng.maybe(map(Decimal, [1, 3, 7, 2000, -2])),
        )
        for _ in range(110)
    ]
    unmatched_zero_count = (1, 9, 1, 1, 2025, 1, Decimal(5), Decimal(0))
    billing_periods = [
        (rng.maybe([1, 2]), rng.maybe(PERIOD_IDS), rng.maybe(TIMESTAMPS[::3]))
        for _ in range(36)
    ]
    history = [
        (
            rng.maybe([*PRODUCT_IDS, 77]),
            rng.maybe([1, 2]),
            rng.maybe([*PERIOD_IDS, 15]),
            rng.maybe(AMOUNTS, 0.2),
            rng.maybe(TIMESTAMPS),
        )
        for _ in range(600)
    ]
    return {
        "consumption_periods": periods,
        "peer_stats": rng.with_repeats([*peer_stats, unmatched_zero_count]),
        "billing_periods": rng.with_repeats(billing_periods),
        "consumption_history": rng.with_repeats(history),
    }


def _generate_metadata_tables(rng):
    control_rows = [
        (
            load_id,
            rng.one(["lake_main", "LAKE_MAIN"]),
            rng.one(["a", "b", "c"]),
            rng.one(TARGET_TABLES),
            rng.one(
                ["QUERY_FULL_OVERWRITE"] * 3 + ["query_full_overwrite", "QUERY_CHILD"]
            ),
            "q",
            rng.maybe(["nightly", "nightly", "Nightly", "nightly ", "hourly"]),
            rng.one([True, True, True, False]),
            rng.maybe([-1, 10, 10, 20], 0.2),
            rng.maybe([load_id - 1] * 8 + [load_id, load_id + 1, load_id + 3], 0.15),
        )
        for load_id in rng.most(range(70))
    ]
    ages = [
        timedelta(hours=hours) for hours in (-1, 0.25, 0.5, 1, 2, 24, 25, 336, 400, 500)
    ]
    log_rows = []
    for log_id in rng.random.sample(range(-20, 2000), 400):
        start = EXTRACT_TIME - rng.one(ages) + rng.one([-1, 0, 0, 1]) * MICROSECOND
        log_rows.append(
            (
                log_id,
                rng.one([3] * 25 + [4] * 8 + list(range(45)) + [999]),
                rng.maybe(TARGET_TABLES),
                "q",
                rng.maybe(["r1", "r2", "R2", "r3"]),
                start,
                rng.maybe(
                    start + timedelta(minutes=minutes)
                    for minutes in (-1, 0, 15, 30, 60)
                ),
                rng.maybe(
                    [0.0, 1.0, 7.0, 60.0, 61.0, -1.0, float("inf"), float("nan")]
                ),
                rng.maybe(STATES),
                rng.maybe([0, 5, 10, 11, 21]),
                rng.maybe([0, 4, 5, 10, 11, 20, 21, -3]),
                rng.maybe(f"/snapshots/{number}" for number in range(60)),
                rng.maybe(ERROR_MESSAGES),
                rng.maybe(["someone"]),
            )
        )
    return {"load_control": control_rows, "load_log": log_rows}
