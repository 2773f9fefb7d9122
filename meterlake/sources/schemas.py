"""Declared schemas of the billing system's tables.

A product and a subscription are the same entity: one service at one address.
"""

import re

BILLING_TABLES = {
    # One row per field order, in its current status.
    "work_orders": """
        order_id BIGINT, order_status_id INT, created_at TIMESTAMP, closed_at TIMESTAMP""",
    # One row per task of an order; `activity_id` is the task type.
    "activities": """
        order_activity_id BIGINT, order_id BIGINT, activity_id INT, product_id BIGINT,
        registered_at TIMESTAMP, reading_text STRING, remarks STRING""",
    # A reading flagged for review: product, activity, period and consumption type.
    "reviews": """
        orcrsesu BIGINT, orcracti BIGINT, orcrpeco BIGINT, orcrtico INT,
        created_at TIMESTAMP, measured DECIMAL(15,3), faulty BOOLEAN""",
    # Product, service, category, subcategory and billing cycle.
    "subscriptions": """
        sesunuse BIGINT, sesuserv INT, sesucate INT, sesusuca INT, sesucicl BIGINT""",
    # Metering period with its start and end timestamps.
    "consumption_periods": "pecscons BIGINT, pecsfeci TIMESTAMP, pecsfecf TIMESTAMP",
    "products": "product_id BIGINT, address_id BIGINT",
    "addresses": "address_id BIGINT, geograp_location_id BIGINT",
    # Location, category, subcategory, type, year and month; total consumption and product count.
    "peer_stats": """
        cpscubge BIGINT, cpsccate INT, cpscsuca INT, cpsctcon INT, cpscanco INT, cpscmeco INT,
        cpsccoto DECIMAL(18,3), cpscprod DECIMAL(10,0)""",
    # Billing cycle, period, and the billing date that orders periods within a cycle.
    "billing_periods": "pefacicl BIGINT, pefapecs BIGINT, pefafimo TIMESTAMP",
    # Product, consumption type and period; the stored six-month average.
    "consumption_history": """
        hcppsesu BIGINT, hcpptico INT, hcpppeco BIGINT, hcppcopr DECIMAL(15,3),
        recorded_at TIMESTAMP""",
}

# Maps logical table names to their native names in the billing database.
NATIVE_TABLE_NAMES = {
    "work_orders": "or_order",
    "activities": "or_order_activity",
    "reviews": "cm_ordecrit",
    "subscriptions": "servsusc",
    "consumption_periods": "pericose",
    "products": "pr_product",
    "addresses": "ab_address",
    "peer_stats": "coprsuca",
    "billing_periods": "perifact",
    "consumption_history": "hicoprpm",
}

# Primary key column of each table that has one.
PRIMARY_KEYS = {
    "work_orders": "order_id",
    "activities": "order_activity_id",
    "subscriptions": "sesunuse",
    "consumption_periods": "pecscons",
    "products": "product_id",
    "addresses": "address_id",
}


def column_types(table: str) -> dict[str, str]:
    """Map each column of a billing table to its type name, without precision or scale."""
    return dict(re.findall(r"(\w+) ([A-Z]+)", BILLING_TABLES[table]))
