"""DuckDB reference queries that define the expected output of the quality audits.

The queries assume a UTC session time zone.
"""

from meterlake.plans.quality.keys import EXPECTED_KEYS, FOREIGN_KEYS, PRODUCT_COLUMNS
from meterlake.sources.schemas import BILLING_TABLES, PRIMARY_KEYS, column_types
from meterlake.sql import NOW


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = column if data_type in ("INT", "BIGINT", "DECIMAL") else "NULL"
    time_expr = column if data_type == "TIMESTAMP" else "NULL"
    string_expr = column if data_type == "STRING" else "NULL"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            min({numeric_expr})::DECIMAL(38,3) AS min_number, max({numeric_expr})::DECIMAL(38,3) AS max_number,
            min({time_expr}::TIMESTAMPTZ) AS min_time, max({time_expr}::TIMESTAMPTZ) AS max_time,
            max(length({string_expr}::VARCHAR))::INT AS max_length
        FROM {table}"""


SOURCE_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, column, data_type)
    for table in BILLING_TABLES
    for column, data_type in column_types(table).items()
)

SOURCE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
        ((SELECT count(*) FROM {table}) - coalesce(sum(size), 0))::BIGINT AS null_key_rows,
        count(*) AS distinct_keys, count(*) FILTER (size > 1) AS repeated_keys,
        count(*) FILTER (variants > 1) AS conflicting_keys,
        coalesce(max(size), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS size, count(DISTINCT whole_row) AS variants FROM {table} AS whole_row
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)} GROUP BY {", ".join(key)})"""
    for table, key in EXPECTED_KEYS.items()
)

SOURCE_ORPHAN_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS child_rows,
        count(*) - count(link) AS null_rows, count(link) FILTER (NOT known) AS orphan_rows,
        count(DISTINCT link) FILTER (NOT known) AS orphan_values
    FROM (
        SELECT {child} AS link,
            EXISTS (FROM {parent.partition(".")[0]} WHERE {parent} = {child}) AS known
        FROM {child.partition(".")[0]})""" for child, parent in FOREIGN_KEYS.items())

APPROX_HOT_PRODUCTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {column} AS product_id, count(*) AS row_estimate,
        sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    QUALIFY 100 * row_estimate >= total_rows"""
    for table, column in PRODUCT_COLUMNS.items()
)

CALENDAR_AUDIT_SQL = """
    WITH earlier AS (
        SELECT this.pefacicl, this.pefapecs, max(other.pefapecs) AS preceding_period,
            first(other.pefapecs ORDER BY other.pefafimo DESC NULLS FIRST, other.pefapecs DESC)
                AS ranked_period
        FROM billing_periods this
        LEFT JOIN billing_periods other
            ON other.pefacicl = this.pefacicl AND other.pefapecs < this.pefapecs
        WHERE this.pefacicl IS NOT NULL AND this.pefapecs IS NOT NULL GROUP BY ALL)
    SELECT earlier.*, preceding_period IS DISTINCT FROM ranked_period AS out_of_order,
        (this.pecsfeci::DATE - other.pecsfecf::DATE - 1)::INT AS gap_days
    FROM earlier
    LEFT JOIN consumption_periods this ON this.pecscons = pefapecs
    LEFT JOIN consumption_periods other ON other.pecscons = preceding_period"""

HISTORY_GAPS_SQL = """
    WITH grid AS (
        SELECT s.hcppsesu, s.hcpptico, pefapecs,
            EXISTS (
                FROM consumption_history h
                WHERE h.hcppsesu = s.hcppsesu AND h.hcpptico = s.hcpptico
                    AND hcpppeco = pefapecs AND hcppcopr IS NOT NULL) AS covered
        FROM (SELECT DISTINCT hcppsesu, hcpptico FROM consumption_history) s
        JOIN subscriptions ON sesunuse = s.hcppsesu
        JOIN (SELECT DISTINCT pefacicl, pefapecs FROM billing_periods WHERE pefapecs IS NOT NULL)
            ON pefacicl = sesucicl),
    counted AS (
        SELECT *,
            sum(covered::INT) OVER (PARTITION BY hcppsesu, hcpptico ORDER BY pefapecs) AS so_far,
            sum(covered::INT) OVER (PARTITION BY hcppsesu, hcpptico) AS in_all
        FROM grid)
    SELECT hcppsesu, hcpptico, min(pefapecs) AS first_missing, max(pefapecs) AS last_missing,
        count(*)::INT AS missing_periods
    FROM counted WHERE NOT covered AND so_far > 0 AND so_far < in_all
    GROUP BY hcppsesu, hcpptico, so_far"""

REVIEW_BACKLOG_DAILY_SQL = """
    WITH spans AS (
        SELECT created_at::DATE AS opens,
            if(closed_at IS NULL, NULL, greatest(closed_at::DATE, opens)) AS closes
        FROM work_orders
        WHERE created_at IS NOT NULL
            AND order_id IN (SELECT order_id FROM activities WHERE activity_id = 102010)),
    days AS (
        SELECT min(opens) + unnest(generate_series(max(coalesce(closes, opens)) - min(opens)))::INT
            AS calendar_day
        FROM spans)
    SELECT calendar_day,
        (SELECT count(*) FROM spans WHERE opens = calendar_day) AS opened,
        (SELECT count(*) FROM spans WHERE closes = calendar_day) AS closed,
        (SELECT count(*) FROM spans
            WHERE opens <= calendar_day AND coalesce(closes > calendar_day, true)) AS backlog
    FROM days"""

SOURCE_CHECKS_SQL = f"""
    WITH profile AS ({SOURCE_PROFILE_SQL})
    SELECT 'not_empty' AS check_name, table_name, row_count AS observed, row_count > 0 AS passed
    FROM profile
    UNION SELECT 'required_columns', table_name, 0, true FROM profile
    UNION SELECT 'key_not_null', table_name, null_count, null_count = 0 FROM profile
    WHERE (table_name, column_name) IN {tuple(PRIMARY_KEYS.items())}"""

CHECK_RECENT_FAILURES_SQL = f"""
    SELECT 'recent_failures' AS check_name, 'load_log' AS table_name,
        count(*) AS observed, observed = 0 AS passed
    FROM load_log WHERE estado = 'FALLIDO' AND fecha_inicio >= {NOW} - INTERVAL 1 HOUR"""
