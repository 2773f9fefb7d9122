"""Reference implementations of the baseline queries in DuckDB SQL. The time zone must be UTC."""


def _rounded_ratio_sql(total: str, count: str, precision: int) -> str:
    """Build SQL for exact division rounded to six decimal places.

    Uses scaled integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_total = f"CAST(CAST(abs({total}) AS DECIMAL(38,3)) * 1000000 AS HUGEINT)"
    divisor = f"CAST(abs({count}) AS HUGEINT)"
    rounded = f"sign({total}) * sign({count}) * ((2 * {scaled_total} + {divisor}) // (2 * {divisor}))"
    return (
        f"CAST(CAST({rounded} AS DECIMAL(30,0)) * 0.000001 AS DECIMAL({precision},6))"
    )


def _cohort_sql(order_filter: str = "o.order_status_id = 5") -> str:
    return f"""
        SELECT s.*, r.*, row_number() OVER () AS cohort_row
        FROM reviews r
        JOIN activities a ON a.order_activity_id = r.orcracti AND a.product_id = r.orcrsesu
        JOIN work_orders o USING (order_id)
        JOIN subscriptions s ON s.sesunuse = r.orcrsesu
        WHERE a.activity_id = 102010 AND {order_filter}"""


REVIEW_ORDER_FILTER_SQL = """
    SELECT order_id, order_activity_id, product_id
    FROM activities JOIN work_orders USING (order_id)
    WHERE activity_id = 102010 AND order_status_id = 5"""

REVIEW_COHORT_SQL = f"""
    SELECT sesunuse, sesuserv, sesucate, sesusuca, sesucicl, orcrpeco, orcrtico
    FROM ({_cohort_sql()})"""

PERIOD_LOOKUP_SQL = f"""
    SELECT sesunuse, orcrpeco, orcrtico, pecsfeci, pecsfecf
    FROM ({_cohort_sql()}) JOIN consumption_periods ON pecscons = orcrpeco"""

LOCATION_LOOKUP_SQL = f"""
    SELECT sesunuse, orcrpeco, orcrtico, address_id, geograp_location_id
    FROM ({_cohort_sql()}) JOIN products ON product_id = sesunuse JOIN addresses USING (address_id)"""

PERIOD_MONTH_ATTRIBUTION_SQL = """
    SELECT pecscons, year(chosen)::INT AS anno, month(chosen)::INT AS mes, taken_from
    FROM (
        SELECT pecscons, pecsfeci::DATE AS starts, pecsfecf::DATE AS ends,
            coalesce(nullif(last_day(starts) - starts, 0), day(starts - day(starts)::INT)) AS rest,
            CASE WHEN day(ends) > rest THEN 'end' WHEN starts IS NOT NULL THEN 'start' END
                AS taken_from,
            if(taken_from = 'end', ends, starts) AS chosen
        FROM consumption_periods)"""

_MONTHS = f"""
    SELECT *, ((anno * 12 + mes - 3) // 12)::INT AS anno_r, ((mes + 9) % 12 + 1)::INT AS mes_r
    FROM ({PERIOD_MONTH_ATTRIBUTION_SQL})"""

REFERENCE_MONTH_SHIFT_SQL = f"""
    SELECT sesunuse, orcrpeco, orcrtico, anno, mes, anno_r, mes_r
    FROM ({_cohort_sql()}) JOIN ({_MONTHS}) ON pecscons = orcrpeco"""

_PREVIOUS_PERIOD = """(
    SELECT b.pefapecs FROM billing_periods b WHERE b.pefacicl = sesucicl AND b.pefapecs < orcrpeco
    ORDER BY b.pefafimo DESC NULLS FIRST, b.pefapecs DESC LIMIT 1) AS previous_period"""

PREVIOUS_PERIOD_LOOKUP_SQL = f"""
    SELECT orcrsesu, orcrpeco, sesucicl, {_PREVIOUS_PERIOD}
    FROM (SELECT DISTINCT orcrsesu, orcrpeco FROM reviews WHERE orcrpeco IS NOT NULL)
    JOIN subscriptions ON sesunuse = orcrsesu"""


def _peer_join_condition(
    kind: str = "orcrtico", year: str = "anno", month: str = "mes"
) -> str:
    return f"""
        cpscubge = geograp_location_id AND cpsccate = sesucate AND cpscsuca = sesusuca
        AND cpsctcon = {kind} AND cpscanco = {year} AND cpscmeco = {month}"""


def _peer_matches_sql(
    cohort_sql: str, join_condition: str = _peer_join_condition()
) -> str:
    return f"""
        SELECT *, {_rounded_ratio_sql("cpsccoto", "cpscprod", 20)} AS prom
        FROM ({cohort_sql})
        JOIN products ON product_id = sesunuse
        JOIN addresses USING (address_id)
        JOIN ({_MONTHS}) ON pecscons = orcrpeco
        JOIN peer_stats ON {join_condition}"""


def _individual_matches_sql(cohort_sql: str, how: str = "INNER") -> str:
    return f"""
        SELECT * FROM (SELECT *, {_PREVIOUS_PERIOD} FROM ({cohort_sql}))
        {how} JOIN consumption_history
            ON hcppsesu = sesunuse AND hcpptico = orcrtico AND hcpppeco = previous_period"""


PEER_MATCHES_SQL = _peer_matches_sql(_cohort_sql())
PAST_PEER_MATCHES_SQL = _peer_matches_sql(_cohort_sql(order_filter="true"))
INDIVIDUAL_MATCHES_SQL = _individual_matches_sql(_cohort_sql())

PEER_STATS_JOIN_SQL = f"""
    SELECT sesunuse, orcrpeco, geograp_location_id, sesucate, sesusuca, orcrtico, anno, mes,
        cpsccoto, cpscprod
    FROM ({PEER_MATCHES_SQL})"""

HISTORY_LOOKUP_SQL = f"""
    SELECT sesunuse, orcrpeco, orcrtico, previous_period, hcppcopr, recorded_at
    FROM ({INDIVIDUAL_MATCHES_SQL})"""

PEER_AVERAGE_SQL = f"""
    SELECT prom AS PROM, sesunuse AS SESUNUSE, orcrpeco AS ORCRPECO, orcrtico AS ORCRTICO
    FROM ({PEER_MATCHES_SQL})"""

INDIVIDUAL_AVERAGE_SQL = f"""
    SELECT hcppcopr AS HCPPCOPR, sesunuse AS SESUNUSE, hcpppeco AS HCPPPECO, hcpptico AS HCPPTICO
    FROM ({INDIVIDUAL_MATCHES_SQL})"""

PEER_AVERAGE_LAGGED_SQL = f"""
    SELECT sesunuse, orcrpeco, orcrtico, anno_r, mes_r, prom
    FROM ({_peer_matches_sql(_cohort_sql(), _peer_join_condition(year="anno_r", month="mes_r"))})"""

_STANDING_AVERAGE = """(
    SELECT hcppcopr FROM consumption_history
    WHERE hcppsesu = orcrsesu AND hcpptico = orcrtico AND hcpppeco = previous_period AND {known}
    ORDER BY recorded_at DESC NULLS LAST, hcppcopr DESC NULLS LAST LIMIT 1)"""

INDIVIDUAL_AVERAGE_AS_OF_SQL = f"""
    SELECT *,
        {_STANDING_AVERAGE.format(known="recorded_at <= created_at")} AS average_then,
        {_STANDING_AVERAGE.format(known="true")} AS average_now
    FROM (
        SELECT orcrsesu, orcrpeco, orcrtico, created_at, {_PREVIOUS_PERIOD}
        FROM reviews JOIN subscriptions ON sesunuse = orcrsesu)"""

BASELINE_COMPARISON_SQL = f"""
    WITH cohort AS MATERIALIZED ({_cohort_sql()}),
    peers AS (
        SELECT cohort_row, avg(prom) AS peer_baseline
        FROM ({_peer_matches_sql("FROM cohort")}) GROUP BY ALL),
    own AS (
        SELECT cohort_row, avg(hcppcopr) AS own_baseline
        FROM ({_individual_matches_sql("FROM cohort")}) GROUP BY ALL)
    SELECT sesunuse, orcracti, orcrpeco, orcrtico, measured, peer_baseline, own_baseline,
        measured / nullif(peer_baseline, 0) AS peer_ratio,
        measured / nullif(own_baseline, 0) AS own_ratio
    FROM cohort LEFT JOIN peers USING (cohort_row) LEFT JOIN own USING (cohort_row)"""

PEER_BASELINE_GAPS_SQL = f"""
    WITH cohort AS MATERIALIZED ({_cohort_sql()})
    SELECT sesunuse, orcrpeco, orcrtico,
        CASE WHEN count(pecscons) = 0 THEN 'no_period'
            WHEN count(anno) = 0 THEN 'no_month'
            WHEN count(p.product_id) = 0 THEN 'no_product'
            WHEN count(a.address_id) = 0 THEN 'no_address'
            WHEN count(geograp_location_id) = 0 THEN 'no_location'
            WHEN least(count(sesucate), count(sesusuca), count(orcrtico)) = 0 THEN 'null_class'
            WHEN count(cpscubge) = 0 THEN 'no_peer_row'
            WHEN count(cpsccoto) FILTER (cpscprod = 0) > 0 THEN 'zero_divisor'
            WHEN count(cpsccoto) FILTER (cpscprod IS NOT NULL) = 0 THEN 'null_value'
        END AS reason,
        count(DISTINCT cohort_row) AS review_rows
    FROM cohort
    LEFT JOIN ({_MONTHS}) ON pecscons = orcrpeco
    LEFT JOIN products p ON p.product_id = sesunuse
    LEFT JOIN addresses a ON a.address_id = p.address_id
    LEFT JOIN peer_stats ON {_peer_join_condition()}
    GROUP BY sesunuse, orcrpeco, orcrtico HAVING reason IS NOT NULL"""

INDIVIDUAL_BASELINE_GAPS_SQL = f"""
    WITH cohort AS MATERIALIZED ({_cohort_sql()})
    SELECT sesunuse, orcrpeco, orcrtico, previous_period,
        CASE WHEN least(count(sesucicl), count(orcrpeco), count(orcrtico)) = 0 THEN 'null_key'
            WHEN previous_period IS NULL THEN 'no_previous_period'
            WHEN count(hcppsesu) = 0 THEN 'no_history'
            WHEN count(hcppcopr) = 0 THEN 'null_value'
        END AS reason,
        count(DISTINCT cohort_row) AS review_rows
    FROM ({_individual_matches_sql("FROM cohort", how="LEFT")})
    GROUP BY sesunuse, orcrpeco, orcrtico, previous_period HAVING reason IS NOT NULL"""

PEER_AVERAGE_ROLLUP_SQL = f"""
    SELECT *, {_rounded_ratio_sql("total", "product_count", 21)} AS prom
    FROM (
        SELECT
            CASE grouping(cpscubge, cpsccate, cpscsuca)
                WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' WHEN 3 THEN 'location' ELSE 'all'
            END AS grain,
            cpsctcon, cpscanco, cpscmeco, cpscubge, cpsccate, cpscsuca,
            sum(cpsccoto)::DECIMAL(28,3) AS total, sum(cpscprod)::BIGINT AS product_count
        FROM (FROM peer_stats WHERE COLUMNS(*) IS NOT NULL) WHERE cpscprod > 0
        GROUP BY cpsctcon, cpscanco, cpscmeco, ROLLUP (cpscubge, cpsccate, cpscsuca))"""

PEER_AVERAGE_FALLBACK_SQL = f"""
    SELECT sesunuse, orcrpeco, orcrtico, grain, prom
    FROM ({_cohort_sql()})
    LEFT JOIN ({_MONTHS}) ON pecscons = orcrpeco
    LEFT JOIN products ON product_id = sesunuse
    LEFT JOIN addresses USING (address_id)
    LEFT JOIN ({PEER_AVERAGE_ROLLUP_SQL})
        ON cpsctcon = orcrtico AND cpscanco = anno AND cpscmeco = mes
            AND (cpscubge IS NULL OR cpscubge = geograp_location_id)
            AND (cpsccate IS NULL OR cpsccate = sesucate)
            AND (cpscsuca IS NULL OR cpscsuca = sesusuca)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cohort_row ORDER BY cpscsuca IS NULL, cpsccate IS NULL, cpscubge IS NULL)"""

STANDING_AVERAGES_SQL = """
    SELECT * FROM consumption_history
    WHERE hcppsesu IS NOT NULL AND hcpptico IS NOT NULL AND hcpppeco IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hcppsesu, hcpptico, hcpppeco
        ORDER BY recorded_at DESC NULLS LAST, hcppcopr DESC NULLS LAST)"""

PEER_GROUP_OUTLIERS_SQL = f"""
    SELECT hcppsesu, hcpptico, hcpppeco, hcppcopr,
        sum(cpsccoto) / sum(cpscprod) AS peer_mean, hcppcopr / peer_mean AS ratio
    FROM ({STANDING_AVERAGES_SQL})
    JOIN subscriptions ON sesunuse = hcppsesu
    JOIN products ON product_id = hcppsesu
    JOIN addresses USING (address_id)
    JOIN ({_MONTHS}) ON pecscons = hcpppeco
    JOIN peer_stats ON {_peer_join_condition(kind="hcpptico")}
    WHERE cpsccoto IS NOT NULL AND cpscprod > 0
    GROUP BY hcppsesu, hcpptico, hcpppeco, hcppcopr
    HAVING sum(cpsccoto) > 0 AND hcppcopr * sum(cpscprod) >= 3 * sum(cpsccoto)"""
