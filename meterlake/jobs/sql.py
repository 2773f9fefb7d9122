"""DuckDB reference queries for the expected dry run results. They assume the UTC time zone."""

from meterlake.plans.baselines.sql import (
    INDIVIDUAL_AVERAGE_SQL,
    PAST_PEER_MATCHES_SQL,
    PEER_AVERAGE_SQL,
)
from meterlake.plans.quality.sql import CHECK_RECENT_FAILURES_SQL
from meterlake.sources.schemas import BILLING_TABLES, column_types
from meterlake.sources.sql import reading_as_decimal
from meterlake.sql import NOW

_AUDIT_COLUMNS_SQL = f"{NOW} AS _ingestion_timestamp, 'run_1' AS _run_id"

PEER_AVERAGE_LOAD_SQL = f"SELECT *, {_AUDIT_COLUMNS_SQL} FROM ({PEER_AVERAGE_SQL})"

INDIVIDUAL_AVERAGE_LOAD_SQL = (
    f"SELECT *, {_AUDIT_COLUMNS_SQL} FROM ({INDIVIDUAL_AVERAGE_SQL})"
)

BASELINE_SIZES_SQL = f"""
    SELECT 'promedio_subcategoria' AS target, 'q1_promedio_subcategoria' AS target_query,
        count(*) AS size
    FROM ({PEER_AVERAGE_SQL})
    UNION ALL
    SELECT 'promedio_individual_6m', 'q2_promedio_individual_6m', count(*)
    FROM ({INDIVIDUAL_AVERAGE_SQL})"""

DAILY_JOB_SQL = f"""
    SELECT *, 'run_1' AS run_id, 'EXITOSO' AS estado,
        count(*) OVER (PARTITION BY tabla_destino) AS filas_escritas
    FROM (
        SELECT 'promedio_subcategoria', * FROM ({PEER_AVERAGE_SQL})
        UNION ALL
        SELECT 'promedio_individual_6m', * FROM ({INDIVIDUAL_AVERAGE_SQL})
    ) AS targets (tabla_destino, baseline, sesunuse, period_id, consumption_type)"""

MISSING_SEEDS_SQL = f"""
    SELECT
        (SELECT coalesce(max(id_carga), 0) FROM load_control)
            + row_number() OVER (ORDER BY orden_ejecucion) AS id_carga,
        *, 'lake_main' AS catalog_destino, 'consumos' AS schema_destino,
        'QUERY_FULL_OVERWRITE' AS tipo_carga, 'baseline_daily' AS job_name, true AS activa,
        {NOW} AS fecha_creacion, {NOW} AS fecha_modificacion, 'daily baseline' AS comentarios
    FROM (
        VALUES ('promedio_subcategoria', 'q1_promedio_subcategoria', 10),
            ('promedio_individual_6m', 'q2_promedio_individual_6m', 20)
    ) AS seeds (tabla_destino, query_key, orden_ejecucion)
    WHERE tabla_destino NOT IN (SELECT tabla_destino FROM load_control)"""

WAREHOUSE_BOOTSTRAP_SQL = (
    f"SELECT * FROM load_control UNION ALL BY NAME {MISSING_SEEDS_SQL}"
)

POST_LOAD_VALIDATION_SQL = f"""
    WITH sizes AS ({BASELINE_SIZES_SQL})
    {CHECK_RECENT_FAILURES_SQL}
    UNION ALL SELECT 'not_empty', target, size, size > 0 FROM sizes
    UNION ALL SELECT unnest(['required_columns', 'key_not_null']), target, 0, true FROM sizes"""

SOURCE_MIRROR_REFRESH_SQL = " UNION ALL ".join(f"""
    SELECT 'raw_{table}' AS tabla_destino, 'EXITOSO' AS estado,
        count(*) AS filas_leidas, count(*) AS filas_escritas,
        (SELECT count(*) + 2 FROM (DESCRIBE {table}))::INT AS column_count,
        {" + ".join(f"count(*) - count({name})" for name in column_types(table))} AS null_cells
    FROM {table}""" for table in BILLING_TABLES)

CONFORM_WITH_QUARANTINE_SQL = f"""
    SELECT product_id, order_id, order_activity_id, registered_at::DATE AS registered_at,
        reading AS reading_text, {_AUDIT_COLUMNS_SQL},
        CASE WHEN product_id IS NULL OR order_id IS NULL THEN 'null_key'
            WHEN typed.reading_text IS NOT NULL AND reading IS NULL THEN 'bad_cast'
        END AS reason
    FROM ({reading_as_decimal(15, 3)}) AS typed"""

CLOSE_STALE_ATTEMPTS_SQL = f"""
    SELECT id_log, id_carga, fecha_inicio,
        if(stale, {NOW}, fecha_fin) AS fecha_fin,
        if(stale, epoch({NOW}) - epoch(date_trunc('second', fecha_inicio)), duracion_segundos)
            AS duracion_segundos,
        if(stale, 'FALLIDO', estado) AS estado,
        filas_escritas,
        if(stale, 'abandoned', mensaje_error) AS mensaje_error
    FROM (
        SELECT *, estado = 'INICIADO' AND fecha_inicio < {NOW} - INTERVAL 24 HOUR AS stale
        FROM load_log)"""

BASELINE_BACKFILL_SQL = f"""
    SELECT prom, sesunuse, orcrpeco, orcrtico, anno, mes,
        if(anno = 2025 AND mes = 3, 'run_2', 'run_1') AS _run_id
    FROM ({PAST_PEER_MATCHES_SQL})"""


def open_at(day: str) -> str:
    """Return a SQL predicate that is true if work order `o` was open at the start of `day`."""
    as_of = f"TIMESTAMPTZ '{day} 00:00:00+00'"
    return f"(o.created_at <= {as_of} AND coalesce(o.closed_at > {as_of}, true))"


SNAPSHOT_DIFF_SQL = f"""
    SELECT orcrsesu, orcrpeco, orcrtico,
        count(*) FILTER {open_at("2025-05-01")} AS old_rows,
        count(*) FILTER {open_at("2025-06-01")} AS new_rows,
        CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'recounted' END
            AS change_kind
    FROM reviews
    JOIN activities ON order_activity_id = orcracti AND product_id = orcrsesu
    JOIN work_orders o USING (order_id)
    WHERE activity_id = 102010
    GROUP BY orcrsesu, orcrpeco, orcrtico HAVING old_rows <> new_rows"""
