"""DuckDB reference queries that define the expected output of the operations reports."""

from meterlake.sql import NOW

_RUN_POSITION = """
    row_number() OVER (PARTITION BY job_name ORDER BY orden_ejecucion NULLS LAST, id_carga)::INT
        AS run_position"""

_LATEST_FIRST = "ORDER BY fecha_inicio DESC, id_log DESC"

ACTIVE_LOADS_SQL = f"""
    SELECT id_carga, job_name, {_RUN_POSITION},
        catalog_destino || '.' || schema_destino || '.' || tabla_destino AS target_name,
        tipo_carga, query_key
    FROM load_control WHERE activa AND job_name IS NOT NULL"""

CONTROL_LISTING_SQL = """
    SELECT row_number() OVER (ORDER BY orden_ejecucion NULLS FIRST, id_carga) AS list_position,
        id_carga, tabla_destino, tipo_carga, query_key, activa, orden_ejecucion
    FROM load_control ORDER BY list_position"""

CONTROL_AUDIT_SQL = """
    WITH enabled AS (
        SELECT *, count(*) OVER (PARTITION BY [
            translate(part, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR part IN [catalog_destino, schema_destino, tabla_destino]]) AS writers
        FROM load_control WHERE activa)
    SELECT id_carga, problem, job_name, tabla_destino
    FROM (
        SELECT *, 'no_job' AS problem FROM enabled WHERE job_name IS NULL
        UNION ALL
        SELECT *, 'unsupported_type' FROM enabled WHERE tipo_carga <> 'QUERY_FULL_OVERWRITE'
        UNION ALL
        SELECT *, 'shared_target' FROM enabled WHERE writers > 1
        UNION ALL
        SELECT *, 'missing_parent' FROM enabled
        WHERE query_padre_id NOT IN (SELECT id_carga FROM load_control)
        UNION ALL
        SELECT *, 'disabled_parent' FROM enabled
        WHERE query_padre_id IN (SELECT id_carga FROM load_control WHERE NOT activa))"""

RECENT_ATTEMPTS_SQL = f"""
    SELECT row_number() OVER ({_LATEST_FIRST})::INT AS list_position,
        id_log, tabla_destino, query_key, estado, duracion_segundos, filas_escritas, fecha_inicio
    FROM load_log QUALIFY list_position <= 10"""

LATEST_ATTEMPT_ID_SQL = """
    SELECT run_id, id_carga, max(id_log) AS id_log, count(*) AS attempts
    FROM load_log WHERE run_id IS NOT NULL GROUP BY run_id, id_carga"""

_COUNTED_ATTEMPTS = """
    SELECT *, id_log = max(id_log) OVER (PARTITION BY run_id, id_carga) AS counted
    FROM load_log WHERE run_id IS NOT NULL"""

RUN_SUMMARY_SQL = f"""
    SELECT run_id, count(*) AS attempts, count(*) FILTER (counted) AS total,
        count(*) FILTER (counted AND estado = 'EXITOSO') AS exitosas,
        count(*) FILTER (counted AND estado = 'FALLIDO') AS fallidas,
        total - exitosas - fallidas AS unfinished,
        coalesce(sum(filas_escritas) FILTER (counted AND estado = 'EXITOSO'), 0)::BIGINT
            AS rows_written,
        min(fecha_inicio) AS started_at, max(fecha_fin) AS ended_at, exitosas = total AS passed
    FROM ({_COUNTED_ATTEMPTS}) GROUP BY run_id"""

RESUME_PLAN_SQL = f"""
    WITH latest_runs AS (
        SELECT job_name, first(run_id {_LATEST_FIRST}) AS run_id
        FROM load_log JOIN load_control USING (id_carga) WHERE run_id IS NOT NULL GROUP BY job_name)
    SELECT id_carga, job_name, run_id, id_log,
        CASE WHEN id_log IS NULL THEN 'not_started' WHEN estado = 'FALLIDO' THEN 'failed'
            ELSE 'unfinished'
        END AS reason,
        {_RUN_POSITION}
    FROM load_control
    LEFT JOIN latest_runs USING (job_name)
    LEFT JOIN (FROM ({_COUNTED_ATTEMPTS}) WHERE counted) USING (id_carga, run_id)
    WHERE activa AND job_name IS NOT NULL AND estado IS DISTINCT FROM 'EXITOSO'"""

LOAD_FRESHNESS_SQL = f"""
    SELECT id_carga, job_name, c.tabla_destino, count(id_log) AS attempts,
        count(*) FILTER (estado = 'EXITOSO') AS successes,
        count(*) FILTER (estado = 'FALLIDO') AS failures,
        successes / nullif(successes + failures, 0) AS success_rate,
        max(fecha_fin) FILTER (estado = 'EXITOSO') AS last_success_at,
        CASE WHEN last_success_at IS NULL THEN 'never'
            WHEN last_success_at < {NOW} - INTERVAL 24 HOUR THEN 'stale' ELSE 'fresh'
        END AS freshness
    FROM load_control c LEFT JOIN load_log USING (id_carga)
    WHERE activa GROUP BY id_carga, job_name, c.tabla_destino"""

LOAD_VOLUME_CHECKS_SQL = """
    SELECT *,
        (filas_leidas = filas_escritas) IS NOT TRUE AS count_mismatch,
        (filas_escritas = 0) IS TRUE AS emptied,
        (filas_escritas > 2 * previous_rows::HUGEINT
            OR 2 * filas_escritas::HUGEINT < previous_rows) IS TRUE AS volume_jump
    FROM (
        SELECT id_log, id_carga, filas_leidas, filas_escritas,
            lag(filas_escritas) OVER (PARTITION BY id_carga ORDER BY fecha_inicio, id_log)
                AS previous_rows
        FROM load_log WHERE estado = 'EXITOSO')
    WHERE count_mismatch OR emptied OR volume_jump"""

SNAPSHOT_RETENTION_SQL = f"""
    SELECT parquet_path, id_carga, fecha_inicio AS written_at, filas_leidas AS row_count,
        row_number() OVER (PARTITION BY id_carga {_LATEST_FIRST}) AS recency,
        recency > 3 AND written_at < {NOW} - INTERVAL 336 HOUR AS expired
    FROM (
        SELECT * FROM load_log WHERE estado = 'EXITOSO' AND parquet_path IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY parquet_path {_LATEST_FIRST}) = 1)"""

FAILURE_STREAKS_SQL = """
    SELECT first(id_log ORDER BY place) AS first_id_log, id_carga,
        min(fecha_inicio) AS started_at, count(*) AS failures,
        last(next_start ORDER BY place) AS recovered_at,
        epoch(date_trunc('second', recovered_at) - date_trunc('second', started_at))::BIGINT
            AS outage_seconds
    FROM (
        SELECT *, row_number() OVER by_start AS place,
            lead(fecha_inicio) OVER by_start AS next_start,
            row_number() OVER (PARTITION BY id_carga, estado ORDER BY fecha_inicio, id_log)
                AS place_in_state
        FROM load_log WHERE estado IN ('EXITOSO', 'FALLIDO')
        WINDOW by_start AS (PARTITION BY id_carga ORDER BY fecha_inicio, id_log))
    WHERE estado = 'FALLIDO' GROUP BY id_carga, place - place_in_state"""

OVERLAPPING_ATTEMPTS_SQL = """
    WITH spans AS (SELECT * FROM load_log WHERE fecha_fin > fecha_inicio)
    SELECT a.id_log, tabla_destino, a.fecha_inicio, a.fecha_fin, count(*) AS overlap_count
    FROM spans a JOIN spans b USING (tabla_destino)
    WHERE a.id_log <> b.id_log AND a.fecha_inicio < b.fecha_fin AND b.fecha_inicio < a.fecha_fin
    GROUP BY ALL"""

ERROR_SIGNATURES_SQL = """
    SELECT regexp_replace(coalesce(filled[-1], ''), '[0-9]+', '#', 'g')[:300] AS signature,
        count(*) AS failures, count(DISTINCT id_carga) AS load_count,
        min(fecha_inicio) AS first_seen, max(fecha_inicio) AS last_seen,
        max(id_log) AS example_id_log
    FROM (
        SELECT *,
            split(mensaje_error, chr(10)) AS lines,
            [trim(line, ' ' || chr(9) || chr(13)) FOR line IN lines] AS bare,
            [line FOR line IN bare IF line <> ''] AS filled
        FROM load_log WHERE estado = 'FALLIDO')
    GROUP BY signature"""

LOAD_DEPENDENCY_LEVELS_SQL = """
    WITH RECURSIVE below AS (
        SELECT id_carga, if(query_padre_id IS NULL, 'ok', 'missing_parent') AS state,
            id_carga AS top, 0 AS depth
        FROM load_control
        WHERE query_padre_id IS NULL OR query_padre_id NOT IN (SELECT id_carga FROM load_control)
        UNION ALL
        SELECT c.id_carga, state, top, depth + 1
        FROM load_control c JOIN below ON c.query_padre_id = below.id_carga)
    SELECT id_carga, coalesce(state, 'ring') AS chain_state,
        if(state = 'ok', top, NULL) AS root_id, if(state = 'ok', depth, NULL) AS wave
    FROM load_control LEFT JOIN below USING (id_carga)"""

FAILURE_IMPACT_SQL = f"""
    WITH RECURSIVE broken AS (
        SELECT id_carga FROM load_log SEMI JOIN load_control USING (id_carga)
        GROUP BY id_carga HAVING first(estado {_LATEST_FIRST}) = 'FALLIDO'),
    blocked AS (
        SELECT id_carga, job_name, query_padre_id AS blocked_by, 1 AS distance
        FROM load_control WHERE query_padre_id IN (FROM broken)
        UNION ALL
        SELECT c.id_carga, c.job_name, blocked_by, distance + 1
        FROM load_control c JOIN blocked ON c.query_padre_id = blocked.id_carga
        WHERE blocked.id_carga NOT IN (FROM broken))
    SELECT * FROM blocked WHERE blocked_by <> id_carga"""
