"""Reference DuckDB SQL for the load duration model, the only model with a closed-form result."""

LOAD_DURATION_MODEL_SQL = """
    SELECT id_carga, count(*) AS attempts,
        regr_intercept(duracion_segundos, filas_leidas) AS overhead_seconds,
        regr_slope(duracion_segundos, filas_leidas) AS seconds_per_row,
        overhead_seconds + 2 * seconds_per_row * max(filas_leidas) AS doubled_seconds
    FROM load_log
    WHERE estado = 'EXITOSO' AND filas_leidas IS NOT NULL AND isfinite(duracion_segundos)
    GROUP BY id_carga
    HAVING attempts >= 5
        AND count(DISTINCT filas_leidas) > 1 AND count(DISTINCT duracion_segundos) > 1"""
