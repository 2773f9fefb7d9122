"""Schemas of the two metadata tables shared by all jobs."""

# One row per load: ID, target, type, query, owning job, enabled flag and execution order; parent
# load, join column and incremental filter column; creation and modification timestamps; comment.
CONTROL_COLUMNS = """
    id_carga BIGINT,
    catalog_destino STRING NOT NULL, schema_destino STRING NOT NULL, tabla_destino STRING NOT NULL,
    tipo_carga STRING NOT NULL, query_key STRING NOT NULL,
    job_name STRING, activa BOOLEAN NOT NULL, orden_ejecucion INT,
    query_padre_id BIGINT, columna_join STRING, campo_filtro_incremental STRING,
    fecha_creacion TIMESTAMP, fecha_modificacion TIMESTAMP, comentarios STRING"""

# One row per attempt: ID, load, target, query and run; start time, end time and duration; status;
# rows read and written; snapshot path; error message; user.
LOG_COLUMNS = """
    id_log BIGINT, id_carga BIGINT NOT NULL, tabla_destino STRING, query_key STRING, run_id STRING,
    fecha_inicio TIMESTAMP NOT NULL, fecha_fin TIMESTAMP, duracion_segundos DOUBLE,
    estado STRING, filas_leidas BIGINT, filas_escritas BIGINT,
    parquet_path STRING, mensaje_error STRING, usuario_ejecutor STRING"""

METADATA_TABLES = {"load_control": CONTROL_COLUMNS, "load_log": LOG_COLUMNS}
