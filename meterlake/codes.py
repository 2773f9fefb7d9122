"""Status and type codes used by the billing system, the control table and the load log."""

# Billing system: the status of an assigned work order and the quality-review activity type.
ASSIGNED_STATUS = 5
QUALITY_REVIEW = 102010

# Control table, column `tipo_carga`: the load type.
FULL_OVERWRITE = "QUERY_FULL_OVERWRITE"
INCREMENTAL = "QUERY_INCREMENTAL"
CHILD = "QUERY_CHILD"
QUARANTINE = "QUERY_WITH_QUARANTINE"

# Load log, column `estado`: the status of a load attempt.
STARTED = "INICIADO"
SUCCEEDED = "EXITOSO"
FAILED = "FALLIDO"
