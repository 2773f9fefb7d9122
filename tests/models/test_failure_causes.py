"""All tracebacks here are made up for the tests."""

import random
from collections import defaultdict

from meterlake.clock import EXTRACT_TIME
from meterlake.models.failure_causes import cluster_failures
from meterlake.models.queries import failure_cause_clusters
from meterlake.warehouse.schemas import LOG_COLUMNS
from tests.support import assert_matches_sql, create_df, records

# Each cause has its own stack frames below a shared entry point and one or more message templates.
CAUSES = {
    "timeout": (
        ["fetch", "wait"],
        [
            "SourceTimeout: no answer from the source after {number} s",
            "SourceTimeout: the source gave no answer within {number} seconds",
        ],
    ),
    "permission": (
        ["save", "open"],
        ["PermissionError: cannot write below /lake/{name}"],
    ),
    "cast": (
        ["fit", "convert"],
        ["CastError: value {number} does not fit column {name}"],
    ),
}


def stack(*functions):
    frames = (
        f'  File "{name}.py", line {len(name)}, in {name}\n    go()\n'
        for name in functions
    )
    return "Traceback (most recent call last):\n" + "".join(frames)


def group_failure_messages(spark, messages):
    attempt = {"id_carga": 1, "fecha_inicio": EXTRACT_TIME, "estado": "FALLIDO"}
    rows = [
        attempt | {"id_log": i, "mensaje_error": text}
        for i, text in enumerate(messages)
    ]
    return records(
        cluster_failures(create_df(spark, LOG_COLUMNS, *rows)).orderBy("id_log")
    )


def test_clusters_message_variants_and_truncated_tracebacks_by_cause(spark):
    rng = random.Random(5)
    labels = rng.choices(list(CAUSES), k=150)
    messages = []
    for number, cause in enumerate(labels):
        calls, templates = CAUSES[cause]
        name = "".join(rng.choices("abcdefgh", k=6))
        suffix = (
            rng.choice(templates).format(number=number, name=name)
            if number >= 20
            else "  Fi"
        )
        messages.append(stack("run", *calls) + suffix)
    rows = group_failure_messages(
        spark, [*messages, None, " ", stack("run"), stack("never_seen")]
    )

    clusters = defaultdict(set)
    for cause, row in zip(labels, rows):
        clusters[cause].add((row["cause_id"], row["cause_failures"]))
    assert all(
        [size for _, size in clusters[cause]] == [labels.count(cause)]
        for cause in CAUSES
    )
    matched_by = [row["matched_by"] for row in rows]
    assert matched_by == ["stack"] * 20 + ["message"] * 130 + ["nothing"] * 4


def test_each_failed_attempt_appears_exactly_once(spark, dataset):
    attempts_df = failure_cause_clusters(spark, dataset).select("id_log", "id_carga")
    expected_sql = "SELECT id_log, id_carga FROM load_log WHERE estado = 'FALLIDO'"
    assert_matches_sql(attempts_df, dataset, expected_sql)
