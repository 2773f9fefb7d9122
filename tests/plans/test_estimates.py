"""Check estimates and samples against exact results, within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from meterlake.plans.baselines.queries import approx_peer_quantiles
from meterlake.plans.operations.queries import approx_load_durations
from meterlake.plans.quality.field_work import estimate_visited_products
from meterlake.plans.quality.queries import approx_visited_products, review_audit_sample
from tests.support import run_sql, collect_tuples


def get_sorted_values_by_group(data_dir, sql):
    """Run `sql` and return the last column's sorted values, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in collect_tuples(run_sql(data_dir, sql)):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_quantiles(values, estimates, quantiles, error):
    tolerance = error * len(values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_peer_quantiles(spark, dataset):
    exact = get_sorted_values_by_group(
        dataset,
        """FROM (
            SELECT geograp_location_id, sesucate, sesusuca, hcpptico, hcppcopr
            FROM consumption_history JOIN subscriptions ON sesunuse = hcppsesu
            JOIN products ON product_id = hcppsesu JOIN addresses USING (address_id))
        WHERE COLUMNS(*) IS NOT NULL""",
    )
    rows = collect_tuples(approx_peer_quantiles(spark, dataset))
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, len(v)) for key, v in exact.items()
    )
    for row in rows:
        assert_quantiles(exact[row[:4]], row[5:], [0.1, 0.5, 0.9], error=0.001)


def test_duration_quantiles(spark, dataset):
    exact = get_sorted_values_by_group(
        dataset,
        """SELECT job_name, duracion_segundos FROM load_log JOIN load_control USING (id_carga)
        WHERE estado = 'EXITOSO' AND job_name IS NOT NULL
            AND isfinite(duracion_segundos) AND duracion_segundos >= 0""",
    )
    rows = collect_tuples(approx_load_durations(spark, dataset))
    assert len(rows) == len(exact)
    for job, attempt_count, *estimates, max_duration in rows:
        assert (attempt_count, max_duration) == (len(exact[job,]), exact[job,][-1])
        assert_quantiles(exact[job,], estimates, [0.5, 0.95, 0.99], error=0.0005)


def test_visited_products(spark, dataset):
    exact = get_sorted_values_by_group(
        dataset,
        """SELECT activity_id, unnest([date_trunc('month', registered_at)::DATE, NULL]), product_id
        FROM activities
        WHERE activity_id IS NOT NULL AND product_id IS NOT NULL AND registered_at IS NOT NULL""",
    )
    rows = collect_tuples(approx_visited_products(spark, dataset))
    assert len(rows) == len(exact)
    for activity_type, month, visit_count, estimate in rows:
        distinct_count = len(set(exact[activity_type, month]))
        assert visit_count == len(exact[activity_type, month])
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_visited_products_above_sketch_exact_count_limit(spark):
    visits_df = spark.range(900_000).selectExpr(
        "1 AS activity_id",
        "id % 300000 AS product_id",
        "timestamp_seconds(id * 9) AS registered_at",
    )
    all_time_row = (
        estimate_visited_products(visits_df).where("month_start IS NULL").first()
    )
    assert abs(all_time_row.product_estimate - 300_000) < 0.03 * 300_000


def test_audit_sample(spark, dataset):
    strata = get_sorted_values_by_group(
        dataset,
        """SELECT sesucate, sesusuca, [order_activity_id, product_id]
        FROM activities JOIN subscriptions ON sesunuse = product_id WHERE activity_id = 102010""",
    )
    rows = collect_tuples(review_audit_sample(spark, dataset))
    assert len(rows) == len({row[3] for row in rows})
    assert {row[:2] for row in rows} == set(strata)
    for key, members in strata.items():
        sample = sorted(row[2:] for row in rows if row[:2] == key)
        assert [draw for draw, *_ in sample] == list(
            range(1, min(len(members), 20) + 1)
        )
        assert all(
            member in members and size == len(members) for _, *member, size in sample
        )
