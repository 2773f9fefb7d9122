import numpy as np
import pytest

from meterlake.models import profiles as profiles_module
from meterlake.models.profiles import cluster_profiles
from meterlake.models.queries import consumption_profile_clusters
from meterlake.plans.baselines.sql import STANDING_AVERAGES_SQL
from meterlake.sources.files import read_table
from tests.models.support import create_history_df
from tests.support import run_sql, session_settings, collect_tuples

LAST_12_PERIODS_SQL = f"""
    SELECT hcppsesu, hcpptico, list(hcppcopr::DOUBLE ORDER BY hcpppeco)[-12:]
    FROM ({STANDING_AVERAGES_SQL}) WHERE hcppcopr > 0 GROUP BY ALL HAVING count(*) >= 12"""


def get_cluster_ids(history_df):
    return [row[3] for row in sorted(collect_tuples(cluster_profiles(history_df)))]


def test_cluster_assignments_converge_to_nearest_centroid(spark, realistic_dataset):
    rows = sorted(
        collect_tuples(consumption_profile_clusters(spark, realistic_dataset))
    )
    annual_series = sorted(
        collect_tuples(run_sql(realistic_dataset, LAST_12_PERIODS_SQL))
    )
    assert [row[:2] for row in rows] == [series[:2] for series in annual_series]

    _, _, levels, clusters, distances = map(np.array, zip(*rows))
    amounts = np.array([series[2] for series in annual_series])
    profiles = amounts / amounts.mean(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert levels == pytest.approx(amounts.mean(axis=1))
    assert distances == pytest.approx(distance_matrix[np.arange(len(rows)), clusters])
    assert (distance_matrix.argmin(axis=1) == clusters).mean() >= 0.99


def test_recovers_seasonal_patterns_regardless_of_scale_and_outliers(spark):
    rng = np.random.default_rng(4)
    seasons = np.arange(500) % 5
    patterns = 1 + 0.6 * np.cos(2 * np.pi * (np.arange(12) / 12 - seasons[:, None] / 5))
    series = (
        patterns * rng.uniform(10, 1000, (500, 1)) * rng.normal(1, 0.03, patterns.shape)
    )
    series[np.arange(10), np.arange(10)] *= 1000
    cluster_ids = get_cluster_ids(create_history_df(spark, series))
    assert len(set(zip(seasons[10:], cluster_ids[10:]))) == len(set(cluster_ids)) == 5


def test_clustering_is_independent_of_partitioning(spark, small_dataset):
    history_df = read_table(spark, small_dataset, "consumption_history")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_ids = get_cluster_ids(history_df.repartition(5))
    assert repartitioned_ids == get_cluster_ids(history_df)


def test_all_clusters_are_used_even_if_every_profile_has_a_spike(spark):
    series = [
        [100 + n if period == n % 12 else 1 for period in range(12)] for n in range(100)
    ]
    assert set(get_cluster_ids(create_history_df(spark, series))) == set(range(5))


def test_small_or_empty_input_produces_fewer_clusters(spark):
    assert get_cluster_ids(
        create_history_df(spark, [[3] * 12, [9] * 13, [1] * 11, [0] + [1] * 11])
    ) == [0, 0]
    assert get_cluster_ids(create_history_df(spark, [])) == []


def test_raises_when_clustering_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(profiles_module, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="do not settle"):
        cluster_profiles(create_history_df(spark, [[3] * 12, [9] * 12]))
