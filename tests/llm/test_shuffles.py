import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm.common import records
from meterlake.llm.common.arrays import mix64
from meterlake.llm.common.components import connected_components
from meterlake.llm.common.hot_keys import find_hot_keys
from meterlake.llm.common.tiles import with_tiles
from tests.support import assert_rows, create_df, collect_tuples


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["one shuffle", "three shuffles"])
def test_shuffle_preserves_records_and_avoids_hot_key_skew(spark, monkeypatch, fan_out):
    monkeypatch.setattr(records, "_FAN_OUT", fan_out)
    df = spark.range(-3000, 3000, numPartitions=4)

    def emit_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield mix64(np.where(ids % 3, ids // 3, 5000)), ids, ids.view(
                np.uint8
            ).reshape(-1, 8)

    def label_bucket(bucket):
        _, ids, payload = bucket
        return ids, payload.view(np.int64).ravel(), np.full(len(ids), ids.min())

    hot_keys = find_hot_keys(
        df, lambda batches: (arrays[0] for arrays in emit_records(batches)), limit=50
    )
    bucketed = records.RecordSet.of(df, emit_records).in_buckets(
        20, lambda r: hot_keys.value.spread(*r[:2])
    )
    actual = collect_tuples(
        bucketed.map(label_bucket).to_frame("id long, content long, bucket long")
    )
    assert sorted(row[:2] for row in actual) == [(n, n) for n in range(-3000, 3000)]
    bucket_by_id = {record_id: bucket for record_id, _, bucket in actual}
    assert all(
        bucket_by_id[n + 1] == bucket_by_id[n + 2] for n in range(-3000, 3000, 3)
    )
    bucket_sizes = Counter(bucket_by_id.values())
    assert len(bucket_sizes) == 20 and max(bucket_sizes.values()) < 600


def test_each_build_probe_pair_shares_exactly_one_small_tile(spark):
    df = spark.range(130).selectExpr(
        "id", "id DIV 120 AS key", "id % 120 < 80 AS is_resident"
    )
    tiles = collect_tuples(with_tiles(df, "key", "id", F.lit(0.1)).select("tile", "id"))
    pairs = [
        (a, b)
        for tile_a, a in tiles
        for tile_b, b in tiles
        if tile_a == tile_b and a < 80 <= b
    ]
    assert sorted(pairs) == [(a, b) for a in range(80) for b in range(80, 120)]
    assert max(Counter(tile for tile, _ in tiles).values()) < 40


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    star = [(199, leaf) for leaf in range(100, 130)]
    edges_df = create_df(
        spark, "node BIGINT, parent BIGINT", *zip(path, path[1:]), *star, *star, (7, 7)
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 199]
    ]
    assert_rows(connected_components(edges_df), *expected)
