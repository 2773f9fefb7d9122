from meterlake.operators import narrowing
from tests.support import get_shuffle_row_counts


def test_filter_by_keys_prunes_without_false_negatives_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(narrowing, "MOST_BROADCAST_ROWS", 500)
    df = spark.range(50_000).selectExpr("id", "nullif(id % 7, 0) AS kind")
    keys_df = df.where("id % 25 = 0").selectExpr("int(id) AS id", "kind")
    filtered_df = narrowing.filter_by_keys(df, keys_df, ["id", "kind"])
    assert max(get_shuffle_row_counts(filtered_df)) <= 2000
    assert filtered_df.where("id % 25 = 0").count() == 2000
    assert filtered_df.where("id % 25 > 0").count() < 0.02 * 48_000
