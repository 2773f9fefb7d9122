from collections import Counter

from pyspark.sql import functions as F

from meterlake.operators.heavy_hitters import find_heavy_hitters
from meterlake.operators.sampling import stratified_sample
from tests.support import (
    assert_rows,
    get_final_plan,
    create_df,
    records,
    collect_tuples,
)


def create_population_df(spark):
    stratum = F.expr("CASE WHEN id < 3 THEN 1 WHEN id < 99 THEN 2 END")
    return spark.range(503).withColumn("s", stratum)


def test_samples_up_to_size_from_each_stratum_including_null(spark):
    sample = records(
        stratified_sample(create_population_df(spark), ["s"], "id", size=5, seed=1)
    )
    assert Counter((row["s"], row["stratum_size"]) for row in sample) == {
        (1, 3): 3,
        (2, 96): 5,
        (None, 404): 5,
    }
    assert sorted(row["draw"] for row in sample if row["s"] is None) == [1, 2, 3, 4, 5]


def test_sample_depends_on_seed_but_not_row_order(spark):
    def get_sample(df, seed):
        return set(
            collect_tuples(stratified_sample(df, ["s"], "id", size=5, seed=seed))
        )

    df = create_population_df(spark)
    assert (
        get_sample(df, 1)
        == get_sample(df.orderBy(F.desc("id")).repartition(3), 1)
        != get_sample(df, 2)
    )


def test_sample_is_uniform_across_ids(spark):
    df = spark.range(100_000).withColumn("s", F.expr("id div 100"))
    sample = records(stratified_sample(df, ["s"], "id", size=10, seed=42))
    decile_counts = Counter(row["id"] % 100 // 10 for row in sample)
    assert all(880 < count < 1120 for count in decile_counts.values())


def test_stratum_limit_is_applied_before_shuffle(spark):
    plan = get_final_plan(
        stratified_sample(create_population_df(spark), ["s"], "id", size=5, seed=1)
    )
    assert "row_number(), 5, Partial" in plan


def test_finds_heavy_hitters_at_threshold_among_many_rare_values(spark):
    value = F.expr("CASE WHEN id % 100 = 0 THEN -1 WHEN id < 1010 THEN -2 ELSE id END")
    df = spark.range(0, 100_000, 1, 7).select(value.alias("v"))
    with_nulls_df = df.union(create_df(spark, "v BIGINT", *[()] * 5000))
    assert_rows(find_heavy_hitters(with_nulls_df, "v", one_in=100), (-1, 1000, 100_000))
