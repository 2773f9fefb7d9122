import pandas as pd
from pyspark.sql import functions as F

from meterlake.models.faulty_readings import score_reviews
from meterlake.models.queries import TRAINING_CUTOFF, faulty_reading_model
from meterlake.sources.files import read_table
from tests.support import assert_matches_sql, run_sql, collect_tuples

HOLDOUT_FILTER = f"created_at >= TIMESTAMPTZ '{TRAINING_CUTOFF}'"

BASELINE_SCORE_SQL = f"""
    SELECT faulty, coalesce(abs(measured - mean) / (abs(mean) + 1), 0) AS score
    FROM reviews
    LEFT JOIN (
        SELECT hcppsesu, hcpptico, avg(hcppcopr) AS mean FROM consumption_history GROUP BY ALL)
        ON hcppsesu = orcrsesu AND hcpptico = orcrtico
    WHERE {HOLDOUT_FILTER}"""


def compute_roc_auc(scored_df):
    pdf = pd.DataFrame(collect_tuples(scored_df), columns=["faulty", "score"]).dropna()
    is_faulty = pdf.faulty.astype(bool)
    u_statistic = (
        pdf.score.rank()[is_faulty].sum() - is_faulty.sum() * (is_faulty.sum() + 1) / 2
    )
    return u_statistic / is_faulty.sum() / (~is_faulty).sum()


def scores(spark, data_dir, transform):
    reviews_df = transform(read_table(spark, data_dir, "reviews"))
    history_df = read_table(spark, data_dir, "consumption_history")
    scored_df = score_reviews(reviews_df, history_df, TRAINING_CUTOFF)
    return sorted(collect_tuples(scored_df.select(F.round("score", 9))))


def test_every_holdout_review_gets_a_probability(spark, dataset):
    scored_df = faulty_reading_model(spark, dataset).where(F.col("score").between(0, 1))
    assert_matches_sql(
        scored_df.drop("score"), dataset, f"FROM reviews WHERE {HOLDOUT_FILTER}"
    )
    assert scored_df.distinct().count() == scored_df.drop("score").distinct().count()


def test_holdout_auc_exceeds_rule_based_baseline(spark, realistic_dataset):
    scored_df = faulty_reading_model(spark, realistic_dataset).select("faulty", "score")
    assert compute_roc_auc(scored_df) > compute_roc_auc(
        run_sql(realistic_dataset, BASELINE_SCORE_SQL)
    )


def test_holdout_labels_do_not_leak_into_scores(spark, small_dataset):
    flipped = F.col("faulty") != (F.col("created_at") >= TRAINING_CUTOFF)
    actual = scores(spark, small_dataset, lambda df: df.withColumn("faulty", flipped))
    assert actual == scores(spark, small_dataset, lambda df: df)


def test_single_class_labels_fall_back_to_smoothed_base_rate(spark, small_dataset):
    actual = scores(
        spark, small_dataset, lambda df: df.withColumn("faulty", F.lit(False))
    )
    assert len(set(actual)) == 1 and 0 < actual[0][0] < 0.01
