import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.llm.mixing import mix_sources
from meterlake.llm.mixing.splitting import hypergeometric, split_quotas
from meterlake.llm.queries import training_mix
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_final_plan, create_df, records, collect_tuples


def _rows():
    sources = ["hot", "hot", "Zed", "é", None, "b", "hot", "c"]
    regular_rows = [
        (200 + n, generate_text(n, 5 + n * 7 % 90), sources[n % 8]) for n in range(400)
    ]
    return [
        *regular_rows,
        *((*row, "odd") for row in make_edge_case_rows()),
        (900, None, "wordless"),
    ]


def _compute_redistributed_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            budget -= targets[name]
            del weights[name]


def test_sources_meet_redistributed_targets_with_whole_documents(spark):
    documents_df = create_corpus_df(spark, _rows())
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in _rows():
        source_sizes[source] += len(split_words(text))
    targets = _compute_redistributed_targets(source_sizes)
    mix = training_mix(documents_df)

    report = records(mix.report())
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in _rows())
    assert Counter((row["doc_id"], row["size"]) for row in report) == expected
    for row in report:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        max_doc_size = max(row["size"] for row in report if row["source"] == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2

    mixed_df, word_counts = mix.rows(), Counter()
    assert mixed_df.dtypes == documents_df.dtypes
    for row in records(mixed_df):
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts == sampled_sizes
    assert not any(
        name in get_final_plan(mixed_df) for name in ("Python", "Pandas", "Arrow")
    )


def test_shards_are_balanced_and_independent_of_input_partitioning(spark, request):
    documents_df = create_corpus_df(spark, _rows()[:400])

    def collect_sharded_rows(df):
        weight = F.when(F.col("source") != "b", 1)
        mix = mix_sources(df, weight, scale=0.8, block_words=100, shard_words=800)
        return collect_tuples(
            mix.rows().select(F.spark_partition_id(), "doc_id", "source", "text")
        )

    baseline = collect_sharded_rows(documents_df)
    word_counts = Counter()
    request.getfixturevalue("tiny_groups")
    assert collect_sharded_rows(documents_df.repartition(5)) == baseline
    assert {source for _, _, source, _ in baseline} == {"hot", "Zed", "é", "c"}
    for shard, _, _, text in baseline:
        word_counts[shard] += len(split_words(text))
    assert len(word_counts) == 20 and max(word_counts.values()) < 2 * min(
        word_counts.values()
    )


def test_split_quotas_assigns_each_block_once_to_balanced_shards(spark):
    quotas = {0: 700, 1: 1, 2: 0, 3: 299}
    splits = records(
        split_quotas(
            create_df(spark, "urn BIGINT, quota BIGINT", *quotas.items()), 77, 1
        )
    )
    blocks = [(s["urn"], s["first"] + n) for s in splits for n in range(s["quota"])]
    assert sorted(blocks) == [
        (urn, n) for urn, quota in quotas.items() for n in range(quota)
    ]
    shard_sizes = Counter(s["shard"] for s in splits for _ in range(s["quota"]))
    assert set(shard_sizes) == set(range(77)) and set(shard_sizes.values()) == {12, 13}


def test_draws_follow_hypergeometric_distribution(spark):
    successes, population, draws = (F.lit(n).cast("long") for n in (7, 12, 8))
    counts_df = (
        spark.range(20_000)
        .groupBy(hypergeometric(successes, population, draws, F.col("id")))
        .count()
    )
    expected = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: n / 20_000 for k, n in collect_tuples(counts_df)} == pytest.approx(
        expected, abs=0.01
    )


def test_empty_corpus_returns_empty_mix(spark):
    mix = training_mix(create_corpus_df(spark, []))
    assert mix.report().count() == mix.rows().count() == 0
