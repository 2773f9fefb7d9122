import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlake.llm.common.arrays import mix64
from meterlake.llm.language_model import LanguageModel, train_language_model
from meterlake.llm.language_model.hash_arrays import HashArrays
from meterlake.llm.queries import language_model_scores
from tests.llm.support import (
    create_corpus_df,
    generate_words,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_rows, records, collect_tuples


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                token_counts.total(),
                sum(self.discount(context, count) for count in token_counts.values()),
            )
            for context, token_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = ["start"] * (self.order - 1) + split_words(text) + ["end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, token):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        lower_order_prob = (
            self.probability(context[1:], token) if context else uniform_prob
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context][token],
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total


def _generate_zipfian_text(seed, num_words):
    vocabulary = generate_words("vocabulary", 3000)
    weights = [rank**-1.3 for rank in range(1, 3001)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=num_words))


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_kneser_ney_model(spark, tmp_path, order):
    short_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
    train_rows = short_rows + [
        (200 + n, _generate_zipfian_text(n, 300).title()) for n in range(40)
    ]
    eval_rows = (
        train_rows
        + make_edge_case_rows()
        + [(300, _generate_zipfian_text("unseen", 500))]
    )
    train_language_model(
        create_corpus_df(spark, train_rows), str(tmp_path), order, bucket_records=1000
    )
    model = LanguageModel.load(str(tmp_path))

    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    counts = Counter(
        ngram[-1] for _, text in train_rows for ngram in reference.grams(text)
    )
    context = reference.grams(train_rows[-1][1])[5][:-1]
    assert sum(
        reference.probability(context, t) for t in [*counts, "unknown"]
    ) == pytest.approx(1)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    actual = collect_tuples(
        create_corpus_df(spark, eval_rows).select("text", model.scores("text"))
    )
    assert len(actual) == len(eval_rows)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text, scores in actual:
        ngrams = reference.grams(text)
        score = sum(
            math.log10(reference.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        base_score = sum(
            math.log10((counts[ngram[-1]] + 0.5) / smoothed_total) for ngram in ngrams
        )
        assert scores == pytest.approx(
            {
                "n_tokens": len(ngrams),
                "n_known": sum(ngram[-1] in counts for ngram in ngrams),
                "base_score": base_score,
                "score": score,
                "perplexity": 10 ** (-score / len(ngrams)),
            },
            rel=1e-9,
        )


@pytest.mark.parametrize("entries", [1, 7, 5000])
def test_hash_arrays_return_stored_values_and_zeros_for_missing_keys(tmp_path, entries):
    keys = np.sort(mix64(np.arange(2 * entries)))
    table = HashArrays(str(tmp_path), 0, 2, 4)
    values = np.arange(1, entries + 1)
    table.write_shard(keys[::2], values, values % 3 << 40)
    assert table.lookup(keys[::2]).tolist() == [
        [n, n % 3 << 40] for n in values.tolist()
    ]
    assert not table.lookup(keys[1::2]).any()


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = train_language_model(create_corpus_df(spark, []), str(tmp_path))
    scores_df = create_corpus_df(spark, [(1, "some words")]).select(
        model.scores("text").alias("scores")
    )
    assert_rows(scores_df.select("scores.*"), (3, 0, 0.0, 0.0, 1.0))


def test_held_out_likelihood_exceeds_unigram_baseline(spark, realistic_dataset):
    held_out = records(
        language_model_scores(spark, realistic_dataset).where("held_out")
    )
    assert (
        0
        > sum(row["score"] for row in held_out)
        > sum(row["base_score"] for row in held_out)
    )
