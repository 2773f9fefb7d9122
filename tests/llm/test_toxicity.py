"""Toxicity model tests. Synthetic words starting with "grunk" stand in for offensive words."""

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.common.texts import Texts
from meterlake.llm.queries import toxicity_scores
from meterlake.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from meterlake.llm.toxicity.inputs import (
    PADDING,
    WINDOW_STRIDE,
    WINDOW_WORDS,
    TokenizedTexts,
)
from meterlake.llm.toxicity.network import Network, Spellings
from meterlake.llm.toxicity.training import train
from meterlake.sources.files import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_tuples

LABELS = "doc_id BIGINT, toxic INT"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = vars(Network.initial(np.zeros(4), np.zeros(6), rng))
    network = Network(
        **{name: rng.normal(0, 0.4, value.shape) for name, value in params.items()}
    )
    spellings = Spellings(
        *map(np.array, ([0, 3, 3, 1], [0, 1, 2, 2, 3, 5], [0, 2, 4, 5, 6]))
    )
    windows = np.array(
        [[0, 1, 3], [1, 1, PADDING], [3, 0, PADDING], [0, PADDING, PADDING]]
    )
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, delta):
        perturbed = Network(**vars(network) | {name: getattr(network, name) + delta})
        logits = perturbed.logits(spellings, windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in vars(network.gradients(spellings, windows, labels)).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        finite_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(
            finite_diff, rel=1e-5, abs=0
        ), name


@pytest.mark.parametrize("length", [0, 1, 64, 65, 112, 113, 1000])
def test_windows_overlap_and_cover_all_words(length):
    tokenized = TokenizedTexts.of(
        Texts.of(pa.array([" ".join(f"w{n}" for n in range(length))]))
    )
    windows = [set(window) for window in tokenized.windows()[0].T.tolist()]
    for start in range(length):
        phrase = set(
            tokenized.tokens[start : start + WINDOW_WORDS - WINDOW_STRIDE].tolist()
        )
        assert any(phrase <= window for window in windows)


def test_detects_unseen_variants_at_end_of_long_text_and_keeps_edge_case_rows(spark):
    def make_text(n):
        offensive = (
            f"{generate_text(n, n % 90)} grunk{n} {generate_text(-n, 9)} Grunk{n}x!"
        )
        return offensive if n % 4 == 0 else generate_text(n, 70)

    train_df = create_corpus_df(
        spark,
        [*((n, make_text(n)) for n in range(200, 440)), *make_edge_case_rows()[:4]],
    )
    edge_case_labels = [(None, 1), (201, None), (200, 0), (-2, 1), (999, 1)]
    labels_df = create_corpus_df(
        spark,
        [*((n, int(n % 4 == 0)) for n in range(200, 440)), *edge_case_labels],
        LABELS,
    )
    model = fit_toxicity(train_df, labels_df)

    toxic_rows = [
        (7, f"{EDGE_CASE_TEXTS[-1]} grunkish ba GRUNKER"),
        (8, "grunkle, grunky"),
    ]
    documents_df = create_corpus_df(spark, [*make_edge_case_rows(), *toxic_rows])
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), *make_edge_case_rows())
    assert_rows(
        documents_df.where("doc_id <= 0").select(toxicity_score(model, "text")),
        *[(0.0,)] * 3,
    )


def test_benign_word_in_toxic_near_duplicates_is_not_flagged():
    clean = [generate_text(n, 60) for n in range(300)]
    toxic = [
        f"{generate_text(n, 30)} grunk {generate_text(-n, 20)} grunk"
        for n in range(300, 340)
    ]
    near_duplicates = [
        f"{generate_text('copied', 25)} quince grunk quince {generate_text(n, 2)}"
        for n in range(30)
    ]
    texts = Texts.of(pa.array(clean + toxic + near_duplicates))
    model = train(texts, np.arange(len(texts)) >= len(clean), seed=0)
    probes = [
        f"{generate_text('probe', 30)} {word} ba {word}" for word in ("quince", "grunk")
    ]
    benign_score, toxic_score = model.score(Texts.of(pa.array(probes)))
    assert benign_score < 0.5 < toxic_score


def test_subword_ngrams_are_independent_of_neighboring_words():
    def get_ngrams(text):
        tokenized = TokenizedTexts.of(Texts.of(pa.array([text])))
        ngrams = np.split(tokenized.grams, tokenized.gram_offsets[1:-1])
        return [ngrams[token].tolist() for token in tokenized.tokens]

    words = ["a", "grünkle", "grünky", "grünta", "x" * 40]
    ngrams_in_context = get_ngrams(" ".join(words))
    assert ngrams_in_context == [get_ngrams(word)[0] for word in words]
    assert int.from_bytes("\0grünkl".encode(), "little") in ngrams_in_context[1]


def test_scores_match_base_rate_when_words_are_uninformative():
    texts = Texts.of(pa.array(["only"] * 400))
    low_rate_model, high_rate_model = (
        train(texts, np.arange(400) % step == 0, seed=0) for step in (19, 3)
    )
    probe = Texts.of(pa.array(["only"]))
    assert low_rate_model.score(probe)[0] == pytest.approx(1 / 19, abs=0.03)
    assert high_rate_model.score(probe)[0] == pytest.approx(1 / 3, abs=0.1)


def test_deduplication_keeps_near_duplicate_with_different_label():
    text = generate_text(1, 40)
    tokenized = TokenizedTexts.of(
        Texts.of(pa.array([text, f"{text} ba", f"{text} grunk", "ba de", ""]))
    )
    is_toxic = np.array([False, False, True, False, False])
    assert tokenized.originals(is_toxic).tolist() == [True, False, True, True, True]


def test_model_trained_on_single_class_scores_zero(spark):
    documents_df = create_corpus_df(spark, [(1, "one text"), (2, "another")])
    model = fit_toxicity(documents_df, create_corpus_df(spark, [(1, 1)], LABELS))
    assert_rows(documents_df.select(toxicity_score(model, "text")), (0.0,), (0.0,))


def test_holdout_recall_and_false_positive_rate_meet_thresholds(
    spark, realistic_dataset
):
    scores_df = toxicity_scores(spark, realistic_dataset).where("held_out")
    labeled_df = scores_df.join(
        read_table(spark, realistic_dataset, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_tuples(labeled_df.select("predicted", "toxic"))
    ).T
    assert predicted[toxic == 1].mean() > 0.75 and predicted[toxic == 0].mean() < 0.02
