"""Train the toxicity network from text-level labels (multiple-instance learning).

A text's score is the maximum over its windows, so training uses its top-scoring window: the likely
offending passage of a toxic text, or the hardest negative of a clean one. These are reselected
before each epoch. To bootstrap the first selection, embeddings are initialized from how strongly
each feature is associated with the toxic class.

Near-duplicates are counted once. Otherwise every rare word in a heavily duplicated toxic text would
be learned as toxic.
"""

from dataclasses import dataclass

import numpy as np

from meterlake.llm.common.arrays import (
    counts_to_segment_ids,
    lookup_sorted,
    run_offsets,
)
from meterlake.llm.common.texts import Texts
from meterlake.llm.toxicity.inputs import TokenizedTexts
from meterlake.llm.toxicity.network import Network, Spellings, sigmoid

_MIN_DOCUMENT_FREQUENCY = 3
# Among tens of thousands of features, some occur only in toxic texts by chance.
_PRIOR_LOG_ODDS = -10.0
_EPOCHS = 3
_STEPS_PER_EPOCH = 60
_TOXIC_PER_BATCH = 16
_CLEAN_PER_BATCH = 48
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A network with the sorted vocabularies (`words` and `grams`) of its embedding tables.

    Out-of-vocabulary features share the last row of each table.
    """

    words: np.ndarray
    grams: np.ndarray
    network: Network

    def spell(self, tokenized: TokenizedTexts) -> Spellings:
        """Look up the embedding table rows for the distinct words in `tokenized`."""
        grams, inverse = np.unique(tokenized.grams, return_inverse=True)
        gram_rows = lookup_sorted(self.grams, grams).take(inverse)
        return Spellings(
            lookup_sorted(self.words, tokenized.words),
            gram_rows,
            tokenized.gram_offsets,
        )

    def score(self, texts: Texts) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        tokenized = TokenizedTexts.of(texts)
        scores = np.zeros(len(texts))
        windows, text_ids = tokenized.windows()
        logits = self.network.logits(self.spell(tokenized), windows)
        np.maximum.at(scores, text_ids, sigmoid(logits.astype(np.float64)))
        return scores


def train(texts: Texts, is_toxic: np.ndarray, seed: int) -> ToxicityModel:
    """Fit a model whose scores use the proportion of toxic texts in `texts` as the class prior.

    If either class has no text containing words, the model scores every text as 0.
    """
    rng = np.random.default_rng(seed)
    tokenized = TokenizedTexts.of(texts)
    is_original = tokenized.originals(is_toxic)
    model = _init_model(tokenized, is_original & is_toxic, is_original & ~is_toxic, rng)
    network = model.network
    spellings = model.spell(tokenized)
    windows, text_ids = tokenized.windows()
    windows = windows[:, is_original[text_ids]]
    text_ids = text_ids[is_original[text_ids]]
    last_window_ids = run_offsets(text_ids)[1:] - 1
    labels = is_toxic[text_ids[last_window_ids]]
    if labels.all() or not labels.any():
        network.output[:], network.output_bias[:] = 0, -np.inf
        return model

    gram_priors = network.gram_table[spellings.gram_rows, 0]
    max_gram_priors = np.maximum.reduceat(gram_priors, spellings.gram_offsets[:-1])
    prior_scores = np.append(
        network.word_table[spellings.word_rows, 0] + max_gram_priors, 0
    )
    targets = np.repeat(np.float32([1, 0]), [_TOXIC_PER_BATCH, _CLEAN_PER_BATCH])
    optimiser = _Optimiser(network)
    for epoch in range(_EPOCHS):
        scores = (
            network.logits(spellings, windows)
            if epoch
            else prior_scores[windows].sum(axis=0)
        )
        top_window_ids = np.lexsort((scores, text_ids))[last_window_ids]
        for _ in range(_STEPS_PER_EPOCH):
            toxic_sample = rng.choice(top_window_ids[labels], _TOXIC_PER_BATCH)
            batch = np.append(
                toxic_sample, rng.choice(top_window_ids[~labels], _CLEAN_PER_BATCH)
            )
            optimiser.step(
                network.gradients(spellings, windows[:, batch], targets), 0.5**epoch
            )
    # Correct for the fixed class ratio of the batches, which would otherwise be the class prior.
    odds = labels.sum() / (~labels).sum()
    network.output_bias += np.log(odds * _CLEAN_PER_BATCH / _TOXIC_PER_BATCH)
    return model


def _init_model(
    tokenized: TokenizedTexts,
    is_toxic: np.ndarray,
    is_clean: np.ndarray,
    rng: np.random.Generator,
) -> ToxicityModel:
    pairs = np.sort(
        tokenized.tokens * len(is_toxic)
        + counts_to_segment_ids(np.diff(tokenized.offsets))
    )
    word_ids, text_ids = np.divmod(
        pairs[run_offsets(pairs)[:-1]], max(len(is_toxic), 1)
    )
    word_counts = np.stack(
        [np.bincount(word_ids, mask[text_ids]) for mask in (is_toxic, is_clean)]
    )
    grams, gram_ids = np.unique(tokenized.grams, return_inverse=True)
    grams_per_word = np.diff(tokenized.gram_offsets)
    gram_counts = np.stack(
        [
            np.bincount(gram_ids, np.repeat(counts, grams_per_word))
            for counts in word_counts
        ]
    )

    words, word_priors = _select_frequent_features(tokenized.words, word_counts)
    grams, gram_priors = _select_frequent_features(grams, gram_counts)
    network = Network.initial(np.append(word_priors, 0), np.append(gram_priors, 0), rng)
    return ToxicityModel(words, grams, network)


def _select_frequent_features(
    features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent features and the probability that each indicates toxicity.

    `counts` holds each feature's toxic and clean document frequencies. A toxicity indicator is
    assumed to occur in clean texts a tenth as often as other features do.
    """
    is_frequent = counts.sum(axis=0) >= _MIN_DOCUMENT_FREQUENCY
    clean_fraction = (counts[1].sum() + 1) / (counts.sum() + 2)
    weights = np.log([(1 - clean_fraction / 10) / (1 - clean_fraction), 1 / 10])
    return features[is_frequent], sigmoid(
        _PRIOR_LOG_ODDS + weights @ counts[:, is_frequent]
    )


class _Optimiser:
    """Adam, with plain SGD for the embedding tables to avoid overfitting on rare words."""

    def __init__(self, network: Network):
        self._network = network
        self._steps = 0
        self._moments = {}

    def step(self, grads: Network, lr_scale: float) -> None:
        self._steps += 1
        norm = np.sqrt(sum(np.square(grad).sum() for grad in vars(grads).values()))
        for name, grad in vars(grads).items():
            weights, grad = getattr(self._network, name), grad / max(norm, 1)
            if name.endswith("_table"):
                weights -= lr_scale * _EMBEDDING_LEARNING_RATE * grad
                continue
            exp_avg, exp_avg_sq = self._moments.get(name, (0, 0))
            exp_avg = 0.9 * exp_avg + 0.1 * grad
            exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * grad**2
            self._moments[name] = exp_avg, exp_avg_sq
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8
            weights -= (
                lr_scale * _LEARNING_RATE * exp_avg / (1 - 0.9**self._steps) / denom
            )
