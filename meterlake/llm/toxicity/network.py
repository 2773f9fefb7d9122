"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Each input is a word embedding concatenated with the word's max-pooled character n-gram embeddings.
Arrays are laid out as [step, direction, feature, window], so that one matrix multiplication
advances both directions for a whole batch of windows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from meterlake.llm.common.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from meterlake.llm.toxicity.inputs import PADDING

EMBEDDING_DIM = 8
_HIDDEN_DIM = 16
_INITIAL_GAIN = 4
_WINDOW_BATCH_SIZE = 384


class Spellings(NamedTuple):
    """Row indices into the word and n-gram embedding tables for a set of distinct words."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def select(self, word_ids: np.ndarray) -> "Spellings":
        """Return the subset for `word_ids`."""
        starts = self.gram_offsets[word_ids]
        counts = self.gram_offsets[word_ids + 1] - starts
        gram_rows = self.gram_rows[concat_ranges(starts, counts)]
        return Spellings(self.word_rows[word_ids], gram_rows, counts_to_offsets(counts))


@dataclass
class Network:
    """Network weights or their gradients. Gates are ordered as update, reset, candidate."""

    word_table: np.ndarray
    gram_table: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, word_priors: np.ndarray, gram_priors: np.ndarray, rng: np.random.Generator
    ) -> Self:
        """Initialize random weights, given a toxicity prior in [0, 1] for each word and n-gram.

        The priors become the first embedding dimension. One hidden unit per direction is initialized
        to track them and drive the attention, so that pooling does not dilute a single toxic word.
        """

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        network = cls(
            word_table=sample_normal(0.01, len(word_priors), EMBEDDING_DIM),
            gram_table=sample_normal(0.01, len(gram_priors), EMBEDDING_DIM),
            from_input=sample_normal(0.2, 2, 3 * _HIDDEN_DIM, 2 * EMBEDDING_DIM),
            from_state=sample_normal(0.1, 2, 3 * _HIDDEN_DIM, _HIDDEN_DIM),
            gate_bias=sample_normal(0, 2, 3 * _HIDDEN_DIM, 1),
            query=sample_normal(0.1, 2 * _HIDDEN_DIM),
            output=sample_normal(0.1, 2 * _HIDDEN_DIM),
            output_bias=sample_normal(0, 1) - _INITIAL_GAIN / 2,
        )
        network.word_table[:, 0], network.gram_table[:, 0] = word_priors, gram_priors
        network.from_input[:, -_HIDDEN_DIM, ::EMBEDDING_DIM] = network.gate_bias[
            :, 0
        ] = 1
        network.query[::_HIDDEN_DIM] = network.output[::_HIDDEN_DIM] = _INITIAL_GAIN
        return network

    def logits(self, spellings: Spellings, windows: np.ndarray) -> np.ndarray:
        """Return the toxicity logit for each window, given as a column of token ids."""
        embeddings = self._embed(spellings)
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, windows.shape[1], _WINDOW_BATCH_SIZE), 1
        )
        return np.concatenate(
            [self._pool(self._read(embeddings, b), b)[0] for b in batches]
        )

    def gradients(
        self, spellings: Spellings, windows: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute gradients of the windows' mean cross-entropy by backpropagation through time."""
        is_word = windows != PADDING
        windows = windows.copy()
        word_ids, windows[is_word] = np.unique(windows[is_word], return_inverse=True)
        spellings, tape = spellings.select(word_ids), []
        embeddings = self._embed(spellings)
        states = self._read(embeddings, windows, tape.append)
        logits, attention, token_logits = self._pool(states, windows)

        grads = type(self)(
            **{name: np.zeros_like(value) for name, value in vars(self).items()}
        )
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_token_logits = attention * d_logits
        d_attn_scores = d_token_logits * (token_logits - (logits - self.output_bias))
        grads.output_bias += d_logits.sum()
        grads.output += np.einsum("tfw,tw->f", states, d_token_logits)
        grads.query += np.einsum("tfw,tw->f", states, d_attn_scores)
        d_states = self.output[:, None] * d_token_logits[:, None]
        d_states += self.query[:, None] * d_attn_scores[:, None]
        d_inputs = self._read_backwards(d_states, tape, grads)

        d_embeddings = np.zeros_like(embeddings)
        np.add.at(d_embeddings, windows, d_inputs.swapaxes(1, 2))
        np.add.at(
            grads.word_table, spellings.word_rows, d_embeddings[:-1, :EMBEDDING_DIM]
        )
        gram_word_ids = counts_to_segment_ids(np.diff(spellings.gram_offsets))
        is_maximum = (
            self.gram_table[spellings.gram_rows]
            == embeddings[gram_word_ids, EMBEDDING_DIM:]
        )
        tie_counts = np.add.reduceat(
            is_maximum, spellings.gram_offsets[:-1], dtype=embeddings.dtype
        )
        d_maxima = d_embeddings[:-1, EMBEDDING_DIM:] / tie_counts
        np.add.at(
            grads.gram_table, spellings.gram_rows, is_maximum * d_maxima[gram_word_ids]
        )
        return grads

    def _embed(self, spellings: Spellings) -> np.ndarray:
        """Return one embedding row per word, plus a final row of zeros for padding."""
        embeddings = np.zeros(
            (len(spellings.word_rows) + 1, 2 * EMBEDDING_DIM), self.word_table.dtype
        )
        embeddings[:-1, :EMBEDDING_DIM] = self.word_table.take(
            spellings.word_rows, axis=0
        )
        for dim, values in enumerate(self.gram_table.T, start=EMBEDDING_DIM):
            gram_values = values[spellings.gram_rows]
            embeddings[:-1, dim] = np.maximum.reduceat(
                gram_values, spellings.gram_offsets[:-1]
            )
        return embeddings

    def _read(
        self,
        embeddings: np.ndarray,
        windows: np.ndarray,
        record_step: Callable | None = None,
    ) -> np.ndarray:
        """Run the GRU and return the hidden states of both directions as [step, feature, window]."""
        inputs = embeddings.take(
            np.stack([windows, windows[::-1]], axis=1), axis=0
        ).swapaxes(2, 3)
        states = np.empty(
            (len(windows), 2 * _HIDDEN_DIM, windows.shape[1]), embeddings.dtype
        )
        state = np.zeros((2, _HIDDEN_DIM, windows.shape[1]), embeddings.dtype)
        for step, x in enumerate(inputs):
            x_proj = self.from_input @ x + self.gate_bias
            h_proj = self.from_state @ state
            gates = sigmoid(x_proj[:, :-_HIDDEN_DIM] + h_proj[:, :-_HIDDEN_DIM])
            update = gates[:, :_HIDDEN_DIM]
            reset = gates[:, _HIDDEN_DIM:]
            h_proj_cand = h_proj[:, -_HIDDEN_DIM:]
            candidate = np.tanh(x_proj[:, -_HIDDEN_DIM:] + reset * h_proj_cand)
            if record_step:
                record_step((x, state, update, reset, h_proj_cand, candidate))
            state = state + update * (candidate - state)
            states[step, :_HIDDEN_DIM], states[-1 - step, _HIDDEN_DIM:] = state
        return states

    def _read_backwards(
        self, d_states: np.ndarray, tape: list, grads: Self
    ) -> np.ndarray:
        """Accumulate the GRU weight gradients into `grads` and return the input gradients."""
        d_steps = np.stack(
            [d_states[:, :_HIDDEN_DIM], d_states[::-1, _HIDDEN_DIM:]], axis=1
        )
        d_inputs = np.empty(
            (len(tape), 2, 2 * EMBEDDING_DIM, d_states.shape[2]), d_states.dtype
        )
        d_state = 0
        for step in reversed(range(len(tape))):
            x, state, update, reset, h_proj_cand, candidate = tape[step]
            d_state = d_state + d_steps[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * h_proj_cand * reset * (1 - reset)
            d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            grads.from_input += d_x_proj @ x.swapaxes(1, 2)
            grads.from_state += d_h_proj @ state.swapaxes(1, 2)
            grads.gate_bias += d_x_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = self.from_input.swapaxes(1, 2) @ d_x_proj
            d_state = d_state * (1 - update) + self.from_state.swapaxes(1, 2) @ d_h_proj
        return d_inputs[:, 0] + d_inputs[::-1, 1]

    def _pool(self, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply attention pooling and return window logits, attention weights and token logits."""
        attn_scores = np.where(windows == PADDING, -np.inf, self.query @ states)
        attention = np.exp(attn_scores - attn_scores.max(axis=0))
        attention /= attention.sum(axis=0)
        token_logits = self.output @ states
        return (
            (attention * token_logits).sum(axis=0) + self.output_bias,
            attention,
            token_logits,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
