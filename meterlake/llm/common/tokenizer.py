"""Encode text using a `tokenizers` file, caching the token ids of each distinct word."""

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterlake.llm.common.arrays import counts_to_offsets, concat_ranges
from meterlake.llm.common.storage import open_file
from meterlake.llm.common.texts import Spans, Texts

_SLOT_BITS = 21
_MOST_WORDS = 3 << (_SLOT_BITS - 2)
_MOST_IDS = 1 << 23
_WORDS_AT_ONCE = 1 << 17

# Synthetic text with every kind of word boundary, to detect tokenizers that merge across one.
_TRIAL_TEXT = (
    "It's one of the tests, isn't it?\n\nYes.\n  e.g. a-b 12 345\u00a0 é;x \t(end) \n"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition (a few megabytes) to all workers."""
    with open_file(path) as stream:
        return spark.sparkContext.broadcast(stream.read().decode())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this worker's encoder, whose word cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """A much faster, caching equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    Most tokenizers never merge across the start of whitespace, or of punctuation after a letter.
    Texts are split at those boundaries, and each word's token ids are cached in a fixed-size table
    keyed by its 64-bit hash. If splitting changes the tokenizer's output, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        self._is_mark = np.zeros(256, bool)
        self._is_mark[
            [ord(char) for char in set(string.punctuation) - reserved_chars]
        ] = True
        self._forget()
        probe_text = (
            _TRIAL_TEXT + " ".join(token.content for token in added_tokens) + " x"
        )
        words = self._cut(Texts.of(pa.array([probe_text])))
        per_word_ids, _ = self._ask(words.data, words.starts, words.lengths)
        full_text_ids = self._tokenizer.encode(probe_text, add_special_tokens=False).ids
        self._may_cut = per_word_ids.tolist() == full_text_ids

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and the count per text."""
        if self._may_cut:
            words = self._cut(texts)
            ids, counts = self._recall(words)
            offsets = counts_to_offsets(counts)[words.offsets]
        else:
            ids, counts = self._ask(
                texts.data, texts.offsets[:-1], np.diff(texts.offsets)
            )
            offsets = counts_to_offsets(counts)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _cut(self, texts: Texts) -> Spans:
        data = texts.data
        # Multi-byte whitespace starts with C2, E1, E2 or E3; never split after such a character.
        is_non_space = data > ord(" ")
        is_non_space[1:] &= data[:-1] != 0xC2
        is_non_space[2:] &= (data[:-2] - np.uint8(0xE1)) > 2
        is_letter = ((data | np.uint8(32)) - np.uint8(ord("a"))) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_non_space[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        after_letter = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & is_non_space[1:]) + 1
        )
        is_boundary[after_letter] = self._is_mark[data[after_letter]]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Spans(
            data, bounds[:-1], np.diff(bounds), np.searchsorted(bounds, texts.offsets)
        )

    def _recall(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and the count per word, tokenizing only cache misses."""
        keys = words.hashes() | np.uint64(1)
        ids = [np.zeros(0, np.uint32)]
        counts = np.zeros(len(keys), np.int64)
        for batch_start in range(0, len(keys), _WORDS_AT_ONCE):
            if self._words + _WORDS_AT_ONCE > _MOST_WORDS or self._used > _MOST_IDS:
                self._forget()
            batch = slice(batch_start, batch_start + _WORDS_AT_ONCE)
            slots = self._claim_slots(keys[batch])
            cache_misses = np.flatnonzero(self._entries[slots, 0] < 0)
            new_slots, first_indices = np.unique(slots[cache_misses], return_index=True)
            new_words = batch_start + cache_misses[first_indices]
            self._remember(
                new_slots,
                *self._ask(
                    words.data, words.starts[new_words], words.lengths[new_words]
                )
            )
            starts, counts[batch] = self._entries.take(slots, axis=0).T
            ids.append(self._ids.take(concat_ranges(starts, counts[batch])))
        return np.concatenate(ids), counts

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        """Find or insert each key by linear probing. When keys collide, only one takes the slot."""
        slots = (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending):
            at_free_slot = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[at_free_slot]] = keys[at_free_slot]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def _remember(self, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end + _MOST_IDS // 8)
        self._ids[self._used : end] = ids
        self._entries[slots] = np.column_stack(
            [self._used + counts_to_offsets(counts)[:-1], counts]
        )
        self._words, self._used = self._words + len(slots), end

    def _forget(self) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._entries = np.full((1 << _SLOT_BITS, 2), -1, np.int32)
        self._ids = np.zeros(0, np.uint32)
        self._words = self._used = 0

    def _ask(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize spans of `data` without the cache; return the ids and the count per span."""
        raw_bytes = data.tobytes()
        bounds = zip(starts.tolist(), (starts + lengths).tolist())
        strings = [
            raw_bytes[start:end].decode(errors="replace") for start, end in bounds
        ]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts
