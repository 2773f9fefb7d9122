import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm.common import tokenizer
from meterlake.llm.common.texts import Texts
from tests.llm.support import generate_text, split_words

_CHARACTERS = "aZé1 .,'!|<>\n\t\r\0\x1c\x85\xa0 　́Σ漢"
_FRAGMENTS = [*_CHARACTERS, "'s", "the", "<|endoftext|>"]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join), max_size=4
)


def _make_texts(strings):
    return Texts.of(pa.array(["skipped", *strings])[1:])


def _read_tokenizer_definition(name):
    with open(tokenizer.tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def _assert_encoding_matches_library(reference, encoder, strings):
    expected = [
        reference.encode(text, add_special_tokens=False).ids + [7] for text in strings
    ]
    ids, counts = encoder.encode(_make_texts(strings), end_id=7)
    assert counts.tolist() == [len(text_ids) for text_ids in expected]
    assert ids.tolist() == sum(expected, [])


@settings(deadline=None)
@given(_TEXTS)
def test_splits_words_and_hashes_match_only_for_equal_words(strings):
    words = _make_texts(strings).lower().words()
    expected = [split_words(text) for text in strings]
    flat = sum(expected, [])
    assert np.diff(words.offsets).tolist() == [
        len(text_words) for text_words in expected
    ]
    assert [
        words.data[s : s + n].tobytes() for s, n in zip(words.starts, words.lengths)
    ] == flat
    hashes = words.hashes().tolist()
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


def test_slices_cover_all_texts_including_oversized_ones():
    strings = ["ab", "", "c" * 50, "d", "", "", "ef"]
    parts = [
        part.to_arrow().to_pylist()
        for _, part in _make_texts(strings).slices(4, max_texts=2)
    ]
    assert sum(parts, []) == [text.encode() for text in strings]
    assert max(map(len, parts)) == 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    reference = Tokenizer.from_str(_read_tokenizer_definition(name))
    encoder = tokenizer.Encoder(_read_tokenizer_definition(name))

    @settings(deadline=None, max_examples=300)
    @given(_TEXTS)
    def check(strings):
        _assert_encoding_matches_library(reference, encoder, strings)

    check()


def test_word_cache_resets_when_full(monkeypatch):
    for name, value in {
        "_SLOT_BITS": 8,
        "_MOST_WORDS": 192,
        "_WORDS_AT_ONCE": 64,
    }.items():
        monkeypatch.setattr(tokenizer, name, value)
    definition = _read_tokenizer_definition("byte_bpe_50k.json")
    strings = [generate_text(seed, 700) for seed in range(3)]
    _assert_encoding_matches_library(
        Tokenizer.from_str(definition), tokenizer.Encoder(definition), strings
    )


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(_read_tokenizer_definition("byte_bpe_50k.json"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(config)
    strings = ["one, two.\nthree", ""]
    _assert_encoding_matches_library(
        Tokenizer.from_str(definition), tokenizer.Encoder(definition), strings
    )
