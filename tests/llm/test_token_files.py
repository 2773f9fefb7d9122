import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm.common.tokenizer import tokenizer_file
from meterlake.llm.queries import token_file_contents
from meterlake.llm.token_files import coding, read_token_files, write_token_files
from meterlake.llm.token_files.frames import read_frames
from meterlake.sources.files import read_table
from tests.llm.support import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_rows, records, collect_tuples

TOKENIZER = tokenizer_file("word_bpe_49k.json")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65535, 65536, 2**24]) | st.integers(0, 2**32 - 1)
    )
)
def test_integer_encoding_round_trips_with_minimal_bytes(values):
    control, data = coding.encode(np.array(values, np.uint32))
    assert len(control) == -(-len(values) // 4)
    assert len(data) == sum(max(1, -(-value.bit_length() // 8)) for value in values)
    assert coding.decode(control, data, len(values)).tolist() == values


def test_token_files_round_trip_in_document_order(spark, tmp_path, tiny_groups):
    rows = make_edge_case_rows() + [(500 - n, generate_text(n, n)) for n in range(60)]
    write_token_files(create_corpus_df(spark, rows), str(tmp_path), TOKENIZER, end_id=2)
    actual = records(read_token_files(spark, str(tmp_path)).orderBy("start"))

    reference = Tokenizer.from_file(TOKENIZER)
    expected = Counter(
        (doc_id, (*reference.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    )
    assert (
        Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4"))) for r in actual)
        == expected
    )
    sorted_ids = [*sorted(doc_id for doc_id, _ in rows if doc_id is not None), None]
    assert [row["doc_id"] for row in actual] == sorted_ids
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(r["n_tokens"] for r in actual[:-1]),
    ]

    files = sorted((tmp_path / "tokens").glob("*.bin"))
    frames = list(
        read_frames(io.BytesIO(b"".join(file.read_bytes() for file in files)))
    )
    assert len(files) > 1
    assert [
        doc_id for frame in frames for doc_id in frame.doc_ids.to_pylist()
    ] == sorted_ids
    frequencies = np.bincount(np.concatenate([frame.ranks for frame in frames]))
    assert (np.diff(frequencies) <= 0).all()

    # Simulate corruption by dropping the file's last byte.
    with pytest.raises(ValueError):
        list(read_frames(io.BytesIO(files[0].read_bytes()[:-1])))


def test_empty_corpus_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    write_token_files(create_corpus_df(spark, []), str(tmp_path), TOKENIZER, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            create_corpus_df(spark, [(1, "text")]), str(tmp_path), TOKENIZER, end_id=2
        )


def test_token_file_contents_match_reference_checksums(spark, small_dataset):
    reference = Tokenizer.from_file(TOKENIZER)
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(
        collect_tuples(read_table(spark, small_dataset, "documents"))
    ):
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(token_file_contents(spark, small_dataset), *expected)
