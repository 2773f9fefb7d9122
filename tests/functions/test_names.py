import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.functions.names import metastore_name, path_segment, quoted


def test_simple_names_are_not_escaped():
    assert path_segment("3000171_run-1.a") == "3000171_run-1.a"
    assert metastore_name("Promedio_6m") == "promedio_6m"


@given(
    st.text(min_size=1) | st.sampled_from(["..", ".", "../x", "_x", "a/b", "*", "~2f~"])
)
def test_path_segment_is_single_visible_directory_and_round_trips(name):
    segment = path_segment(name)
    assert re.fullmatch(r"[A-Za-z0-9~-][A-Za-z0-9~_.-]*", segment)
    assert (
        re.sub(r"~([0-9a-f]+)~", lambda match: chr(int(match[1], 16)), segment) == name
    )


def test_path_segment_rejects_empty_name():
    with pytest.raises(ValueError):
        path_segment("")


@given(st.text())
def test_metastore_name_contains_only_word_characters(name):
    assert re.fullmatch(r"[a-z0-9_]*", metastore_name(name))


def test_quoted_handles_backticks_and_dots():
    assert quoted("a.b", "c`d") == "`a.b`.`c``d`"


def test_metastore_names_do_not_collide():
    fragments = ["", "a", "_", "x", " ", "_x20_", "_x_"]
    names = {"".join(parts) for parts in product(fragments, repeat=3)}
    assert (
        len({metastore_name(*pair) for pair in product(names, repeat=2)})
        == len(names) ** 2
    )
