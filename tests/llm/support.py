"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from meterlake.session import literal_frame
from tests.support import assert_rows, connect, collect_tuples

DOCUMENT_COLUMNS = "doc_id BIGINT, text STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block bucket component_id count digest document epoch fingerprint ids key kept
    partition place rows score serial shard size start target tokens turn weight winner""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ßa ño".split()


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(generate_words(seed, num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's 12,345.6!  Two  spaces,\n\n\tno-break\u00a0 space, 漢字 and 😀; NUL\0 <|endoftext|> end. ",
    "z" * 5_000,
    generate_text("very long", 90_000),
]


def make_edge_case_rows():
    """Return rows covering edge-case texts, a duplicate row, an ID with two texts and a null ID."""
    rows = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=-2)]
    duplicate = (100, generate_text("twice", 30))
    return [
        *rows,
        duplicate,
        duplicate,
        (101, generate_text(1, 40)),
        (101, generate_text(2, 25)),
        (None, generate_text(3, 20)),
    ]


def create_corpus_df(spark, rows, schema=DOCUMENT_COLUMNS):
    """Create a DataFrame from tuples, adding columns that collide with internal column names."""
    names = [column.split()[0] for column in schema.split(", ")]
    df = literal_frame(spark, (dict(zip(names, row)) for row in rows), schema)
    return df.coalesce(3).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )


def split_words(text):
    """Split text on ASCII whitespace into byte strings, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def assert_matches_sql(actual_df, documents_df, sql):
    """Assert that `actual_df` matches the result of `sql` on `documents_df`, ignoring row order."""
    with connect() as connection:
        connection.register("documents", documents_df.toArrow())
        expected = connection.sql(sql).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, *collect_tuples(expected))
