"""Test retries of tasks that fail after completing their work, including file writes."""

import pytest
from pyspark import TaskContext

from meterlake.llm import queries
from tests.support import assert_rows, collect_tuples


def _patch_to_fail_once(map_in_arrow):
    def patched(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    return patched


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.token_file_contents,
        queries.language_model_scores,
        queries.repeated_passages,
    ],
)
def test_result_is_unchanged_when_every_python_task_is_retried(
    spark, small_dataset, monkeypatch, query
):
    baseline_df = query(spark, small_dataset)
    expected = collect_tuples(baseline_df)
    df_class = type(baseline_df)
    monkeypatch.setattr(
        df_class, "mapInArrow", _patch_to_fail_once(df_class.mapInArrow)
    )
    assert_rows(query(spark, small_dataset), *expected)
