from meterlake.plans.operations.control import list_loads
from meterlake.warehouse.schemas import CONTROL_COLUMNS
from tests.support import create_df, collect_tuples


def test_list_loads_sorts_by_run_order_with_nulls_first(spark):
    loads = [
        (1, "a", 20),
        (2, "a", None),
        (3, "b", 5),
        (5, "a", 10),
        (4, "a", 10),
        (6, None, None),
    ]
    rows = [
        (n, "c", "s", "t", "type", "q", job, n % 2 == 0, order)
        for n, job, order in loads
    ]
    control_df = create_df(spark, CONTROL_COLUMNS, *rows)
    for job, ids in {None: [2, 6, 3, 4, 5, 1], "a": [2, 4, 5, 1]}.items():
        assert [row[:2] for row in collect_tuples(list_loads(control_df, job))] == list(
            enumerate(ids, start=1)
        )
