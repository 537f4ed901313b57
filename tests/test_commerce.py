import pytest

from filmlake.commerce import categories, documents, queries
from filmlake.sources.store import Store
from tests.support import assert_same_rows, make_df

REQUESTS_SCHEMA = "request_id bigint, method string, category_id bigint, name string, description string"


def test_requests_apply_incrementally_to_stored_categories(spark):
    batches = [
        [
            (1, "create", None, "Tea", "leaves"),
            (2, "create", None, "Salt", None),
            (3, "create", None, "Jam", None),
        ],
        [
            (4, "update", 1, "Coffee", None),
            (5, "update", 9, "Nobody", None),
            (6, "create", 2, "Taken", None),
            (7, "delete", 3, None, None),
            (8, "delete", 3, None, None),
            (9, "create", None, "Honey", None),
        ],
    ]
    store = Store(spark)
    for batch in batches:
        with store.transaction() as tx:
            categories.apply_category_requests(
                tx, make_df(spark, batch, REQUESTS_SCHEMA)
            )
            categories.add_categories(tx, make_df(spark, batch, REQUESTS_SCHEMA))
    snapshot = store.snapshot()
    expected = [(1, "Coffee", None, 4), (2, "Salt", None, 2), (3, "Honey", None, 9)]
    assert_same_rows(categories.read_stored_categories(snapshot), expected)
    assert_same_rows(
        categories.read_stored_categories(snapshot, [2, -1]), [(2, "Salt", None, 2)]
    )
    outcomes_df = snapshot.read("category_outcomes").select("request_id", "succeeded")
    assert_same_rows(
        outcomes_df, [(4, True), (5, False), (6, False), (7, True), (8, False)]
    )
