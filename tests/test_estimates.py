"""Compare sketch-based estimates with exact counts."""

import pytest

from filmlake.activity.queries import approx_active_users, approx_top_search_terms
from filmlake.activity.usage import estimate_frequent_terms
from filmlake.catalog.queries import approx_vote_quantiles


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_detects_frequent_term_in_long_tailed_data(spark):
    search_text_expr = "CASE WHEN id % 200 = 0 THEN 'Just Enough' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END"
    calls_df = spark.range(300_000).selectExpr(
        "id AS call_id", "'simple_search' AS func", f"{search_text_expr} AS search_text"
    )
    ((_, term, estimate),) = estimate_frequent_terms(calls_df).collect()
    assert (term, estimate) == ("just enough", pytest.approx(1500, abs=300))
