"""Test individual queries against a small synthetic catalog that is built once. Expected results are computed by hand."""

from decimal import Decimal

import pytest
from filmlake.catalog.documents import build_title_documents
from filmlake.catalog.model import Catalog
from tests.support import write_tables

RAW_TABLES = {
    "title_basics": [
        ("t1", "series", "Red Harbor", 1990, 50, "Action,Drama"),
        ("t2", "episode", "Red Harbor II", 1991, 50, "Action,Drama,Crime"),
        ("t3", "movie", "Quiet Field", None, 90, "Drama"),
        ("t4", "movie", "100% Blue", 2000, 90, ""),
        ("t5", "short", "Zero", None, 5, None),
    ],
    "name_basics": [
        ("n1", "Ann Lee", None, "actress,producer", "t1,t9"),
        ("n2", "Bo Lee", None, "actor", "t2"),
        ("n3", "Cy Park", None, "director", None),
        ("n4", "Di Moss", None, "", ""),
    ],
    "title_principals": [
        ("t1", 1, "n1", "actress", "Pilot"),
        ("t1", 2, "n2", "actor", "Cook"),
        ("t1", 3, "n3", "director", None),
        ("t2", 1, "n1", "actress", "Pilot"),
        ("t2", 2, "n2", "actor", "Cook"),
        ("t2", 3, "n2", "actor", "Twin"),
        ("t3", 1, "n9", "composer", None),
        ("t5", 1, "n4", "actress", "Ghost"),
        ("t5", 2, "n1", "actress", "Voice"),
    ],
    "title_crew": [("t1", "n3", None), ("t3", "n3,n9", "n1")],
    "title_ratings": [
        ("t1", Decimal(8), 100),
        ("t2", Decimal(6), 300),
        ("t3", Decimal(5), 100),
    ],
    "title_akas": [
        ("t1", 1, "Rød Havn", "DK"),
        ("t1", 1, "Roter Hafen", "DE"),
        ("t9", None, "Lost", None),
    ],
    "title_episode": [("t2", "t1", 1, 1)],
    "omdb_data": [
        ("t1", None, "p" * 201, "Love and war"),
        ("t9", None, None, "Orphan"),
    ],
    "wi": [
        ("t1", "red", "t"),
        ("t1", "war", "p"),
        ("t1", "love", "p"),
        ("t2", "red", "t"),
        ("t2", "red", "p"),
        ("t2", "war", "p"),
        ("t3", "love", "p"),
        ("t3", "field", "t"),
    ],
}

TITLES = ["titles"]
INDEX = ["word_index"]
CREDITS = ["participates_in_title", "persons"]
RED_TITLES = [("t1", "Red Harbor"), ("t2", "Red Harbor II")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), RAW_TABLES)


def test_documents_list_credits_in_billing_order(spark, folder):
    document = (
        build_title_documents(Catalog(spark, folder)).filter("tconst = 't1'").first()
    )
    billing_order = [
        (credit.ordering, credit.primaryname) for credit in document.credits
    ]
    assert billing_order == [
        (1, "Ann Lee"),
        (2, "Bo Lee"),
        (3, "Cy Park"),
        (None, "Cy Park"),
    ]
    assert (document.genres, [tuple(episode) for episode in document.episodes]) == (
        ["Action", "Drama"],
        [(1, 1, "t2")],
    )
