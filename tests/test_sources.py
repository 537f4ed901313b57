from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from filmlake.operators.combining import filter_to_batch_range
from filmlake.sources.dumps import read_dump, write_dump
from filmlake.sources.ledger import allocate_ids, filter_unprocessed
from filmlake.sources.scratch import materialize, get_checkpoint_dir
from filmlake.sources.store import Store
from tests.awkward import TEXTS
from tests.support import assert_same_rows, get_executed_plan, make_df

SCHEMA = "id bigint, name string"


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as tx:
        tx.replace("people", make_df(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    return store


def test_aborted_transaction_commits_nothing(spark, store):
    with pytest.raises(KeyboardInterrupt), store.transaction() as tx:
        tx.replace_all(
            {
                "people": make_df(spark, [], SCHEMA),
                "pets": make_df(spark, [(1, "x")], SCHEMA),
            }
        )
        assert tx.read("people").count() == 0
        raise KeyboardInterrupt
    assert list(store.snapshot()) == ["people"]
    assert store.read("people").count() == 3


def test_snapshot_is_isolated_from_later_commits(spark, store):
    snapshot = store.snapshot()
    with store.transaction() as tx:
        tx.append("people", make_df(spark, [("d", 4)], "name string, id int"))
    assert snapshot.read("people").count() == 3
    assert_same_rows(store.read("people"), [(1, "a"), (2, "b"), (3, "c"), (4, "d")])


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_tx:
        slow_tx.replace("people", make_df(spark, [(9, "slow")], SCHEMA))
        with store.transaction() as fast_tx:
            fast_tx.replace("people", make_df(spark, [(9, "fast")], SCHEMA))
    assert_same_rows(store.read("people"), [(9, "fast")])


def test_upsert_inserts_updates_and_deletes(spark, store):
    steps = [
        ([(1, None), (4, "d")], [2, 4], [(1, None), (3, "c"), (4, "d")]),
        ([(2, "back")], [1], [(2, "back"), (3, "c"), (4, "d")]),
        ([(3, "z")], [], [(2, "back"), (3, "z"), (4, "d")]),
    ]
    for rows, deleted_ids, expected in steps:
        with store.transaction() as tx:
            tx.upsert(
                "people",
                make_df(spark, rows, SCHEMA),
                ["id"],
                make_df(spark, [(i,) for i in deleted_ids], "id bigint"),
            )
        assert_same_rows(store.read("people"), expected)
        assert_same_rows(spark.read.parquet(*store.snapshot().paths()), expected)


def test_upsert_does_not_rewrite_files_without_matching_keys(spark, store):
    original_files = set(store.read("people").inputFiles())
    with store.transaction() as tx:
        tx.append("people", make_df(spark, [(4, "d")], SCHEMA))
        tx.upsert("people", make_df(spark, [(4, "new")], SCHEMA), ["id"])
    assert original_files < set(store.read("people").inputFiles())
    assert_same_rows(store.read("people"), [(1, "a"), (2, "b"), (3, "c"), (4, "new")])


@pytest.mark.parametrize("last_gone", [0, 2, 3])
def test_replace_without_deletes_and_returns_flagged_rows(spark, store, last_gone):
    rows = [(1, "a"), (2, "b"), (3, "c")]
    with store.transaction() as tx:
        deleted_df = tx.replace_without(
            "people",
            tx.read("people").selectExpr("*", f"id <= {last_gone} AS gone"),
            "gone",
        )
        tx.upsert("people", make_df(spark, [(3, "z")], SCHEMA), ["id"])
    assert_same_rows(deleted_df, rows[:last_gone])
    assert_same_rows(store.read("people"), [*rows[last_gone:2], (3, "z")])


def test_append_rejects_mismatched_columns(spark, store):
    with pytest.raises(ValueError, match="has the columns"), store.transaction() as tx:
        tx.append("people", make_df(spark, [(4,)], "id bigint"))


def test_reading_missing_table_requires_schema(store):
    assert store.read("pets", SCHEMA).count() == 0
    with pytest.raises(KeyError):
        store.read("pets")


def test_filter_unprocessed_skips_already_processed_ids(spark, store):
    assert_same_rows(
        filter_unprocessed(
            make_df(spark, [(3, "c"), (5, "e")], SCHEMA),
            store.snapshot(),
            "people",
            "id",
        ),
        [(5, "e")],
    )
    assert (
        filter_unprocessed(
            make_df(spark, [(3, "c")], SCHEMA), store.snapshot(), "people", "id"
        )
        is None
    )
    assert (
        filter_unprocessed(make_df(spark, [], SCHEMA), store.snapshot(), "people", "id")
        is None
    )


def test_batch_range_filter_is_pushed_down_to_scan(spark, store):
    filtered_df = filter_to_batch_range(
        make_df(spark, [(2, "b"), (7, "g")], SCHEMA), store.read("people"), "id"
    )
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,7)" in get_executed_plan(
        filtered_df
    )
    assert_same_rows(filtered_df, [(2, "b"), (3, "c")])


def test_ids_of_deleted_rows_are_not_reused(spark, store):
    for expected in ([("x", 4), ("y", 5)], [("x", 6), ("y", 7)]):
        with store.transaction() as tx:
            names = make_df(spark, [("y",), ("x",)], "name string")
            assert_same_rows(
                allocate_ids(tx, "people", "id", names, ["name"]), expected
            )
            tx.replace("people", make_df(spark, [], SCHEMA))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session)


def test_dump_round_trip_preserves_values(spark, tmp_path):
    schema = "text string, number int, amount decimal(5,1), last string"
    texts = [
        *TEXTS,
        "\\",
        "\\\\n",
        "\\-",
        "\\t\t\\",
        "\r\n\b\f\v",
        '"quoted"',
        " padded ",
        "\x00",
        "\u2028",
    ]
    rows = [
        (text, -i or None, Decimal("1.5") if i % 2 else None, text)
        for i, text in enumerate(texts)
    ] * 2
    write_dump(make_df(spark, rows, schema), f"{tmp_path}/dump")
    assert_same_rows(
        read_dump(spark, f"{tmp_path}/dump", schema), [(*row, None) for row in rows]
    )


def test_read_dump_captures_malformed_lines(spark, tmp_path):
    # The last three lines are intentionally malformed.
    Path(tmp_path / "dump.tsv").write_text("1\tfine\n\\N\t\n2\none\tx\n3\tx\ty\n")
    dump = read_dump(spark, f"{tmp_path}/dump.tsv", SCHEMA)
    assert_same_rows(
        dump.filter("malformed_line IS NULL"), [(1, "fine", None), (None, "", None)]
    )
    assert_same_rows(
        dump.select("malformed_line").dropna(), [("2",), ("one\tx",), ("3\tx\ty",)]
    )
