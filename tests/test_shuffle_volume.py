"""Test that searches minimize shuffles of large tables while returning exact results."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from filmlake.operators import overlap, parallel
from filmlake.operators.overlap import intersect_groups, top_overlaps
from filmlake.operators.ranking import rank_large_groups
from filmlake.sources.scratch import materialize
from tests.support import assert_same_rows, make_df

TITLES, WORDS = 400, 100
INDEX_ROWS = TITLES * WORDS


@pytest.fixture(scope="module")
def index(wide_spark):
    """Return a word index in which every title contains every word."""
    df = wide_spark.range(INDEX_ROWS, numPartitions=2)
    return materialize(
        df.selectExpr(
            f"'t' || (id % {TITLES}) AS tconst", f"'w' || (id div {TITLES}) AS word"
        )
    )


@pytest.fixture(scope="module")
def credits(wide_spark):
    return make_df(
        wide_spark,
        [(f"t{n}", f"n{n % 2}") for n in range(TITLES)],
        "tconst string, nconst string",
    )


def run_and_count_shuffled_rows(job):
    """Run ``job()`` and return its rows and the total shuffled row count reported by the final plans of all its steps."""
    plans = StringIO()

    def execute_and_capture_plan(df):
        table = df.toArrow()
        with redirect_stdout(plans):
            df.explain("formatted")
        return table

    def write_parquet(writer, path):
        Path(path).mkdir(parents=True)
        pq.write_table(
            execute_and_capture_plan(writer._df), Path(path) / "part-0.parquet"
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_parquet)
        result = execute_and_capture_plan(job())
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plans.getvalue()
    )
    return [tuple(row.values()) for row in result.to_pylist()], sum(
        map(float, row_counts)
    )


def test_partition_count_scales_with_source_size(spark, monkeypatch):
    monkeypatch.setattr(parallel, "_SOURCE_BYTES_PER_TASK", 8)
    assert (
        parallel.repartition_by_source_size(
            spark.range(300), "id"
        ).rdd.getNumPartitions()
        == 300
    )
    unknown_size_df = spark.sparkContext.parallelize([(1,)], 1).toDF("id int")
    assert parallel.repartition_by_source_size(
        unknown_size_df, "id"
    ).rdd.getNumPartitions() == parallel.get_shuffle_partitions(spark)


@pytest.fixture(scope="module")
def titles(wide_spark):
    """Return titles whose names sort in reverse order of their numeric IDs. The last title has a null name."""
    rows = [(f"t{n}", f"title {TITLES - n:03}") for n in range(TITLES - 1)] + [
        (f"t{TITLES - 1}", None)
    ]
    return make_df(wide_spark, rows, "tconst string, primarytitle string")


@pytest.fixture(scope="module")
def all_words(wide_spark):
    return make_df(
        wide_spark, [([f"w{n}" for n in range(WORDS)],)], "keywords array<string>"
    )


def test_intersect_groups_shuffles_members_once(wide_spark, index, monkeypatch):
    members = index.filter("word != 'w1' OR tconst = 't7'").toDF("item", "group")
    requests = [(1, ["w0", "w1"]), (2, ["w2", "w3"]), (3, ["w4", "unknown"])]
    requests = make_df(wide_spark, requests, "seed int, groups array<string>")
    rows, shuffled_count = run_and_count_shuffled_rows(
        lambda: intersect_groups(requests, members)
    )
    assert sorted(rows) == sorted([(1, "t7"), *((2, f"t{n}") for n in range(TITLES))])
    assert INDEX_ROWS - TITLES <= shuffled_count < 1.5 * INDEX_ROWS
    monkeypatch.setattr(overlap, "MAX_BROADCAST_KEYS", 0)
    assert_same_rows(intersect_groups(requests, members), rows)


def test_large_groups_are_ranked_across_partitions_in_one_shuffle(wide_spark):
    df = wide_spark.range(3000).selectExpr("id % 3 AS key", "id")
    rows, shuffled_count = run_and_count_shuffled_rows(
        lambda: rank_large_groups(df, "key", ["id"])
    )
    assert sorted(rows) == sorted((n % 3, n, n // 3 + 1) for n in range(3000))
    assert 3000 <= shuffled_count < 3100
