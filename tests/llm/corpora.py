"""Small synthetic test corpora and helpers for loading them into Spark and DuckDB."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.plain_sql import load_plain_sql
from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "key data node size digest bucket anchor spans kept score quality copies target plan draw origin document "
    "length rank shard row piece whole original found hits"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Different seeds give unrelated texts."""
    rng = random.Random(seed)
    syllables = "ta re mi on ul sch é ña ber king do ve lu pra is en".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, dropped or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(50)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\x0b\x0c\r ", "a"),
        (None, generate_text(9004, 60), "b"),
        (None, generate_text(9005, 60), None),
        (None, None, None),
        (9006, generate_text(9006, 70), "b"),
        (9006, generate_text(9006, 70), "b"),
        (9007, generate_text(9007, 50), "a"),
        (9007, generate_text(9008, 50), "a"),
        (-5, "\ufeff🙂 no\u00a0break \u2003 İß\x00\x1c", "é"),
        (2**62, generate_text(9009, 70_000), "a"),
        (9010, "x" * 150_000, "b"),
    ]


def make_corpus_df(spark, rows, add_conflicting_columns: bool = True) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, source])`` rows, adding conflicting columns by default."""
    documents = make_df(
        spark, [(*row, "a")[:3] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)
    return (
        documents.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else documents
    )


def write_corpus(data_dir, rows, labels=()) -> str:
    """Write the documents and labels to ``data_dir`` as Parquet and return its path."""
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), Path(data_dir) / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int"),
        Path(data_dir) / "labels.parquet",
    )
    return str(data_dir)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_plain_sql(name: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.execute(load_plain_sql(name)).fetchall()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
