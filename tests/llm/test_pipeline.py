from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filmlake.sources.scratch import materialize
from tests.llm.corpora import (
    make_corpus_df,
    perturb_text,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def run_each_stage(spark, documents, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = documents = materialize(stage(spark, documents, data_dir))
    return results


@pytest.fixture(scope="module")
def given():
    clean_rows = [
        (doc_id, generate_text(doc_id, 150), "abc"[doc_id % 3]) for doc_id in range(200)
    ]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 100).upper().replace(" ", "!!! "), "a")
        for doc_id in range(200, 260)
    ]
    duplicate_rows = [
        (300, generate_text(1, 150), "a"),
        (301, perturb_text(generate_text(2, 150), 1, 1), "b"),
    ]
    # The email address is synthetic.
    pii_rows = [
        (
            400,
            f"{generate_text(400, 80)} ann.lee@example.org {generate_text(401, 80)}",
            "a",
        )
    ]
    return (
        clean_rows
        + low_quality_rows
        + duplicate_rows
        + pii_rows
        + make_edge_case_rows()
    )


def test_each_stage_produces_expected_output(spark, tmp_path, given):
    data_dir = write_corpus(
        tmp_path, given, [(doc_id, int(doc_id < 200)) for doc_id in range(0, 260, 2)]
    )
    documents = make_corpus_df(spark, given).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = run_each_stage(spark, documents, data_dir)
    assert all(
        result.dtypes == documents.dtypes for result in list(results.values())[:-1]
    )
    filtered, deduplicated, redacted, mixed, packed = (
        result.collect() for result in results.values()
    )

    assert {row.doc_id for row in filtered} & set(range(500)) == {
        *range(200),
        300,
        301,
        400,
    }
    assert Counter(row.doc_id for row in filtered) - Counter(
        row.doc_id for row in deduplicated
    ) == {300: 1, 301: 1, 9006: 1}
    changed = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated)
    assert [
        (row.doc_id, "[EMAIL]" in row.text, row.n_chars - len(row.text))
        for row in changed
    ] == [(400, True, 0)]
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
