from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from filmlake.llm import queries
from filmlake.llm.mixing import mix_sources, with_repetitions
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


def compute_expected_targets(rows, weights, budget, max_epochs):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    uncapped = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weights))
    )
    targets, unallocated = Counter(), Fraction(budget) * sizes.total()
    while unallocated and uncapped:
        targets.update(
            {
                name: unallocated * weight / sum(uncapped.values())
                for name, weight in uncapped.items()
            }
        )
        overflow = {name: targets[name] - max_epochs * sizes[name] for name in uncapped}
        overflow = {name: amount for name, amount in overflow.items() if amount > 0}
        targets.subtract(overflow)
        unallocated, uncapped = sum(overflow.values()), {
            name: weight for name, weight in uncapped.items() if name not in overflow
        }
    return sizes, targets


def assert_meets_targets(mixed, rows, *settings):
    sizes, targets = compute_expected_targets(rows, *settings)
    assert len(mixed) == len(rows)
    for source, size in sizes.items():
        source_rows = [row for row in mixed if row.source == source]
        assert all(
            row.source_size == size
            and row.target == pytest.approx(float(targets[source]))
            for row in source_rows
        )
        assert abs(
            sum(row.size * row.copies for row in source_rows) - targets[source]
        ) <= max(row.size for row in source_rows)
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, settings[-1]
        )


def make_skewed_rows():
    sources = ["hot"] * 12 + ["Z", "a", "a", "b", "b", "b", "～", "🙂", None, None]
    return [
        (doc_id, generate_text(doc_id, 5 + doc_id % 37), sources[doc_id % len(sources)])
        for doc_id in range(900)
    ] + [(901, "", "empty")]


@pytest.mark.parametrize(
    "settings", [((3, 1, 2), 1.5, 2), ((1,), 0.25, 1), ((5, 1), 9, 3)]
)
def test_redistributes_excess_budget_and_meets_targets(
    wide_spark, side_by_side, settings
):
    def run_case(settings):
        return with_repetitions(
            make_corpus_df(wide_spark, make_skewed_rows()), *settings
        ).collect()

    assert_meets_targets(side_by_side(run_case), make_skewed_rows(), *settings)


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(result.collect(), rows, (3, 1, 2), 1.5, 2)
    assert not uses_python_udf(result)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_documents(n_partitions, seed):
        documents = make_corpus_df(spark, make_skewed_rows()).repartition(n_partitions)
        return sorted(
            collect_rows(
                mix_sources(documents, {"hot": 1, None: 1}, 0.3, seed=seed).select(
                    "doc_id", "source"
                )
            )
        )

    baseline = sample_documents(1, seed=1)
    assert baseline == sample_documents(7, seed=1) != sample_documents(1, seed=2)
    assert {source for _, source in baseline} == {"hot", None}


def test_upsamples_edge_case_rows_with_columns_unchanged(spark):
    documents = make_corpus_df(spark, make_edge_case_rows())
    mixed = mix_sources(documents, [1], budget=5, max_epochs=2)
    assert mixed.columns == documents.columns
    assert_same_rows(mixed, collect_rows(documents) * 2)
    assert mix_sources(make_corpus_df(spark, []), [1]).count() == 0
