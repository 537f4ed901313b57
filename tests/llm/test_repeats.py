import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmlake.llm import queries
from filmlake.llm.arrays import hash_each
from filmlake.llm.lempel_ziv import (
    ReferenceBlock,
    factorize_greedily,
    remove_repeated_passages,
    windows_in_long_factors,
)
from filmlake.llm.radix_suffixes import (
    remove_repeated_bytes,
    sort_suffixes,
    windows_in_equal_groups,
)
from filmlake.llm.stretches import WindowSpec, with_unique_runs
from tests.llm.corpora import (
    run_plain_sql,
    make_corpus_df,
    perturb_text,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_remove_repeats(sequences, width):
    """Yield the removed spans and the remaining tokens for each token sequence."""
    window_starts = [range(len(tokens) - width + 1) for tokens in sequences]
    counts = Counter(
        hash(tokens[i : i + width])
        for tokens, starts in zip(sequences, window_starts)
        for i in starts
    )
    for tokens, starts in zip(sequences, window_starts):
        removed = np.zeros(len(tokens), bool)
        for start in starts:
            if counts[hash(tokens[start : start + width])] > 1:
                removed[start : start + width] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(tokens)), removed.tolist().__getitem__
            )
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], [
            tokens[i] for i in np.flatnonzero(~removed).tolist()
        ]


def make_repetitive_rows():
    passage = generate_text(1, 90)
    texts = [
        f"{generate_text(100 + seed, seed % 40)} {passage} {generate_text(300 + seed, seed % 23)}"
        for seed in range(80)
    ]
    texts += [perturb_text(generate_text(2, 400), seed, 5) for seed in range(10)] + [
        generate_text(3, 200)
    ] * 30
    texts += [
        "ab " * 500,
        f"{generate_text(4, 80)} and again {generate_text(4, 80)}",
        generate_text(5, 100).replace(" ", "\t "),
        generate_text(5, 100),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(("width", "max_stretches"), [(35, 2048), (35, 3), (1, 3)])
def test_remove_repeated_passages_matches_brute_force(
    wide_spark, side_by_side, width, max_stretches
):
    rows = make_repetitive_rows()

    def run_case(width, max_stretches):
        return collect_rows(
            remove_repeated_passages(
                make_corpus_df(wide_spark, rows), width, max_stretches
            )
        )

    words = [tuple((row[1] or "").encode().split()) for row in rows]
    reference_results = zip(rows, words, brute_force_remove_repeats(words, width))
    assert_same_rows(
        [
            (doc_id, size, list(map(tuple, spans)), remaining.encode().split())
            for doc_id, size, spans, remaining in side_by_side(run_case)
        ],
        [
            (row[0], len(tokens), spans, remaining)
            for row, tokens, (spans, remaining) in reference_results
        ],
    )


@pytest.mark.parametrize(("width", "max_stretches"), [(400, 2048), (400, 3), (13, 5)])
def test_remove_repeated_bytes_matches_brute_force(
    wide_spark, side_by_side, width, max_stretches
):
    rows = make_repetitive_rows()

    def run_case(width, max_stretches):
        return collect_rows(
            remove_repeated_bytes(
                make_corpus_df(wide_spark, rows), width, max_stretches
            )
        )

    texts = [(row[1] or "").encode() for row in rows]
    reference_results = zip(rows, texts, brute_force_remove_repeats(texts, width))
    assert_same_rows(
        [
            (doc_id, size, list(map(tuple, spans)), bytes(remaining))
            for doc_id, size, spans, remaining in side_by_side(run_case)
        ],
        [
            (row[0], len(data), spans, bytes(remaining))
            for row, data, (spans, remaining) in reference_results
        ],
    )


def test_remove_repeated_passages_preserves_whitespace(spark):
    result_df = remove_repeated_passages(
        make_corpus_df(spark, [(1, " a\tb\nx y z\nc  d"), (2, "x  y\nz")]), min_words=3
    )
    assert dict(collect_rows(result_df.select("doc_id", "kept_text"))) == {
        1: " a\tb\nc  d",
        2: "",
    }


def test_passage_shared_by_all_documents_is_split_across_blocks(spark):
    oversized_block_count = spark.sparkContext.accumulator(0)

    def spy_matcher(stretches, copies, width):
        oversized_block_count.add(len(stretches) > 3000)
        return windows_in_long_factors(stretches, copies, width)

    rows = [(doc_id, f"{generate_text(1, 34)} own{doc_id}") for doc_id in range(6000)]
    result_df = with_unique_runs(
        make_corpus_df(spark, rows),
        WindowSpec(35, bytes.split, b" ".join, hash_each),
        spy_matcher,
        100,
    )
    assert result_df.filter("size(unique_runs) = 1").count() == 6000
    assert oversized_block_count.value == 0


def test_skewed_anchor_larger_than_average_task_is_split(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    documents_df = make_corpus_df(
        session,
        [
            (doc_id, f"before{doc_id} {generate_text(1, 40)} after{doc_id}")
            for doc_id in range(1500)
        ],
    )

    def matcher(stretches, copies, width):
        if len(stretches) > 750:
            raise ValueError(f"One block has {len(stretches)} stretches.")
        return windows_in_long_factors(stretches, copies, width)

    result_df = with_unique_runs(
        documents_df,
        WindowSpec(35, bytes.split, b" ".join, hash_each),
        matcher,
        max_stretches=10_000,
    )
    first_and_last_window = [0 << 32 | 1, 7 << 32 | 1]
    assert [sorted(row.unique_runs) for row in result_df.collect()] == [
        first_and_last_window
    ] * 1500


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus_df(spark, [])).count() == 0


def test_repeated_passages_job_matches_plain_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        run_plain_sql("repeated_passages", sample_dir),
    )


def test_repeated_bytes_job_matches_brute_force(spark, sample_dir):
    rows = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for (doc_id, data), (spans, remaining) in zip(
            rows, brute_force_remove_repeats([data for _, data in rows], 400)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=10, max_size=30), st.integers(1, 2), min_size=1
    ),
    st.integers(1, 10),
)
def test_both_matchers_find_exactly_the_repeated_windows(block, width):
    windows = [
        (text[i : i + width], copies)
        for text, copies in block.items()
        for i in range(len(text) - width + 1)
    ]
    counts = Counter(window for window, copies in windows for _ in range(copies))
    expected = [counts[window] > 1 for window, _ in windows]
    copies = np.array(list(block.values()))
    assert (
        windows_in_long_factors(
            [" ".join(text).encode() for text in block], copies, width
        ).tolist()
        == expected
    )
    assert (
        windows_in_equal_groups(
            [text.encode() for text in block], copies, width
        ).tolist()
        == expected
    )


def test_detects_repeated_window_spanning_two_greedy_factors():
    tokens = np.array([1, 2, 3, 4, 5, 90, 1, 2, 3, 91, 2, 3, 4, 5, 92])
    starts, ends = factorize_greedily(
        ReferenceBlock(tokens, 5), np.array([0]), np.array([5])
    )
    assert list(zip(starts, ends)) == [(0, 3), (3, 5)]
    is_repeated = windows_in_long_factors(
        [b"1 2 3 4 5", b"0 1 2 3", b"2 3 4 5"], np.ones(3), 4
    )
    assert is_repeated.tolist() == [False, True, False, True]


@settings(deadline=None, database=None)
@given(st.text("a\x00é", min_size=20, max_size=60), st.integers(1, 20))
def test_sort_suffixes_compares_only_up_to_depth(text, depth):
    data = text.encode()
    suffixes = np.arange(len(data) - depth + 1)
    assert sort_suffixes(data, suffixes, depth)[0].tolist() == sorted(
        suffixes, key=lambda i: data[i : i + depth]
    )
