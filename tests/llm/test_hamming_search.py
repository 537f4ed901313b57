import random

import numpy as np
import pytest

from filmlake.llm import queries
from filmlake.llm.hamming_search import (
    NO_MATCH,
    MultiIndex,
    find_nearest_codes,
    sign_code,
)
from tests.llm.corpora import read_sample_rows
from tests.support import assert_same_rows, make_df, collect_rows

ROWS = "id long, code binary, shard string"
QUERIES = "query_id long, code binary, rank string"


def brute_force_search(rows, query_rows, k):
    indexed = {
        (row_id, code)
        for row_id, code in rows
        if row_id is not None and code is not None
    }
    for query_id, query in query_rows:
        if query is not None:
            xor_diffs = [
                (
                    int.from_bytes(query, "little") ^ int.from_bytes(code, "little"),
                    row_id,
                )
                for row_id, code in indexed
            ]
            nearest = sorted((bits.bit_count(), row_id) for bits, row_id in xor_diffs)[
                :k
            ]
            yield from (
                (query_id, rank, row_id, distance)
                for rank, (distance, row_id) in enumerate(nearest, 1)
            )


def search(spark, rows, query_rows, *search_args):
    rows, query_rows = (
        [(*row, "extra") for row in dataset] for dataset in (rows, query_rows)
    )
    return collect_rows(
        find_nearest_codes(
            make_df(spark, rows, ROWS),
            make_df(spark, query_rows, QUERIES),
            *search_args,
        )
    )


def make_codes_and_queries(n_bytes):
    rng = random.Random(n_bytes)
    hot_code = rng.randbytes(n_bytes)
    near_duplicates = [
        (int.from_bytes(hot_code) ^ 1 << rng.randrange(8 * n_bytes)).to_bytes(n_bytes)
        for _ in range(100)
    ]
    codes = (
        [rng.randbytes(n_bytes) for _ in range(400)]
        + [hot_code] * 200
        + near_duplicates
    )
    rows = [
        *enumerate(codes),
        (0, codes[0]),
        (None, hot_code),
        (900, None),
        (901, b""),
        (902, b"\x01"),
    ]
    return rows, rows[::15] + rows[-5:]


@pytest.mark.parametrize(
    ("n_bytes", "k", "shard_codes"),
    [(8, 10, 1000), (8, 3, 120), (3, 1, 50), (16, 700, 1000)],
)
def test_neighbours_match_brute_force(
    wide_spark, side_by_side, n_bytes, k, shard_codes
):
    def run_case(n_bytes, k, shard_codes):
        return search(wide_spark, *make_codes_and_queries(n_bytes), k, shard_codes)

    assert_same_rows(
        side_by_side(run_case),
        list(brute_force_search(*make_codes_and_queries(n_bytes), k)),
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        search(spark, [], [(1, b"a")])
        == search(spark, [(1, b"a")], [])
        == search(spark, [], [])
        == []
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the position of every candidate code whose distance is computed during a search."""
    positions, original_probe = [], MultiIndex._probe

    def spy_probe(*args):
        for query_indices, candidates in original_probe(*args):
            positions.extend(candidates)
            yield query_indices, candidates

    monkeypatch.setattr(MultiIndex, "_probe", spy_probe)
    return positions


def test_search_stops_early_on_close_neighbour(verified):
    codes = np.random.default_rng(0).integers(
        1 << 16, size=(50_000, 4), dtype=np.uint16
    )
    neighbours, distances = MultiIndex(codes).search(codes[[123]] ^ np.uint16(1), 1)
    assert (neighbours.item(), distances.item()) == (123, 4) and len(verified) < 100


def test_search_stops_at_max_distance(verified):
    codes = np.random.default_rng(0).integers(
        1 << 16, size=(50_000, 4), dtype=np.uint16
    )
    neighbours, _ = MultiIndex(codes).search(
        codes[[123, 123]] ^ np.uint16(1), 2, reach=np.array([4, 3])
    )
    assert (
        neighbours.tolist() == [[123, NO_MATCH], [NO_MATCH, NO_MATCH]]
        and len(verified) < 100
    )


def test_ties_break_by_lowest_id_across_search_rounds(spark):
    rows = [(bit, (1 << bit).to_bytes(8)) for bit in range(64)]
    assert sorted(search(spark, rows, [(0, bytes(8))], 3, 6)) == [
        (0, 1, 0, 1),
        (0, 2, 1, 1),
        (0, 3, 2, 1),
    ]


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, -0.0, 3.0],),
        ([],),
        (None,),
    ]
    encoded = make_df(spark, vectors, "vector array<float>").select(sign_code("vector"))
    assert collect_rows(encoded) == [
        (bytes([0b10000110, 0b10000000]),),
        (None,),
        (None,),
    ]


def test_nearest_embeddings_has_full_recall(spark, sample_dir):
    vectors = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), list(expected))
