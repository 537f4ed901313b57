"""Test that word vectors and shared title counts are unchanged when words and titles are partitioned across many tasks."""

from random import Random

import numpy as np
import pytest

from filmlake.models import vocabulary
from tests.support import make_df


def test_related_words_across_multiple_blocks_and_shards(spark, monkeypatch):
    for name, value in {
        "_WORDS_PER_BLOCK": 16,
        "_USES_PER_SHARD": 100,
        "_PAIRS_AT_ONCE": 30,
    }.items():
        monkeypatch.setattr(vocabulary, name, value)
    rng = Random(5)
    titles = [{f"w{word}" for word in rng.sample(range(30), 3)} for _ in range(60)]
    rows = [(str(title), word) for title, words in enumerate(titles) for word in words]
    corpus = vocabulary._encode_corpus(
        make_df(spark, rows, "tconst string, word string")
    )
    words_by_name = {row["name"]: row for row in corpus.words.collect()}
    names_by_id = {row.word: name for name, row in words_by_name.items()}

    vectors = vocabulary._build_word_vectors(corpus).collect()
    assert {vector.word for vector in vectors} == names_by_id.keys()
    for vector in vectors:
        name = names_by_id[vector.word]
        cooccurring = [
            words_by_name[other]
            for title in titles
            if name in title
            for other in title - {name}
        ]
        expected = np.bincount(
            [word.slot for word in cooccurring],
            [word.weight for word in cooccurring],
            512,
        )
        assert np.bincount(vector.slots, vector["values"], 512) == pytest.approx(
            expected, abs=1e-5
        )

    word_pairs = [
        (word, other) for word in names_by_id for other in names_by_id if word != other
    ]
    pair_counts = vocabulary._with_shared_titles(
        make_df(spark, word_pairs, "word int, related_word int"),
        len(names_by_id),
        corpus,
    )
    assert {
        (word, other): shared_count
        for word, other, shared_count in pair_counts.collect()
    } == {
        (word, other): sum(
            {names_by_id[word], names_by_id[other]} <= title for title in titles
        )
        for word, other in word_pairs
    }
