"""Document quality scoring with attention-based multiple instance learning.

Labels apply to whole documents, not passages. Each document is therefore treated as a bag of
passages, and a gated attention network learns both to embed and to weight them (see ``attention``).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.arrays import rolling_hashes
from filmlake.llm.attention import GatedAttention, fit_gated_attention
from filmlake.llm.batches import map_rows, iter_slices
from filmlake.llm.documents import row_key, text_bytes

PASSAGE_BYTES = 320

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    ".,;:?'\"()-",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_NGRAM_BYTES = 4
_NGRAM_HASH_BITS = 10
_PASSAGE_BATCH_SIZE = 1024
N_FEATURES = 256 + _N_BYTE_CLASSES**2 + 2


def _build_byte_class_lookup() -> np.ndarray:
    """Map each byte to a class id: those in ``_BYTE_CLASSES``, then other ASCII, then non-ASCII bytes."""
    lookup = np.repeat([_N_BYTE_CLASSES - 2, _N_BYTE_CLASSES - 1], 128)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        lookup[list(characters.encode())] = class_id
    return lookup


_BYTE_CLASS_LOOKUP = _build_byte_class_lookup()


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Scores depend only on the input text."""

    network: GatedAttention

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text is high quality. Null or empty text is scored as one empty passage."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                self.explain(data)[0]
                for batch in iter_slices(texts)
                for data in batch.to_pylist()
            ]
            return pa.array(scores, pa.float64())

        return quality_score(text_bytes(column))

    def explain(self, data: bytes) -> tuple[float, np.ndarray]:
        """Return the score of one UTF-8 text and the attention weight of each of its passages."""
        features = extract_passage_features(data)
        result = self.network.forward(features, np.array([len(features)]))
        return round(float(result.probabilities[0]), 9), result.attention


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on ``labels`` ``(doc_id, quality)``, where 1 is high quality and 0 is low quality.

    The network is fitted on a seeded sample of whole labelled documents, capped at ``max_documents``
    and at ``max_bytes`` of text in total. Labels that are null or match no document are ignored, and
    duplicate rows count once. If there are no labelled documents, every score is 0.5.
    """
    texts = documents.select(row_key().alias("key"), text_bytes().alias("data"))
    sort_keys = [F.xxhash64("key", F.lit(seed)), "key", "quality"]
    sample = (
        texts.select("key.doc_id", "key", F.length("data").alias("n_bytes"))
        .filter(F.col("n_bytes") <= max_bytes)
        .distinct()
        .join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct(),
            "doc_id",
        )
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy(*sort_keys)))
        .filter(F.col("bytes_so_far") <= max_bytes)
    )
    examples = map_rows(
        texts.join(F.broadcast(sample.select("key", "quality")), "key")
        .distinct()
        .drop("key"),
        ["data"],
        lambda data: (extract_passage_features(data).astype(np.float16).tobytes(),),
        "passages binary",
    )
    rows = sorted(examples.select("passages", "quality").collect())
    bags = [
        np.frombuffer(passages, np.float16).reshape(-1, N_FEATURES)
        for passages, _ in rows
    ]
    return QualityModel(
        fit_gated_attention(
            bags, np.array([label for _, label in rows]), N_FEATURES, seed
        )
    )


def extract_passage_features(data: bytes) -> np.ndarray:
    """Split a text into evenly sized passages and return one feature vector per passage."""
    byte_values = np.frombuffer(data, np.uint8)
    batches = np.array_split(
        byte_values, len(byte_values) // (PASSAGE_BYTES * _PASSAGE_BATCH_SIZE) + 1
    )
    return np.concatenate([_featurize_passages(batch) for batch in batches])


def _featurize_passages(byte_values: np.ndarray) -> np.ndarray:
    """Compute each passage's byte frequencies, byte-class bigram frequencies, n-gram diversity and length."""
    n_passages = max(-(-len(byte_values) // PASSAGE_BYTES), 1)
    passage_ids = np.arange(len(byte_values)) * n_passages // max(len(byte_values), 1)

    def histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            passage_ids[: len(values)] * n_bins + values, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)

    classes = _BYTE_CLASS_LOOKUP.take(byte_values)
    ngram_hashes = (
        rolling_hashes(byte_values, _NGRAM_BYTES) >> (64 - _NGRAM_HASH_BITS)
    ).view(np.int64)
    counts = np.hstack(
        [
            histogram(byte_values, 256),
            histogram(classes[:-1] * _N_BYTE_CLASSES + classes[1:], _N_BYTE_CLASSES**2),
        ]
    )
    avg_length = max(len(byte_values) / n_passages, 1)
    diversity = (
        np.count_nonzero(histogram(ngram_hashes, 1 << _NGRAM_HASH_BITS), axis=1)
        / avg_length
    )
    return np.column_stack(
        [
            np.sqrt(counts / avg_length),
            diversity,
            np.full(n_passages, avg_length / PASSAGE_BYTES),
        ]
    )
