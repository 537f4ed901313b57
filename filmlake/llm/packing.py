"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., ICML 2024). Each sequence has a token
limit, a document limit and an attention budget. Pieces are placed in descending order of length, each
into the sequence that satisfies all three limits and is left with the smallest weighted residual norm
(Panigrahy et al., 2011).

Pieces are sorted by length and distributed round-robin into shards of bounded size, so every shard has
the same length distribution. Shards are packed independently, wasting about half a sequence per shard.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.llm.batches import map_slices
from filmlake.llm.documents import text_bytes
from filmlake.llm.tokens import Vocabulary
from filmlake.operators.parallel import repartition_by_keys
from filmlake.operators.scans import number_rows
from filmlake.sources.scratch import materialize_with_count

PIECES_PER_SHARD = 4096


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence token, document and attention limits, and their ``weights`` in the best-fit score.

    The attention cost of a piece is its length squared. The default ``attention`` imposes no extra limit.
    """

    tokens: int = 4096
    documents: int = 1024
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def __post_init__(self) -> None:
        if self.limits().min() < 1:
            raise ValueError("Every capacity must be at least 1.")

    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits, in that order."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    def longest_piece(self) -> int:
        """Return the maximum piece length, in tokens, that fits into an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits()[2]))


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: SequenceCapacity,
    with_ids: bool = False,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents and return ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` per piece.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields one token.
    ``start`` is the piece's position in its document and ``offset`` its position in its sequence.
    ``ids_crc32`` is the checksum of its token ids as little-endian 32-bit integers; ``with_ids`` also adds
    the ``ids`` column. Duplicate rows are packed separately, and pieces of equal length are placed in id order.
    """
    max_piece_length = capacity.longest_piece()

    def tokenize_and_split(texts: list[bytes]) -> Iterator[tuple[list]]:
        for ids in vocabulary.encoder().encode(texts):
            ids = np.append(ids, end_id).astype("<u4")
            chunks = [
                (start, ids[start : start + max_piece_length])
                for start in range(0, len(ids), max_piece_length)
            ]
            yield (
                [
                    (start, len(chunk), zlib.crc32(chunk), chunk if with_ids else None)
                    for start, chunk in chunks
                ],
            )

    pieces, piece_count = materialize_with_count(
        map_slices(
            documents.select("doc_id", text_bytes().alias("data")),
            ["data"],
            tokenize_and_split,
            "pieces array<struct<start: long, length: long, ids_crc32: long, ids: array<int>>>",
        )
        .select("doc_id", F.posexplode("pieces").alias("piece", "fields"))
        .select(
            "doc_id", "piece", "fields.*", F.monotonically_increasing_id().alias("row")
        )
    )
    packed = _pack_shards(
        pieces.drop("ids"), max(math.ceil(piece_count / pieces_per_shard), 1), capacity
    )
    return (
        packed.join(pieces.select("row", "ids"), "row") if with_ids else packed
    ).drop("row")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, doc_ids, offsets)`` rows from pieces packed with ``with_ids=True``."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each one's bin and offset. Ties go to the earliest opened bin."""
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_bins = 0
    for index, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        remaining = residuals[:, :num_bins] - demand[:, None]
        feasible = np.flatnonzero((remaining >= 0).all(axis=0))
        best_bin = (
            feasible[
                np.argmin(weights @ np.square(remaining[:, feasible], dtype=float))
            ]
            if len(feasible)
            else num_bins
        )
        bins[index], offsets[index] = best_bin, capacity.tokens - residuals[0, best_bin]
        residuals[:, best_bin] -= demand
        num_bins = max(num_bins, best_bin + 1)
    return bins, offsets


def _pack_shards(
    pieces: DataFrame, num_shards: int, capacity: SequenceCapacity
) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bins, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = bins * num_shards + shard["shard"][0].as_py()
        packed = shard.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))
        return packed.drop_columns(["rank", "shard"])

    ranked = number_rows(
        pieces, [F.desc("length"), "doc_id", "piece", "ids_crc32"], "rank"
    )
    schema = StructType(
        pieces.schema.fields
        + StructType.fromDDL("sequence_id long, offset long").fields
    )
    sharded = repartition_by_keys(
        ranked.withColumn("shard", F.col("rank") % num_shards), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)
