"""Production settings shared by the jobs in ``queries`` and the stages of the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.packing import SequenceCapacity, pack_documents
from filmlake.llm.pii.examples import generate_synthetic_examples
from filmlake.llm.pii.training import CandidateModel, train_candidate_model
from filmlake.llm.quality import QualityModel, train_quality_model
from filmlake.llm.tokens import Vocabulary
from filmlake.operators.parallel import repartition_if_small

MIN_QUALITY = 0.3
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from a data directory, repartitioning it across all cores if it is small."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the data directory's labels, excluding the holdout set."""
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train_quality_model(documents, labels.filter(~held_out()))


def build_pii_model(spark: SparkSession) -> CandidateModel:
    """Train the PII candidate model on synthetic sentences, since the corpus has no annotated spans."""
    return train_candidate_model(generate_synthetic_examples(spark))


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the placement of each document chunk."""
    return pack_documents(
        documents,
        Vocabulary(documents.sparkSession, TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        SEQUENCE_CAPACITY,
    )
