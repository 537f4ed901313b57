"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. Handling of null and empty texts, null and duplicate
IDs, extra columns and empty tables is defined by the operators in ``filmlake.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import recipe
from filmlake.llm.mixing import mix_sources
from filmlake.llm.near_duplicates import drop_near_duplicates
from filmlake.llm.pii.redaction import redact_pii
from filmlake.operators.parallel import repartition_if_small
from filmlake.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. If there are no labels, all documents are kept."""
    return docs.filter(
        recipe.build_quality_model(docs, sf_dir).score() >= recipe.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the first per group."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=5, threshold=0.8
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with labels and recompute ``n_chars`` if present. Null text stays null."""
    redacted = repartition_if_small(docs).withColumn(
        "text", redact_pii(recipe.build_pii_model(spark))
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mix_sources(repartition_if_small(docs), **recipe.MIX_CONFIG)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every document, including repeats, a position in a training sequence."""
    return recipe.pack_training_sequences(repartition_if_small(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
