"""Jobs that each run one corpus operator, with production settings, on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import recipe
from filmlake.llm.documents import text_bytes, words
from filmlake.llm.hamming_search import find_nearest_codes, sign_code
from filmlake.llm.lempel_ziv import remove_repeated_passages
from filmlake.llm.mixing import with_repetitions
from filmlake.llm.near_duplicates import group_near_duplicates
from filmlake.llm.pii.patterns import BASE_PATTERNS
from filmlake.llm.pii.redaction import detect_pii_spans
from filmlake.llm.radix_suffixes import remove_repeated_bytes
from filmlake.llm.recipe import read_documents
from filmlake.llm.tokens import Vocabulary

CONTEXT_TOKENS = 2048
QUERY_SAMPLE_INTERVAL = 20


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85 percent of their three-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words and report removal statistics per document."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_removed"),
        F.sha2(F.array_join(words("kept_text"), " "), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report removal statistics per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the holdout labels."""
    documents = read_documents(spark, data_dir)
    score = recipe.build_quality_model(documents, data_dir).score()
    scored = documents.select(
        "doc_id", recipe.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    mixed = with_repetitions(read_documents(spark, data_dir), **recipe.MIX_CONFIG)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = read_documents(spark, data_dir).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        Vocabulary(spark, recipe.TOKENIZER_FILE).count().alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding by Hamming distance between sign bits."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    queries = codes.filter(F.col("id") % QUERY_SAMPLE_INTERVAL == 0).withColumnRenamed(
        "id", "query_id"
    )
    return find_nearest_codes(codes, queries, k=10).withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible."""
    return recipe.pack_training_sequences(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a checksum of the base-pattern spans."""
    spans = detect_pii_spans(recipe.build_pii_model(spark))
    return (
        read_documents(spark, data_dir)
        .select("doc_id", spans.alias("spans"))
        .select(
            "doc_id",
            *(
                F.size(_filter_spans_by_kind("spans", kind))
                .cast("long")
                .alias(f"n_{kind}")
                for kind in BASE_PATTERNS
            ),
            F.sha2(
                _format_spans(_filter_spans_by_kind("spans", *BASE_PATTERNS)), 256
            ).alias("base_sha256"),
            _format_spans("spans").alias("spans"),
        )
    )


def _total_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _filter_spans_by_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column | str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
