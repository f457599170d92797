"""The operators applied to whole tables, with production settings.

Each function takes (spark, tables_dir), a folder with ``documents``, ``labels`` and
``embeddings`` as Parquet. Vocabulary files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.labelled import held_out
from segmenta.llm.mixing import mix_sources
from segmenta.llm.nearest import nearest_vectors
from segmenta.llm.packing import pack_documents
from segmenta.llm.quality_rules import COUNTS, apply_quality_rules
from segmenta.llm.quality_votes import fit_voters, quality_score
from segmenta.llm.repeated_lines import keep_bitmaps, with_kept_lines
from segmenta.llm.repeated_passages import cut_repeated
from segmenta.llm.shingle_join import similar_components
from segmenta.llm.token_counts import count_tokens
from segmenta.llm.toxicity import fit_toxicity, toxicity_score

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix in which small sources weigh more than their size: every
    document as often as it was drawn."""
    return mix_sources(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles."""
    return similar_components(table(spark, tables_dir, "documents"), k=4, percent=85)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what remains."""
    removed = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["end"] - c["start"])
    return cut_repeated(table(spark, tables_dir, "documents")).select(
        "doc_id", F.octet_length(F.coalesce("doc.text", F.lit(""))).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("cuts"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents")
    score = toxicity_score(fit_toxicity(docs, table(spark, tables_dir, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, voted by the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents")
    score = quality_score(fit_voters(docs, table(spark, tables_dir, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether it passes the quality rules."""
    return apply_quality_rules(table(spark, tables_dir, "documents")).select("doc_id", *COUNTS, "base_failed", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return count_tokens(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document other documents share, and a digest of what remains."""
    docs = table(spark, tables_dir, "documents")
    return with_kept_lines(docs, keep_bitmaps(docs)).select(
        "row.doc_id", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256"))
