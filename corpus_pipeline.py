"""Turn raw documents into training sequences, stage by stage.

Each stage works on everything the one before it kept. ``run`` writes every stage as
Parquet to the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.llm.mixing import mix_sources
from segmenta.llm.packing import pack_documents
from segmenta.llm.queries import TOXIC_FROM, table, vocabulary
from segmenta.llm.repeated_words import without_repeated_runs
from segmenta.llm.shingle_join import one_of_each_group
from segmenta.llm.storage import stored
from segmenta.llm.toxicity import fit_toxicity, toxicity_score

REPEATED_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    score = toxicity_score(fit_toxicity(docs, table(spark, tables_dir, "labels")))
    return docs.filter(score("text") < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages of over fifty words that also occur elsewhere."""
    return without_repeated_runs(docs, REPEATED_WORDS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more than their size, shuffled."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in training sequences."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
