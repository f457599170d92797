"""Texts of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.storage import join_small, stored


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """``doc_id, text`` and ``label`` of at most ``sample`` documents.

    The documents are chosen by a hash of ``doc_id`` among the rows of ``labels`` whose
    label is not null and that are not held out. Several rows with one ``doc_id`` count
    once; a label without a document is left out."""
    chosen = stored(labels.filter(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias(label))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    return join_small(docs.select("doc_id", "text"), chosen, "doc_id").dropDuplicates(["doc_id"])
