"""Quality score of a text by the votes of its nearest labelled texts.

Texts become vectors of weighted terms, reduced to their main latent dimensions.
The labelled vectors are few and go to every task, which compares each of its
documents with all of them in blocks of a matrix product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.labelled import labelled_texts
from segmenta.llm.words import bounded

TERMS = 1024
REMEMBERED = 300_000
_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() else "a" if m[0].islower() else "Aa"),
           (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1\1"))


class TermIndex(dict):
    """Word -> term number: short words stand for themselves, longer ones for their
    shape (case, digits, punctuation). Numbers are hashes below ``TERMS`` - 1."""

    def __missing__(self, word: str) -> int:
        term = word
        if len(word) > 3:
            for pattern, by in _SHAPES:
                term = pattern.sub(by, term)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = zlib.crc32(term.encode("utf-8", "surrogatepass")) % (TERMS - 1)
        return n


def term_counts(texts: Sequence[str], index: TermIndex) -> np.ndarray:
    """How often each text has each term. A word that repeats the word before it
    counts as the last term, whatever the word is."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts):
        words = text.split()
        terms = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        terms[1:][np.fromiter(map(eq, words, words[1:]), bool, max(len(words) - 1, 0))] = TERMS - 1
        row[:] = np.bincount(terms, minlength=TERMS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityVoters:
    """Latent vectors and labels of the labelled texts: at most ``sample`` rows."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts)) @ self.projection).astype(np.float32)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of positive labels among the nearest labelled texts, each weighted
        by its cosine; the overall share where no neighbour is similar at all."""
        base = float(self.labels.mean()) if len(self.labels) else 0.5
        k = min(self.neighbours, len(self.labels))
        if not k:
            return np.full(len(counts), base)
        cosine = self.latent(counts) @ self.vectors.T
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(float)
        whole = weight.sum(axis=1)
        return np.where(whole > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(whole, 1e-12), base)


def fit_voters(docs: DataFrame, labels: DataFrame, sample: int = 8192, dimensions: int = 64,
               neighbours: int = 15) -> QualityVoters:
    """Learn from the ``text`` of ``docs`` and ``quality`` (0 or 1) of ``labels``, over at most
    ``sample`` documents that ``labelled_texts`` chooses."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TermIndex()
        for f in bounded(frames):
            counts = term_counts([t or "" for t in f["text"]], index)
            yield pd.DataFrame({"quality": f["quality"], "counts": [c.tobytes() for c in counts]})

    rows = (labelled_texts(docs, labels, "quality", sample)
            .mapInPandas(counted, "quality int, counts binary").toPandas())
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, TERMS)
    rarity = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)) + 0.1
    weighted = _unit(np.log1p(counts)) * rarity
    _, axes = np.linalg.eigh(weighted.T @ weighted)  # right singular vectors, largest last
    voters = QualityVoters(rarity[:, None] * axes[:, ::-1][:, :dimensions], np.zeros((0, dimensions), np.float32),
                           rows["quality"].to_numpy(float), neighbours)
    voters.vectors = voters.latent(counts)
    return voters


def quality_score(voters: QualityVoters, block: int = 500):
    """A column function: text -> quality from 0 to 1. Whole texts are read; a null
    or empty text gets the share of good texts among the labelled ones."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TermIndex()
        for batch in texts:
            known = [t or "" for t in batch]
            yield pd.Series(np.concatenate([voters.scores(term_counts(known[i: i + block], index))
                                            for i in range(0, len(known), block)] or [np.zeros(0)]))

    return score
