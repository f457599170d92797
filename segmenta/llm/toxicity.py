"""Toxicity classifier that does not react to the mere mention of a group.

A logistic regression on word and word-beginning features. Wherever a labelled
text names a group of people, a counterfactual copy names another group of the
same kind instead, and training penalises any difference between both scores.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.labelled import labelled_texts
from segmenta.llm.storage import stored
from segmenta.llm.words import bounded

# Terms for groups of people; those of one line can stand in for each other.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("women", "men"), ("woman", "man"), ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "locals"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "inmigrantes"),
)
BEGINNINGS = (3, 4, 5, 6)
REMEMBERED = 300_000
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings, which catch inflected forms."""
    return [zlib.crc32(x.encode("utf-8", "surrogatepass")) for x in
            (f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n))]


class FeatureIndex(dict):
    """Token of a lower-case text -> numbers of the features it has; ``known`` maps
    feature hashes to numbers and leaves every other feature out."""

    def __init__(self, known: dict[int, int] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = {h for w in WORD.findall(token) for h in word_features(w)}
        out = tuple(found if self.known is None else (self.known[h] for h in found if h in self.known))
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = out
        return out

    def of(self, text: str) -> np.ndarray:
        """Each feature of a text once, in order."""
        return np.unique(np.fromiter((i for t in set(text.lower().split()) for i in self[t]), np.int64))


def swap_identities(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The lower-case text with each identity term replaced by the next one of its
    line; None when it names no group."""
    after = {t: g[(i + 1) % len(g)] for g in groups for i, t in enumerate(g)}
    words = WORD.findall(low := text.lower())
    if not any(w in after for w in set(words)):
        return None
    return WORD.sub(lambda m: after.get(m[0], m[0]), low)


@dataclass
class ToxicityModel:
    """Feature hashes with their weights, and the intercept: at most a few thousand numbers."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        index = FeatureIndex({int(h): i for i, h in enumerate(self.hashes)})
        return lambda text: 1 / (1 + np.exp(-(self.intercept + self.weights[index.of(text)].sum())))


def _pairs(features: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and columns of a sparse matrix of ones."""
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    return rows, np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)


def fit_weights(features: Sequence[np.ndarray], swapped: Sequence[np.ndarray | None], labels: np.ndarray,
                hashes: np.ndarray, counterfactual: float = 10.0, ridge: float = 1e-3, steps: int = 400) -> ToxicityModel:
    """Minimise log loss + ridge + ``counterfactual`` times the mean squared change
    of the score over texts with a swapped copy. Only features in ``hashes`` count."""
    y, hashes = np.asarray(labels, float), np.unique(hashes)
    n, base = max(len(y), 1), (y.sum() + 0.5) / (len(y) + 1)

    def matrix(items):
        r, c = _pairs(items)
        at = np.minimum(np.searchsorted(hashes, c), max(len(hashes) - 1, 0))
        keep = hashes[at] == c if len(hashes) else np.zeros(len(c), bool)
        return r[keep], at[keep]

    (r, c), d = matrix(features), len(hashes)
    both = [i for i, s in enumerate(swapped) if s is not None]
    (r1, c1), (r2, c2) = matrix([features[i] for i in both]), matrix([swapped[i] for i in both])
    w, bias = np.zeros(d), float(np.log(base / (1 - base)))
    m, v = np.zeros(d + 1), np.zeros(d + 1)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(bias + np.bincount(r, w[c], len(y)))))
        g = np.bincount(c, (p - y)[r], d) / n + ridge * w
        if both:
            change = np.bincount(r1, w[c1], len(both)) - np.bincount(r2, w[c2], len(both))
            g += 2 * counterfactual / len(both) * (np.bincount(c1, change[r1], d) - np.bincount(c2, change[r2], d))
        g = np.append(g, (p - y).mean() if len(y) else 0.0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        step = 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    return ToxicityModel(hashes, w, bias)


def telling_features(rows: DataFrame, max_features: int = 3000, min_rows: int = 3, least_gain: float = 15.0) -> np.ndarray:
    """Hashes of the features that tell most about the label, by likelihood ratio. This
    drops the many words that only a few texts happen to share."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for i in range(0, len(f), 1000):
                part = f.iloc[i: i + 1000]
                found = [np.frombuffer(b, "<u4") for b in part["features"]]
                own, at, seen = np.unique(np.concatenate(found).astype(np.int64), return_inverse=True, return_counts=True)
                toxic = np.repeat(part["toxic"].to_numpy(float), [len(x) for x in found])
                yield pd.DataFrame({"feature": own, "seen": seen, "bad": np.bincount(at, toxic, len(own)).astype(np.int64)})

    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (toxic + 0.5) / (n + 1)
    seen, bad = F.col("seen"), F.col("bad")
    part = lambda x, share: F.when(x > 0, x * F.log(x / seen / share)).otherwise(0.0)
    counts = rows.mapInPandas(counted, "feature long, seen long, bad long").groupBy("feature").agg(
        F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    best = (counts.withColumn("gain", 2 * (part(bad, base) + part(seen - bad, 1 - base)))
            .filter((F.col("gain") > least_gain) & (seen >= min_rows)).orderBy(F.desc("gain"), "feature").limit(max_features))
    return np.array([r.feature for r in best.select("feature").collect()], np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, counterfactual: float = 10.0) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, over at most
    ``sample`` documents that ``labelled_texts`` chooses."""
    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = FeatureIndex()
        for f in bounded(frames):
            texts = f["text"].fillna("")
            swapped = texts.map(swap_identities)
            yield pd.DataFrame({"toxic": f["toxic"], "features": [index.of(t).astype("<u4").tobytes() for t in texts],
                                "swapped": [None if s is None else index.of(s).astype("<u4").tobytes() for s in swapped]})

    row = "toxic int, features binary, swapped binary"
    rows = stored(labelled_texts(docs, labels, "toxic", sample).mapInPandas(features, row))
    hashes = telling_features(rows)

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = hashes.astype("<u4")
        only = lambda b: None if b is None else np.intersect1d(np.frombuffer(b, "<u4"), known).tobytes()
        for f in frames:
            yield f.assign(features=f["features"].map(only), swapped=f["swapped"].map(only))

    few = rows.mapInPandas(reduced, row).toPandas()
    read = lambda b: None if b is None else np.frombuffer(b, "<u4").astype(np.int64)
    return fit_weights([read(b) for b in few["features"]], [read(b) for b in few["swapped"]],
                       few["toxic"].to_numpy(float), hashes, counterfactual)


def toxicity_score(model: ToxicityModel):
    """A column function: text -> probability that it is toxic. Whole texts are
    read; a null or empty text has no features and gets the model's base score."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for batch in texts:
            yield pd.Series([float(of(t or "")) for t in batch])

    return score
