"""Toxic documents, learned from confirmed examples and unlabelled text.

Only some toxic documents are known; the rest of the corpus is unlabelled and
holds more of them.  The classifier minimises the non-negative
positive-unlabelled risk: with ``prior`` the share of toxic documents, the loss
of calling unlabelled text toxic is corrected by the part that toxic text
contributes to it, and the corrected part is kept from falling below zero
(which would mean that the model has begun to memorise the examples).

The features are the distinct words of a text and their first letters, so that
unseen endings of a known stem still count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.rows import add_columns, fold, one_label, texts

#: Confirmed toxic and unlabelled documents the model is fitted on at most, drawn by a hash of the id.
TOXIC_DOCUMENTS = 2000
UNLABELLED_DOCUMENTS = 4000
#: Features kept at most, the most telling first.
FEATURES = 5000
#: Scores from this value on count as toxic.
THRESHOLD = 0.7
#: Lengths of the word beginnings that are features beside the whole word.
STEMS = (4, 5, 6)
SHORTEST = 4

#: Words are runs of letters, whatever signs stand around them.
LETTERS = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word and its beginnings, marked by a dot."""
    return [word, *(word[:n] + "." for n in STEMS if len(word) >= n)]


def head(feature: str) -> str:
    """What a word must begin with to have the feature."""
    return feature[:SHORTEST]


def words(text: str) -> set[str]:
    """The distinct words of ``text`` in lower case."""
    return set(LETTERS.findall(text.lower()))


@dataclass
class ToxicModel:
    """Weight per feature; a document's log-odds are the sum over its distinct features."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.heads = {head(f) for f in self.weights}

    def hits(self, found: Iterable[str]) -> set[str]:
        """The features of a text's distinct words that have a weight."""
        heads, weights = self.heads, self.weights
        near = [w for w in found if w[:SHORTEST] in heads]
        return {f for w in near for f in features(w) if f in weights}

    def score(self, text: str) -> float:
        x = self.bias + sum(self.weights[f] for f in sorted(self.hits(words(text))))
        return float(1 / (1 + np.exp(-np.clip(x, -60, 60))))


def telling(toxic: list[list[str]], unlabelled: list[list[str]], most: int) -> list[str]:
    """Features of at least three toxic texts, three times as frequent there as in
    unlabelled text and more frequent than chance explains (five standard deviations)."""
    p = Counter(f for text in toxic for f in {f for w in text for f in features(w)})
    p = {f: c for f, c in p.items() if c >= 3}
    any_of = ToxicModel(p, 0)
    u = Counter(f for text in unlabelled for f in any_of.hits(text))
    chance = {f: len(toxic) * (u[f] + 1) / (len(unlabelled) + 1) for f in p}
    found = {f: (c - chance[f]) / chance[f] ** 0.5 for f, c in p.items() if c >= 3 * chance[f]}
    return sorted((f for f, z in found.items() if z >= 5), key=lambda f: (-found[f], f))[:most]


def fit(toxic: list[list[str]], unlabelled: list[list[str]], prior: float, steps: int = 300, most: int = FEATURES) -> ToxicModel:
    """Minimise the non-negative positive-unlabelled risk of a linear model by Adam; texts are given as their distinct words.

    Without toxic examples every text gets a score near zero.
    """
    if not toxic:
        return ToxicModel({}, -20.0)
    prior = min(max(prior, 1e-4), 0.5)
    names = telling(toxic, unlabelled, most)
    place = {f: i for i, f in enumerate(names)}
    any_of = ToxicModel(place, 0)
    rows, cols = [], []
    for i, text in enumerate(toxic + unlabelled):
        hits = [place[f] for f in any_of.hits(text)]
        rows += [i] * len(hits)
        cols += hits
    rows, cols = np.array(rows, int), np.array(cols, int)
    n, total = len(toxic), len(toxic) + len(unlabelled)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -60, 60)))
    w, m, v = (np.zeros(len(names) + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for t in range(1, steps + 1):
        x = np.bincount(rows, w[cols], total) + w[-1]
        s = sigmoid(x)
        # Logistic losses: -log s for "toxic" and -log(1 - s) for "clean".
        clean = np.logaddexp(0, x)
        corrected = clean[n:].mean() - prior * clean[:n].mean() if total > n else 0.0
        g = np.zeros(total)
        if corrected >= 0:
            g[:n] = prior * ((s[:n] - 1) - s[:n]) / n
            g[n:] = s[n:] / max(1, total - n)
        else:  # step back from the over-fitted part alone
            g[:n] = prior * s[:n] / n
            g[n:] = -s[n:] / max(1, total - n)
        grad = np.append(np.bincount(cols, g[rows], len(names)), g.sum()) + 1e-5 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return ToxicModel({f: float(a) for f, a in zip(names, w[:-1], strict=True)}, float(w[-1]))


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None, toxic_most: int = TOXIC_DOCUMENTS,
          unlabelled_most: int = UNLABELLED_DOCUMENTS, prior: float | None = None) -> ToxicModel:
    """Fit on the documents for which the condition ``usable`` holds (default: all).

    ``labels`` (doc_id, label) confirms toxic documents.  ``prior`` is the
    share of toxic documents in the corpus; by default that among the labelled
    ones.  Unlabelled text is drawn from all usable documents; the numbers
    drawn are bounded by the two limits.
    """
    usable = F.lit(True) if usable is None else usable
    labels = labels.where(usable)
    share = labels.agg(F.avg("label")).first()[0] or 0.0
    positive = labels.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxic_most)
    rest = documents.where(usable).select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(unlabelled_most)
    drawn = (positive.select("doc_id", F.lit(1).alias("toxic"))
             .unionByName(rest.select("doc_id", F.lit(0).alias("toxic"))).distinct())
    chosen = documents.select("doc_id", "text").join(drawn, "doc_id").select("toxic", "text")
    # Distinct words, not whole texts, go to the driver.
    got = add_columns(chosen, "words array<string>", lambda b: [pa.array([sorted(words(t)) for t in texts(b)], pa.list_(pa.string()))], keep=["toxic"]).collect()
    sides = [sorted(r.words for r in got if r.toxic == k) for k in (1, 0)]
    return fit(*sides, share if prior is None else prior)


def score(documents: DataFrame, model: ToxicModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts hold no words and score low.  Other columns stay;
    those named like the added ones are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        s = np.array([model.score(t) for t in texts(batch)])
        return [pa.array(s, pa.float64()), pa.array((s >= threshold).astype(np.int32))]

    return add_columns(documents, "score double, predicted int", compute)


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the labels of one fold in three (``held_out``) are not used for training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = one_label(spark.read.parquet(f"{root}/labels.parquet"), "toxic")
    model = train(documents, labels, fold(F.col("doc_id"), 3) != 1)
    held = documents.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "text")
    return score(held, model).select("doc_id", "held_out", "score", "predicted")
