"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good (1) or bad (0).  A line's evidence comes from its
own shape and that of its neighbours (length, distinct words, capitals,
digits, symbols, stuttering), the chain ties adjacent labels together, and
forward-backward gives every line its marginal probability of being good.  The
document's quality is the length-weighted mean of the marginals, calibrated on
labelled documents.

Only documents are labelled, not lines.  Training starts from the document's
label on each of its lines, moves lines of bad documents that look like those
of good ones (boilerplate shared by both) to the good side, and fits the chain
on the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.rows import add_columns, fold, one_label, texts

#: Labelled documents the model is fitted on at most, drawn by a hash of the id.
TRAINING_DOCUMENTS = 6000
#: Scores from this value on count as good.
THRESHOLD = 0.3

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:'\"()-?"
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
SHAPES = 9
#: Places of the shares among the shapes; these also count in a saturating form.
SHARES = slice(4, 9)
WIDTH = SHAPES + 5 + 1


def line_shapes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Shape features and lengths of the non-blank lines of ``text`` (a blank text has one empty line)."""
    rows, sizes = [], []
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        raw = line.encode("utf-8", "replace")
        n, size = len(words), len(raw)
        share = [(size - len(raw.translate(None, chars))) / size for chars in (UPPER, DIGITS, STOPS, SYMBOLS)]
        stutter = sum(map(eq, words, words[1:])) / n
        rows.append([len(set(words)) / n, min(size / n, 40.0) / 10, log1p(n) / 4, n < 4, *share, stutter])
        sizes.append(size)
    if not rows:
        return np.zeros((1, SHAPES), np.float32), np.ones(1, np.float32)
    return np.asarray(rows, np.float32), np.asarray(sizes, np.float32)


def expand(shapes: np.ndarray) -> np.ndarray:
    """The shapes, the shares once more up to a twentieth (whether there are any matters beside how many), and a constant."""
    return np.hstack([shapes, np.minimum(20 * shapes[:, SHARES], 1), np.ones((len(shapes), 1), np.float32)])


def neighbourhood(shapes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Features of every line: its own shapes and those of the lines before and after it in its document."""
    own = expand(shapes)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([own, before, after])


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def posteriors(evidence: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many two-state chains at once, in log-odds.

    ``evidence``: log-odds of every line, document after document;
    ``counts``: lines per document; ``links[i, j]``: score of label j after
    label i.  Returns each line's log-odds given its whole document and the
    forward and backward parts (each without the line's own evidence).
    """
    starts = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    starts, sizes = starts[order], counts[order]
    ends = starts + sizes - 1
    left, right = np.zeros_like(evidence), np.zeros_like(evidence)
    (t00, t01), (t10, t11) = links
    alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] if len(sizes) else 1), side="left")
    for step, n in enumerate(alive, 1):
        at = starts[:n] + step
        x = left[at - 1] + evidence[at - 1]
        left[at] = np.logaddexp(t01, t11 + x) - np.logaddexp(t00, t10 + x)
        at = ends[:n] - step
        x = right[at + 1] + evidence[at + 1]
        right[at] = np.logaddexp(t10, t11 + x) - np.logaddexp(t00, t01 + x)
    return left + right + evidence, left, right


@dataclass
class LineModel:
    """Weights of the chain and the calibration of document scores."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 4.0
    offset: float = 0.0

    def marginals(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the lines per document."""
        x, counts = stacked([d[0] for d in documents])
        return sigmoid(posteriors(x @ self.weights, counts, self.links)[0]), counts

    def means(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The length-weighted mean marginal of every document."""
        p, counts = self.marginals(documents)
        sizes = np.concatenate([d[1] for d in documents])
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(p * sizes, starts) / np.add.reduceat(sizes, starts)

    def scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return sigmoid(self.offset + self.slope * (2 * self.means(documents) - 1))


def stacked(shapes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([len(s) for s in shapes])
    ends = np.cumsum(counts)
    return neighbourhood(np.vstack(shapes), ends - counts, ends - 1).astype(np.float64), counts


def ascend(gradient, size: int, steps: int, rate: float = 0.1) -> np.ndarray:
    """Adam from zero along ``gradient``."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w += rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return w


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 300) -> LineModel:
    """Fit the chain on line shapes of labelled documents.

    Without documents of both labels there is nothing to tell apart: the model
    then gives every document the share of good labels (0.5 without any).
    """
    labels = np.asarray(labels, float)
    width = 3 * WIDTH
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return LineModel(np.zeros(width), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    x, counts = stacked([d[0] for d in documents])
    own = x[:, :WIDTH]
    y = np.repeat(labels, counts)
    alone = ascend(lambda w: own.T @ (y - sigmoid(own @ w)) / len(y) - 1e-6 * w, own.shape[1], steps)
    y = np.where((y == 0) & (own @ alone > 1), 1.0, y)

    ends = np.cumsum(counts)
    inner = np.ones(len(y), bool)
    inner[ends - 1] = False
    here = np.flatnonzero(inner)
    pairs = np.array([[np.mean((y[here] == i) & (y[here + 1] == j)) if len(here) else 0 for j in (0, 1)] for i in (0, 1)])

    def gradient(w: np.ndarray) -> np.ndarray:
        links = w[width:].reshape(2, 2)
        e = x @ w[:width]
        whole, left, right = posteriors(e, counts, links)
        a, b = (left + e)[here], (right + e)[here + 1]
        joint = np.stack([links[0, 0] + 0 * a, links[0, 1] + b, links[1, 0] + a, links[1, 1] + a + b])
        joint = np.exp(joint - joint.max(axis=0)) if len(here) else joint
        expected = (joint / joint.sum(axis=0)).mean(axis=1) if len(here) else pairs.ravel()
        return np.concatenate([x.T @ (y - sigmoid(whole)) / len(y), pairs.ravel() - expected]) - 1e-5 * w

    w = ascend(gradient, width + 4, steps)
    model = LineModel(w[:width], w[width:].reshape(2, 2))
    m = np.stack([2 * model.means(documents) - 1, np.ones(len(labels))])
    model.slope, model.offset = ascend(lambda v: m @ (labels - sigmoid(v @ m)) / len(labels) - 1e-3 * v, 2, 400)
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``most`` of the labelled documents (``labels``: doc_id, label), drawn by a hash of the id.

    Executors turn texts into line shapes; only those reach the driver.
    """
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = documents.select("doc_id", "text").join(drawn, "doc_id").select("text", F.col("label").cast("int").alias("label"))

    def shapes(batch: pa.RecordBatch) -> list[pa.Array]:
        pairs = [line_shapes(t) for t in texts(batch)]
        return [pa.array([a.tobytes() for a, _ in pairs], pa.binary()), pa.array([b.tobytes() for _, b in pairs], pa.binary())]

    got = sorted(add_columns(found, "shapes binary, sizes binary", shapes, keep=["label"]).collect())
    return fit([(np.frombuffer(r.shapes, np.float32).reshape(-1, SHAPES), np.frombuffer(r.sizes, np.float32)) for r in got],
               np.array([r.label for r in got]))


def score(documents: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null, empty and blank texts count as one empty line.  Other columns stay;
    those named like the added ones are replaced.  Repeated rows are scored
    each.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        s = np.clip(model.scores([line_shapes(t) for t in texts(batch)]), 0, 1)
        return [pa.array(s, pa.float64()), pa.array((s >= threshold).astype(np.int32))]

    return add_columns(documents, "score double, predicted int", compute)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; the labels of one fold in five (``held_out``) are not used for training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = one_label(spark.read.parquet(f"{root}/labels.parquet"), "quality")
    model = train(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    held = documents.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    return score(held, model).select("doc_id", "held_out", "score", "predicted")
