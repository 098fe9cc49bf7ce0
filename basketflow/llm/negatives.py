"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Scores are inner products.  Every vector is cut into segments, and for each
segment its mean and deviation are stored.  Within a segment the inner product
differs from length * mean * mean by at most length * deviation * deviation, so the
summaries alone bound a score from both sides.  Coarse segments are tried
first, then finer ones, and only rows that some anchor may still need are scored exactly.

Rows are dealt to parts, and every part meets all anchors, a block at a time.
A part grows with the square root of the number of rows, and so does the number of parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from basketflow.llm.components import saved
from basketflow.llm.vectors import matrix, usable, width_of

#: Components per segment, from coarse to fine.
SEGMENTS = (16, 4, 2)
#: Rows of a part, for each unit of the square root of all rows.
PART = 64
#: Anchors and rows that are compared at a time.
ANCHORS = 128
ROWS = 8192


class Summaries:
    """Means and deviations of the segments of many vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.levels = []
        for length in SEGMENTS:
            padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
            cut = padded.reshape(len(vectors), -1, length).astype(np.float32)
            root = np.float32(math.sqrt(length))
            self.levels.append((cut.mean(axis=2) * root, cut.std(axis=2) * root))
        self.norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))

    def bounds(self, level: int, other: "Summaries", rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each vector can have with each of the other's ``rows``."""
        mean, deviation = self.levels[level]
        means, deviations = (x[rows] for x in other.levels[level])
        middle, spread = mean @ means.T, deviation @ deviations.T
        spread += np.outer(self.norms, other.norms[rows]) * 1e-5 + 1  # rounding of 32-bit sums
        return middle - spread, middle + spread


class Part:
    """The rows of one part, in memory."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.summaries = Summaries(vectors)

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, of: np.ndarray, least: np.ndarray,
               most: np.ndarray, same: bool, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``first`` rows of each window, as (window, row id, score).

        Window k belongs to anchor ``of[k]`` (ascending; every anchor has one)
        and takes scores from ``least[k]`` to ``most[k]``.  ``same`` asks for rows of the anchor's label, else of any other.
        """
        anchors, starts = Summaries(vectors), np.flatnonzero(np.diff(of, prepend=-1))
        exact, top = vectors.astype(np.float64), np.maximum.reduceat(most, starts)
        window, row, score = (np.empty(0, np.int64) for _ in range(3))
        least = least.copy()
        # The first rows set a level that most later ones stay below.
        edges = [0, *range(min(ROWS // 8, len(self.ids)), len(self.ids), ROWS), len(self.ids)]
        for begin, end in zip(edges, edges[1:]):
            rows = np.arange(begin, end)
            wanted = ((labels[:, None] == self.labels[rows]) == same) & (ids[:, None] != self.ids[rows])
            low = np.minimum.reduceat(least, starts)
            for level in range(len(SEGMENTS)):
                needed = wanted.any(axis=0)
                rows, wanted = rows[needed], wanted[:, needed]
                lower, upper = anchors.bounds(level, self.summaries, rows)
                wanted &= (upper >= low[:, None]) & (lower <= top[:, None])
            needed = wanted.any(axis=0)
            rows, wanted = rows[needed], wanted[:, needed]
            scores = (exact @ self.vectors[rows].T.astype(np.float64)).astype(np.int64)
            k, column = np.nonzero(wanted[of] & (scores[of] >= least[:, None]) & (scores[of] <= most[:, None]))
            window, row = np.concatenate([window, k]), np.concatenate([row, self.ids[rows[column]]])
            score = np.concatenate([score, scores[of[k], column]])
            order = np.lexsort((row, -score, window))
            place = np.arange(len(order)) - np.searchsorted(window[order], window[order])
            full = order[place == first - 1]
            least[window[full]] = score[full]
            order = order[place < first]
            window, row, score = window[order], row[order], score[order]
        return window, row, score


def first_rows(rows: DataFrame, anchors: DataFrame, width: int, scale: int, same: bool, first: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, row_id, score, place) for the ``first`` rows of each window of each anchor.

    ``rows`` and ``anchors`` have id, label and vector; anchors also ``windows``, an array of
    (positive_id, positive_score, least, most).  Higher scores come first, ties by smaller id.
    """
    parts = max(1, round(math.sqrt(rows.count()) / PART))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "label", "vector",
                        F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "id", "label", "vector", "windows")
    both = dealt.union(asked).repartition(parts, "part").sortWithinPartitions("part", "asks")
    names = ["anchor_id", "positive_id", "positive_score", "row_id", "score"]

    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"], width, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, part = None, [], None
        for batch in batches:
            key = batch["part"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin and key[begin] // 2 != number:
                    number, held, part = key[begin] // 2, [], None
                if end > begin and key[begin] % 2 == 0:
                    held.append(columns(batch.slice(begin, end - begin)))
                    continue
                if held:
                    part, held = Part(*map(np.concatenate, zip(*held, strict=True))), []
                for start in range(begin, end if part else begin, ANCHORS):
                    block = batch.slice(start, min(ANCHORS, end - start))
                    ids, labels, vectors = columns(block)
                    windows = block["windows"].flatten()
                    mark, of_mark, least, most = (x.to_numpy() for x in windows.flatten())
                    of = np.repeat(np.arange(len(ids)), np.diff(block["windows"].offsets.to_numpy()))
                    k, row, score = part.search(ids, labels, vectors, of, least, most, same, first)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[of[k]], mark[k], of_mark[k], row, score)], names)

    found = both.mapInArrow(run, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= first)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    Anchors are the rows for which ``anchor`` (a condition on vec_id) holds.  An anchor's
    positives are its ``positives`` best rows of the same label; for each of
    them the best ``negatives`` rows of other labels are returned whose score is ``low`` to
    ``high`` per cent of the positive's.  Scores are inner products of floor(scale * component).

    Rows without id, label or a finite vector take no part.  Of rows that share an
    id one counts (the first by label, then vector).  Shorter vectors count as ending in zeros.  Equal
    scores are ordered by id.  Other columns are ignored.  An empty table gives no rows.
    """
    usable_rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    rows = usable_rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")).alias("row"))
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    width = width_of(rows, "vector")
    anchors = rows.withColumnRenamed("id", "vec_id").where(anchor).withColumnRenamed("vec_id", "id")

    def window(row: Column, score: Column, least: Column, most: Column) -> Column:
        fields = {"positive_id": row, "positive_score": score, "least": least, "most": most}
        return F.struct(*[c.cast("long").alias(n) for n, c in fields.items()])

    everything = F.array(window(F.lit(0), F.lit(0), F.lit(-2 ** 62), F.lit(2 ** 62)))
    best = first_rows(rows, anchors.withColumn("windows", everything), width, scale, True, positives)
    # Below zero the upper end of the range lies under the lower one.
    best = best.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(
        window(F.col("row_id"), F.col("score"), F.expr(f"(score * {low} + 99) div 100"), F.expr(f"score * {high} div 100"))).alias("windows"))
    found = first_rows(rows, anchors.join(saved(best), "id"), width, scale, False, negatives)
    return found.select("anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
