"""Vector compression: every vector becomes one code per part, an index into that part's codebook.

The codebooks are learned by Lloyd's algorithm with two trees per part position.  One
splits the parts of a block of vectors into ever smaller groups, the other
splits the entries of the codebook.  The distance between the bounding boxes of two nodes
tells which entries can still be nearest to some part of a group; the others are
dropped.  A group with one entry left goes to it as a whole, by a cached sum.  Only
the parts of undecided leaves are compared with the entries left to them, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.components import saved
from basketflow.llm.vectors import matrix, usable, width_of

#: Vectors whose parts form one tree.
BLOCK = 8192
#: Parts in a leaf.
LEAF = 8


def ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each ``begin`` up to its ``end``, and which pair each belongs to."""
    sizes = end - begin
    of = np.repeat(np.arange(len(begin)), sizes)
    return begin[of] + np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes), of


class Trees:
    """One binary tree over the points of each position; ``points`` is (positions, points, components).

    A node is a stretch of the ordered points, the same for all positions:
    node j of level k reaches from ``edges[k][j]`` to ``edges[k][j + 1]``, and its halves are the nodes 2j and 2j + 1 of the next level.
    """

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        positions, size, _ = points.shape
        self.points = points
        self.order = np.tile(np.arange(size), (positions, 1))
        self.edges = [np.array([0, size])]
        self.boxes = [self.corners()]
        while np.diff(self.edges[-1]).max() > leaf:
            edges, (low, high) = self.edges[-1], self.boxes[-1]
            # Order every node along its longest side, then halve it.
            side = np.repeat((high - low).argmax(axis=2), np.diff(edges), axis=1)
            value = np.take_along_axis(self.points, side[:, :, None], axis=2)[:, :, 0]
            node = np.tile(np.repeat(np.arange(len(edges) - 1), np.diff(edges)), (positions, 1))
            moved = np.lexsort((value, node), axis=1)
            self.order = np.take_along_axis(self.order, moved, axis=1)
            self.points = np.take_along_axis(self.points, moved[:, :, None], axis=1)
            self.edges.append(np.insert(edges, np.arange(1, len(edges)), (edges[:-1] + edges[1:]) // 2))
            self.boxes.append(self.corners())

    def corners(self) -> tuple[np.ndarray, np.ndarray]:
        """The bounding boxes of the nodes of the last level."""
        begin = self.edges[-1][:-1]
        return np.minimum.reduceat(self.points, begin, axis=1), np.maximum.reduceat(self.points, begin, axis=1)


def nearest(parts: Trees, codebooks: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """The nearest entry of every part (ties: the lower index).

    Returns the groups that went to an entry as a whole, as (position, begin, end,
    entry), and the parts decided one by one, as (position, place, entry), both in the order of ``parts``.
    """
    positions, count, _ = codebooks.shape
    # A full tree needs a power of two; the last entry is repeated and, having a higher index, never chosen.
    spare = (1 << (count - 1).bit_length()) - count
    entries = Trees(np.concatenate([codebooks, np.repeat(codebooks[:, -1:], spare, axis=1)], axis=1), 1)
    position, group, entry = np.arange(positions), np.zeros(positions, np.int64), np.zeros(positions, np.int64)
    whole = []
    for step in range(max(len(parts.edges), len(entries.edges))):
        if 0 < step < len(parts.edges):
            position, entry = np.repeat(position, 2), np.repeat(entry, 2)
            group = np.repeat(2 * group, 2) + np.tile([0, 1], len(group))
        if 0 < step < len(entries.edges):
            position, group = np.repeat(position, 2), np.repeat(group, 2)
            entry = np.repeat(2 * entry, 2) + np.tile([0, 1], len(entry))
        level, fine = min(step, len(parts.edges) - 1), min(step, len(entries.edges) - 1)
        (low, high), (lows, highs) = ([c[position, n] for c in t.boxes[k]] for t, k, n in ((parts, level, group), (entries, fine, entry)))
        gap, reach = np.maximum(0, np.maximum(lows - high, low - highs)), np.maximum(highs - low, high - lows)
        node = position * (len(parts.edges[level]) - 1) + group
        reached = np.full(node.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(reached, node, (reach * reach).sum(axis=1))
        left = (gap * gap).sum(axis=1) <= reached[node]
        if fine == len(entries.edges) - 1:
            alone = left & (np.bincount(node[left], minlength=len(reached))[node] == 1)
            edges = parts.edges[level]
            whole.append((position[alone], edges[group[alone]], edges[group[alone] + 1], entries.order[position[alone], entry[alone]]))
            left &= ~alone
        position, group, entry = position[left], group[left], entry[left]
    place, of = ranges(parts.edges[-1][group], parts.edges[-1][group + 1])
    position, number = position[of], entries.order[position, entry][of]
    away = parts.points[position, place] - codebooks[position, np.minimum(number, count - 1)]
    # Distance and index in one number, so that the least one also settles ties.
    key, size = (away * away).sum(axis=1) * len(entries.order[0]) + number, parts.points.shape[1]
    best = np.full(positions * size, np.iinfo(np.int64).max)
    np.minimum.at(best, position * size + place, key)
    single = np.flatnonzero(best < np.iinfo(np.int64).max)
    columns = tuple(np.concatenate(c) for c in zip(*whole, strict=True))
    return columns, (single // size, single % size, best[single] % len(entries.order[0]))


def blocks(batch: pa.RecordBatch, width: int, parts: int, scale: int) -> Iterator[tuple[pa.RecordBatch, Trees]]:
    """The rows of a batch in blocks, each with the trees over its parts."""
    for start in range(0, batch.num_rows, BLOCK):
        block = batch.slice(start, BLOCK)
        vectors = matrix(block["embedding"], width, scale).astype(np.int64)
        yield block, Trees(vectors.reshape(block.num_rows, parts, -1).transpose(1, 0, 2), LEAF)


def improved(rows: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with every entry replaced by the floor of the mean of its parts; unused entries stay.

    Each task adds up its blocks and returns one row per entry and position.
    """
    parts, count, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, size + 1), np.int64)
        for batch in batches:
            for _, trees in blocks(batch, parts * size, parts, scale):
                ones = np.ones((*trees.points.shape[:2], 1), np.int64)
                values = np.concatenate([trees.points, ones], axis=2)
                running = np.pad(values.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))
                (position, begin, end, entry), (alone, place, its) = nearest(trees, codebooks)
                np.add.at(sums, (position, entry), running[position, end] - running[position, begin])
                np.add.at(sums, (alone, its), values[alone, place])
        used = np.argwhere(sums[:, :, -1] > 0)
        lists = pa.array(list(sums[used[:, 0], used[:, 1]]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used[:, 0]), pa.array(used[:, 1]), lists], ["part", "entry", "sums"])

    totals = rows.select("embedding").mapInArrow(run, "part long, entry long, sums array<long>")
    totals = totals.groupBy("part", "entry").agg(*[F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(size + 1)])
    out = codebooks.copy()
    for part, entry, *sums, number in totals.collect():  # one row per entry: their number is fixed
        out[part, entry] = [s // number for s in sums]
    return out


def encode(rows: DataFrame, codebooks: np.ndarray, scale: int) -> DataFrame:
    """``rows`` with ``code``, two hex digits per part, and ``error``, the squared distance to the coded vector."""
    parts, _, size = codebooks.shape
    kept = [c for c in rows.columns if c != "embedding"]
    schema = rows.select(*kept).schema.add("code", "string").add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, trees in blocks(batch, parts * size, parts, scale):
                (position, begin, end, entry), (alone, at, its) = nearest(trees, codebooks)
                place, of = ranges(begin, end)
                numbers = np.zeros(trees.order.shape, np.int64)
                numbers[np.append(position[of], alone), np.append(place, at)] = np.append(entry[of], its)
                away = trees.points - np.take_along_axis(codebooks, numbers[:, :, None], axis=1)
                codes, errors = np.zeros_like(numbers), np.zeros_like(numbers)
                np.put_along_axis(codes, trees.order, numbers, axis=1)
                np.put_along_axis(errors, trees.order, (away * away).sum(axis=2), axis=1)
                text = [c.tobytes().hex() for c in codes.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([block[c] for c in kept] + [pa.array(text, pa.string()), pa.array(errors.sum(axis=0))], schema.names)

    return rows.mapInArrow(run, schema)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for every vector of (vec_id, label, embedding), and the codebooks.

    Components count as floor(scale * component).  The codebooks start as the parts of the
    vectors with the smallest ids and are improved ``rounds`` times; they are
    (part, entry, component) and hold at most 256 entries.

    Rows without a finite vector are left out.  Repeated rows are coded each.  Vectors shorter
    than the longest, and a length that ``parts`` does not divide, are filled up
    with zeros.  Ids and labels may be null; ids that are null come last.  Other columns are ignored.
    An empty table gives no rows and codebooks without entries.
    """
    rows = vectors.where(usable("embedding")).select("vec_id", "label", "embedding")
    width = max(1, -(-width_of(rows, "embedding") // parts)) * parts
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    start = matrix(first["embedding"].combine_chunks(), width, scale).astype(np.int64)
    codebooks = start.reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        codebooks = improved(rows, codebooks, scale)
    return encode(rows, codebooks, scale), codebooks


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Codes and errors of all vectors, the error of all vectors of the same label, and a digest of the codebooks."""
    coded, codebooks = compress(vectors)
    coded = saved(coded)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def compressed_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings."""
    return coded_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
