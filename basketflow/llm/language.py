"""Log-probabilities of texts from a log-bilinear neural language model.

The odds of a word after another are the inner product of two learned vectors, one of the word before and one of the word that
follows, on top of the word's frequency.  The vectors are trained by noise-contrastive estimation: they
tell the pairs that occur in the corpus from pairs with words drawn by frequency.  Afterwards matrix products
over the whole vocabulary give each context its normalising constant, so that the probabilities of all words add up to one.

Training alternates.  First the pairs are dealt by the word before, and each task fits the vectors of its own
words to the fixed vectors of the others; then they are dealt by the word that follows.  Every vector so has one owner.

Words above a fixed share of all tokens have vectors of their own, which bounds their number
whatever the size of the corpus.  Rarer words share the vectors of all words of about their
frequency and divide the probability by their counts, which come from the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.components import saved
from basketflow.llm.rows import SLICE, add_columns, fold

#: A word has vectors of its own if it makes up such a share of all tokens and occurs so often.
SHARE, OFTEN = 1e-5, 20
#: The most frequent words, whose counts every task has along; the counts of others are joined.
COMMON = 200_000
#: Components of a vector.
WIDTH = 16
#: Rounds of training, and steps that a task takes each time it fits its vectors.
ROUNDS, STEPS = 3, 2
#: Words drawn as noise for each fit, and how many of them stand against one that occurs.
NOISE, AGAINST = 1024, 50
#: Occurrences that a vector's pull towards zero weighs.
PRIOR = 10
#: Entries and pairs that are fitted or normalised at a time.
BLOCK, PAIRS = 512, 500_000
#: Counts and hashes a task holds before it passes them on.
HELD = 300_000
REMEMBERED = 150_000

#: What stands for the end of a text; also the context of its first word.
END = xxhash.xxh64_intdigest(b" end") - 2 ** 63


class WordKeys(dict):
    """64-bit keys of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) - 2 ** 63
        return value


#: One per Python worker.
KEYS = WordKeys()


def tokens(text: str | None) -> np.ndarray:
    """Keys of the words (runs without ASCII white space, A-Z in lower case) and of the end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.append(np.fromiter(map(KEYS.__getitem__, words), np.int64, len(words)), END)


def counted(documents: DataFrame, codes: Callable[[str | None], np.ndarray]) -> DataFrame:
    """(key, n): how often each 64-bit code that ``codes`` finds in a text occurs in all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                found = np.concatenate([codes(t) for t in batch.column("text").slice(start, SLICE).to_pylist()])
                more, times = np.unique(found, return_counts=True)
                keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, times]), len(keys)).astype(np.int64)
                if len(keys) > HELD:
                    yield out(keys, n)
                    keys, n = keys[:0], n[:0]
        yield out(keys, n)

    return documents.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class LanguageModel:
    """Counts of the common words (sorted by key), and the vectors of their entries.

    ``entry`` gives the entry of each common word and ``part`` the log10 of its share in it.  The
    last entry stands for all other words, known or not; ``others`` are their occurrences and their number.
    ``before`` and ``after`` hold a vector per entry as context and as next word; ``norms`` are the logs of the normalising constants.
    """

    keys: np.ndarray
    counts: np.ndarray
    entry: np.ndarray
    part: np.ndarray
    total: int
    distinct: int
    others: tuple[int, int]
    before: np.ndarray
    after: np.ndarray
    norms: np.ndarray

    def entries(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key among the common words (-1: none) and its entry."""
        if not len(self.keys):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, at, -1), np.where(known, self.entry[at], len(self.before) - 1)

    def log10(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 P(entry | entry before it)."""
        return (np.einsum("ij,ij->i", self.before[context], self.after[target]) - self.norms[context]) / np.float32(math.log(10))


def fitted(mine: np.ndarray, fixed: np.ndarray, starts: np.ndarray, other: np.ndarray, n: np.ndarray, noise: np.ndarray, free: int) -> np.ndarray:
    """``mine`` after some Newton steps on the noise-contrastive loss of the pairs that occur.

    The pairs of row k begin at ``starts[k]``; each has a row of ``fixed`` and occurs ``n`` times.  Only the
    first ``free`` components change.  The curvature of pairs that occur enters by its diagonal.
    """
    total, of = np.add.reduceat(n, starts)[:, None], np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(n))))
    drawn, odds, diagonal = fixed[noise, :], np.float32(math.log(AGAINST)), np.arange(free)
    squares = (drawn[:, :free, None] * drawn[:, None, :free]).reshape(len(noise), -1)
    mine = mine.copy()
    for _ in range(STEPS):
        theirs = fixed[other]
        real = sigmoid(np.einsum("ij,ij->i", mine[of], theirs) - odds)[:, None]
        theirs, times = theirs[:, :free], n[:, None]
        false = sigmoid(mine @ drawn.T - odds)
        pull = PRIOR / total
        slope = pull * mine[:, :free] + AGAINST / len(noise) * false @ drawn[:, :free] - np.add.reduceat(times * (1 - real) * theirs, starts) / total
        curve = (AGAINST / len(noise) * (false * (1 - false)) @ squares).reshape(-1, free, free)
        curve[:, diagonal, diagonal] += pull + 1e-6 + np.add.reduceat(times * real * (1 - real) * theirs * theirs, starts) / total
        mine[:, :free] -= np.clip(np.linalg.solve(curve, slope[:, :, None])[:, :, 0], -1, 1)
    return mine


def improved(pairs: DataFrame, owner: str, other: str, mine: np.ndarray, fixed: np.ndarray, noise: np.ndarray, free: int) -> np.ndarray:
    """``mine`` with every vector fitted to the pairs of its entry; ``pairs`` are dealt and sorted by ``owner``.

    One row per entry comes back, and their number is bounded by the share of tokens that an entry needs.
    """
    current = pairs.sparkSession.sparkContext.broadcast((mine, fixed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[b[c].to_numpy() for c in (owner, other, "n")] for b in batches if b.num_rows]
        if not columns:
            return
        owners, others, n = (np.concatenate(c) for c in zip(*columns, strict=True))
        mine, fixed = current.value
        starts = np.append(np.flatnonzero(np.append(True, np.diff(owners) > 0)), len(owners))
        first = 0
        while first < len(starts) - 1:
            last = max(first + 1, min(first + BLOCK, np.searchsorted(starts, starts[first] + PAIRS, side="right") - 1))
            begin, end, rows = starts[first], starts[last], owners[starts[first:last]]
            new = fitted(mine[rows], fixed, starts[first:last] - begin, others[begin:end], n[begin:end].astype(np.float32), noise, free)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(new), pa.list_(pa.float32()))], ["entry", "vector"])
            first = last

    found = pairs.mapInArrow(run, "entry long, vector array<float>").toArrow()
    out = mine.copy()
    if len(found):
        out[found["entry"].to_numpy()] = found["vector"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
    return out


def normalised(spark: SparkSession, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The log of the sum of exp(context * word) over all words, for every context."""
    shared = spark.sparkContext.broadcast((before, after))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch["id"].slice(start, BLOCK)
                scores = shared.value[0][rows.to_numpy()] @ shared.value[1].T
                top = scores.max(axis=1)
                norms = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
                yield pa.RecordBatch.from_arrays([rows, pa.array(norms.astype(np.float32))], ["id", "norm"])

    found = spark.range(0, len(before), numPartitions=-(-len(before) // BLOCK)).mapInArrow(run, "id long, norm float").toArrow()
    out = np.zeros(len(before), np.float32)
    out[found["id"].to_numpy()] = found["norm"].to_numpy()
    return out


def vocabulary(words: DataFrame) -> LanguageModel:
    """The entries of all counted ``words`` (key, n), with vectors that say no more than the frequencies."""
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    order = np.argsort(common["key"].to_numpy())
    keys, counts = common["key"].to_numpy()[order], common["n"].to_numpy()[order]
    own = counts >= max(OFTEN, SHARE * total)
    # Rarer words are grouped by powers of two of their counts.
    level = np.log2(np.maximum(counts, 1)).astype(int)
    levels = np.unique(level[~own])
    entry = np.where(own, np.cumsum(own) - 1, own.sum() + np.searchsorted(levels, level))
    size = int(own.sum()) + len(levels) + 1
    others = int(total) - int(counts.sum()), int(distinct) - len(keys)
    weight = np.bincount(entry, weights=counts, minlength=size).astype(np.float64)
    weight[-1] = others[0] + 0.5 * (others[1] + 1)
    before, after = np.zeros((size, WIDTH + 1), np.float32), np.zeros((size, WIDTH + 1), np.float32)
    before[:, WIDTH], after[:, WIDTH] = 1, np.log(weight / weight.sum())
    return LanguageModel(keys, counts, entry, np.log10(counts / weight[entry]), int(total), int(distinct), others, before, after, np.zeros(size, np.float32))


def train(documents: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Fit on all ``documents``; also returns the counts (key, n) of all their words.

    Words and pairs of neighbouring entries are counted by Spark over the whole corpus, and every pair is learned from.
    An empty corpus gives a model in which every word is as likely.
    """
    spark = documents.sparkSession
    words = saved(counted(documents, tokens))
    model = vocabulary(words)
    if not model.total:
        return model, words
    size = len(model.before)

    def pairs(text: str | None) -> np.ndarray:
        entry = model.entries(np.append(END, tokens(text)))[1]
        return entry[:-1] * size + entry[1:]

    followed = counted(documents, pairs).select(F.expr(f"key div {size}").alias("context"), F.expr(f"key % {size}").alias("next"), "n")
    followed = saved(followed)
    tasks = -(-size // BLOCK)
    dealt = {c: saved(followed.repartition(tasks, c).sortWithinPartitions(c)) for c in ("context", "next")}
    chance, frequency = np.random.default_rng(1), model.after[:, WIDTH].copy()
    share = np.exp(frequency.astype(np.float64))
    before, after = model.before, model.after
    before[:, :WIDTH], after[:, :WIDTH] = chance.normal(0, 0.1, (size, WIDTH)), chance.normal(0, 0.3, (size, WIDTH))
    after[:, WIDTH] = 0  # against noise drawn by frequency, a vector has to tell only what exceeds that
    for _ in range(ROUNDS):
        before = improved(dealt["context"], "context", "next", before, after, chance.choice(size, NOISE, p=share / share.sum()), WIDTH)
        after = improved(dealt["next"], "next", "context", after, before, chance.choice(size, NOISE, p=share / share.sum()), WIDTH + 1)
    after[:, WIDTH] += frequency
    model.before, model.after, model.norms = before, after, normalised(spark, before, after)
    return model, words


#: What ``score`` adds.
ADDED = ["n_tokens", "n_known", "base_score", "score"]


def score(documents: DataFrame, model: LanguageModel, words: DataFrame) -> DataFrame:
    """``documents`` without ``text`` but with n_tokens, n_known, base_score and score; scores are log10 probabilities.

    ``base_score`` is that of smoothed word frequencies, ``score`` that of the
    model.  Null and empty texts consist of their end alone.  Repeated rows are scored each.
    Other columns stay; those named like the added ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in documents.columns if c.lower() not in ("text", *ADDED)]
    kept = documents.select(F.struct(*[F.col(f"`{c}`") for c in rest], F.lit(0).alias("")).alias("kept"), "text")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        m = shared.value
        found = [tokens(text) for text in batch["text"].to_pylist()]
        sizes = np.array([len(keys) for keys in found])
        starts, keys = np.cumsum(sizes) - sizes, np.concatenate(found)
        place, entry = m.entries(keys)
        context = np.append(0, entry[:-1])
        context[starts] = m.entries(np.array([END]))[1]
        common = place >= 0
        n, logs = np.where(common, m.counts[place] if len(m.counts) else 0, 0), m.log10(context, entry).astype(np.float64)
        logs[common] += m.part[place[common]]
        base = np.where(common, np.log10((n + 0.5) / (m.total + 0.5 * (m.distinct + 1))), 0)
        # The counts of other words are joined later; each document lists them once.
        rare = np.rec.fromarrays([np.repeat(np.arange(len(sizes)), sizes)[~common], keys[~common]], names="row,key")
        listed, times = np.unique(rare, return_counts=True)
        edges = np.searchsorted(listed["row"], np.arange(len(sizes) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays([pa.array(listed["key"].copy()), pa.array(times)], ["key", "n"]))
        sums = [np.add.reduceat(x, starts) for x in (common.astype(np.int64), base, logs)]
        return [pa.array(sizes), *map(pa.array, sums), lists]

    added = "n_tokens long, n_known long, base_score double, score double, rare array<struct<key:bigint,n:bigint>>"
    rows = saved(add_columns(kept, added, compute, keep=["kept"]).withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.inline("rare")).withColumnRenamed("n", "times")
    n, (occurrences, number) = F.coalesce("n", F.lit(0)), model.others
    base = F.log10((n + 0.5) / F.lit(model.total + 0.5 * (model.distinct + 1)))
    part = F.log10((n + 0.5) / F.lit(occurrences + 0.5 * (number + 1)))
    sums = (rare.join(words, "key", "left").groupBy("row")
            .agg(F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * base).alias("base"), F.sum(F.col("times") * part).alias("parts")))
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rows.join(sums, "row", "left").select(*[F.col("kept")[c].alias(c) for c in rest], "n_tokens", add("n_known", "known"), add("base_score", "base"), add("score", "parts"))


def document_likelihood_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; one fold in five (``held_out``) is not learned from."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", (fold(F.col("doc_id"), 5) == 1).alias("held_out"), "text")
    model, words = train(documents.where("not held_out"))
    return (score(documents, model, words)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"))
