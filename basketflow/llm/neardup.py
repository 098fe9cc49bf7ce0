"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct word shingles.  Equal sets form one class
at once.  MinHash samples of every class are cut into bands; classes that
share a band are candidates.  The samples are also folded into a bitmap where
each flips one bit: samples that two classes share cancel out in the XOR of
their bitmaps, so its population count tells high similarities apart
precisely, in eight words per class.  A second bitmap, where every shingle flips
a bit, never differs in more bits than the sets differ in shingles, so it rules
out candidates just below the limit without losing a link.  Candidates that
pass both are compared on their full sets.

A band may be shared by very many classes.  Its members are first compared
with one of them only.  Most then fall into one component, and only members of
different components are compared with each other afterwards, so that no link
that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.components import components, saved
from basketflow.llm.rows import SLICE, add_columns, key_filter, may_have

#: A pair at similarity 0.8 shares none of 32 bands of 5 samples with a probability of 3 in a million.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
BITS = 512
#: Bits of the bitmap of the whole set; sets that differ in many more shingles are told apart by the samples alone.
SET_BITS = 2048
#: Candidates this far below are still compared: six standard deviations of a similarity estimated from
#: 160 samples, as samples that fall on one place of the bitmap blur it further.
SLACK = 0.2
WORDS = 5
#: Hashes of words remembered by each task.
REMEMBERED = 150_000

DRAW = np.random.default_rng(20)
FACTORS = (DRAW.integers(0, 2 ** 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
SHIFTS = DRAW.integers(0, 2 ** 32, SAMPLES, dtype=np.uint32)[:, None]
SALTS = DRAW.integers(0, 2 ** 63, SAMPLES, dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total + h[k:len(h) - width + 1 + k])
    return np.unique(total)


def samples(found: np.ndarray) -> np.ndarray:
    """MinHash samples of a set of shingle hashes."""
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    x = (found >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(x), 1024):
        np.minimum(low, (FACTORS * x[k:k + 1024] + SHIFTS).min(axis=1), out=low)
    return low


def bands(low: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    parts = mixed(low.astype(np.uint64) + SALTS).reshape(BANDS, ROWS)
    return mixed(parts.sum(axis=1, dtype=np.uint64)).view(np.int64)


def odd_sketch(low: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, as 64-bit words."""
    return parity(mixed(low.astype(np.uint64) ^ SALTS), BITS)


def parity(values: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` places where each value has flipped one, as 64-bit words."""
    odd = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_bits(similarity: float) -> int:
    """The XOR of two sketches at ``similarity`` has so many bits on average."""
    return int(BITS / 2 * (1 - exp(-4 * SAMPLES * (1 - similarity) / BITS))) + 1


def apart(a: Column, b: Column, bits: int) -> Column:
    """Bits that differ between two bitmaps."""
    total = F.lit(0)
    for k in range(bits // 64):
        total = total + F.bit_count(a[k].bitwiseXOR(b[k]))
    return total


def may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether two classes (n_shingles, sketch, flips) may have ``100 * intersection >= percent * union``.

    Such sets differ in at most ``(100 - percent) / (100 + percent)`` of the sum of their sizes.
    """
    alike = apart(a["sketch"], b["sketch"], BITS) <= most_bits(percent / 100 - SLACK)
    differ = apart(a["flips"], b["flips"], SET_BITS)
    return alike & (differ * (100 + percent) <= (a["n_shingles"] + b["n_shingles"]) * (100 - percent))


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands, sketch, flips) of every document; the last four are null for empty sets."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, digests, keys, sketches, flips = [], [], [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text, width, HASHES)
            sizes.append(len(found))
            if len(found):
                low = samples(found)
                digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(bands(low))
                sketches.append(odd_sketch(low))
                flips.append(parity(found, SET_BITS))
            else:
                for column in (digests, keys, sketches, flips):
                    column.append(None)
        longs = pa.list_(pa.int64())
        return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, longs), pa.array(sketches, longs), pa.array(flips, longs)]

    return add_columns(documents.select("doc_id", "text"), "n_shingles long, digest binary, bands array<long>, sketch array<long>, flips array<long>",
                       compute, keep=["doc_id"])


#: One per Python worker.
HASHES = WordHashes()


def confirmed(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those (a, b) of ``pairs`` whose full sets have ``100 * intersection >= percent * union``.

    The set of ``a`` comes first and its partners follow it in one sorted
    stream, so a task holds one set at a time.  The partners of a node with
    very many are spread over several streams, each led by that node's set.
    """
    pairs = saved(pairs.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(64)).alias("part")))
    leads = pairs.select(F.col("a").alias("doc_id"), "a", "part", F.lit(None).cast("long").alias("b")).distinct()
    places = leads.union(pairs.select(F.col("b").alias("doc_id"), "a", "part", "b"))
    wanted = documents.sparkSession.sparkContext.broadcast(key_filter(places.select(F.xxhash64("doc_id").alias("key"))))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets of the documents in question; texts are not shuffled."""
        for batch in batches:
            chosen = np.flatnonzero(may_have(wanted.value, batch.column("key").to_numpy()))
            for k in range(0, len(chosen), SLICE):
                part = batch.take(pa.array(chosen[k:k + SLICE]))
                sets = [shingles(t, width, HASHES).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "found"])

    keyed = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    sets = keyed.mapInArrow(compute, "doc_id long, found binary")
    stream = (places.join(sets, "doc_id").select("a", "part", "b", "found")
              .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, leaders = None, []
        for batch in batches:
            a, b = [], []
            for x, part, y, found in zip(*(batch.column(k) for k in range(4)), strict=True):
                x, part, y = x.as_py(), part.as_py(), y.as_py()
                mine = np.frombuffer(found.as_buffer(), np.uint64)
                if y is None:
                    if (x, part) != at:
                        at, leaders = (x, part), []
                    leaders.append(mine.copy())
                    continue
                for other in leaders:
                    common = len(np.intersect1d(mine, other, assume_unique=True))
                    if 100 * common >= percent * (len(mine) + len(other) - common):
                        a.append(x)
                        b.append(y)
                        break
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return stream.mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = WORDS, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents whose sets of shingles have ``100 * intersection >= percent *
    union`` are linked; ``component_id`` is the smallest doc_id reached, itself
    included, and ``kept`` marks the one document of each component that has it.
    Documents without words are linked with nothing.  Rows that share a
    doc_id count as one document.  Rows without a doc_id belong to the
    component of an equal document, if there is one, and are kept otherwise.
    """
    marked = saved(signatures(documents, width))
    classes = saved(marked.where("digest is not null").groupBy("digest")
                    .agg(F.min_by(F.struct("bands", F.struct("n_shingles", "sketch", "flips").alias("bits")), F.coalesce("doc_id", F.lit(2 ** 63 - 1))).alias("of"), F.min("doc_id").alias("node")))
    nodes = classes.where("node is not null").select("node", "of.bands", "of.bits")
    shared = nodes.select("node", F.explode("bands").alias("band"))
    sizes = shared.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(shared.join(sizes, "band"))
    # The text that others were edited from shares more bands than they do among each other: it makes the best centre.
    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = members.join(central, "node").groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("centre"))
    sketches = nodes.select("node", "bits")

    stars = members.join(centres, "band").where("node <> centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    near = (stars.join(sketches.toDF("a", "sa"), "a").join(sketches.toDF("b", "sb"), "b")
            .where(may_link(F.col("sa"), F.col("sb"), percent)).select("a", "b"))
    links = saved(confirmed(near, documents, width, percent))
    first = components(links)

    # Members of one band that are still apart: all pairs but those within a component.
    placed = (members.join(first, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")))
    mixed_bands = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    placed = saved(placed.join(mixed_bands, "band", "left_semi").join(sketches, "node"))
    main = (placed.groupBy("band", "component").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    left = placed.join(main, "band").where("component <> main").select("band", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("bits").alias("sa"), "main")
    right = placed.select("band", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("bits").alias("sb"))
    apart_yet = (left.join(right, "band").where((F.col("ca") < F.col("cb")) | ((F.col("cb") == F.col("main")) & (F.col("ca") != F.col("cb"))))
                 .where(may_link(F.col("sa"), F.col("sb"), percent))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = confirmed(apart_yet, documents, width, percent)
    found = components(links.union(more))

    groups = (classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component")))
    return (marked.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)


def one_of_each(documents: DataFrame, width: int = WORDS, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Where doc_ids are missing or repeated, rows are told apart by doc_id and text together, so
    that they are compared like all others.  Documents without words have no near duplicates and stay.  Of rows with
    the same doc_id and text one stays, the first in the order of their columns.
    """
    unusable = documents.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
    if unusable.isEmpty():
        ids = saved(near_duplicates(documents, width, percent).where("kept").select("doc_id"))
        return documents.join(ids, "doc_id", "left_semi").select(documents.columns)
    number = F.xxhash64("doc_id", "text")
    named = documents.select(number.alias("number"), "doc_id").groupBy("number").agg(F.min("doc_id").alias("name"), F.count("*").alias("rows"))
    groups = near_duplicates(documents.select(number.alias("doc_id"), "text"), width, percent).select(F.col("doc_id").alias("number"), "component_id").distinct()
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "number", "rows")).alias("first")
    kept = saved(groups.join(named, "number").groupBy("component_id").agg(first).select("first.number", "first.rows"))
    once, often = kept.where("rows = 1"), kept.where("rows > 1")
    repeated = documents.join(often, number == often["number"], "left_semi")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    one = repeated.groupBy(number.alias("")).agg(F.min(row).alias("row")).select("row.*")
    return documents.join(once, number == once["number"], "left_semi").unionByName(one)
