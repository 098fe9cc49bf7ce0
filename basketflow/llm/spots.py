"""Document fingerprints from chains of content words behind common words.

Common words (the, der, de ...) are spread over running text but rare in
navigation and lists.  Each one anchors a spot: itself and the next few words that are
not common.  The set of a document's spots is its fingerprint.  Edits change
only the spots they touch, so the Jaccard similarity of two fingerprints tells how
much running text two documents share.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from basketflow.llm.components import saved
from basketflow.llm.rows import add_columns, texts

#: Common words of English, German, French and Spanish that anchor spots.
COMMON = frozenset("""a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pour que qui sur un une
como con del el en es la las lo los para por que se su un una y""".split())
#: Content words in a chain.
CHAIN = 3
EDGES = ".,;:!?\"'()[]|#$%&*"


def fingerprint(text: str) -> str:
    """The sorted 32-bit hashes of the text's spots in base64; empty for a text without words.

    A text without anchors is one spot as a whole.
    """
    words = [w.strip(EDGES) for w in text.lower().split()]
    content = [k for k, w in enumerate(words) if w and w not in COMMON]
    spots, after = set(), 0
    for k, word in enumerate(words):
        if word in COMMON:
            while after < len(content) and content[after] < k:
                after += 1
            if after < len(content):
                spots.add(" ".join([word, *(words[i] for i in content[after:after + CHAIN])]))
    if not spots and words:
        spots = {" ".join(words)}
    found = np.unique(np.fromiter((xxhash.xxh32_intdigest(s.encode("utf-8", "replace")) for s in spots), "<u4", len(spots)))
    return b64encode(found.tobytes()).decode()


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """The Jaccard similarity of two fingerprints; 0 where it is below ``least``.

    Sets whose lengths differ too much for ``least`` are not compared.
    """
    if a == b:
        return 1.0
    if not a or not b or min(len(a), len(b)) + 4 < least * max(len(a), len(b)):
        return 0.0
    x, y = (np.frombuffer(b64decode(s), "<u4") for s in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    result = common / (len(x) + len(y) - common)
    return result if result >= least else 0.0


def compared(frame: DataFrame, first: str, others: dict[str, str]) -> DataFrame:
    """``frame`` with ``<column>_fingerprint`` of its text columns and their likeness to the first.

    ``others`` maps text columns to the names of the likeness columns.  Null
    texts count as empty.  Other columns stay; those named like the added ones are replaced.
    """
    columns = [first, *others]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        # Neighbouring rows often hold the same text.
        mark = lru_cache(maxsize=8)(fingerprint)
        rows = [[mark(t) for t in row] for row in zip(*(texts(batch, c) for c in columns), strict=True)]
        prints = [pa.array([r[k] for r in rows], pa.string()) for k in range(len(columns))]
        return prints + [pa.array([likeness(r[0], r[k]) for r in rows], pa.float64()) for k in range(1, len(columns))]

    added = [f"`{c}_fingerprint` string" for c in columns] + [f"`{name}` double" for name in others.values()]
    return add_columns(frame, ", ".join(added), compute, rows=256)


def similar(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(a, b, likeness): all pairs of documents whose fingerprints are at least ``percent`` per cent alike.

    Documents with the same fingerprint form one class, and the pairs are between
    classes, each named by its smallest doc_id (see ``fingerprinted`` for the members); a < b.
    Documents without words, or without a doc_id, take no part.

    Sets that are alike are of about the same size, so they are dealt to partitions by length, and each is compared
    within its own partition and the next one only.  There they meet by their rarest spots: of two
    sets that are alike enough, some of the rarest are always shared.
    """
    sets = saved(fingerprinted(documents).where("doc_id is not null and fingerprint <> ''").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))

    def opened(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([np.frombuffer(b64decode(s), "<u4").astype(np.int64) for s in batch["fingerprint"].to_pylist()], pa.list_(pa.int64()))]

    spots = add_columns(sets, "spots array<long>", opened).select("node", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    rarity = spots.groupBy("spot").agg(F.count("*").alias("n"))
    ordered = spots.join(rarity, "spot").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("spots"))
    first = F.col("size") - F.expr(f"(size * {percent} + 99) div 100") + 1
    length = F.floor(F.log("size") / log(100 / percent) + 1e-9) if percent < 100 else F.col("size")
    met = saved(ordered.select("node", "size", length.alias("part"), F.explode(F.slice("spots", 1, first.cast("int"))).alias("spot")).select("node", "size", "part", "spot.spot"))
    longer = met.select("part", "spot", F.struct("size", "node").alias("y"))
    shorter = met.select(F.explode(F.array("part", F.col("part") + 1)).alias("part"), "spot", F.struct("size", "node").alias("x"))
    pairs = (longer.join(shorter, ["part", "spot"]).where((F.col("x") < F.col("y")) & (F.col("x.size") * 100 >= F.col("y.size") * percent))
             .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    both = pairs.join(sets.toDF("one", "a"), "a").join(sets.toDF("other", "b"), "b")

    def compare(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([likeness(x, y, percent / 100) for x, y in zip(batch["one"].to_pylist(), batch["other"].to_pylist(), strict=True)], pa.float64())]

    return add_columns(both, "likeness double", compare, keep=["a", "b"]).where("likeness > 0")


def fingerprinted(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document; null texts count as empty and have an empty one."""
    return add_columns(documents.select("doc_id", "text"), "fingerprint string", lambda b: [pa.array(list(map(fingerprint, texts(b))), pa.string())], keep=["doc_id"])
