"""Byte-level BPE token ids of whole texts, and the bytes of token ids.

A text is first cut into pre-tokens by the split pattern of the vocabulary;
byte pairs merge only within a pre-token.  Where a match of the pattern ends
depends on nothing before its start, so two cuts of the same text that share
one boundary share all later ones.  Long texts use this: they are sent out as
overlapping chunks, each chunk is cut on its own, and neighbouring cuts are
stitched at the first boundary that both have in their overlap.

Within a text, a space before a visible character always starts a pre-token.
The runs between such spaces are therefore cut and encoded one by one, and
each task remembers the ids of the runs it has seen.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.rows import add_columns, texts, without

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts over this many characters are cut in chunks of that size, each with so many characters of the next.
CHUNK = 65_536
OVERLAP = 1024
#: Runs whose ids a task remembers.
REMEMBERED = 200_000

CUT = regex.compile(PATTERN)
IRREGULAR = regex.compile(r" (?:\s|\Z)")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file (base64 token, rank per line); by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class Vocabulary:
    """Encodes and decodes with one rank file."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line.strip())}
        self.tokens = {rank: token for token, rank in table.items()}
        self.merge = tiktoken.Encoding("runs", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.runs: dict[str, bytes] = {}

    def run(self, run: str) -> bytes:
        """The ids of one or more whole pre-tokens (32-bit, little-endian)."""
        ids = self.runs.get(run)
        if ids is None:
            ids = array("i", self.merge.encode_ordinary(run)).tobytes()
            if len(run) < 64:
                if len(self.runs) >= REMEMBERED:
                    self.runs.clear()
                self.runs[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        if IRREGULAR.search(text):  # white space that is not all starts of pre-tokens
            return b"".join(map(self.run, CUT.findall(text)))
        first, *rest = text.split(" ")
        return self.run(first) + b"".join([self.run(" " + r) for r in rest])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``, one after the other; an unknown id is an error."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """One vocabulary per Python worker."""
    return Vocabulary(ranks)


def boundaries(chunk: str) -> list[int]:
    """Where the pre-tokens of ``chunk`` begin, and its end."""
    return [0, *(m.end() for m in CUT.finditer(chunk))]


def stitch(chunks: list[str], cuts: list[list[int]], size: int, text: str) -> list[int]:
    """The boundaries of ``text`` from those of its overlapping chunks.

    Chunk k begins at ``k * size``.  The last boundary of a chunk that is not
    the last one may cut a pre-token that goes on, so it is no meeting point.
    Neighbours without a common boundary in their overlap (one pre-token
    covers it) are cut anew from the last boundary that is certain.
    """
    whole = list(cuts[0])
    for k in range(1, len(chunks)):
        start = k * size
        mine = {start + b for b in cuts[k][:-1]}
        last = whole.pop()
        at = next((i for i, b in enumerate(whole) if b >= start and b in mine), None)
        if at is None:
            from_here = whole[-1]
            end = start + len(chunks[k])
            whole = whole[:-1] + [from_here + b for b in boundaries(text[from_here:max(end, last)])]
        else:
            meet = whole[at]
            whole = whole[:at] + [start + b for b in cuts[k] if start + b >= meet]
    return whole


def ids_column(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode(documents: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``documents`` with ``tokens``, the ids of ``text``.

    A null or empty text has no tokens.  Strings of special tokens are
    ordinary text.  Other columns stay; one named ``tokens`` is replaced.
    Repeated rows are encoded each; repeated long rows once, and then repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    documents = without(documents, ["tokens"])
    names = documents.columns

    def direct(batch: pa.RecordBatch) -> list[pa.Array]:
        v = vocabulary(shared.value)
        return [ids_column([v.encode(t) for t in texts(batch)])]

    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = add_columns(documents.where(~long), "tokens array<int>", direct)

    # One row per chunk, spread over tasks; a long text and its copies share one set of chunks.
    rows = documents.where(long).select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    rows = rows.groupBy("row").agg(F.count("*").alias("copies"))
    starts = F.sequence(F.lit(0), F.floor((F.length("row.text") - 1) / chunk).cast("int"))
    chunks = (rows.select("row", "copies", F.posexplode(starts).alias("part", "k"))
              .select(F.xxhash64("row").alias("key"), F.when(F.col("k") == 0, F.col("row")).alias("row"), "copies", "k",
                      F.expr(f"substring(row.text, k * {chunk} + 1, {chunk + overlap})").alias("piece"))
              .repartition("key", "k"))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([boundaries(p) for p in texts(batch, "piece")], pa.list_(pa.int32()))]

    gathered = (add_columns(chunks, "cuts array<int>", cut, rows=16).groupBy("key", "copies")
                .agg(F.sort_array(F.collect_list(F.struct("k", "piece", "cuts"))).alias("parts"), F.max("row").alias("row")))

    def join(batch: pa.RecordBatch) -> list[pa.Array]:
        v = vocabulary(shared.value)
        out = []
        for row, parts in zip(batch.column("row"), batch.column("parts"), strict=True):
            text, parts = row["text"].as_py(), parts.as_py()
            ends = stitch([p["piece"] for p in parts], [p["cuts"] for p in parts], chunk, text)
            out.append(b"".join([v.run(text[a:b]) for a, b in zip(ends, ends[1:])]))
        return [ids_column(out)]

    stitched = (add_columns(gathered, "tokens array<int>", join, keep=["row", "copies"], rows=16)
                .withColumn("copy", F.explode(F.expr("sequence(1L, copies)"))).select("row.*", "tokens"))
    return short.unionByName(stitched)


def decode(frame: DataFrame, ranks: bytes) -> DataFrame:
    """``frame`` with ``decoded``, the bytes of the ids in ``tokens`` (null and no tokens: no bytes)."""
    shared = frame.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        v = vocabulary(shared.value)
        return [pa.array([v.decode(ids or []) for ids in batch.column("tokens").to_pylist()], pa.binary())]

    return add_columns(frame, "decoded binary", compute)


def document_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the bytes they decode to."""
    ranks = read_ranks()
    tokens = encode(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), ranks)
    counted = tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                            F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"))
    return decode(counted, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
