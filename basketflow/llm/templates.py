"""Benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, units after a number and capitalised
words within a sentence become typed placeholders.  Every window of eight
template words of the benchmark is looked up in the documents by a hash join.
Where windows meet, the values behind the placeholders are compared: within
one copied question each value must always stand for the same other value, or
the match is a coincidence of form.

Some questions have no telling template: short ones, and those made of capitals or numbers.
They are looked up word by word instead, without placeholders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.components import saved
from basketflow.llm.rows import add_columns, key_filter, may_have

WINDOW = 8
#: A window says little if fewer of its words than this are literal.
LITERAL = 4
#: Questions of fewer words than this are no more than a name or a figure and match nothing.
SHORTEST = 3
#: A question counts as leaked if a document holds so much of its windows.
COVERAGE = 0.5
REMEMBERED = 150_000

#: Words that are units when they follow a number.
UNITS = frozenset("""% $ € £ ¥ mm cm m km in ft yd mi mile miles metre metres meter meters inch inches feet foot
mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ton tons ml l litre litres liter liters gallon gallons
s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars euro euros cent cents percent degree degrees watt watts volt volts kmh km/h mph""".split())
EDGES = ".,;:!?\"'()[]{}«»“”‘’…"
NAME, NUMBER, UNIT = 16, 32, 48
CAPITAL, ENDS, DIGITS, MEASURE = 1, 2, 4, 8


def template_word(word: str) -> int:
    """A 60-bit hash of the bare word, and four flags: capitalised, ends a sentence, number, unit."""
    bare = word.strip(EDGES)
    low = bare.lower()
    digits = bare[:1].isdigit() or (bare[1:2].isdigit() and bare[0] in "-+$€£¥")
    flags = CAPITAL * bare[:1].isupper() | ENDS * word.rstrip("\"')”’»").endswith((".", "!", "?")) | DIGITS * digits | MEASURE * (low in UNITS)
    return xxhash.xxh64_intdigest(low.encode("utf-8", "replace")) & ~15 | flags


class TemplateWords(dict):
    """Template words of a text's words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = template_word(word)
        return value


#: One per Python worker.
KNOWN = TemplateWords()


def templates(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code for every word as it is, one for its place in the template, and where placeholders stand."""
    codes = np.fromiter(map(KNOWN.__getitem__, words), np.uint64, len(words))
    flags = codes & np.uint64(15)
    number = flags & np.uint64(DIGITS) > 0
    inside = np.concatenate([[False], flags[:-1] & np.uint64(ENDS) == 0])[:len(words)]
    after = np.concatenate([[False], number[:-1]])[:len(words)]
    unit = (flags & np.uint64(MEASURE) > 0) & after
    name = (flags & np.uint64(CAPITAL) > 0) & inside & ~number & ~unit
    plain = codes & ~np.uint64(15)
    codes = plain.copy()
    codes[number], codes[unit], codes[name] = NUMBER, UNIT, NAME
    return plain, codes, number | unit | name


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` codes."""
    n = max(0, len(codes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[k:n + k]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (total ^ (total >> np.uint64(32))).view(np.int64)


def telling(slots: np.ndarray) -> np.ndarray:
    """Which template windows have enough literal words."""
    filled = np.append(0, np.cumsum(slots))
    return filled[WINDOW:] - filled[:-WINDOW] <= WINDOW - LITERAL


def hits(words: list[str], keys: np.ndarray, chosen: np.ndarray, slots: np.ndarray | None) -> list[dict]:
    """The chosen windows with their place and the values behind their placeholders."""
    return [{"key": int(keys[i]), "at": int(i), "slots": [] if slots is None else [words[j].strip(EDGES).lower() for j in range(i, i + WINDOW) if slots[j]]}
            for i in np.flatnonzero(chosen)]


def item_windows(text: str | None) -> tuple[int, list[dict]]:
    """What to look a benchmark item up by: 0 and its telling template windows, or, where it has none, a size and its word windows."""
    words = (text or "").split()
    if len(words) < SHORTEST:
        return 0, []
    plain, codes, slots = templates(words)
    if len(words) >= WINDOW and telling(slots).any():
        return 0, hits(words, windows(codes, WINDOW), telling(slots), slots)
    size = min(WINDOW, len(words))
    keys = windows(plain, size)
    return size, hits(words, keys, np.ones(len(keys), bool), None)


def document_windows(text: str | None, bits: np.ndarray, sizes: list[int]) -> list[dict]:
    """The windows of a text that ``bits`` marks: of its template, and of its words for each of ``sizes``."""
    words = (text or "").split()
    if len(words) < SHORTEST:
        return []
    plain, codes, slots = templates(words)
    found = []
    if len(words) >= WINDOW:
        keys = windows(codes, WINDOW)
        found = hits(words, keys, telling(slots) & may_have(bits, keys), slots)
    for size in sizes:
        keys = windows(plain, size)
        found += hits(words, keys, may_have(bits, keys), None)
    return found


HIT = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32()), ("slots", pa.list_(pa.string()))]))
HITS = "hits array<struct<key:bigint,at:int,slots:array<string>>>"


def leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, text_key, item_id, coverage) of every document and benchmark item it holds.

    ``coverage`` is the share of the item's windows found with consistent
    placeholder values.  ``text_key`` is the document's ``xxhash64(text)``.  Items without
    a telling template are found by their words alone.  Items of fewer than
    three words, and null or empty texts, match nothing.  Repeated rows count once.
    """
    def looked_up(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, found = zip(*map(item_windows, batch["text"].to_pylist()), strict=True)
        return [pa.array(sizes, pa.int32()), pa.array(found, HIT)]

    items = benchmark.where("item_id is not null").select("item_id", "text").dropDuplicates()
    items = saved(add_columns(items, f"size int, {HITS}", looked_up, keep=["item_id"]))
    sizes = sorted(r["size"] for r in items.where("size > 0").select("size").distinct().collect())  # at most a window's words
    items = (items.select("item_id", F.size("hits").alias("windows"), F.explode("hits").alias("hit"))
             .select("item_id", "windows", "hit.key", F.col("hit.at").alias("item_at"), F.col("hit.slots").alias("item_slots")))
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(items.select("key")))

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hits = (add_columns(keyed, HITS, lambda b: [pa.array([document_windows(t, shared.value, sizes) for t in b["text"].to_pylist()], HIT)], keep=["doc_id", "text_key"])
            .select("doc_id", "text_key", F.explode("hits").alias("hit"))
            .select("doc_id", "text_key", "hit.key", (F.col("hit.at")).alias("at"), "hit.slots"))
    met = hits.join(items, "key").where(F.size("slots") == F.size("item_slots"))
    pairs = F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))
    # Windows of one copy lie at one distance from those of the item; all its values are compared together.
    copies = (met.groupBy("doc_id", "text_key", "item_id", "windows", (F.col("at") - F.col("item_at")).alias("distance"))
              .agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values")))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["theirs"])))
    return (copies.where(consistent).groupBy("doc_id", "text_key", "item_id", "windows")
            .agg((F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.col("windows")).alias("coverage"))
            .where(F.col("coverage") >= coverage).select("doc_id", "text_key", "item_id", "coverage"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``documents`` without those that hold a benchmark item; null and empty texts stay, and so do repeated rows."""
    texts = leaks(documents, benchmark, coverage).select("text_key").distinct()
    return documents.join(texts, F.xxhash64(documents["text"]) == texts["text_key"], "left_anti")


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark question, and how much of it."""
    found = leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.drop("text_key").distinct()
