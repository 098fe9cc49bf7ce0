"""Packing of documents into training sequences of a fixed length, as few as can be.

Tokens of documents are cut into pieces that fit a sequence.  The pieces are dealt to groups of
bounded size, and a grouping genetic algorithm packs each group: a crossover
copies whole well-filled sequences from one packing into another, sequences of the
other that hold the same pieces are dissolved, and their remaining pieces go where
they fit best.  Several islands evolve the packings of a group; after every epoch the best
packing of an island moves on to the next one.  A group is done as soon as it needs no more
sequences than its pieces require in any packing.  The least filled sequence of each
group is then packed again together with those of the other groups.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketflow.llm.bpe import encode, read_ranks
from basketflow.llm.components import saved
from basketflow.llm.rows import add_columns, without

#: Pieces per group, on average.
GROUP = 8192
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 20
POPULATION = 6


def pieces(documents: DataFrame, ranks: bytes, size: int = 2048, end: int = 0, with_ids: bool = True) -> DataFrame:
    """``documents`` with one row per piece instead of ``text``: ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A document's ids are followed by ``end``.  Documents of more than ``size`` ids are
    cut into pieces of that length, of which the first may be shorter.  A null or empty text is one piece with only ``end``.
    The checksum is that of the ids as 32-bit little-endian numbers; without ``with_ids`` it stands for them.
    """
    tokens = encode(documents, ranks)
    fields = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"} | ({"ids": "array<int>"} if with_ids else {})

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes = np.diff(batch["tokens"].offsets.to_numpy()).astype(np.int64) + 1
        counts = -(-sizes // size)
        first = sizes - (counts - 1) * size
        of = np.repeat(np.arange(len(sizes)), counts)
        piece = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        lengths = np.where(piece > 0, size, first[of])
        ids = np.insert(batch["tokens"].flatten().to_numpy(), np.cumsum(sizes - 1), end).astype("<i4")
        # All ids lie one after the other, so the pieces' lengths cut them up.
        edges = np.append(0, np.cumsum(lengths)).astype(np.int32)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
        parts = [pa.array(piece.astype(np.int32)), pa.array(np.where(piece > 0, first[of] + (piece - 1) * size, 0)), pa.array(lengths), pa.array(sums, pa.int64())]
        if with_ids:
            parts.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(ids)))
        return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.StructArray.from_arrays(parts, list(fields)))]

    kept = [c for c in documents.columns if c.lower() not in {"text", *fields}]
    schema = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    cuts = add_columns(tokens, f"pieces array<struct<{schema}>>", cut, keep=kept, rows=256)
    return cuts.select(*[F.col(f"`{c}`") for c in kept], F.inline("pieces"))


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can do without.

    Pieces over half the capacity need a sequence each.  For every size s, pieces
    over capacity - s share with none of at least s; the rest must hold the smaller ones of at least s.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    above, total = np.append(count[::-1].cumsum()[::-1], 0), np.append((count * np.arange(capacity + 1))[::-1].cumsum()[::-1], 0)
    half, sizes = capacity // 2 + 1, np.arange(capacity // 2 + 1)
    room = (above[half] - above[capacity - sizes + 1]) * capacity - (total[half] - total[capacity - sizes + 1])
    small = total[sizes] - total[half]
    return int(max(-(-total[0] // capacity), (above[half] + np.maximum(0, -(-(small - room) // capacity))).max()))


def best_fit(items: list[int], lengths: list[int], place: np.ndarray, free: list[int], capacity: int) -> None:
    """Put the items, in their order, into the fullest sequence with room for them; open a new one where there is none."""
    by_room, rooms = defaultdict(list), 0  # bit r of rooms: some sequence has room r
    for number, room in enumerate(free):
        by_room[room].append(number)
        rooms |= 1 << room
    for item in items:
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            number, room = len(free), capacity
            free.append(capacity)
        place[item] = number
        free[number] = room = room - length
        by_room[room].append(number)
        rooms |= 1 << room


def crossed(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, capacity: int, chance: np.random.Generator) -> np.ndarray:
    """A packing like ``one`` with some well-filled sequences of ``other``."""
    fill = np.bincount(other, weights=lengths)
    filled = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    taken = np.isin(other, chance.choice(filled, chance.integers(1, 2 + len(filled) // 8), replace=False))
    # Sequences with a piece that came along are dissolved, and the least filled one too.
    broken = np.append(one[taken], np.bincount(one, weights=lengths).argmin())
    loose = np.isin(one, broken) & ~taken
    place = np.where(taken, other + one.max() + 1, one)
    place[~loose] = np.unique(place[~loose], return_inverse=True)[1]
    free = (capacity - np.bincount(place[~loose], weights=lengths[~loose]).astype(int)).tolist()
    items = np.flatnonzero(loose)
    best_fit(items[np.argsort(-lengths[items], kind="stable")].tolist(), lengths.tolist(), place, free, capacity)
    return place


def cost(place: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better; among equals, those that leave their room in one place."""
    fill = np.bincount(place, weights=lengths)
    return len(fill), -float((fill * fill).sum())


def evolved(lengths: np.ndarray, known: list[np.ndarray], capacity: int, chance: np.random.Generator) -> np.ndarray:
    """The best packing of ``lengths`` after an epoch, starting from the ``known`` ones."""
    least = least_sequences(lengths, capacity)
    population = list(known)
    while len(population) < POPULATION:
        if population and min(map(len, map(np.unique, population))) <= least:
            break
        # The first packing takes the pieces by length, further ones roughly so.
        weight = lengths * (1 + 0.2 * chance.random(len(lengths)) * bool(population))
        place = np.zeros(len(lengths), np.int64)
        best_fit(np.argsort(-weight, kind="stable").tolist(), lengths.tolist(), place, [], capacity)
        population.append(place)
    population.sort(key=partial(cost, lengths=lengths))
    for _ in range(GENERATIONS):
        if population[0].max() + 1 <= least:
            break
        one, other = chance.choice(len(population), 2, replace=False)
        population.append(crossed(population[one], population[other], lengths, capacity, chance))
        population.sort(key=partial(cost, lengths=lengths))
        population.pop()
    return population[0]


def packed_groups(items: DataFrame, groups: int, capacity: int, level: int, seed: int) -> DataFrame:
    """(item, length, sequence_id, offset, last) for the items (item, length), packed group by group.

    ``last`` marks the least filled sequence of each group.
    """
    tasks = -(-groups // 8)
    dealt = items.groupBy(F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(groups)).alias("group")).agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("items"))
    state = dealt.select("group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "items", F.array().cast("array<array<int>>").alias("known"))
    schema = "group long, island int, items array<struct<item long, length int>>, best array<int>, sequences int, open boolean"

    def epoch(number: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                group, island = row["group"][0].as_py(), row["island"][0].as_py()
                lengths = row["items"].flatten().field("length").to_numpy().astype(np.int64)
                known = [np.array(p, np.int64) for p in row["known"][0].as_py()]
                best = evolved(lengths, known, capacity, np.random.default_rng([seed, level, group, island, number]))
                sequences = int(best.max()) + 1
                added = [pa.array([best.tolist()], pa.list_(pa.int32())), pa.array([sequences], pa.int32()), pa.array([sequences > least_sequences(lengths, capacity)])]
                yield pa.RecordBatch.from_arrays([row["group"], row["island"], row["items"], *added], ["group", "island", "items", "best", "sequences", "open"])

    islands = Window.partitionBy("group").orderBy("island")
    everywhere = islands.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for number in range(EPOCHS):
        state = saved(state.repartition(tasks, "group", "island").mapInArrow(partial(epoch, number), schema))
        if number == EPOCHS - 1 or state.where("open").isEmpty():
            break
        # The best packing of each island moves on to the next one; that of the last island to the first.
        migrant = F.coalesce(F.lag("best").over(islands), F.last("best").over(everywhere))
        state = state.select("group", "island", "items", F.array("best", migrant).alias("known"))
    best = state.groupBy("group").agg(F.min_by(F.struct("items", "best"), F.struct("sequences", "island")).alias("it")).select("group", "it.*")

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                item, length = (row["items"].flatten().field(n).to_numpy() for n in ("item", "length"))
                place = row["best"].flatten().to_numpy()
                order = np.argsort(place, kind="stable")
                item, length, place = item[order], length[order].astype(np.int64), place[order]
                fill = np.bincount(place, weights=length).astype(np.int64)
                offset = np.cumsum(length) - length - (np.cumsum(fill) - fill)[place]
                sequence = (level << 56) + (row["group"][0].as_py() << 24) + place.astype(np.int64)
                columns = [item, length.astype(np.int32), sequence, offset, place == fill.argmin()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "length", "sequence_id", "offset", "last"])

    return best.mapInArrow(laid_out, "item long, length int, sequence_id long, offset long, last boolean")


def packed(rows: DataFrame, capacity: int = 2048, seed: int = 42) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity`` tokens.

    ``length`` says how many tokens a row has, from 1 to ``capacity``.  Every sequence is
    filled from 0 without gaps.  Other columns stay; those named like the added ones are replaced.
    Repeated rows are packed each.  An empty table gives no rows.
    """
    rows = without(rows, ["sequence_id", "offset"])
    rows = saved(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")))
    items, parts, level = rows.select("item", F.col("row.length").cast("int").alias("length")), [], 0
    while True:
        groups = max(1, round(items.count() / GROUP))
        placed = saved(packed_groups(items, groups, capacity, level, seed))
        if groups == 1:
            break
        parts.append(placed.where(~F.col("last")))
        items, level = placed.where("last").select("item", "length"), level + 1
    for part in parts:
        placed = placed.union(part)
    return rows.join(placed.select("item", "sequence_id", "offset"), "item").select("row.*", "sequence_id", "offset")


def sequences(rows: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, from packed pieces with their ``ids``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens, with a checksum of its ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return packed(pieces(documents, read_ranks(), with_ids=False)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
