"""Chat training windows of a bounded size, aligned to turns, with a loss mask.

A conversation that exceeds the budget is cut into several windows.  The
running sum of turn sizes decides where: each window takes the most new turns
that fit behind what it repeats, the system turn and the last few turns before it.
Repeated turns give context only; the loss mask covers every assistant text once.

A turn is ``<|turn|>role``, a line break, its text and ``<|end|>``.  Within texts every
``<|`` gets one more bar, so that no text can pass for a mark and the
original can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm.bpe import vocabulary

#: Size of a window, and of the turns repeated before it.
BUDGET, HISTORY = 512, 128
TURN, END, BREAK = "<|turn|>", "<|end|>", "<|n|>"
TURNS = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>", re.S)
SCHEMA = "conv_id long, window long, repeated int, formatted string, loss array<struct<start:int,length:int>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))


def escape(text: str) -> str:
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def words_in(text: str) -> int:
    return len(text.split())


def tokens_in(ranks: bytes, text: str) -> int:
    """Tokens of a text by the vocabulary of a rank file; ``partial(tokens_in, ranks)`` makes budgets count tokens."""
    return len(vocabulary(ranks).encode(text)) // 4


def formatted(turns: list[tuple[str, str]], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window and the spans under the loss: new assistant texts."""
    out, at, spans = [], 0, []
    for k, (role, text) in enumerate(turns):
        head, body = f"{TURN}{escape(role).replace(chr(10), BREAK)}\n", escape(text)
        if role == "assistant" and k >= repeated:
            spans.append({"start": at + len(head), "length": len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted window."""
    return [(unescape(role.replace(BREAK, "\n")), unescape(body)) for role, body in TURNS.findall(text)]


class Windows:
    """Cuts a stream of turns; holds no more than one window."""

    def __init__(self, budget: int, history: int, length: Callable[[str], int]) -> None:
        self.budget, self.history = budget, history
        self.size = lru_cache(maxsize=256)(lambda turn: length(turn[1]) + 1)  # one for the marks
        self.system: list[tuple[str, str]] = []
        self.turns: list[tuple[str, str]] = []
        self.repeated, self.total = 0, 0

    def add(self, turn: tuple[str, str]) -> Iterator[tuple[int, str, list[dict]]]:
        if turn[0] == "system" and not self.turns:
            self.system = [turn]
        if len(self.turns) > self.repeated and self.total + self.size(turn) > self.budget:
            yield from self.close()
            context, room = [], min(self.history, self.budget - self.size(turn) - sum(map(self.size, self.system)))
            for old in reversed(self.turns[len(self.system):]):
                room -= self.size(old)
                if room < 0:
                    break
                context.insert(0, old)
            self.turns = self.system + context
            self.repeated, self.total = len(self.turns), sum(map(self.size, self.turns))
        self.turns.append(turn)
        self.total += self.size(turn)

    def close(self) -> Iterator[tuple[int, str, list[dict]]]:
        if len(self.turns) > self.repeated:
            yield (self.repeated, *formatted(self.turns, self.repeated))


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, length: Callable[[str], int] = words_in) -> DataFrame:
    """(conv_id, window, repeated, formatted, loss) from one row per turn.

    ``length`` measures a text for the ``budget`` of a window and for the ``history`` repeated in it: in words, or
    in tokens (see ``tokens_in``), which also bounds texts that are written without spaces.

    Turns are taken in the order of ``turn`` (ties: role, text).  ``repeated``
    counts the leading turns that earlier windows hold too; ``loss`` has the
    spans, in characters, that are training targets.  A turn over the budget
    gets a window of its own.  Null roles and texts are empty; rows without a
    conversation form one under the null id; repeated rows are repeated turns.
    A conversation passes through one task as a stream of turns, never as a whole.
    """
    stream = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
              .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, number, out = object(), None, 0, []

        def put(found: Iterator) -> None:
            nonlocal number
            for item in found:
                out.append((at, number, *item))
                number += 1

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), SPANS]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["conv_id", "window", "repeated", "formatted", "loss"])

        for batch in batches:
            for conv, _, role, text in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                if state is None or conv != at:
                    if state:
                        put(state.close())
                    at, state, number = conv, Windows(budget, history, length), 0
                put(state.add((role or "", text or "")))
            yield batch_of()
        if state:
            put(state.close())
            yield batch_of()

    return stream.mapInArrow(run, SCHEMA)


def read_back(windows: DataFrame) -> DataFrame:
    """Counts and digests of every conversation's turns and targets, parsed from its windows."""
    stream = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, out = None, None, []

        def close() -> None:
            turns, turn_hash, chars, loss_hash, length, count = state
            out.append((at, turns, turn_hash.hexdigest(), chars, loss_hash.hexdigest(), length, count))

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for conv, _, repeated, text, loss in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if state is None or conv != at:
                    if state:
                        close()
                    at, state = conv, [0, sha256(), 0, sha256(), 0, 0]
                for role, body in parse(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode())
                for span in loss:
                    target = unescape(text[span["start"]:span["start"] + span["length"]])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(text)
                state[5] += 1
            yield batch_of()
        if state:
            close()
            yield batch_of()

    return stream.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long, n_windows long")
