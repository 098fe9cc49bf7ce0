"""Row plumbing shared by the text operators: Arrow batches in, the same rows with more columns out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

#: Rows handed to Python code at a time.  An Arrow batch holds up to 10,000
#: rows; working through it in slices keeps the Python objects of one slice
#: alive, not those of the whole batch.
SLICE = 1024


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """``frame`` without the columns whose names equal one of ``names``, regardless of case."""
    taken = {n.lower() for n in names}
    return frame.select([F.col(f"`{c}`") for c in frame.columns if c.lower() not in taken])


def add_columns(frame: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                keep: list[str] | None = None, rows: int = SLICE) -> DataFrame:
    """``frame`` with the columns of the DDL schema ``added``, computed slice by slice.

    ``compute`` gets a record batch with all columns of ``frame`` and returns
    one array per added column.  ``keep`` names the input columns to return
    (all by default); an input column with the name of an added one is
    replaced by it.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(frame.schema) if f.name.lower() not in taken and (keep is None or f.name in keep)]
    schema = StructType([frame.schema[i] for i in kept] + list(new))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + compute(part), names)

    return frame.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a slice as Python strings; null counts as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds`` (null keys: fold 0)."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % folds, F.lit(0)).cast("int")


def one_label(labels: DataFrame, column: str) -> DataFrame:
    """One 0/1 ``label`` per ``doc_id``: the majority of its non-null labels (a tie counts as 1)."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    return known.groupBy("doc_id").agg((F.avg(F.col(column)) >= 0.5).cast("int").alias("label"))


#: Bits of the filters sent to every task: 2 MB, whatever the number of keys.
FILTER_BITS = 2 ** 24


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in the 64-bit column ``key``; with very many keys it lets more of the others pass."""
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    marks = keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast((key & {FILTER_BITS - 1}) & 63 as int))").alias("bit"))
    marks = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    return bits


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` the bitmap marks: all that were put in, and few others."""
    place = keys & (FILTER_BITS - 1)
    return bits[place >> 6] >> (place & 63) & 1 > 0
