"""Web archives: writing captures as WARC records, reading them back, and one index over all of them.

Records are written by Spark, so any store that Spark writes to will do, and a lost task leaves nothing behind.
Each part file is a run of captures in the order of URL key and date.
The index merges the runs with a loser tree, range by range, into capture histories in
one global order.  Equal payloads are stored once; later captures refer to the stored one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.components import saved
from basketflow.llm.rows import key_filter, may_have
from basketflow.llm.urls import host_of
from basketflow.session import work_path

#: Payloads from so many bytes on are stored once.
SHARED_BYTES = 1000
#: Captures in one file at most; files are compressed, so each is read by one task.
FILE_RECORDS = 20_000
#: Captures that one task merges, about.
MERGED = 100_000
LINE = "\r\n"


def url_key(url: Column) -> Column:
    """The host's labels from the last to the first, and what follows: captures of a site sort together."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*(.*)", 1), F.lit(""))
    return F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), rest)


def write(pages: DataFrame, path: str, run: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    ``run`` names the archive and stands in every record's second line.  Of equal payloads of at
    least 1000 bytes the one with the largest page_id is stored as a response; the others
    become revisits that refer to it.  Null payloads are empty.  Repeated rows are written each.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"), payload.alias("html"),
                         F.octet_length(payload).alias("bytes"), F.sha1(F.encode(payload, "UTF-8")).alias("digest"))
    stored = saved(pages.where(F.col("bytes") >= SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"))
    # Only payloads that may be repeated are shuffled to find out; a bitmap of the repeated digests tells the others apart.
    bits = pages.sparkSession.sparkContext.broadcast(key_filter(stored.select(F.xxhash64("digest").alias("key"))))
    repeated = F.pandas_udf(lambda keys: pd.Series(may_have(bits.value, keys.to_numpy())), "boolean")
    marked = pages.withColumn("repeated", (F.col("bytes") >= SHARED_BYTES) & repeated(F.xxhash64("digest")))
    pages = (marked.where("repeated").join(stored, "digest", "left")
             .unionByName(marked.where("not repeated").withColumn("stored", F.lit(None).cast("long"))))
    pages = pages.withColumn("again", F.coalesce(F.expr("bytes >= %d and not (page_id <=> stored)" % SHARED_BYTES) & F.col("stored").isNotNull(), F.lit(False)))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    body = F.when(F.col("again"), "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(first_lines(run)), line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(F.col("again"), line("WARC-Refers-To", name(F.col("stored")))).otherwise(""),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit(LINE), body, F.lit("\r\n\r"))
    # The writer ends each record with the last line feed.
    pages.sortWithinPartitions(url_key(F.col("url")), "page_id").select(record.alias("value")).write.options(
        lineSep="\n", compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


def first_lines(run: str) -> str:
    return f"WARC/1.1{LINE}WARC-Warcinfo-ID: <urn:uuid:{run}>{LINE}"


def read(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The records of an archive: id, date, url, type, refers_to, digest, payload_bytes, payload and run file.

    Files are cut at the first lines of records, which name the archive and so occur in no payload.
    """
    raw = spark.read.option("lineSep", first_lines(run)).text(path).where("value <> ''").select("value", F.input_file_name().alias("file"))
    head = F.substring_index("value", LINE + LINE, 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r\n]*)", 1), F.lit(""))
    number = lambda name: F.regexp_extract(field(name), r"capture:(-?\d+)", 1).try_cast("long")
    parts = raw.select("file", "value", head.alias("head"))
    return parts.select(
        "file", number("WARC-Record-ID").alias("page_id"), field("WARC-Date").alias("date"), F.coalesce(field("WARC-Target-URI"), F.lit("")).alias("url"),
        field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
        F.substring(field("WARC-Payload-Digest"), 6, 40).alias("digest"), field("X-Payload-Length").cast("long").alias("payload_bytes"),
        F.expr("substring(cast(value as binary), octet_length(head) + 5, cast(regexp_extract(head, 'Content-Length: ([0-9]+)', 1) as int))").alias("payload"))


class LoserTree:
    """Merges sorted runs: each inner node holds the loser of its match, so a new head replays one path only."""

    def __init__(self, runs: list[list[tuple]]) -> None:
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for k in range(len(runs)):
            self.replay(k)

    def before(self, a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; an exhausted run comes last."""
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x <= y)

    def replay(self, k: int) -> None:
        node = (k + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # still being filled: wait for the opponent
                self.losers[node] = k
                return
            if self.before(other, k):
                self.losers[node], k = k, other
            node //= 2
        self.winner = k

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            k = self.winner
            self.heads[k] = next(self.runs[k], None)
            self.replay(k)


def merged_index(records: DataFrame) -> DataFrame:
    """``records`` without payloads, in the global order of URL key, date and page_id.

    Partitions follow each other in that order; within one, the runs (one per
    file) are merged.  Ranges split even the captures of a single URL.
    """
    columns = ["key", "date", "page_id", "url", "record_type", "refers_to", "digest", "payload_bytes"]
    rows = records.select("file", url_key(F.col("url")).alias("key"), *columns[1:])
    count = rows.count()
    order = ["key", F.col("date").asc_nulls_first(), F.col("page_id").asc_nulls_first()]
    runs = rows.repartitionByRange(max(1, -(-count // MERGED)), *order).sortWithinPartitions("file", *order)
    schema = runs.select(columns).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([b]) for b in batches]
        if not tables:
            return
        table = pa.concat_tables(tables)
        keys = zip(*(table.column(c).to_pylist() for c in ("file", "key", "date", "page_id")), range(len(table)), strict=True)
        sorted_runs = [[(key.encode(), date or "", number is not None, number or 0, at) for _, key, date, number, at in group]
                       for _, group in groupby(keys, itemgetter(0))]
        yield from table.select(columns).take(pa.array([head[-1] for head in LoserTree(sorted_runs)])).combine_chunks().to_batches()

    return runs.mapInArrow(run, schema)


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every crawled page to an archive and list what the archive holds of each."""
    run, path = str(uuid.uuid4()), work_path(spark, "warc")
    write(spark.read.parquet(f"{root}/pages.parquet"), path, run)
    records = read(spark, path, run)
    # What was stored is measured again; a revisit states what it refers to.
    stored = F.col("record_type") == "response"
    records = records.withColumns({"digest": F.when(stored, F.sha1("payload")).otherwise(F.col("digest")),
                                   "payload_bytes": F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes"))})
    return merged_index(records).select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "url", "date")
