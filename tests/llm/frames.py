"""Small tables with odd rows for the text operators."""

from pyspark.sql import DataFrame, SparkSession

BASE = "the quick brown fox jumps over the lazy dog while seven tired sailors watch from the old stone bridge near town"
#: Made-up documents: null, empty and blank texts, repeated rows, a missing id, an edited and a long text.
ROWS = [
    (1, BASE), (2, BASE.replace("quick", "slow")), (3, BASE.upper()), (3, BASE.upper()), (4, None), (5, ""), (6, " \n\t "),
    (7, "word"), (8, "Word"), (None, "a text without an id"), (9, "x" * 5000), (10, "one two  three\n\nfour é日本 \u00a0 it's 12! " * 40),
    (11, "nothing like the others at all, only some words of its own"), (12, BASE + " and a few more words at the end"),
]


def odd_documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The rows with two extra columns, one named like an added one."""
    rows = ROWS if rows is None else rows
    return spark.createDataFrame([(i, t, 5, "kept") for i, t in rows], "doc_id long, text string, Score int, source string")
