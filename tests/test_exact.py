"""Edges of rounding, time parsing and restarts."""

from decimal import Decimal

from pyspark.sql import functions as F

from basketflow.functions.times import parse_event_time
from basketflow.operators.orders import exact_cents


def test_quotients_are_rounded_once(spark):
    rows = [("1.5001", "100.01", "0.01"), ("0.0250", "1.00", "0.02"), ("0.0350", "1.00", "0.04"), ("-0.0250", "1.00", "-0.02"), ("5.0000", "0.00", None), ("10.0000", "3.00", "3.33")]
    frame = spark.createDataFrame([(Decimal(a), Decimal(q), w) for a, q, w in rows], "a decimal(20,4), q decimal(12,2), want string")
    assert all(r.got == (r.want and Decimal(r.want)) for r in frame.select("want", exact_cents(F.col("a"), F.col("q")).alias("got")).collect())


def test_text_after_a_time_makes_it_unreadable(spark):
    frame = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("01/02/2024 10:00\n",), ("2024-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in frame.select(parse_event_time("t")).collect()] == [True, True, False]
