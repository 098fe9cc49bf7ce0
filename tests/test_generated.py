"""Laws checked on generated inputs (many examples per Spark call)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketflow.functions.standardize import standardize_phone
from basketflow.functions.times import event_second, parse_event_time

DIGITS = st.text(alphabet="0123456789", min_size=3, max_size=4)
SEPARATORS = st.sampled_from(["-", ".", " ", "", "  "])
phones = st.one_of(
    st.builds(lambda a, b, c, s, lead, ext: f"{lead}{a}{s}{b}{s}{c}{ext}", DIGITS, DIGITS, DIGITS, SEPARATORS,
              st.sampled_from(["", "001-", "+1-", "1", "(", " "]),
              st.sampled_from(["", " x12", "ext. 7", " ext 345", "x"])),
    st.text(max_size=20))


@settings(max_examples=20, deadline=None)
@given(st.lists(phones, min_size=1, max_size=50))
def test_phone_rewrite_is_a_fixed_point(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    once = df.select(standardize_phone("p").alias("p"))
    twice = once.select(F.col("p").alias("a"), standardize_phone("p").alias("b"))
    assert twice.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31))
layouts = st.sampled_from(["%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(times, layouts), min_size=1, max_size=50))
def test_order_date_is_the_event_second(spark, values):
    df = spark.createDataFrame([(t.strftime(fmt),) for t, fmt in values], "s string")
    out = df.select(parse_event_time("s").alias("e"), event_second("s").alias("o")).collect()
    for r in out:
        assert r.e is not None and r.o <= r.e < r.o + dt.timedelta(seconds=1)
