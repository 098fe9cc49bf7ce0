"""Column functions: phones, age bands, codes, event times, locations."""

from pyspark.sql import functions as F

from basketflow.functions.standardize import (
    EDUCATION_LABELS, INDUSTRY_LABELS, age_band, employment_flag, gender_code, location_key, order_status,
    recode, standardize_phone)
from basketflow.functions.times import event_second, hour_start, parse_event_time


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_phone_layouts(spark):
    cases = {
        "001-212-555-0123": "+1 212-555-0123",
        "(212)555-0123x45": "+1 212-555-0123 ext. 45",
        "  212 555 0123 ": "+1 212-555-0123",
        "12125550123": "+1 212-555-0123",
        "+1-212-555-0123": "+1 212-555-0123",
        "212.555.0123": "+1 212-555-0123",
        "212-555-0123 ext. 7": "+1 212-555-0123 ext. 7",
        "212-555-0123 ext 7": "+1 212-555-0123 ext. 7",
        "unknown": "unknown",
        "N/A": "N/A",
        "001 junk ": "+1 junk ",
        "": "",
        None: None,
    }
    got = one_col(spark, list(cases), standardize_phone)
    assert got == list(cases.values())


def test_phone_is_a_fixed_point(spark):
    values = ["001-212-555-0123", "(212)555-0123x45", "unknown", "12125550123", "212 555 0123 x 9"]
    once = one_col(spark, values, standardize_phone)
    assert one_col(spark, once, standardize_phone) == once


def test_age_bands(spark):
    cases = {
        "5 to 17 years": "5-17", "75 years and over": "75+", "Under 5 years": "Under-years",
        "18 to 24 Years": "18-24", "adult": None, "": None, None: None, " 18 to 24": "-to",
    }
    assert one_col(spark, list(cases), age_band) == list(cases.values())


def test_codes(spark):
    assert one_col(spark, ["female", "male", "other", "Female", None], gender_code) == ["F", "M", None, None, None]
    assert one_col(spark, ["employed", "unemployed", "Employed", None], employment_flag) == [1, 0, None, None]
    assert one_col(spark, ["bachelors_degree", " bachelors_degree", "x"],
                   lambda c: recode(c, EDUCATION_LABELS)) == ["Bachelor's Degree", None, None]
    assert one_col(spark, ["retail_trade", "RETAIL_TRADE"],
                   lambda c: recode(c, INDUSTRY_LABELS)) == ["Retail Trade", None]
    assert one_col(spark, ["Completed", "Pending", "Cancelled", "completed", None], order_status) == [
        "Delivered", "In Transit", "Cancelled", "completed", None]


def test_event_times(spark):
    import datetime as dt
    values = ["2024-03-05 10:11:12.123456", "2024-03-05 10:11:12", "2024-03-05T10:11:12.5",
              "03/05/2024 10:11", "N/A", "0000-00-00 00:00:00", "", None, " 2024-03-05 10:11:12",
              "2024-02-30 10:00:00", "2024-03-05 10:11:12.1234567"]
    times = one_col(spark, values, parse_event_time)
    assert times == [dt.datetime(2024, 3, 5, 10, 11, 12, 123456), dt.datetime(2024, 3, 5, 10, 11, 12),
                     dt.datetime(2024, 3, 5, 10, 11, 12, 500000), dt.datetime(2024, 3, 5, 10, 11),
                     None, None, None, None, None, None, None]
    seconds = one_col(spark, values[:4], event_second)
    assert seconds == [dt.datetime(2024, 3, 5, 10, 11, 12)] * 3 + [dt.datetime(2024, 3, 5, 10, 11)]
    assert one_col(spark, values[:1], hour_start) == [dt.datetime(2024, 3, 5, 10)]


def test_location_key_nulls_and_spaces(spark):
    df = spark.createDataFrame([("A city ", "B", "USA"), (None, "B", "USA"), ("a", "b", None)],
                               "City string, State string, Country string")
    assert [r[0] for r in df.select(location_key()).collect()] == ["A city , B, USA", None, None]


def test_wall_clock_arithmetic_ignores_session_zone(spark):
    import datetime as dt
    from basketflow.functions.times import instant_wall_clock, wall_clock_from_micros, wall_clock_instant, wall_clock_micros
    values = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30, 0, 250000), dt.datetime(1969, 12, 31, 23, 59)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/St_Johns", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(wall_clock_micros("t").alias("m"), wall_clock_from_micros(wall_clock_micros("t")).alias("b"),
                             instant_wall_clock(wall_clock_instant("t")).alias("i")).collect()
            epoch = dt.datetime(1970, 1, 1)
            assert [r.m for r in rows] == [(v - epoch) // dt.timedelta(microseconds=1) for v in values]
            assert [r.b for r in rows] == values and [r.i for r in rows] == values
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_phone_fixed_point_on_shopper_phones(spark, root):
    from basketflow.sources.tables import Tables
    once = Tables(spark, root).shoppers.select(standardize_phone("Phone").alias("p"))
    twice = once.select("p", standardize_phone("p").alias("q"))
    assert twice.where(~F.col("p").eqNullSafe(F.col("q"))).count() == 0
