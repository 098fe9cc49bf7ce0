"""Forecasts and estimates: held-out quality, and what may not influence them."""

import datetime

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.operators.demand import demand_forecast, weekly_demand
from basketflow.operators.stars import star_estimates
from basketflow.plans import text
from basketflow.plans.orders import FORECAST_START
from basketflow.sources.tables import Tables
from tests.conftest import data_root
from tests.frames import d, table, ts


def test_demand_forecast_beats_each_products_own_mean(spark):
    t = Tables(spark, data_root("sf0.1"))
    forecast = demand_forecast(t.products, t.order_items, t.order_headers, FORECAST_START)
    own = weekly_demand(t.order_items, t.order_headers, FORECAST_START - datetime.timedelta(weeks=47), 47).groupBy("ProductID").agg(
        (F.sum("demand") / 47).alias("own"))
    actual = weekly_demand(t.order_items, t.order_headers, FORECAST_START, 4)
    errors = (forecast.join(own, "ProductID", "left").join(actual, ["ProductID", "week"], "left").na.fill(0.0, ["own", "demand"])
              .agg(F.count("expected").alias("n"), F.min("expected").alias("least"), F.avg(F.pow(F.col("expected") - F.col("demand"), 2)).alias("error"),
                   F.avg(F.pow(F.col("own") - F.col("demand"), 2)).alias("error_of_means")).first())
    assert errors.n == 4 * t.products.count() and errors.least >= 0
    assert errors.error <= errors.error_of_means


def test_demand_forecast_looks_back_only(spark, small_root):
    t = Tables(spark, small_root)
    before = t.order_headers.where(F.col("OrderDate") < "2024-12-02")
    a, b = [{(r.ProductID, r.week): r.expected for r in demand_forecast(t.products, t.order_items, headers, FORECAST_START).collect()}
            for headers in (t.order_headers, before)]
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_demand_forecast_of_few_products(spark):
    products = table(spark, "products", [dict(ProductID=1, Name="a"), dict(ProductID=2, Name="b")])
    headers = table(spark, "order_headers", [dict(OrderID=w, CustomerID=1, OrderDate=ts("2024-01-08 00:00:00") + datetime.timedelta(weeks=w)) for w in range(48)])
    items = table(spark, "order_items", [dict(OrderItemID=w, OrderID=w, ProductID=1, Quantity=d(3)) for w in range(48)])
    got = demand_forecast(products, items, headers, FORECAST_START).collect()
    # Steady sales leave nothing to chance: each product keeps its own mean.
    assert {(r.ProductID, round(r.expected, 9)) for r in got} == {(1, 3.0), (2, 0.0)}
    assert sorted({r.week for r in got}) == [datetime.date(2024, 12, n) for n in (2, 9, 16, 23)]
    assert {r.expected for r in demand_forecast(products, items.limit(0), headers, FORECAST_START).collect()} == {0.0}
    assert demand_forecast(products.limit(0), items, headers, FORECAST_START).count() == 0
    with pytest.raises(ValueError, match="not a Monday"):
        demand_forecast(products, items, headers, datetime.date(2024, 12, 3))


def test_star_estimates_follow_the_words(spark):
    root = data_root("sf0.1")
    got = text.review_star_estimates_job(spark, root)
    reviews = Tables(spark, root).product_reviews
    assert got.count() == reviews.count()
    texts = reviews.select("ReviewID", "Reviews")
    assert got.join(texts, "ReviewID").where(F.col("Reviews").isNull() != F.col("estimate").isNull()).count() == 0
    quality = got.where(F.col("Ratings").between(1, 5) & F.col("estimate").isNotNull()).agg(
        F.avg(F.pow(F.col("estimate") - F.col("Ratings"), 2)).alias("error"), F.var_pop("Ratings").alias("variance")).first()
    assert quality.error <= 0.6 * quality.variance


def rated(spark, rows):
    schema = T.StructType([T.StructField("ReviewID", T.LongType()), T.StructField("Ratings", T.IntegerType()), T.StructField("features", VectorUDT())])
    return spark.createDataFrame(rows, schema)


def test_own_stars_do_not_reach_the_estimate(spark):
    rows = [(n, n % 5 + 1, Vectors.dense([float(n % 5), 1.0])) for n in range(40)]
    before = {r.ReviewID: r.estimate for r in star_estimates(rated(spark, rows)).collect()}
    for stars in (5, None, 9):
        changed = [(n, stars if n == 10 else r, v) for n, r, v in rows][::-1]
        after = {r.ReviewID: r.estimate for r in star_estimates(rated(spark, changed)).collect()}
        assert abs(after[10] - before[10]) < 1e-6


@pytest.mark.parametrize("features", [[1.0], [0.0], []])
def test_estimates_from_hardly_any_stars(spark, features):
    v = Vectors.dense(features)
    def estimates(ratings):
        return {r.ReviewID: r.estimate for r in star_estimates(rated(spark, [(n, r, v) for n, r in enumerate(ratings)])).collect()}
    assert estimates([4, None, None]) == {0: None, 1: 4.0, 2: 4.0}
    assert estimates([None, 7]) == {0: None, 1: None}
    assert estimates([3, 3, 3, 3, 3, 3, 3, None]) == {n: 3.0 for n in range(8)}
