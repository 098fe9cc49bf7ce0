"""Reproducible draws, payment and review backfills, range imputation."""

from pyspark.sql import functions as F
from basketflow.operators import orders as order_ops
from basketflow.plans.reviews import backfill_reviews_job
from basketflow.sources.tables import Tables
from tests.frames import table


def test_reviews_only_on_delivered_and_match_class(spark, root):
    out = backfill_reviews_job(spark, root).cache()
    assert out.where((F.col("Status") != "Delivered") & F.col("Reviews").isNotNull()).count() == 0
    delivered = out.where(F.col("Status") == "Delivered")
    assert delivered.where(F.col("Reviews").isNull() | F.col("Ratings").isNull()).count() == 0
    assert out.where(F.col("Reviews").contains("{product_name}")).count() == 0
    templates = Tables(spark, root).review_templates
    joined = delivered.join(templates, F.col("Reviews") == F.replace("template", F.lit("{product_name}"), F.col("Name")))
    bad = joined.where(~(((F.col("class") == "negative") & F.col("Ratings").isin(1, 2))
                         | ((F.col("class") == "neutral") & (F.col("Ratings") == 3))
                         | ((F.col("class") == "positive") & F.col("Ratings").isin(4, 5))))
    assert bad.count() == 0


def test_range_imputation_laws(spark):
    lines = spark.range(0, 10002).select(F.col("id").alias("OrderItemID"),
                                         F.when(F.col("id") == 0, F.lit(2)).when(F.col("id") == 1, F.lit(50))
                                         .cast("decimal(18,2)").alias("Price"))
    out = order_ops.impute_price_range(lines, 5).where("imputed")
    stats = out.agg(F.min("Price").alias("lo"), F.max("Price").alias("hi"), F.avg("Price").alias("m")).first()
    assert stats.lo >= 2 and stats.hi <= 50
    assert abs(float(stats.m) - 26) < 0.02 * 48
