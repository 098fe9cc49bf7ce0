"""Segments of ordering customers by frequency, spend, recency and logged activity."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.textmodels import fit_kmeans
from basketflow.session import shared_root

MEASURES = ["orders", "spend", "recency_days", "events"]


def buyer_measures(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, spend, days since the last order (up to the latest of all) and logged actions per ordering customer."""
    day = F.to_date("OrderDate")
    newest = headers.agg(F.max(day)).scalar()
    orders = headers.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
        F.date_diff(newest, F.max(day)).cast("long").alias("recency_days"))
    logged = events.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("events"))
    return orders.join(logged, "CustomerID", "left").withColumn("events", F.coalesce("events", F.lit(0).cast("long")))


def buyer_segments(headers: DataFrame, events: DataFrame) -> DataFrame:
    """The measures of every ordering customer and its ``Cluster``, by the best of ten k-means runs.

    Measures differ by orders of magnitude between customers, so each becomes
    ln(1 + x), negative ones 0, and is then scaled to mean 0 and deviation 1; a constant one becomes 0.
    """
    shared_root(headers.sparkSession)
    measures = buyer_measures(headers, events).checkpoint()
    logs = measures.select("CustomerID", *[F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(m) for m in MEASURES])
    spread = logs.agg(*[f(m).alias(f"{m}_{n}") for m in MEASURES for n, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()

    def scaled(measure: str):
        deviation = spread[f"{measure}_deviation"]
        return (F.col(measure) - spread[f"{measure}_mean"]) / deviation if deviation and deviation > 1e-12 else F.lit(0.0)

    vectors = logs.select("CustomerID", array_to_vector(F.array(*[scaled(m) for m in MEASURES])).alias("features"))
    assigned, _ = fit_kmeans(vectors, "CustomerID")
    return measures.join(assigned, "CustomerID")
