"""Weekly demand per product and its forecast."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Full weeks before the forecast that it learns from, and weeks it looks ahead.
LEARNED_WEEKS = 47
FORECAST_WEEKS = 4


def weekly_demand(items: DataFrame, headers: DataFrame, start: datetime.date, weeks: int) -> DataFrame:
    """Units ordered per product and week (its Monday) in the ``weeks`` weeks from ``start`` on; no row without orders."""
    def midnight(day: datetime.date):
        return F.lit(day.isoformat()).cast("timestamp_ntz")

    ordered = headers.where((F.col("OrderDate") >= midnight(start)) & (F.col("OrderDate") < midnight(start + datetime.timedelta(weeks=weeks))))
    return (items.select("OrderID", "ProductID", "Quantity")
            .join(ordered.select("OrderID", F.trunc("OrderDate", "week").alias("week")), "OrderID")
            .groupBy("ProductID", "week").agg(F.sum("Quantity").cast("double").alias("demand")))


def demand_forecast(products: DataFrame, items: DataFrame, headers: DataFrame, start: datetime.date,
                    learned_weeks: int = LEARNED_WEEKS, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected units per product in each of the ``weeks`` weeks from ``start``, a Monday.

    Most products sell a few units a week, so a product's own mean is largely
    chance.  It is drawn towards the mean of all products, by as much as the
    week-to-week variance accounts for the differences between products.
    """
    if start.weekday() != 0:
        raise ValueError(f"{start} is not a Monday")
    sold = weekly_demand(items, headers, start - datetime.timedelta(weeks=learned_weeks), learned_weeks).groupBy("ProductID").agg(
        F.sum("demand").alias("_sum"), F.sum(F.col("demand") * F.col("demand")).alias("_squares"))
    n = float(learned_weeks)
    # Weeks without orders count as 0, for products never sold all of them.
    means = products.select("ProductID").join(sold, "ProductID", "left").select(
        "ProductID", (F.coalesce("_sum", F.lit(0.0)) / n).alias("_mean"), F.coalesce("_squares", F.lit(0.0)).alias("_squares"))
    overall = means.agg(
        F.avg("_mean").alias("mean"), F.var_pop("_mean").alias("observed"),
        F.avg((F.col("_squares") - n * F.col("_mean") * F.col("_mean")) / (n - 1) / n).alias("chance")).first()
    own = max(0.0, 1.0 - overall.chance / overall.observed) if overall.observed else 0.0
    expected = F.greatest(F.lit(0.0), F.lit(overall.mean) + own * (F.col("_mean") - F.lit(overall.mean)))
    mondays = F.array(*[F.lit(start + datetime.timedelta(weeks=w)) for w in range(weeks)])
    return means.select("ProductID", F.explode(mondays).alias("week"), expected.alias("expected"))
