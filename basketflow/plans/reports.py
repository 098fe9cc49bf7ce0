"""Order and shopper reports: monthly revenue, revenue by location, shopper
summaries, price quantiles and referential integrity of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.standardize import location_key, order_status
from basketflow.operators import orders as ops
from basketflow.sources.tables import Tables


def monthly_order_revenue(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, stored revenue and exact line value per month and recoded status."""
    value = items.where(F.col("Price").isNotNull()).groupBy("OrderID").agg(
        F.sum(ops.line_value()).alias("_value"))
    orders = headers.select("OrderID", F.trunc(F.to_date("OrderDate"), "month").alias("month"),
                            order_status("Status").alias("Status"), "TotalAmount")
    return (orders.join(value, "OrderID", "left").groupBy("month", "Status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(38,4)").alias("line_value")))


def monthly_order_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per month and normalized order status."""
    t = Tables(spark, root)
    return monthly_order_revenue(t.order_headers, t.order_items)


def revenue_by_location_month(headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders, distinct buyers and stored revenue per shopper location and month.

    Orders are summed per (customer, month) before the join to shoppers, so
    each customer is one row per month and the distinct count is a count.
    """
    per_customer = headers.groupBy("CustomerID", F.trunc(F.to_date("OrderDate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("TotalAmount").alias("_revenue"),
        F.count_if(F.col("TotalAmount").isNull()).alias("_null_totals"))
    located = per_customer.join(shoppers.select("CustomerID", location_key().alias("Location")), "CustomerID")
    return (located.groupBy("Location", "month").agg(
        F.sum("_orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.sum("_null_totals").alias("null_totals")))


def revenue_by_location_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers and revenue per shopper location and calendar month."""
    t = Tables(spark, root)
    return revenue_by_location_month(t.order_headers, t.shoppers)


def shopper_order_summary(headers: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Per ordering customer: orders, lines, exact spend, first/last order, purchase events.

    Lines are summed per order first and then per customer, so the very
    active customer is a partial aggregate in every task, never a hot key.
    """
    per_order = items.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(F.col("Price").isNotNull(), ops.line_value())).alias("_spend"))
    orders = headers.select("OrderID", "CustomerID", "OrderDate").join(per_order, "OrderID", "left")
    per_customer = orders.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(38,4)").alias("spend"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"))
    purchases = (events.where(F.col("ActionType") == "purchase").groupBy("CustomerID")
                 .agg(F.count(F.lit(1)).alias("_purchases")))
    return (per_customer.join(purchases, "CustomerID", "left")
            .withColumn("purchase_events", F.coalesce(F.col("_purchases"), F.lit(0)).cast("long"))
            .drop("_purchases"))


def shopper_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, spend, first/last order and purchase events per ordering customer."""
    t = Tables(spark, root)
    return shopper_order_summary(t.order_headers, t.order_items, t.behavior_events)


def customer_retention(headers: DataFrame) -> DataFrame:
    """Per month of first order (``cohort``) and later month: how many of its customers order, how often and for how much.

    Every month up to the latest order has a row, also without orders.
    Orders are summed per customer and month first, so a customer with very
    many orders is a few rows before its first month is looked up.
    """
    month = F.trunc("OrderDate", "month")
    monthly = headers.groupBy("CustomerID", month.alias("month")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("TotalAmount").alias("_revenue"))
    cohort = F.min("month").over(Window.partitionBy("CustomerID"))
    activity = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("_orders").alias("orders"), F.sum("_revenue").alias("revenue"))
    latest = headers.agg(F.max(month)).scalar()
    # One row per cohort: all of its customers order in its first month.
    months = activity.where(F.col("cohort") == F.col("month")).select(
        "cohort", F.col("active").alias("customers"),
        F.explode(F.sequence(F.col("cohort"), latest, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    none = F.lit(0)
    return months.join(activity, ["cohort", "month"], "left").select(
        "cohort", "month", "customers", F.coalesce("active", none).alias("active"), F.coalesce("orders", none).alias("orders"),
        F.coalesce("revenue", none).cast("decimal(28,2)").alias("revenue"),
        (F.coalesce("active", none) / F.col("customers")).alias("share"))


def customer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first order, and how many still order in each later month."""
    return customer_retention(Tables(spark, root).order_headers)


def price_quantiles(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile line price per product (mergeable sketches)."""
    priced = items.where(F.col("Price").isNotNull())
    return priced.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("Price", [0.5, 0.9], accuracy).alias("_q"),
    ).select("ProductID", "lines", F.col("_q")[0].cast("double").alias("p50"),
             F.col("_q")[1].cast("double").alias("p90"))


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile line price per product in one pass."""
    return price_quantiles(Tables(spark, root).order_items)


# The foreign references between the raw tables: (name, referring table, column,
# referenced table, key).
REFERENCES = [
    ("order_items.OrderID->order_headers", "order_items", "OrderID", "order_headers", "OrderID"),
    ("order_items.ProductID->products", "order_items", "ProductID", "products", "ProductID"),
    ("order_headers.CustomerID->shoppers", "order_headers", "CustomerID", "shoppers", "CustomerID"),
    ("behavior_events.CustomerID->shoppers", "behavior_events", "CustomerID", "shoppers", "CustomerID"),
    ("behavior_events.ProductID->products", "behavior_events", "ProductID", "products", "ProductID"),
    ("payments.OrderID->order_headers", "payments", "OrderID", "order_headers", "OrderID"),
    ("tracking.OrderID->order_headers", "tracking", "OrderID", "order_headers", "OrderID"),
    ("product_reviews.OrderItemID->order_items", "product_reviews", "OrderItemID", "order_items", "OrderItemID"),
]


def referential_integrity(tables: Tables) -> DataFrame:
    """Rows, null references and orphans for every foreign reference.

    Referring rows are first counted per distinct reference value, so a hot
    value (the very active customer) is one row before the join.  A table
    with several references is read once: one grouping-sets aggregation
    counts the values of each of its reference columns.
    """
    per_source: dict[str, list[str]] = {}
    for _, src, col, _, _ in REFERENCES:
        per_source.setdefault(src, []).append(col)
    counted = {}
    for src, cols in per_source.items():
        grouped = (tables[src].groupingSets([[c] for c in cols], *cols)
                   .agg(F.count(F.lit(1)).alias("_n"), *[F.grouping(c).alias(f"_g_{c}") for c in cols]))
        counted[src] = grouped
    parts = []
    for name, src, col, dst, key in REFERENCES:
        grouped = counted[src]
        per_value = grouped.where(F.col(f"_g_{col}") == 0).select(F.col(col).alias("_ref"), "_n")
        keys = tables[dst].select(F.col(key).alias("_ref")).distinct().withColumn("_hit", F.lit(True))
        j = per_value.join(keys, "_ref", "left")
        parts.append(j.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                       F.lit(0)).cast("long").alias("orphans"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_refs"),
        ).select(F.lit(name).alias("reference"), "rows", "orphans", "null_refs"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows pointing at missing keys, per foreign reference between the raw tables."""
    return referential_integrity(Tables(spark, root))


MONTHLY_ORDER_REVENUE_SQL = r"""
WITH v AS (SELECT OrderID, sum(Price * Quantity) AS v FROM order_items WHERE Price IS NOT NULL GROUP BY 1)
SELECT date_trunc('month', OrderDate)::DATE AS month,
       CASE Status WHEN 'Completed' THEN 'Delivered' WHEN 'Pending' THEN 'In Transit' ELSE Status END AS Status,
       count(*) AS orders, coalesce(sum(TotalAmount), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(v.v), 0)::DECIMAL(38,4) AS line_value
FROM order_headers LEFT JOIN v USING (OrderID) GROUP BY 1, 2
"""

REVENUE_BY_LOCATION_MONTH_SQL = r"""
SELECT s.City || ', ' || s.State || ', ' || s.Country AS Location, date_trunc('month', h.OrderDate)::DATE AS month,
       count(*) AS orders, count(DISTINCT h.CustomerID) AS customers,
       coalesce(sum(h.TotalAmount), 0)::DECIMAL(28,2) AS revenue,
       count(*) FILTER (WHERE h.TotalAmount IS NULL) AS null_totals
FROM order_headers h JOIN shoppers s USING (CustomerID) GROUP BY 1, 2
"""

SHOPPER_ORDER_SUMMARY_SQL = r"""
WITH l AS (
  SELECT h.CustomerID, count(i.OrderItemID) AS lines,
         coalesce(sum(i.Price * i.Quantity) FILTER (WHERE i.Price IS NOT NULL), 0)::DECIMAL(38,4) AS spend
  FROM order_headers h LEFT JOIN order_items i USING (OrderID) GROUP BY 1
), o AS (
  SELECT CustomerID, count(*) AS orders, min(OrderDate) AS first_order, max(OrderDate) AS last_order
  FROM order_headers GROUP BY 1
), e AS (
  SELECT CustomerID, count(*) AS n FROM behavior_events WHERE ActionType = 'purchase' GROUP BY 1
)
SELECT o.CustomerID, o.orders, l.lines, l.spend, o.first_order, o.last_order, coalesce(e.n, 0) AS purchase_events
FROM o JOIN l USING (CustomerID) LEFT JOIN e USING (CustomerID)
"""

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS reference, count(*) AS rows, "
    f"count(*) FILTER (WHERE r.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dst} d WHERE d.{key} = r.{col})) AS orphans, "
    f"count(*) FILTER (WHERE r.{col} IS NULL) AS null_refs FROM {src} r"
    for name, src, col, dst, key in REFERENCES)

CUSTOMER_RETENTION_SQL = r"""
WITH o AS (
  SELECT *, date_trunc('month', OrderDate)::DATE AS month,
    date_trunc('month', min(OrderDate) OVER (PARTITION BY CustomerID))::DATE AS cohort
  FROM order_headers
), c AS (
  SELECT cohort, count(DISTINCT CustomerID) AS customers FROM o GROUP BY 1
), g AS (
  SELECT cohort, customers, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(month) FROM o)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM c
)
SELECT g.cohort, g.month, any_value(customers) AS customers, count(DISTINCT CustomerID) AS active, count(OrderID) AS orders,
  coalesce(sum(TotalAmount), 0) AS revenue, count(DISTINCT CustomerID) / any_value(customers) AS share
FROM g LEFT JOIN o USING (cohort, month) GROUP BY ALL
"""
