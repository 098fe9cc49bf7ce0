"""Order jobs: Orders_Master, event-derived orders, price repair, totals, audits and validation."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import events as event_ops
from basketflow.operators import orders as ops
from basketflow.operators.baskets import products_bought_together
from basketflow.operators.buyers import buyer_segments
from basketflow.operators.demand import demand_forecast
from basketflow.session import shared_root
from basketflow.sources.files import ensure_separate
from basketflow.sources.tables import Tables

DEFAULT_SEED = 42
# The first week that stock is planned for.
FORECAST_START = datetime.date(2024, 12, 2)

ORDERS_MASTER_COLUMNS = ["OrderItemID", "OrderID", "ProductID", "Price", "Quantity", "CustomerID",
                         "OrderDate", "Count", "TotalAmount", "Status", "Name"]


def orders_master(items: DataFrame, headers: DataFrame, products: DataFrame, events: DataFrame,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Orders_Master: order lines plus event purchases, matched to the catalog,
    prices repaired by name and by range draw, rounded, totals recomputed."""
    lines = ops.order_lines(items, headers)
    new_lines = event_ops.orders_from_events(events, products, items, headers, seed)
    all_lines = lines.select(*event_ops.ORDER_LINE_COLUMNS).unionByName(new_lines)
    matched = ops.match_catalog(all_lines, products)
    repaired = ops.round_money(ops.repair_prices(matched, seed).drop("imputed"))
    # The repaired lines feed both the per-order totals and the join back;
    # materializing them once keeps the assembly from running twice.
    shared_root(items.sparkSession)
    return ops.totals_on_lines(repaired.checkpoint(eager=True)).select(*ORDERS_MASTER_COLUMNS)


def orders_master_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Orders_Master from the raw order, item, product and event tables."""
    t = Tables(spark, root)
    return orders_master(t.order_items, t.order_headers, t.products, t.behavior_events, seed)


def orders_from_events_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """New one-line orders for every purchase event of a catalogued product."""
    t = Tables(spark, root)
    return event_ops.orders_from_events(t.behavior_events, t.products, t.order_items, t.order_headers, seed)


def canonical_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-matched lines with the first known price of their product name."""
    t = Tables(spark, root)
    matched = ops.match_catalog(t.order_items, t.products)
    return ops.canonical_price(matched).select("OrderItemID", "ProductID", "Name", "Price")


def impute_price_range_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Prices still missing after name repair drawn between the least and greatest known price."""
    t = Tables(spark, root)
    return ops.repair_prices(ops.match_catalog(t.order_items, t.products), seed).select("OrderItemID", "Price", "imputed")


def impute_price_residual_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing prices recovered from payment minus priced lines; totals raised to the payment."""
    t = Tables(spark, root)
    return ops.impute_price_residual(t.order_items, t.order_headers, t.payments)


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact value of each order from its lines."""
    return ops.order_totals(Tables(spark, root).order_items)


def audit_line_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose claimed line count is wrong, with the customer to follow up."""
    t = Tables(spark, root)
    return ops.audit_line_counts(t.order_headers, t.order_items)


def audit_order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total disagrees with their priced lines or that have unpriced lines."""
    t = Tables(spark, root)
    return ops.audit_order_totals(t.order_headers, t.order_items)


def catalog_mismatch_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines the null-safe catalog match drops, with the catalog price and the reason."""
    t = Tables(spark, root)
    return ops.catalog_mismatches(t.order_items, t.products)


def validate_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every (line, rule) that fails validation against orders and catalog."""
    t = Tables(spark, root)
    return ops.validate_lines(t.order_items, t.order_headers, t.products)


def name_price_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog names carried by products at several prices."""
    return ops.name_price_conflicts(Tables(spark, root).products)


ORDER_TOTALS_SQL = r"""
SELECT OrderID, count(*) AS lines, count(Price) AS priced_lines,
       coalesce(sum(Price * Quantity), 0)::DECIMAL(38,4) AS total
FROM order_items GROUP BY OrderID
"""

AUDIT_LINE_COUNTS_SQL = r"""
SELECT h.OrderID, h.CustomerID, h.Count, c.lines
FROM order_headers h JOIN (SELECT OrderID, count(*) AS lines FROM order_items GROUP BY 1) c USING (OrderID)
WHERE h.Count IS NULL OR h.Count <> c.lines
"""

AUDIT_ORDER_TOTALS_SQL = r"""
WITH p AS (
  SELECT OrderID, coalesce(sum(Price * Quantity), 0)::DECIMAL(38,4) AS line_total,
         count(*) FILTER (WHERE Price IS NULL) AS null_prices,
         arg_min(ProductID, OrderItemID) AS ProductID
  FROM order_items GROUP BY 1
)
SELECT h.OrderID, p.ProductID, h.TotalAmount, p.line_total, p.null_prices
FROM order_headers h JOIN p USING (OrderID)
WHERE p.null_prices > 0 OR h.TotalAmount IS NULL OR p.line_total <> h.TotalAmount
"""

CATALOG_MISMATCH_LINES_SQL = r"""
SELECT i.OrderItemID, i.OrderID, i.ProductID, i.Price, p.Price AS catalog_price,
  CASE WHEN p.ProductID IS NULL THEN 'unknown product'
       WHEN i.Price IS NULL THEN 'price missing'
       WHEN p.Price IS NULL THEN 'catalog price missing'
       ELSE 'price differs' END AS reason
FROM order_items i LEFT JOIN products p ON p.ProductID = i.ProductID
WHERE p.ProductID IS NULL OR i.Price IS DISTINCT FROM p.Price
"""

CANONICAL_PRICE_SQL = r"""
WITH m AS (
  SELECT i.OrderItemID, i.ProductID, p.Name, i.Price
  FROM order_items i JOIN products p ON p.ProductID = i.ProductID AND i.Price IS NOT DISTINCT FROM p.Price
), f AS (
  SELECT Name, arg_min(Price, OrderItemID) AS fp FROM m WHERE Price IS NOT NULL GROUP BY 1
)
SELECT OrderItemID, ProductID, Name, coalesce(f.fp, m.Price) AS Price FROM m LEFT JOIN f USING (Name)
"""

IMPUTE_PRICE_RESIDUAL_SQL = r"""
WITH fp AS (SELECT OrderID, arg_min(Amount, TransactionID) AS paid FROM payments GROUP BY 1),
po AS (
  SELECT OrderID, coalesce(sum(Price * Quantity), 0) AS known,
         min(OrderItemID) FILTER (WHERE Price IS NULL) AS first_null
  FROM order_items GROUP BY 1
),
o AS (
  SELECT po.OrderID, po.known, po.first_null,
         CASE WHEN h.TotalAmount IS NULL OR fp.paid > h.TotalAmount THEN fp.paid ELSE h.TotalAmount END AS t
  FROM po JOIN fp USING (OrderID) JOIN order_headers h USING (OrderID) WHERE po.first_null IS NOT NULL
),
q AS (
  -- the residual in cents, rounded half-even with integer arithmetic
  SELECT i.*, o.t, o.first_null,
         ((o.t - o.known) * 10000)::HUGEINT AS num, (i.Quantity * 100)::HUGEINT AS den
  FROM order_items i JOIN o USING (OrderID)
),
r AS (
  SELECT *, CASE WHEN den = 0 THEN NULL ELSE num // den END AS quo,
            CASE WHEN den = 0 THEN NULL ELSE num - (num // den) * den END AS rem
  FROM q
)
SELECT OrderItemID, OrderID,
  coalesce(Price, CASE WHEN Quantity = 0 THEN NULL
                       WHEN OrderItemID = first_null THEN
                         (CASE WHEN 2 * abs(rem) > abs(den) OR (2 * abs(rem) = abs(den) AND quo % 2 <> 0)
                               THEN quo + sign(num) * sign(den) ELSE quo END)::DECIMAL(38,0) / 100
                       ELSE 0 END)::DECIMAL(18,2) AS Price,
  Quantity, t::DECIMAL(18,2) AS TotalAmount, Price IS NULL AS repaired
FROM r
"""

VALIDATE_ORDER_LINES_SQL = r"""
WITH c AS (
  SELECT i.OrderItemID, i.OrderID, h.OrderID IS NULL AS unknown_order, p.ProductID IS NULL AS unknown_product,
         i.Quantity <= 0 AS bad_q, coalesce(i.Price <= 0, false) AS bad_p,
         coalesce(i.Price <> p.Price, false) AS differs
  FROM order_items i LEFT JOIN order_headers h ON h.OrderID = i.OrderID LEFT JOIN products p ON p.ProductID = i.ProductID
)
SELECT OrderItemID, OrderID, 'unknown order' AS rule FROM c WHERE unknown_order
UNION ALL SELECT OrderItemID, OrderID, 'unknown product' FROM c WHERE unknown_product
UNION ALL SELECT OrderItemID, OrderID, 'quantity not positive' FROM c WHERE bad_q
UNION ALL SELECT OrderItemID, OrderID, 'price not positive' FROM c WHERE bad_p
UNION ALL SELECT OrderItemID, OrderID, 'price differs from catalog' FROM c WHERE differs
"""

NAME_PRICE_CONFLICTS_SQL = r"""
SELECT Name, count(*) AS products, count(DISTINCT Price) AS prices, min(Price) AS min_price,
       max(Price) AS max_price, min(ProductID) FILTER (WHERE Price IS NOT NULL) AS first_product
FROM products GROUP BY Name HAVING count(DISTINCT Price) >= 2
"""

def publish_orders_master(spark: SparkSession, root: str, out_root: str, seed: int = DEFAULT_SEED,
                          mode: str = "errorifexists") -> DataFrame:
    """Write Orders_Master sorted by OrderItemID with its sources, the two order
    audits and the lines the catalog match dropped, all under ``out_root``.
    Returns (table, rows) of everything written."""
    from basketflow.plans.exports import dataset_publish
    written = dataset_publish(spark, root, "orders_master", out_root, seed, mode)
    t = Tables(spark, root)
    base = out_root.rstrip("/")
    side = {
        "line_count_audit": ops.audit_line_counts(t.order_headers, t.order_items),
        "order_total_audit": ops.audit_order_totals(t.order_headers, t.order_items),
        "catalog_mismatches": ops.catalog_mismatches(t.order_items, t.products),
    }
    counts = []
    for name, df in side.items():
        df.write.mode(mode).parquet(f"{base}/{name}")
        counts.append((name, spark.read.parquet(f"{base}/{name}").count()))
    return written.unionByName(spark.createDataFrame(counts, "table string, rows bigint"))


def write_validated_lines(spark: SparkSession, root: str, clean_path: str, quarantine_path: str,
                          mode: str = "errorifexists") -> None:
    """Lines passing every rule go to ``clean_path``; failing lines with their rules to ``quarantine_path``."""
    ensure_separate(clean_path, root)
    ensure_separate(quarantine_path, root)
    t = Tables(spark, root)
    failures = ops.validate_lines(t.order_items, t.order_headers, t.products)
    failures.write.mode(mode).parquet(quarantine_path)
    failed = spark.read.parquet(quarantine_path).select("OrderItemID").distinct()
    t.order_items.join(failed, "OrderItemID", "left_anti").write.mode(mode).parquet(clean_path)


def append_event_orders(spark: SparkSession, root: str, out_root: str, seed: int = DEFAULT_SEED,
                        mode: str = "errorifexists") -> DataFrame:
    """Write order_items and order_headers with the event-derived lines and orders appended.

    The extended tables go under ``out_root`` (never over the inputs); the
    new rows are returned.
    """
    ensure_separate(out_root, root)
    t = Tables(spark, root)
    new = event_ops.orders_from_events(t.behavior_events, t.products, t.order_items, t.order_headers, seed)
    base = out_root.rstrip("/")
    new.write.mode(mode).parquet(f"{base}/_new_event_orders")
    new = spark.read.parquet(f"{base}/_new_event_orders")
    t.order_items.unionByName(new.select(*t.order_items.columns)).write.mode(mode).parquet(f"{base}/order_items")
    t.order_headers.unionByName(new.select(*t.order_headers.columns)).write.mode(mode).parquet(
        f"{base}/order_headers")
    return new


def order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Order items with their order header; Completed reads Delivered, Pending reads In Transit."""
    t = Tables(spark, root)
    return ops.order_lines(t.order_items, t.order_headers).select(*event_ops.ORDER_LINE_COLUMNS)


def catalog_matched_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Order items equal to a catalog row on ProductID and Price (null equals null), with Name."""
    t = Tables(spark, root)
    return ops.match_catalog(t.order_items, t.products).select("OrderItemID", "OrderID", "ProductID", "Price",
                                                               "Quantity", "Name")


def name_first_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog-matched Name: the price of its lowest-OrderItemID priced line."""
    t = Tables(spark, root)
    matched = ops.match_catalog(t.order_items, t.products)
    return (matched.where(F.col("Price").isNotNull()).groupBy("Name")
            .agg(F.min_by("Price", "OrderItemID").alias("first_price"), F.min("OrderItemID").alias("first_line")))


def orders_without_payment_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no payment names (anti join on OrderID)."""
    t = Tables(spark, root)
    return t.order_headers.join(t.payments.select("OrderID").distinct(), "OrderID", "left_anti")


def column_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """One row with the id ranges, price range and date ranges the backfills start from."""
    t = Tables(spark, root)
    items, headers, payments = t.order_items, t.order_headers, t.payments
    return spark.range(1).select(
        items.agg(F.max("OrderItemID")).scalar().alias("max_order_item_id"),
        headers.agg(F.max("OrderID")).scalar().alias("max_order_id"),
        payments.agg(F.max("TransactionID")).scalar().alias("max_transaction_id"),
        items.agg(F.min("Price")).scalar().alias("min_price"),
        items.agg(F.max("Price")).scalar().alias("max_price"),
        headers.agg(F.min("OrderDate")).scalar().alias("first_order_date"),
        headers.agg(F.max("OrderDate")).scalar().alias("last_order_date"),
        payments.agg(F.min("TransactionDate")).scalar().alias("first_payment_date"),
        payments.agg(F.max("TransactionDate")).scalar().alias("last_payment_date"))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return products_bought_together(Tables(spark, root).order_items)


def buyer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordering customers in five segments by frequency, spend, recency and activity."""
    t = Tables(spark, root)
    return buyer_segments(t.order_headers, t.behavior_events)


PRODUCTS_BOUGHT_TOGETHER_SQL = r"""
WITH b AS (SELECT DISTINCT OrderID, ProductID FROM order_items),
s AS (SELECT ProductID, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.ProductID AS ProductA, y.ProductID AS ProductB, count(*) AS orders_both
  FROM b x JOIN b y ON x.OrderID = y.OrderID AND x.ProductID < y.ProductID GROUP BY ALL
)
SELECT ProductA, ProductB, orders_both, a.n AS orders_a, b.n AS orders_b,
  orders_both * (SELECT count(DISTINCT OrderID) FROM order_items) / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN s a ON a.ProductID = ProductA JOIN s b ON b.ProductID = ProductB
"""

ORDERS_WITHOUT_PAYMENT_SQL = r"""
SELECT * FROM order_headers h WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.OrderID = h.OrderID)
"""

CATALOG_MATCHED_LINES_SQL = r"""
SELECT i.OrderItemID, i.OrderID, i.ProductID, i.Price, i.Quantity, p.Name
FROM order_items i JOIN products p ON p.ProductID = i.ProductID AND i.Price IS NOT DISTINCT FROM p.Price
"""

NAME_FIRST_PRICES_SQL = r"""
SELECT p.Name, arg_min(i.Price, i.OrderItemID) AS first_price, min(i.OrderItemID) AS first_line
FROM order_items i JOIN products p ON p.ProductID = i.ProductID AND i.Price IS NOT DISTINCT FROM p.Price
WHERE i.Price IS NOT NULL GROUP BY 1
"""

# The deterministic columns of the event-derived orders (Status is a seeded draw).
ORDERS_FROM_EVENTS_IDS_SQL = r"""
WITH p AS (
  SELECT e.CustomerID, e.ProductID, e.Timestamp, c.Price,
    CASE WHEN regexp_matches(e.Timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN replace(e.Timestamp, 'T', ' ')
         WHEN regexp_matches(e.Timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
           THEN regexp_replace(e.Timestamp, '^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$', '\3-\1-\2 \4:\5:00') END AS iso
  FROM behavior_events e JOIN products c USING (ProductID) WHERE e.ActionType = 'purchase'
), n AS (
  SELECT *, row_number() OVER (ORDER BY CustomerID, TRY_CAST(iso AS TIMESTAMP) NULLS LAST, ProductID,
                                        Timestamp NULLS LAST) AS n FROM p
)
SELECT (SELECT max(OrderItemID) FROM order_items) + n AS OrderItemID, (SELECT max(OrderID) FROM order_headers) + n AS OrderID,
       ProductID, Price, 1::DECIMAL(12,2) AS Quantity, CustomerID,
       date_trunc('second', TRY_CAST(iso AS TIMESTAMP)) AS OrderDate, 1::BIGINT AS Count, Price AS TotalAmount
FROM n
"""

# Orders_Master without its seeded draws: orders holding a line whose price is
# drawn are left out, and event-derived lines carry a null Status (their
# Status is drawn).  Everything else must equal the job's output exactly.
ORDERS_MASTER_UNDRAWN_SQL = r"""
WITH ev AS (""" + ORDERS_FROM_EVENTS_IDS_SQL + r"""),
lines AS (
  SELECT i.OrderItemID, i.OrderID, i.ProductID, i.Price, i.Quantity, h.CustomerID, h.OrderDate, h.Count,
         CASE h.Status WHEN 'Completed' THEN 'Delivered' WHEN 'Pending' THEN 'In Transit' ELSE h.Status END AS Status
  FROM order_items i JOIN order_headers h USING (OrderID)
  UNION ALL
  SELECT OrderItemID, OrderID, ProductID, Price, Quantity, CustomerID, OrderDate, Count, NULL AS Status FROM ev
), matched AS (
  SELECT l.*, p.Name FROM lines l JOIN products p ON p.ProductID = l.ProductID AND l.Price IS NOT DISTINCT FROM p.Price
), first AS (
  SELECT Name, arg_min(Price, OrderItemID) AS fp FROM matched WHERE Price IS NOT NULL GROUP BY 1
), priced AS (
  SELECT m.* REPLACE (coalesce(f.fp, m.Price) AS Price) FROM matched m LEFT JOIN first f USING (Name)
), clean AS (
  SELECT * FROM priced WHERE OrderID NOT IN (SELECT OrderID FROM priced WHERE Price IS NULL)
)
SELECT OrderItemID, OrderID, ProductID, Price::DECIMAL(18,2) AS Price, Quantity::DECIMAL(12,2) AS Quantity,
       CustomerID, OrderDate, Count, sum(Price * Quantity) OVER (PARTITION BY OrderID)::DECIMAL(38,4) AS TotalAmount,
       Status, Name
FROM clean
"""


def demand_forecast_job(spark: SparkSession, root: str, start: datetime.date = FORECAST_START) -> DataFrame:
    """Units of each product expected to be ordered in each of the four weeks from ``start``, a Monday."""
    t = Tables(spark, root)
    return demand_forecast(t.products, t.order_items, t.order_headers, start)


COLUMN_BOUNDS_SQL = r"""
SELECT i.*, h.*, p.*
FROM (SELECT max(OrderItemID) AS max_order_item_id, min(Price) AS min_price, max(Price) AS max_price FROM order_items) i,
  (SELECT max(OrderID) AS max_order_id, min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date FROM order_headers) h,
  (SELECT max(TransactionID) AS max_transaction_id, min(TransactionDate) AS first_payment_date,
     max(TransactionDate) AS last_payment_date FROM payments) p
"""
