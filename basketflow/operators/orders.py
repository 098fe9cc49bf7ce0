"""Order lines: assembly, catalog matching, price repair, totals and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.draws import uniform
from basketflow.functions.standardize import order_status

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(12, 2)
EXACT_TOTAL = T.DecimalType(38, 4)


def line_value(price="Price", quantity="Quantity"):
    """Exact Price x Quantity as decimal(31,4)."""
    return F.col(price) * F.col(quantity)


def order_lines(items: DataFrame, headers: DataFrame, recode_status: bool = True) -> DataFrame:
    """Order items with their order header; Status recoded to shipping terms."""
    lines = items.join(headers, "OrderID")
    if recode_status:
        lines = lines.withColumn("Status", order_status("Status"))
    return lines


def match_catalog(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Keep lines equal to a catalog row on ProductID and Price (null equals null); add Name.

    A line priced differently from its catalog entry drops out; those lines
    are what :func:`catalog_mismatches` reports.
    """
    catalog = products.select(F.col("ProductID").alias("_cat_pid"), F.col("Price").alias("_cat_price"), "Name")
    cond = (F.col("ProductID") == F.col("_cat_pid")) & F.col("Price").eqNullSafe(F.col("_cat_price"))
    return lines.join(catalog, cond).drop("_cat_pid", "_cat_price")


def catalog_mismatches(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with no catalog row equal on ProductID and Price, with the reason."""
    catalog = products.select(F.col("ProductID").alias("_cat_pid"), F.col("Price").alias("catalog_price"),
                              F.lit(True).alias("_known"))
    joined = items.join(catalog, F.col("ProductID") == F.col("_cat_pid"), "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown product"))
              .when(F.col("Price").isNull(), F.lit("price missing"))
              .when(F.col("catalog_price").isNull(), F.lit("catalog price missing"))
              .otherwise(F.lit("price differs")))
    return (joined.where(F.col("_known").isNull() | ~F.col("Price").eqNullSafe(F.col("catalog_price")))
            .select("OrderItemID", "OrderID", "ProductID", "Price", "catalog_price", reason.alias("reason")))


def canonical_price(matched: DataFrame) -> DataFrame:
    """Every line of a Name takes the Price of that Name's lowest-OrderItemID priced line.

    Known prices are overwritten too; Names with no priced line keep theirs.
    The per-Name first price is a partial aggregation, so a very common Name
    costs one small row per partition before the shuffle.
    """
    first = (matched.where(F.col("Price").isNotNull())
             .groupBy("Name").agg(F.min_by("Price", "OrderItemID").alias("_first_price")))
    return (matched.join(first, "Name", "left")
            .withColumn("Price", F.coalesce(F.col("_first_price"), F.col("Price")))
            .drop("_first_price"))


def impute_price_range(lines: DataFrame, seed: int, key: str = "OrderItemID") -> DataFrame:
    """Fill null prices with a reproducible uniform draw in [least, greatest known Price].

    Adds ``imputed``.  The bounds are scalar subqueries evaluated once.
    """
    bounds = lines.agg(F.struct(F.min("Price").alias("lo"), F.max("Price").alias("hi"))).scalar()
    u = uniform(seed, "impute_price_range", key)
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    drawn = F.bround(lo.cast("double") + u * (hi - lo).cast("double"), 2).cast(MONEY)
    return (lines.withColumn("_bounds", bounds)
            .withColumn("imputed", F.col("Price").isNull() & lo.isNotNull())
            .withColumn("Price", F.coalesce(F.col("Price"), drawn)).drop("_bounds"))


def repair_prices(matched: DataFrame, seed: int, key: str = "OrderItemID") -> DataFrame:
    """Name-based price repair followed by the range draw for what is still missing.

    Same result as :func:`canonical_price` then :func:`impute_price_range`,
    with one pass fewer: after the name repair every known price is the first
    price of some Name, so the draw bounds are the least and greatest value of
    the small per-Name table instead of another pass over the lines.  Adds
    ``imputed``.
    """
    first = (matched.where(F.col("Price").isNotNull())
             .groupBy("Name").agg(F.min_by("Price", "OrderItemID").alias("_first_price")))
    # Both bounds in one scalar subquery, held in a column so it runs once.
    bounds = first.agg(F.struct(F.min("_first_price").alias("lo"), F.max("_first_price").alias("hi"))).scalar()
    u = uniform(seed, "impute_price_range", key)
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    drawn = F.bround(lo.cast("double") + u * (hi - lo).cast("double"), 2).cast(MONEY)
    named = (matched.join(first, "Name", "left")
             .withColumn("Price", F.coalesce(F.col("_first_price"), F.col("Price"))).drop("_first_price")
             .withColumn("_bounds", bounds))
    return (named.withColumn("imputed", F.col("Price").isNull() & lo.isNotNull())
            .withColumn("Price", F.coalesce(F.col("Price"), drawn)).drop("_bounds"))


def round_money(lines: DataFrame) -> DataFrame:
    """Round Price and Quantity half-even to 2 places as exact decimals."""
    return (lines.withColumn("Price", F.bround("Price", 2).cast(MONEY))
            .withColumn("Quantity", F.bround("Quantity", 2).cast(QUANTITY)))


def totals_on_lines(lines: DataFrame) -> DataFrame:
    """TotalAmount of every line := exact sum of Price x Quantity over its OrderID."""
    totals = (lines.groupBy("OrderID")
              .agg(F.sum(line_value()).cast(EXACT_TOTAL).alias("_total")))
    return lines.drop("TotalAmount").join(totals, "OrderID").withColumnRenamed("_total", "TotalAmount")


def order_totals(items: DataFrame) -> DataFrame:
    """Per OrderID of the lines: lines, priced lines and the exact priced total."""
    return items.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("Price").alias("priced_lines"),
        F.coalesce(F.sum(line_value()), F.lit(0)).cast(EXACT_TOTAL).alias("total"),
    )


def audit_line_counts(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose claimed Count differs from their number of lines (null Count differs)."""
    counts = items.groupBy("OrderID").agg(F.count(F.lit(1)).alias("lines"))
    return (headers.join(counts, "OrderID")
            .where(F.col("Count").isNull() | (F.col("Count") != F.col("lines")))
            .select("OrderID", "CustomerID", "Count", "lines"))


def audit_order_totals(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from their priced lines, or with unpriced lines."""
    per_order = items.groupBy("OrderID").agg(
        F.coalesce(F.sum(line_value()), F.lit(0)).cast(EXACT_TOTAL).alias("line_total"),
        F.count_if(F.col("Price").isNull()).alias("null_prices"),
        F.min_by("ProductID", "OrderItemID").alias("ProductID"),
    )
    return (headers.select("OrderID", "TotalAmount").join(per_order, "OrderID")
            .where((F.col("null_prices") > 0) | F.col("TotalAmount").isNull()
                   | (F.col("line_total") != F.col("TotalAmount")))
            .select("OrderID", "ProductID", "TotalAmount", "line_total", "null_prices"))


def exact_cents(amount: Column, quantity: Column) -> Column:
    """``amount / quantity`` rounded once, half to even, to two places; null for quantity zero.

    ``amount`` has at most four places and ``quantity`` two, so the quotient in
    cents is that of two whole numbers.
    """
    whole = lambda c, scale: (c * F.lit(scale)).cast("decimal(28,0)")
    a, b = whole(F.abs(amount), 10_000), F.nullif(whole(F.abs(quantity), 100), F.lit(0).cast("decimal(28,0)"))
    cents = F.floor(F.try_divide(a - F.try_mod(a, b), b)).cast("decimal(18,0)")
    twice = F.try_mod(a, b) * 2
    up = (twice > b) | ((twice == b) & (cents % 2 == 1))
    sign = F.when((amount < 0) != (quantity < 0), -1).otherwise(1)
    return (sign * (cents + up.cast("int")) / 100).cast(MONEY)


def impute_price_residual(items: DataFrame, headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recover a missing price from the payment minus the priced lines.

    For an order with a null-priced line and a payment: T = greatest(first
    payment Amount, TotalAmount); the lowest-OrderItemID null line gets
    (T - S) / Quantity with S the priced subtotal, other null lines get 0,
    zero quantity gives null, and TotalAmount becomes T.
    """
    first_payment = payments.groupBy("OrderID").agg(F.min_by("Amount", "TransactionID").alias("_paid"))
    per_order = items.groupBy("OrderID").agg(
        F.coalesce(F.sum(line_value()), F.lit(0)).alias("_known"),
        F.min(F.when(F.col("Price").isNull(), F.col("OrderItemID"))).alias("_first_null"),
    ).where(F.col("_first_null").isNotNull())
    orders = (per_order.join(first_payment, "OrderID")
              .join(headers.select("OrderID", "TotalAmount"), "OrderID")
              .withColumn("_target", F.greatest(F.col("_paid"), F.col("TotalAmount")).cast(MONEY)))
    lines = items.join(orders.select("OrderID", "_known", "_first_null", "_target"), "OrderID")
    residual = exact_cents(F.col("_target") - F.col("_known"), F.col("Quantity"))
    repaired_price = (F.when(F.col("OrderItemID") == F.col("_first_null"), residual)
                      .otherwise(F.when(F.col("Quantity") != 0, F.lit(0))))
    return lines.select(
        "OrderItemID", "OrderID",
        F.coalesce(F.col("Price"), repaired_price.cast(MONEY)).cast(MONEY).alias("Price"),
        "Quantity",
        F.col("_target").alias("TotalAmount"),
        F.col("Price").isNull().alias("repaired"),
    )


def validate_lines(items: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (line, broken rule): unknown order or product, non-positive quantity
    or price, or a price that differs from the catalog.  A null price alone passes."""
    known_orders = headers.select("OrderID", F.lit(True).alias("_order_known"))
    catalog = products.select(F.col("ProductID").alias("_pid"), F.col("Price").alias("_cat_price"),
                              F.lit(True).alias("_product_known"))
    checked = (items.join(known_orders, "OrderID", "left")
               .join(catalog, F.col("ProductID") == F.col("_pid"), "left"))
    rules = F.array(
        F.when(F.col("_order_known").isNull(), F.lit("unknown order")),
        F.when(F.col("_product_known").isNull(), F.lit("unknown product")),
        F.when(F.col("Quantity") <= 0, F.lit("quantity not positive")),
        F.when(F.col("Price") <= 0, F.lit("price not positive")),
        F.when(F.col("Price").isNotNull() & F.col("_cat_price").isNotNull()
               & (F.col("Price") != F.col("_cat_price")), F.lit("price differs from catalog")),
    )
    return (checked.select("OrderItemID", "OrderID", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def name_price_conflicts(products: DataFrame) -> DataFrame:
    """Catalog names carried by products at two or more distinct prices."""
    per_price = products.groupBy("Name", "Price").agg(F.count(F.lit(1)).alias("_n"), F.min("ProductID").alias("_first"))
    return (per_price.groupBy("Name").agg(
        F.sum("_n").alias("products"),
        F.count("Price").alias("prices"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
        F.min(F.when(F.col("Price").isNotNull(), F.col("_first"))).alias("first_product"),
    ).where(F.col("prices") >= 2))
