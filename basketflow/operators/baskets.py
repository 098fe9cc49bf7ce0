"""What customers do together: shopping sessions, products of one order, logged against ordered purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.times import parse_event_time, wall_clock_micros
from basketflow.session import shared_root

#: A longer break between two actions of a customer starts a new session.
SESSION_GAP_MINUTES = 30
#: A product left in the cart for this long is worth a reminder.
REMINDER_HOURS = 24
#: Products of one order that are paired in one task.
PAIRED_PRODUCTS = 1000


def session_starts(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``events`` (CustomerID, EventTime, ...) with ``session_start``, the time of the first event of its session.

    An event continues the session of the customer's previous event if at most
    ``gap_minutes`` lie between them.  One customer may hold a large share of the log, so
    events are ordered day by day.  Only days with events near midnight can share a session
    with another day; those are compared with one row per customer and day.
    Adds ``day`` and ``overnight``, which is false where all sessions of the customer's
    day lie within it.  Events without a customer or time are left out.
    """
    gap, one_day = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"), F.expr("INTERVAL 1 DAY")
    in_day = Window.partitionBy("CustomerID", "day").orderBy("EventTime")
    # A fixed number keeps Spark from merging partitions: few but large tasks would need much memory to sort and count these small rows.
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    timed = (events.withColumn("day", F.to_date("EventTime")).where("CustomerID IS NOT NULL AND day IS NOT NULL")
             .repartition(partitions, "CustomerID", "day"))
    after_break = F.when(F.col("EventTime") > F.lag("EventTime").over(in_day) + gap, F.col("EventTime"))
    # Null until the first break of the day.
    marked = (timed.withColumn("_break", after_break).withColumn("_break", F.max("_break").over(in_day))
              .withColumn("_first", F.min("EventTime").over(in_day)))

    midnight = F.col("day").cast("timestamp_ntz")
    near_midnight = (marked.groupBy("CustomerID", "day")
                     .agg(F.min("EventTime").alias("_from"), F.max("EventTime").alias("_to"), F.max("_break").alias("_newest"))
                     .where((F.col("_from") <= midnight + gap) | (F.col("_to") + gap >= midnight + one_day)))
    by_day = Window.partitionBy("CustomerID").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    continued = F.coalesce(F.col("_from") <= F.lag("_to").over(by_day) + gap, F.lit(False))
    continues = F.coalesce(F.lead("_from").over(by_day) <= F.col("_to") + gap, F.lit(False))
    shared = (near_midnight.withColumn("_continued", continued).withColumn("overnight", F.col("_continued") | continues)
              .withColumn("_newest", F.coalesce("_newest", F.when(~F.col("_continued"), F.col("_from"))))
              .withColumn("_carried", F.when(F.col("_continued"), F.max("_newest").over(earlier)))
              .where("overnight").select("CustomerID", "day", "overnight", "_carried"))
    return (marked.join(shared, ["CustomerID", "day"], "left")
            .withColumn("session_start", F.coalesce("_break", "_carried", "_first"))
            .withColumn("overnight", F.coalesce("overnight", F.lit(False))).drop("_break", "_first", "_carried"))


def _added_up(events: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys``, which tell sessions apart.

    Actions are counted per product first, so that a very long session is added up by many tasks.
    """
    action = F.col("ActionType")
    products = events.groupBy(*keys, "ProductID").agg(
        F.max("EventTime").alias("_end"), F.count(F.lit(1)).alias("_events"), F.count_if(action == "purchase").alias("_bought"),
        F.count_if(action == "add_to_cart").alias("_added"), F.count_if(action == "remove_from_cart").alias("_removed"))
    left = F.col("ProductID").isNotNull() & (F.col("_added") > 0) & (F.col("_bought") == 0) & (F.col("_removed") == 0)
    return products.groupBy(*keys).agg(
        F.max("_end").alias("session_end"), F.sum("_events").alias("events"), F.count("ProductID").alias("products"),
        F.sum("_bought").alias("purchases"), F.count_if(left).alias("left_in_cart"))


def shopping_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: its time, size, products, purchases and what was left in the cart.

    Repeated log rows count once; rows without a readable time are left out.  A
    product is left in the cart if it was added in the session but neither bought nor removed in it.
    Events lie together by customer and day already, so only sessions that may pass midnight are shuffled again.
    """
    distinct = events.select("CustomerID", "ProductID", "ActionType", "Timestamp", "ReceivedAt").distinct()
    timed = distinct.select("CustomerID", "ProductID", "ActionType", parse_event_time("Timestamp").alias("EventTime"))
    started = session_starts(timed, gap_minutes)
    within_day = _added_up(started.where("NOT overnight"), "CustomerID", "day", "session_start").drop("day")
    overnight = _added_up(started.where("overnight"), "CustomerID", "session_start")
    # toDF makes new columns: if a union returns those of the log itself, its parts do not share their shuffles.
    return within_day.toDF(*overnight.columns).union(overnight)


def products_bought_together(items: DataFrame, paired: int = PAIRED_PRODUCTS) -> DataFrame:
    """Pairs of products that some order contains, with their orders and lift.

    Lift is how much more often than by chance the two are in one order.  Orders
    of more than ``paired`` products are dealt to several tasks: each pairs a part of
    the products with all of them.
    """
    shared_root(items.sparkSession)
    bought = items.select("OrderID", "ProductID").distinct().checkpoint()
    orders = bought.groupBy("OrderID").agg(F.count(F.lit(1)).alias("_n"))
    parts = orders.where("_n > 1").select("OrderID", F.ceil(F.col("_n") / paired).cast("int").alias("_parts"))
    dealt = bought.join(parts, "OrderID")
    first = dealt.select("OrderID", F.pmod(F.xxhash64("ProductID"), "_parts").cast("int").alias("_part"), F.col("ProductID").alias("ProductA"))
    second = dealt.select("OrderID", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col("ProductID").alias("ProductB"))
    pairs = (first.join(second, ["OrderID", "_part"]).where("ProductA < ProductB")
             .groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("orders_both")))
    single = bought.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_orders"))
    lift = F.col("orders_both") * orders.agg(F.count(F.lit(1))).scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(single.toDF("ProductA", "orders_a"), "ProductA").join(single.toDF("ProductB", "orders_b"), "ProductB")
            .select("ProductA", "ProductB", "orders_both", "orders_a", "orders_b", lift.alias("lift")))


def purchase_log_reconciliation(events: DataFrame, items: DataFrame, headers: DataFrame) -> DataFrame:
    """Logged purchases against order lines per customer and product, and whether they agree.

    Repeated log rows count once; lines of unknown orders are left out.
    """
    logged = events.where((F.col("ActionType") == "purchase") & F.col("ProductID").isNotNull()).select(
        "CustomerID", "ProductID", "ActionType", "Timestamp", "ReceivedAt").distinct()
    ordered = items.select("OrderID", "ProductID").join(headers.select("OrderID", "CustomerID"), "OrderID")
    one, none = F.lit(1), F.lit(0)
    both = logged.select("CustomerID", "ProductID", one.alias("_l"), none.alias("_o")).union(
        ordered.select("CustomerID", "ProductID", none, one))
    counted = both.groupBy("CustomerID", "ProductID").agg(F.sum("_l").alias("logged"), F.sum("_o").alias("ordered"))
    state = (F.when(F.col("ordered") == 0, "log only").when(F.col("logged") == 0, "orders only")
             .when(F.col("logged") == F.col("ordered"), "agree").otherwise("differ"))
    return counted.withColumn("state", state)


def cart_actions(events: DataFrame) -> DataFrame:
    """What decides about reminders: when a customer put a product into the cart (``added``), took it out or bought it."""
    return events.where(F.col("ActionType").isin("add_to_cart", "remove_from_cart", "purchase") & F.col("ProductID").isNotNull()).select(
        "CustomerID", "ProductID", "ReceivedAt", (F.col("ActionType") == "add_to_cart").alias("added"))


def left_in_cart(actions: DataFrame, hours: int = REMINDER_HOURS) -> DataFrame:
    """Products added to the cart (``added_at``) with no other action on them up to ``due_at``, ``hours`` later.

    A removal or purchase at the very moment of adding or of ``due_at`` counts;
    repeated rows count once.  A customer's actions on one product are looked
    at in blocks of ``hours``, each with a copy of the next block, so that even
    a pair holding much of the log spreads over tasks.
    """
    moments = actions.groupBy("CustomerID", "ProductID", "ReceivedAt").agg(F.every("added").alias("_only_added"))
    block = F.floor(wall_clock_micros("ReceivedAt") / (hours * 3_600_000_000))
    copies = moments.withColumn("_own", block).withColumn("_block", F.explode(F.array(F.col("_own"), F.col("_own") - 1)))
    following = F.lead("ReceivedAt").over(Window.partitionBy("CustomerID", "ProductID", "_block").orderBy("ReceivedAt"))
    due = F.col("ReceivedAt") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return (copies.withColumn("_next", following).withColumn("due_at", due)
            .where((F.col("_block") == F.col("_own")) & F.col("_only_added") & (F.col("_next").isNull() | (F.col("_next") > F.col("due_at"))))
            .select("CustomerID", "ProductID", F.col("ReceivedAt").alias("added_at"), "due_at"))
