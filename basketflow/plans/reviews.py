"""Review backfill jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import orders as order_ops
from basketflow.operators import reviews as ops
from basketflow.sources.tables import Tables

DEFAULT_SEED = 42


def reviewable_lines(t: Tables) -> DataFrame:
    """Order lines with their header (Status recoded) and product Name."""
    lines = order_ops.order_lines(t.order_items, t.order_headers)
    return lines.join(t.products.select("ProductID", "Name"), "ProductID")


def backfill_reviews_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reviews and star ratings refilled from templates on delivered lines."""
    t = Tables(spark, root)
    return ops.backfill_reviews(reviewable_lines(t), t.review_templates, seed).select(*ops.REVIEWED_LINE_COLUMNS)


def ensure_reviews_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reviews backfilled only where the lines carry no review column yet."""
    t = Tables(spark, root)
    return ops.ensure_reviews(reviewable_lines(t), t.review_templates, seed).select(*ops.REVIEWED_LINE_COLUMNS)


def rewrite_master_reviews(spark: SparkSession, master_path: str, templates: DataFrame, out_path: str,
                           seed: int = DEFAULT_SEED, mode: str = "errorifexists") -> None:
    """Rewrite a stored Orders_Master with Reviews and Ratings reset and refilled.

    ``out_path`` must differ from ``master_path``: the plan reads the master
    while it writes.
    """
    if out_path.rstrip("/") == master_path.rstrip("/"):
        raise ValueError("write the reviewed master to a new path")
    master = spark.read.parquet(master_path)
    ops.backfill_reviews(master, templates, seed).orderBy("OrderItemID").write.mode(mode).parquet(out_path)


def orders_reviewed_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Orders_Master with Reviews and Ratings reset and refilled on delivered lines."""
    from basketflow.plans.orders import orders_master
    t = Tables(spark, root)
    master = orders_master(t.order_items, t.order_headers, t.products, t.behavior_events, seed)
    return ops.backfill_reviews(master, t.review_templates, seed)
