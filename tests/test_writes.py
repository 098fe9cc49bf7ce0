"""Jobs that write tables: publishing, validation split, appends, backfill reruns."""

import pytest
from pyspark.sql import functions as F

from basketflow.operators.merge import VersionedTable, merge_by_key
from basketflow.plans import orders, payments, reviews, tracking
from basketflow.sources.tables import Tables


def test_publish_orders_master(spark, small_root, tmp_path):
    out = str(tmp_path / "pub")
    written = {r.table: r.rows for r in orders.publish_orders_master(spark, small_root, out).collect()}
    t = Tables(spark, small_root)
    assert written["order_items"] == t.order_items.count()
    assert written["Orders_Master"] == orders.orders_master_job(spark, small_root).count()
    assert written["catalog_mismatches"] == orders.catalog_mismatch_lines_job(spark, small_root).count()
    ids = [r.OrderItemID for r in spark.read.parquet(f"{out}/Orders_Master").select("OrderItemID").collect()]
    assert ids == sorted(ids)


def test_validation_split(spark, small_root, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    orders.write_validated_lines(spark, small_root, clean, bad)
    items = Tables(spark, small_root).order_items
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(bad).select("OrderItemID").distinct().count()
    assert n_clean + n_bad == items.count()


def test_append_event_orders(spark, small_root, tmp_path):
    out = str(tmp_path / "orders")
    new = orders.append_event_orders(spark, small_root, out)
    t = Tables(spark, small_root)
    items = spark.read.parquet(f"{out}/order_items")
    assert items.count() == t.order_items.count() + new.count()
    assert items.select("OrderItemID").distinct().count() == items.count()
    headers = spark.read.parquet(f"{out}/order_headers")
    assert headers.select("OrderID").distinct().count() == headers.count()


def test_complete_payments_rerun_adds_nothing(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    first = str(tmp_path / "p1")
    added = payments.write_complete_payments(spark, t.order_headers, t.payments, first)
    assert added == t.order_headers.join(t.payments.select("OrderID"), "OrderID", "left_anti").count()
    again = payments.write_complete_payments(spark, t.order_headers, spark.read.parquet(first), str(tmp_path / "p2"))
    assert again == 0


def test_rewrite_master_reviews(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    master = str(tmp_path / "master")
    orders.orders_master_job(spark, small_root).write.parquet(master)
    with pytest.raises(ValueError):
        reviews.rewrite_master_reviews(spark, master, t.review_templates, master)
    out = str(tmp_path / "reviewed")
    reviews.rewrite_master_reviews(spark, master, t.review_templates, out)
    r = spark.read.parquet(out)
    assert r.count() == spark.read.parquet(master).count()
    assert r.where((F.col("Status") == "Delivered") != F.col("Reviews").isNotNull()).count() == 0


def test_tracking_output_overwrites(spark, small_root, tmp_path):
    path = str(tmp_path / "tracking")
    tracking.write_reconciled_tracking(spark, small_root, path)
    with pytest.raises(Exception):
        tracking.write_reconciled_tracking(spark, small_root, path)
    tracking.write_reconciled_tracking(spark, small_root, path, mode="overwrite")
    out = spark.read.parquet(path)
    ids = sorted(r.TrackingID for r in out.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_versioned_merge_is_idempotent(spark, tmp_path):
    base = spark.createDataFrame([(2, "a"), (4, "b"), (6, "c")], "k long, v string")
    changes = spark.createDataFrame([(6, "C"), (3, "x"), (9, "y")], "k long, v string")
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(base)
    table.merge(changes, ["k"])
    once = sorted(table.read().collect())
    table.merge(changes, ["k"])
    assert sorted(table.read().collect()) == once == sorted(merge_by_key(base, changes, ["k"]).collect())
    assert [r.k for r in once] == [2, 3, 4, 6, 9]
