"""Jobs against DuckDB statements of the same results over the same tables."""

import pytest

from basketflow.plans import orders, payments, shoppers, tracking
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_event_orders_ids_match_sql(spark, dataset):
    root = data_root(dataset)
    df = orders.orders_from_events_job(spark, root).drop("Status")
    assert_same(df, root, orders.ORDERS_FROM_EVENTS_IDS_SQL)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_backfilled_payment_ids_match_sql(spark, dataset):
    root = data_root(dataset)
    df = payments.backfill_transactions_job(spark, root).select("TransactionID", "OrderID", "Amount")
    assert_same(df, root, payments.BACKFILL_TRANSACTIONS_IDS_SQL)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_orders_master_matches_sql_where_nothing_is_drawn(spark, dataset):
    from pyspark.sql import functions as F
    root = data_root(dataset)
    master = orders.orders_master_job(spark, root)
    # Orders holding a price that only the range draw can give are those with
    # a line whose Name has no known price; the SQL statement leaves them out.
    expected = duckdb_result(root, orders.ORDERS_MASTER_UNDRAWN_SQL)
    keep = spark.createDataFrame(expected[["OrderID"]].drop_duplicates())
    new_ids = orders.orders_from_events_job(spark, root).select("OrderItemID")
    got = (master.join(keep, "OrderID", "left_semi")
           .join(new_ids.withColumn("_new", F.lit(True)), "OrderItemID", "left")
           .withColumn("Status", F.when(F.col("_new").isNull(), F.col("Status"))).drop("_new")
           .select(*master.columns))
    assert_same(got, root, orders.ORDERS_MASTER_UNDRAWN_SQL)
