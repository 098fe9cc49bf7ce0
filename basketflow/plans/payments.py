"""Payment jobs: deduplication, method mix, reconciliation and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import payments as ops
from basketflow.sources.tables import Tables

DEFAULT_SEED = 42


def dedupe_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment id, counting repeated deliveries."""
    return ops.dedupe_payments(Tables(spark, root).payments)


def payment_method_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each payment method among recorded payments."""
    return ops.method_shares(Tables(spark, root).payments)


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid vs stored total per order: paid, underpaid, overpaid, unpaid, orphan payment."""
    t = Tables(spark, root)
    return ops.reconcile_payments(t.order_headers, t.payments)


def backfill_transactions_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The complete payments table: every payment plus one synthetic payment per unpaid order."""
    t = Tables(spark, root)
    return ops.backfill_transactions(t.order_headers, t.payments, seed)


DEDUPE_PAYMENTS_SQL = r"""
SELECT TransactionID, arg_max(OrderID, (TransactionDate, Amount)) AS OrderID,
       arg_max(PaymentMethod, (TransactionDate, Amount)) AS PaymentMethod, max(Amount) AS Amount,
       max(TransactionDate) AS TransactionDate, count(*) AS copies
FROM payments GROUP BY 1
"""

PAYMENT_METHOD_SHARES_SQL = r"""
SELECT PaymentMethod, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM payments WHERE PaymentMethod IS NOT NULL GROUP BY 1
"""

PAYMENT_RECONCILIATION_SQL = r"""
WITH d AS (SELECT DISTINCT ON (TransactionID) * FROM payments),
p AS (SELECT OrderID, sum(Amount) AS paid, count(*) AS n FROM d GROUP BY 1),
j AS (
  SELECT coalesce(h.OrderID, p.OrderID) AS OrderID, h.TotalAmount AS total, h.OrderID IS NOT NULL AS known,
         coalesce(p.paid, 0)::DECIMAL(28,2) AS paid, coalesce(p.n, 0) AS payments
  FROM order_headers h FULL JOIN p ON p.OrderID = h.OrderID
)
SELECT OrderID, total, paid, payments,
  CASE WHEN NOT known THEN 'orphan payment' WHEN payments = 0 THEN 'unpaid' WHEN total IS NULL THEN 'unknown total'
       WHEN paid = total THEN 'paid' WHEN paid < total THEN 'underpaid' ELSE 'overpaid' END AS state
FROM j
"""


def write_deduplicated_payments(spark: SparkSession, root: str, path: str, mode: str = "errorifexists") -> None:
    """Write one row per payment id with its copy count."""
    ops.dedupe_payments(Tables(spark, root).payments).write.mode(mode).parquet(path)


def write_complete_payments(spark: SparkSession, headers: DataFrame, payments: DataFrame, path: str,
                            seed: int = DEFAULT_SEED, mode: str = "errorifexists") -> int:
    """Write payments plus backfilled ones to ``path``; returns the number of rows added.

    Running it again on the written table adds nothing, because every order
    then has a payment.
    """
    complete = ops.backfill_transactions(headers, payments, seed)
    complete.write.mode(mode).parquet(path)
    return spark.read.parquet(path).count() - payments.count()

# The deterministic columns of the complete payments table (method and date of new rows are seeded draws).
BACKFILL_TRANSACTIONS_IDS_SQL = r"""
SELECT TransactionID, OrderID, Amount FROM payments
UNION ALL
SELECT (SELECT coalesce(max(TransactionID), 0) FROM payments) + row_number() OVER (ORDER BY OrderID) AS TransactionID,
       OrderID, TotalAmount AS Amount
FROM order_headers h WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.OrderID = h.OrderID)
"""
