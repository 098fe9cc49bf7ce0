"""Tracking jobs: reconciliation with order lines, latest status, conflicts, durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import orders as order_ops
from basketflow.operators import tracking as ops
from basketflow.sources.tables import Tables


def reconcile_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    """Scans reconciled with order lines, statuses preferring the order, ids renumbered."""
    t = Tables(spark, root)
    return ops.reconcile_tracking(t.tracking, order_ops.order_lines(t.order_items, t.order_headers))


def tracking_latest_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Current shipment status per tracked order from its latest scan."""
    return ops.latest_status(Tables(spark, root).tracking)


def tracking_status_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose own status disagrees with the latest shipment scan."""
    t = Tables(spark, root)
    return ops.status_conflicts(t.order_headers, t.tracking)


def delivery_durations_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours from label creation to delivery per tracked order."""
    return ops.delivery_durations(Tables(spark, root).tracking)


TRACKING_LATEST_STATUS_SQL = r"""
SELECT OrderID,
  arg_max(TrackingID, (UpdatedAt IS NOT NULL, coalesce(UpdatedAt, TIMESTAMP '1900-01-01'), TrackingID)) AS TrackingID,
  arg_max(Status, (UpdatedAt IS NOT NULL, coalesce(UpdatedAt, TIMESTAMP '1900-01-01'), TrackingID)) AS Status,
  arg_max(UpdatedAt, (UpdatedAt IS NOT NULL, coalesce(UpdatedAt, TIMESTAMP '1900-01-01'), TrackingID)) AS UpdatedAt,
  count(*) AS scans
FROM tracking GROUP BY 1
"""

DELIVERY_DURATIONS_SQL = r"""
SELECT OrderID, min(UpdatedAt) FILTER (WHERE Status = 'Label Created') AS label_at,
       min(UpdatedAt) FILTER (WHERE Status = 'Delivered') AS delivered_at,
       epoch_us(min(UpdatedAt) FILTER (WHERE Status = 'Delivered'))::DOUBLE / 3.6e9
         - epoch_us(min(UpdatedAt) FILTER (WHERE Status = 'Label Created'))::DOUBLE / 3.6e9 AS hours
FROM tracking GROUP BY 1
"""

RECONCILE_TRACKING_SQL = r"""
WITH l AS (
  SELECT i.OrderID, i.OrderItemID, h.OrderDate,
         CASE h.Status WHEN 'Completed' THEN 'Delivered' WHEN 'Pending' THEN 'In Transit' ELSE h.Status END AS ls
  FROM order_items i JOIN order_headers h USING (OrderID)
), j AS (
  SELECT coalesce(t.OrderID, l.OrderID) AS OrderID, t.TrackingID AS old_id, coalesce(l.ls, t.Status) AS Status,
         l.OrderDate, l.OrderItemID
  FROM tracking t FULL JOIN l ON l.OrderID = t.OrderID
)
SELECT row_number() OVER (ORDER BY OrderID NULLS LAST, old_id NULLS LAST, OrderItemID NULLS LAST) AS TrackingID,
       OrderID, Status, OrderDate, OrderDate AS UpdatedAt, OrderItemID
FROM j
"""

TRACKING_STATUS_CONFLICTS_SQL = r"""
WITH o AS (
  SELECT OrderID, CASE Status WHEN 'Completed' THEN 'Delivered' WHEN 'Pending' THEN 'In Transit' ELSE Status END AS order_status
  FROM order_headers
), t AS (
  SELECT OrderID,
    arg_max(Status, (UpdatedAt IS NOT NULL, coalesce(UpdatedAt, TIMESTAMP '1900-01-01'), TrackingID)) AS tracking_status,
    arg_max(UpdatedAt, (UpdatedAt IS NOT NULL, coalesce(UpdatedAt, TIMESTAMP '1900-01-01'), TrackingID)) AS UpdatedAt
  FROM tracking GROUP BY 1
)
SELECT OrderID, order_status, tracking_status, UpdatedAt FROM o JOIN t USING (OrderID)
WHERE order_status IS NULL OR tracking_status IS NULL OR order_status <> tracking_status
"""


def write_reconciled_tracking(spark: SparkSession, root: str, path: str, mode: str = "errorifexists") -> None:
    """Write the reconciled tracking table to ``path``; ``mode="overwrite"`` replaces
    the previous tracking output there."""
    reconcile_tracking_job(spark, root).write.mode(mode).parquet(path)
