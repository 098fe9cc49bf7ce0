"""A stored table that is kept current by deliveries, each of which replaces its earlier version.

Every load of a delivery writes a folder of its own, ``delivery=<date>/load=<n>``.
Spark marks a folder as complete only at the end, and readers take the newest complete
load of each delivery.  A load that was stopped is therefore never seen; loading the
delivery again is all it takes to resume.  Other deliveries are not touched or read.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources.files import exists, list_names


def _loads(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.removeprefix("load=")) for name in list_names(spark, folder) if name.startswith("load="))


def load_delivery(rows: DataFrame, root: str, delivery: datetime.date) -> None:
    """Store ``rows`` as the content of ``delivery``, in place of what it held before."""
    folder = f"{root.rstrip('/')}/delivery={delivery.isoformat()}"
    rows.write.parquet(f"{folder}/load={max(_loads(rows.sparkSession, folder), default=0) + 1}")


def current_loads(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of the newest complete load of every delivery, by date."""
    root, found = root.rstrip("/"), {}
    for name in sorted(list_names(spark, root)):
        loads = [f"{root}/{name}/load={n}" for n in _loads(spark, f"{root}/{name}")]
        complete = [path for path in loads if exists(spark, f"{path}/_SUCCESS")]
        if name.startswith("delivery=") and complete:
            found[name.removeprefix("delivery=")] = complete[-1]
    return found


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """All current rows with their ``delivery`` date."""
    loads = current_loads(spark, root)
    if not loads:
        raise FileNotFoundError(f"no complete delivery under {root}")
    rows = spark.read.option("basePath", root).parquet(*loads.values()).drop("load")
    return rows.withColumn("delivery", F.col("delivery").cast("date"))


def delivered_months(rows: DataFrame) -> DataFrame:
    """Rows and customers per delivery and month of the event (Timestamp; null where it is).

    Counted per customer first, so that a very active one does not gather in one task.
    """
    customers = rows.groupBy("delivery", F.trunc("Timestamp", "month").alias("event_month"), "CustomerID").agg(F.count(F.lit(1)).alias("_n"))
    return customers.groupBy("delivery", "event_month").agg(F.sum("_n").alias("rows"), F.count("CustomerID").alias("customers"))
