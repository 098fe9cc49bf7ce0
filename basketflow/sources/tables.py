"""Declared schemas of the raw retail tables and a reader for an input root.

Each raw table is a Parquet dataset named ``<root>/<table>.parquet``.  Readers
select the declared columns only, so Catalyst prunes everything else at the
scan and pushes filters down into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": T.StructType([
        T.StructField("CustomerID", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in (
            "Phone", "Age", "Gender", "Education", "EmploymentStatus", "Industry",
            "Occupation", "City", "State", "Country")],
    ]),
    "behavior_events": T.StructType([
        T.StructField("CustomerID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("ActionType", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("ReceivedAt", TS),
    ]),
    "order_headers": T.StructType([
        T.StructField("OrderID", T.LongType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("OrderDate", TS),
        T.StructField("Count", T.LongType()),
        T.StructField("TotalAmount", MONEY),
        T.StructField("Status", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("OrderItemID", T.LongType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("Price", MONEY),
        T.StructField("Quantity", QUANTITY),
    ]),
    "products": T.StructType([
        T.StructField("ProductID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Price", MONEY),
    ]),
    "payments": T.StructType([
        T.StructField("TransactionID", T.LongType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("Amount", MONEY),
        T.StructField("TransactionDate", TS),
    ]),
    "tracking": T.StructType([
        T.StructField("TrackingID", T.LongType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("Status", T.StringType()),
        T.StructField("UpdatedAt", TS),
    ]),
    "product_reviews": T.StructType([
        T.StructField("ReviewID", T.LongType()),
        T.StructField("OrderItemID", T.LongType()),
        T.StructField("Reviews", T.StringType()),
        T.StructField("Ratings", T.IntegerType()),
        T.StructField("SubmittedAt", TS),
    ]),
    "places": T.StructType([
        T.StructField("Location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "review_templates": T.StructType([
        T.StructField("class", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("template", T.StringType()),
    ]),
    "word_forms": T.StructType([
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("stop", T.BooleanType()),
    ]),
    "sentiment_lexicon": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("kind", T.StringType()),
    ]),
}

# Tables whose rows grow with the data; the rest are fixed reference tables.
GROWING_TABLES = ("shoppers", "behavior_events", "order_headers", "order_items", "products",
                  "payments", "tracking", "product_reviews")
REFERENCE_TABLES = ("places", "review_templates", "word_forms", "sentiment_lexicon")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared columns, cast to the declared types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables below one input root: ``Tables(spark, root).orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
