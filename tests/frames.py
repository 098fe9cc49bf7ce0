"""Small typed DataFrames for tests."""

import datetime as dt
from decimal import Decimal

from basketflow.sources.tables import SCHEMAS


def table(spark, name, rows):
    """Rows given as dicts; missing columns are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def d(x):
    return None if x is None else Decimal(str(x))


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)
