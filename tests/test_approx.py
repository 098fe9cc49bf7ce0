"""Approximate jobs against exact answers computed from the collected rows."""

import math
from collections import defaultdict

from pyspark.sql import functions as F
from basketflow.plans import orders, reports
from basketflow.sources.tables import Tables


def rank_ok(sorted_values, reported, q, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == reported]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_price_quantiles_within_rank_tolerance(spark, root):
    prices = defaultdict(list)
    for r in Tables(spark, root).order_items.where(F.col("Price").isNotNull()).select("ProductID", "Price").collect():
        prices[r.ProductID].append(float(r.Price))
    out = reports.approx_price_quantiles_job(spark, root).collect()
    assert len(out) == len(prices)
    for r in out:
        values = sorted(prices[r.ProductID])
        assert r.lines == len(values)
        slack = max(1, 0.01 * len(values))
        assert rank_ok(values, r.p50, 0.5, slack) and rank_ok(values, r.p90, 0.9, slack)
