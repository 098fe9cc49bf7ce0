"""basketflow: retail order, event and review analytics on Spark DataFrames.

The package cleans shopper and order data, repairs and backfills prices,
payments, reviews and shipment tracking, turns review text into features,
sentiment, topics and clusters, and aggregates the clusters into weighted map
points.  Every job is a DataFrame plan; Spark decides how to run it.

Layout:

* ``functions``  - Column -> Column helpers (phones, age bands, codes, times,
  text cleaning, reproducible draws).
* ``sources``    - declared table schemas, readers and writers (Parquet, CSV).
* ``operators``  - DataFrame -> DataFrame building blocks (pricing, audits,
  numbering, backfills, tracking, text features, models, geography).
* ``plans``      - the named jobs, each a function of (spark, input_root).
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
