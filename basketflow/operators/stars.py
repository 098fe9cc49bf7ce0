"""Stars that the words of a review suggest, learned from other reviews."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each review is rated by a model that was fitted without the reviews of its part.
PARTS = 5
#: Strength of the penalty on word weights.
PENALTY = 0.01


def star_estimates(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Add ``estimate`` (1 to 5) to ``vectors`` (ReviewID, Ratings, features).

    Reviews are dealt into parts by id, and the linear model of a part learns
    from the rated reviews of all others, so a review's own stars never reach
    its estimate.  Where these hold none, the mean of the other rated reviews
    of the same part takes its place; without any it is null.
    """
    dealt = vectors.withColumn("_part", F.pmod(F.xxhash64("ReviewID"), F.lit(parts)).cast("int"))
    rated = dealt.where(F.col("Ratings").between(1, 5)).withColumn("_stars", F.col("Ratings").cast("double"))
    held = {r["_part"]: (r["n"], r["stars"]) for r in
            rated.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.sum("_stars").alias("stars")).collect()}
    learner = LinearRegression(featuresCol="features", labelCol="_stars", predictionCol="_fitted", regParam=PENALTY, solver="normal")
    estimated = []
    for part in range(parts):
        rows = dealt.where(F.col("_part") == part)
        if any(other != part for other in held):
            fitted = learner.fit(rated.where(F.col("_part") != part)).transform(rows)
        else:
            n, stars = held.get(part, (0, 0.0))
            own = F.when(F.col("Ratings").between(1, 5), F.col("Ratings"))
            others = F.lit(n) - F.when(own.isNull(), 0).otherwise(1)
            fitted = rows.withColumn("_fitted", F.when(others > 0, (F.lit(stars) - F.coalesce(own, F.lit(0))) / others))
        estimated.append(fitted.withColumn("estimate", F.when(
            F.col("_fitted").isNotNull(), F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("_fitted"))))).drop("_fitted", "_part"))
    result = estimated[0]
    for more in estimated[1:]:
        result = result.unionByName(more)
    return result
