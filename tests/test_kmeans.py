"""k-means whose restarts share the passes over the data."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from basketflow.operators.textmodels import fit_kmeans, with_nearest


def vectors(spark, points):
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, v array<double>").select("id", array_to_vector("v").alias("features"))


def test_fewer_different_vectors_than_clusters(spark):
    assigned, centres = fit_kmeans(vectors(spark, [(0, 0), (3, 4), (3, 4), (0, 0), (3, 4), (1e-7, 0)]), "id")
    assert [r.Cluster for r in assigned.orderBy("id").collect()] == [1, 0, 0, 1, 0, 2]
    assert centres == [[3.0, 4.0], [0.0, 0.0], [1e-7, 0.0]]


def test_nearest_centre_and_distance(spark):
    # The last vector has an entry that no centre has.
    got = with_nearest(vectors(spark, [(0, 0), (3, 4), (1, 0), (0, 0, 2)]), [[2.0, 0.0], [0.0, 0.0]]).orderBy("id").collect()
    assert [(r.Cluster, round(r.distance, 9)) for r in got] == [(1, 0.0), (0, round(17 ** 0.5, 9)), (0, 1.0), (1, 2.0)]
    assert [r.Cluster for r in with_nearest(vectors(spark, [(1, 2)]), []).collect()] == [None]
