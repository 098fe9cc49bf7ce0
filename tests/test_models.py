"""Segments and review models: laws, repeatability and independence from the cluster."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from basketflow.operators import buyers
from basketflow.plans import orders, text
from basketflow.sources.tables import Tables
from tests.frames import table


def test_buyer_segments(spark, root):
    t = Tables(spark, root)
    found = orders.buyer_segments_job(spark, root).toPandas()
    assert set(found.CustomerID) == {r.CustomerID for r in t.order_headers.select("CustomerID").collect()} and found.CustomerID.is_unique
    logs = np.log1p(np.maximum(found[buyers.MEASURES].astype(float).to_numpy(), 0))
    scaled = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    cluster = found.Cluster.to_numpy()
    means = np.array([scaled[cluster == c].mean(axis=0) for c in range(5)])
    away = ((scaled[:, None] - means) ** 2).sum(axis=2)
    own = away[np.arange(len(cluster)), cluster]
    assert (own <= away.min(axis=1) + 1e-9).mean() >= 0.99
    sizes = np.bincount(cluster)
    assert (np.diff(sizes) <= 0).all()
    data = spark.createDataFrame([(r.tolist(),) for r in scaled], "v array<double>").select(array_to_vector("v").alias("features"))
    best = min(KMeans(k=5, seed=s, maxIter=300, tol=0.0).fit(data).summary.trainingCost for s in range(10))
    assert own.sum() <= 1.05 * best


def test_review_labels_come_from_the_saved_models(spark, small_root, tmp_path):
    path = str(tmp_path / "models")
    first = {r.ReviewID: r for r in text.review_models_job(spark, small_root, path).collect()}
    again = {r.ReviewID: r for r in text.labelled_reviews(spark, small_root, path).collect()}
    assert first == again
    clusters = {r.ReviewID: r.Cluster for r in text.kmeans_clusters_job(spark, small_root).collect()}
    assert {i: r.Cluster for i, r in first.items()} == clusters
    cleaned = {r.ReviewID: r.CleanedReviews for r in text.clean_reviews_job(spark, small_root).collect()}
    mixtures = {}
    for r in text.lda_document_topics(spark, small_root, f"{path}/topics").collect():
        mixtures.setdefault(r.ReviewID, {})[r.topic] = r.share
    for i, r in first.items():
        assert (r.Cluster is None) == (cleaned[i] is None)
        shares = mixtures.get(i, {})
        if sum(shares.values(), 0.0) == 0:
            assert r.topic is None and r.topic_share is None
        else:
            assert r.topic_share == pytest.approx(max(shares.values()), abs=1e-6) and 0.2 - 1e-6 <= r.topic_share <= 1 + 1e-6
            assert shares[r.topic] == pytest.approx(r.topic_share, abs=1e-6)


REPORT = """
import sys
from basketflow.plans import text
from basketflow.session import local_session
spark = local_session(cores=int(sys.argv[1]), shuffle_partitions=int(sys.argv[2]))
for r in sorted(text.lda_topics_job(spark, sys.argv[3]).collect()):
    print("topic", r.topic, r["rank"], r.term, round(r.weight, 6))
for r in sorted(text.kmeans_clusters_job(spark, sys.argv[3]).collect()):
    print("cluster", r.ReviewID, r.Cluster)
"""


def test_models_do_not_depend_on_the_cluster(small_root):
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    reports = []
    for cores, partitions in ((2, 4), (4, 16)):
        run = subprocess.run([sys.executable, "-c", REPORT, str(cores), str(partitions), small_root], capture_output=True, text=True, check=True, timeout=600,
                             env=os.environ | {"PYTHONPATH": here, "BASKETFLOW_DRIVER_MEMORY": "2g"})
        reports.append([line for line in run.stdout.splitlines() if line.startswith(("topic ", "cluster "))])
    assert len(reports[0]) > 50 and reports[0] == reports[1]


def test_cleaning_needs_no_shuffle(spark, small_root):
    assert "Exchange" not in text.clean_reviews_job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
