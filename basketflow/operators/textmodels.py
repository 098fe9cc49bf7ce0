"""Text features and models: vocabulary, TF-IDF, k-means review clusters, LDA topics.

Vectors are built by MLlib transformers (hash lookups of the vocabulary,
sparse vectors, no shuffle).  Only model-sized results reach the driver: the
vocabulary (at most ``k`` terms), its document frequencies, and the cluster
centres.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.kmeans import best_centres
from basketflow.session import shared_root

VOCABULARY_SIZE = 1000
CLUSTERS = 5
RESTART_SEEDS = list(range(42, 52))
KMEANS_MAX_ROUNDS = 300
#: Rows of one task while a model is fitted; small tables still get a few tasks.
FITTED_ROWS = 50_000
FEWEST_TASKS = 8
TOPICS = 5
TOPIC_TERMS = 10


def term_counts(docs: DataFrame, terms_col: str) -> DataFrame:
    """Total occurrences of every term over all documents (partial aggregation)."""
    return docs.select(F.explode(terms_col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def top_terms(docs: DataFrame, terms_col: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The k most frequent terms, ties by term; rank 1 is the most frequent."""
    top = term_counts(docs, terms_col).orderBy(F.desc("count"), F.asc("term")).limit(k)
    # At most k rows remain, so ranking them without a partition key is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("term"))))


def entries(features: str) -> Column:
    """The stored entries of a vector column as an array of (index, value): for sparse vectors the non-zero ones."""
    v = F.unwrap_udt(features)
    places = F.coalesce(v["indices"], F.transform(v["values"], lambda x, i: i))
    return F.arrays_zip(places.alias("index"), v["values"].alias("value"))


@dataclass
class TfidfModel:
    """Vocabulary with smoothed IDF weights: idf(t) = ln((1 + N) / (1 + df(t))) + 1."""
    vocabulary: list[str]
    idf: list[float]
    documents: int

    @classmethod
    def fit(cls, docs: DataFrame, terms_col: str, k: int = VOCABULARY_SIZE) -> "TfidfModel":
        vocab = [r["term"] for r in top_terms(docs, terms_col, k).orderBy("rank").collect()]
        n = docs.count()
        in_vocab = F.array_distinct(F.filter(F.col(terms_col), lambda t: t.isin(vocab))) if vocab else F.array()
        df = {r["term"]: r["df"] for r in
              docs.select(F.explode(in_vocab).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).collect()}
        idf = [math.log((1.0 + n) / (1.0 + df.get(t, 0))) + 1.0 for t in vocab]
        return cls(vocab, idf, n)

    def vectors(self, docs: DataFrame, terms_col: str, out: str = "features") -> DataFrame:
        """Unit-length sparse TF-IDF vectors (zero vector when no vocabulary term occurs)."""
        if not self.vocabulary:
            return docs.withColumn(out, array_to_vector(F.array().cast("array<double>")))
        # Never hand the vectorizer a null: the optimizer may evaluate it before
        # a filter on the text when it combines filters.
        docs = docs.withColumn("_tf_in", F.coalesce(F.col(terms_col), F.array().cast("array<string>")))
        counts = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol="_tf_in", outputCol="_tf")
        weighted = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol="_tfidf")
        unit = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
        return unit.transform(weighted.transform(counts.transform(docs))).drop("_tf_in", "_tf", "_tfidf")

    def long_form(self, vectors: DataFrame, id_col: str, features: str = "features") -> DataFrame:
        """(id, term, weight) for every non-zero weight of each document."""
        vocab = F.array(*[F.lit(t) for t in self.vocabulary]) if self.vocabulary else F.array().cast("array<string>")
        return (vectors.select(id_col, F.explode(entries(features)).alias("_e"))
                .where(F.col("_e")["value"] != 0)
                .select(id_col, F.get(vocab, F.col("_e")["index"]).alias("term"), F.col("_e")["value"].alias("weight")))

    def to_json(self) -> str:
        return json.dumps({"vocabulary": self.vocabulary, "idf": self.idf, "documents": self.documents})

    @classmethod
    def from_json(cls, text: str) -> "TfidfModel":
        d = json.loads(text)
        return cls(d["vocabulary"], d["idf"], d["documents"])


@dataclass
class ClusterModel:
    """A fitted review-cluster model: TF-IDF weights plus centres numbered by cluster size."""
    tfidf: TfidfModel
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one small JSON document (vocabulary, IDF and centres)."""
        payload = json.dumps({"tfidf": json.loads(self.tfidf.to_json()), "centres": self.centres})
        spark.createDataFrame([(payload,)], "model string").coalesce(1).write.mode("errorifexists").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        payload = json.loads(spark.read.text(path).first()[0])
        return cls(TfidfModel.from_json(json.dumps(payload["tfidf"])), payload["centres"])

    def assign(self, vectors: DataFrame, features: str = "features") -> DataFrame:
        """Nearest centre (Euclidean, ties to the lower number) and its distance."""
        return with_nearest(vectors, self.centres, features)


def with_nearest(vectors: DataFrame, centres: list[list[float]], features: str = "features") -> DataFrame:
    """Add ``Cluster``, the nearest of ``centres`` (Euclidean, ties to the lower number), and its ``distance``.

    Only the vector's own entries are visited: each replaces its share of
    the centre's squared length, which is known beforehand.
    """
    if not centres:
        return vectors.withColumn("Cluster", F.lit(None).cast("int")).withColumn("distance", F.lit(None).cast("double"))
    lengths = [math.fsum(v * v for v in centre) for centre in centres]

    @F.arrow_udf("Cluster int, distance double")
    def nearest(places: pa.Array, values: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(values)), pc.fill_null(values.value_lengths(), 0))
        place, value = places.flatten().to_numpy(), values.flatten().to_numpy()
        at = np.zeros((len(centres), max(len(centres[0]), place.max(initial=-1) + 1)))
        at[:, :len(centres[0])] = centres
        # Entries are added one after another, so equal vectors have equal distances wherever they lie.
        squared = np.stack([np.bincount(row, value * (value - 2 * centre[place]), len(values)) + length
                            for centre, length in zip(at, lengths, strict=True)])
        found = pa.array(squared.argmin(axis=0).astype(np.int32)), pa.array(np.sqrt(np.maximum(squared.min(axis=0), 0)))
        return pa.StructArray.from_arrays(found, ["Cluster", "distance"])

    e = entries(features)
    return (vectors.withColumn("_nearest", nearest(e["index"], e["value"]))
            .withColumn("Cluster", F.col("_nearest")["Cluster"]).withColumn("distance", F.col("_nearest")["distance"])
            .drop("_nearest"))


def dealt_by_id(vectors: DataFrame, id_col: str, features: str = "features") -> DataFrame:
    """``id_col`` and ``features`` in an order and in partitions that depend on the rows alone.

    Fitting draws random numbers per partition, so the same rows must lie in the
    same places for the same model, whatever the cluster and its settings.
    """
    partitions = max(FEWEST_TASKS, -(-vectors.count() // FITTED_ROWS))
    return vectors.select(id_col, features).repartition(partitions, id_col).sortWithinPartitions(id_col)


def fit_kmeans(vectors: DataFrame, id_col: str, k: int = CLUSTERS, seeds=RESTART_SEEDS,
               max_rounds: int = KMEANS_MAX_ROUNDS, features: str = "features"):
    """Best of several k-means runs (least total squared distance).

    Each run iterates until no centre moves or ``max_rounds``.
    Clusters are renumbered from 0 by size descending, ties by the lowest
    member id.  Returns (assignments with ``Cluster``, centres in that order).
    """
    centres = best_centres(dealt_by_id(vectors, id_col, features), features, k, list(seeds), max_rounds).tolist()
    if len(centres) < k:
        # Next to no different vectors: each is a cluster of its own.
        centres = sorted(r[features].toArray().tolist() for r in vectors.select(features).distinct().limit(k).collect())
    # Labelled once: the sizes and every use of the labels read the checkpoint.
    shared_root(vectors.sparkSession)
    assigned = with_nearest(vectors.select(id_col, features), centres, features).select(id_col, F.col("Cluster").alias("_raw_cluster")).checkpoint()
    sizes = (assigned.groupBy("_raw_cluster")
             .agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_first")).collect())
    order = [r["_raw_cluster"] for r in sorted(sizes, key=lambda r: (-r["_n"], r["_first"]))]
    number = F.array_position(F.array(*[F.lit(c) for c in order]).cast("array<int>"), F.col("_raw_cluster")) - 1
    return assigned.select(id_col, number.cast("int").alias("Cluster")), [centres[c] for c in order]


def fit_lda(vectors: DataFrame, id_col: str, k: int = TOPICS, seed: int = 42, passes: int = 10, features: str = "features"):
    """LDA with k topics, symmetric priors 1/k and ``passes`` full passes (online optimizer,
    whole corpus per step)."""
    lda = LDA(k=k, seed=seed, maxIter=passes, optimizer="online", subsamplingRate=1.0, learningOffset=1.0,
              optimizeDocConcentration=False, docConcentration=[1.0 / k], topicConcentration=1.0 / k,
              featuresCol=features, topicDistributionCol="_topics")
    data = dealt_by_id(vectors, id_col, features).persist(StorageLevel.MEMORY_AND_DISK)
    model = lda.fit(data)
    data.unpersist()
    return model


def topic_terms(model, vocabulary: list[str], n: int = TOPIC_TERMS) -> DataFrame:
    vocab = F.array(*[F.lit(t) for t in vocabulary])
    described = model.describeTopics(n)
    return (described.select(F.col("topic").cast("int").alias("topic"),
                             F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("_pos", "_t"))
            .select("topic", (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.element_at(vocab, F.col("_t.termIndices") + 1).alias("term"),
                    F.col("_t.termWeights").alias("weight")))


def document_topics(model, vectors: DataFrame, id_col: str, features: str = "features") -> DataFrame:
    mixed = model.transform(vectors.select(id_col, features))
    return (mixed.select(id_col, F.posexplode(vector_to_array("_topics")).alias("topic", "share"))
            .select(id_col, F.col("topic").cast("int").alias("topic"), "share"))
