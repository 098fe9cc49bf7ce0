"""Review text jobs: cleaning, vocabulary, TF-IDF, sentiment, clusters and topics."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.text import Lexicon, WordLists, clean_batches, clean_text, terms, with_batch_sentiment, with_sentiment
from basketflow.operators import textmodels as tm
from basketflow.operators.stars import star_estimates
from basketflow.session import shared_root, work_path
from basketflow.sources.tables import Tables

# Reviews submitted before this instant train the scoring model; later ones are scored.
SCORING_CUTOFF = "2024-10-01 00:00:00"


def cleaned_reviews(t: Tables) -> DataFrame:
    """product_reviews with CleanedReviews."""
    words = WordLists.from_table(t.word_forms)
    return t.product_reviews.withColumn("CleanedReviews", clean_text("Reviews", words))


def batch_cleaned_reviews(t: Tables) -> DataFrame:
    """The rows of :func:`cleaned_reviews`, made faster by Python workers, for jobs that use such workers anyway."""
    return t.product_reviews.withColumn("CleanedReviews", clean_batches("Reviews", WordLists.from_table(t.word_forms)))


def review_documents(reviews: DataFrame) -> DataFrame:
    """Reviews with text and their term arrays.

    The raw text is asked for, since a filter on the cleaned text would have Spark clean it once more.
    """
    return reviews.where(F.col("Reviews").isNotNull()).withColumn("_terms", terms("CleanedReviews"))


def clean_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case, stop-word-free, lemmatized review words."""
    return cleaned_reviews(Tables(spark, root)).select("ReviewID", "OrderItemID", "CleanedReviews")


def top_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 most frequent terms of the cleaned reviews: the TF-IDF vocabulary."""
    docs = review_documents(cleaned_reviews(Tables(spark, root)))
    return tm.top_terms(docs, "_terms", tm.VOCABULARY_SIZE).select("term", "count", F.col("rank").cast("int"))


def review_vectors(t: Tables):
    """Persisted review documents with TF-IDF vectors, and the fitted TF-IDF model."""
    # Cleaned once and checkpointed: the vocabulary, the document frequencies
    # and the vectors all read it, and callers may keep the result.
    shared_root(t.spark)
    docs = review_documents(batch_cleaned_reviews(t)).checkpoint(eager=True)
    model = tm.TfidfModel.fit(docs, "_terms")
    return model.vectors(docs, "_terms"), model


def tfidf_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length smoothed TF-IDF weights per (review, vocabulary term)."""
    vectors, model = review_vectors(Tables(spark, root))
    return model.long_form(vectors, "ReviewID")


def sentiment_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """neg / neu / pos shares and compound score of every cleaned review."""
    t = Tables(spark, root)
    scored = with_sentiment(cleaned_reviews(t), "CleanedReviews", Lexicon.from_table(t.sentiment_lexicon))
    return scored.select("ReviewID", "neg", "neu", "pos", "compound")


def scored_reviews(t: Tables) -> DataFrame:
    return with_sentiment(cleaned_reviews(t), "CleanedReviews", Lexicon.from_table(t.sentiment_lexicon))


def sentiment_by_rating_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment per star rating (null ratings are a group)."""
    scored = scored_reviews(Tables(spark, root)).where(F.col("Reviews").isNotNull())
    return scored.groupBy("Ratings").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("compound").alias("mean_compound"),
        F.avg("pos").alias("mean_pos"), F.avg("neg").alias("mean_neg"))


def sentiment_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Review count, mean sentiment and mean rating per product."""
    t = Tables(spark, root)
    scored = scored_reviews(t).where(F.col("Reviews").isNotNull())
    per_product = (scored.join(t.order_items.select("OrderItemID", "ProductID"), "OrderItemID")
                   .groupBy("ProductID").agg(F.count(F.lit(1)).alias("reviews"),
                                             F.avg("compound").alias("mean_compound"),
                                             F.avg("Ratings").alias("mean_rating")))
    return (per_product.join(t.products.select("ProductID", "Name"), "ProductID", "left")
            .select("ProductID", "Name", "reviews", "mean_compound", "mean_rating"))


def review_clusters(t: Tables, model_path: str | None = None):
    """(assignments, ClusterModel, vectors) of the reviews, by the model saved at ``model_path`` or else a new one."""
    if model_path:
        saved = tm.ClusterModel.load(t.spark, model_path)
        vectors = saved.tfidf.vectors(review_documents(batch_cleaned_reviews(t)), "_terms")
        return saved.assign(vectors).select("ReviewID", "Cluster"), saved, vectors
    vectors, model = review_vectors(t)
    assigned, centres = tm.fit_kmeans(vectors, "ReviewID")
    return assigned, tm.ClusterModel(model, centres), vectors


def kmeans_clusters_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Five review clusters of the TF-IDF vectors, best of ten k-means runs.

    The fitted model is saved (to ``model_path`` or a fresh folder under the
    shared root) so later reviews can be scored without refitting.
    """
    t = Tables(spark, root)
    assigned, model, _ = review_clusters(t)
    model.save(spark, model_path or work_path(spark, "review-cluster-model"))
    labels = assigned.select("ReviewID", "Cluster")
    return (t.product_reviews.select("ReviewID", "OrderItemID", "Reviews")
            .join(labels, "ReviewID", "left")
            .select("ReviewID", "OrderItemID", F.when(F.col("Reviews").isNotNull(), F.col("Cluster")).alias("Cluster")))


def fit_topic_model(spark: SparkSession, root: str, model_path: str):
    """Fit the five-topic LDA model on the review TF-IDF matrix and save it with its vocabulary."""
    vectors, tfidf = review_vectors(Tables(spark, root))
    lda = tm.fit_lda(vectors, "ReviewID")
    save_topic_model(spark, lda, tfidf, model_path)
    return lda, tfidf, vectors


def save_topic_model(spark: SparkSession, lda, tfidf: tm.TfidfModel, model_path: str) -> None:
    lda.write().save(f"{model_path}/lda")
    spark.createDataFrame([(tfidf.to_json(),)], "model string").coalesce(1).write.mode("errorifexists").text(
        f"{model_path}/tfidf")


def load_topic_model(spark: SparkSession, model_path: str):
    from pyspark.ml.clustering import LocalLDAModel
    return (LocalLDAModel.load(f"{model_path}/lda"),
            tm.TfidfModel.from_json(spark.read.text(f"{model_path}/tfidf").first()[0]))


def lines_with_clusters(lines: DataFrame, reviews: DataFrame, assigned: DataFrame) -> DataFrame:
    """Attach each order line's review cluster by OrderItemID (latest review wins); unreviewed lines null."""
    latest = (assigned.select("ReviewID", "Cluster")
              .join(reviews.select("ReviewID", "OrderItemID", "SubmittedAt"), "ReviewID")
              .groupBy("OrderItemID").agg(F.max_by("Cluster", F.struct("SubmittedAt", "ReviewID")).alias("Cluster")))
    return lines.join(latest, "OrderItemID", "left")


def lda_topics_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The ten leading terms of each of five LDA topics; the model is kept for document mixtures."""
    lda, tfidf, _ = fit_topic_model(spark, root, model_path or work_path(spark, "topic-model"))
    return tm.topic_terms(lda, tfidf.vocabulary)


def lda_document_topics(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Each review's mixture over the topics of the saved model at ``model_path``."""
    lda, tfidf = load_topic_model(spark, model_path)
    docs = review_documents(cleaned_reviews(Tables(spark, root)))
    return tm.document_topics(lda, tfidf.vectors(docs, "_terms"), "ReviewID")


def lda_document_topics_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each review's mixture over the topics of the model that ``lda_topics_job`` saved at ``model_path``.

    Without a path the same model is fitted and saved first.
    """
    if not model_path:
        model_path = work_path(spark, "topic-model")
        fit_topic_model(spark, root, model_path)
    return lda_document_topics(spark, root, model_path)


def review_cluster_scoring(spark: SparkSession, root: str, model_path: str,
                           cutoff: str = SCORING_CUTOFF) -> DataFrame:
    """Score reviews submitted at or after ``cutoff`` with the model saved at ``model_path``."""
    t = Tables(spark, root)
    model = tm.ClusterModel.load(spark, model_path)
    reviews = batch_cleaned_reviews(t).where(F.col("SubmittedAt") >= F.lit(cutoff).cast("timestamp_ntz"))
    docs = reviews.withColumn("_terms", F.coalesce(terms("CleanedReviews"), F.array().cast("array<string>")))
    scored = model.assign(model.tfidf.vectors(docs, "_terms"))
    null_text = F.col("CleanedReviews").isNull()
    return scored.select("ReviewID", F.when(~null_text, F.col("Cluster")).alias("Cluster"),
                         F.when(~null_text, F.col("distance")).alias("distance"))


def fit_review_cluster_model(spark: SparkSession, root: str, model_path: str,
                             cutoff: str = SCORING_CUTOFF) -> tm.ClusterModel:
    """Fit the review-cluster model on reviews submitted before ``cutoff`` and save it."""
    t = Tables(spark, root)
    docs = review_documents(batch_cleaned_reviews(t).where(F.col("SubmittedAt") < F.lit(cutoff).cast("timestamp_ntz")))
    shared_root(spark)
    docs = docs.checkpoint(eager=True)
    tfidf = tm.TfidfModel.fit(docs, "_terms")
    _, centres = tm.fit_kmeans(tfidf.vectors(docs, "_terms"), "ReviewID")
    model = tm.ClusterModel(tfidf, centres)
    model.save(spark, model_path)
    return model


def review_cluster_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit on reviews before the cutoff, save, then load the saved model and score later reviews."""
    path = work_path(spark, "review-scoring-model")
    fit_review_cluster_model(spark, root, path)
    return review_cluster_scoring(spark, root, path)


def segment_profiles_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Size, ratings, sentiment and most characteristic terms of each review cluster."""
    t = Tables(spark, root)
    assigned, model, vectors = review_clusters(t, model_path)
    members = assigned.select("ReviewID", "Cluster")
    # The documents behind the vectors hold the cleaned text.
    texts = vectors.select("ReviewID", "OrderItemID", "Ratings", "CleanedReviews")
    scored = with_batch_sentiment(texts, "CleanedReviews", Lexicon.from_table(t.sentiment_lexicon)).drop("CleanedReviews", "neg", "neu", "pos")
    stats = members.join(scored, "ReviewID").groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("OrderItemID").alias("lines"),
        F.avg("Ratings").alias("mean_rating"), F.avg("compound").alias("mean_compound"))
    labelled = vectors.select("ReviewID", "features").join(members, "ReviewID")
    weights = model.tfidf.long_form(labelled, "Cluster").groupBy("Cluster", "term").agg(F.sum("weight").alias("_w"))
    top = weights.groupBy("Cluster").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("_w")).alias("k"), F.col("term")))), 1, 5).alias("_top"))
    return (stats.join(top.select("Cluster", F.transform("_top", lambda s: s["term"]).alias("top_terms")), "Cluster", "left")
            .select("Cluster", "reviews", "lines", "mean_rating", "mean_compound",
                    F.coalesce(F.col("top_terms"), F.array().cast("array<string>")).alias("top_terms")))


def fit_review_models(spark: SparkSession, root: str, model_path: str) -> None:
    """Fit vocabulary, clusters and topics over all reviews, each once, and save them below ``model_path``.

    The parts lie where the reports look for them: ``clusters`` serves
    ``model_path`` of the cluster reports, ``topics`` that of the topic reports.
    """
    vectors, tfidf = review_vectors(Tables(spark, root))
    _, centres = tm.fit_kmeans(vectors, "ReviewID")
    tm.ClusterModel(tfidf, centres).save(spark, f"{model_path}/clusters")
    save_topic_model(spark, tm.fit_lda(vectors, "ReviewID"), tfidf, f"{model_path}/topics")


def labelled_reviews(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Every review with its cluster, leading topic and that topic's share, by the models saved at ``model_path``.

    Reviews without text have no labels, and those without a term of the vocabulary no topic.
    Of topics with equal shares the lower number leads.
    """
    clusters = tm.ClusterModel.load(spark, f"{model_path}/clusters")
    lda, _ = load_topic_model(spark, f"{model_path}/topics")
    # Both models were fitted on one vocabulary, so one set of vectors serves both.
    docs = batch_cleaned_reviews(Tables(spark, root)).withColumn("_terms", F.coalesce(terms("CleanedReviews"), F.array().cast("array<string>")))
    scored = lda.transform(clusters.assign(clusters.tfidf.vectors(docs, "_terms")))
    shares, has_text = vector_to_array("_topics"), F.col("CleanedReviews").isNotNull()
    known = has_text & F.exists(tm.entries("features"), lambda e: e["value"] != 0)
    return scored.select("ReviewID", "OrderItemID", F.when(has_text, F.col("Cluster")).alias("Cluster"),
                         F.when(known, F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("topic"),
                         F.when(known, F.array_max(shares)).alias("topic_share"))


def review_models_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit all review models, save them (to ``model_path`` or a fresh shared folder) and label every review from them."""
    model_path = model_path or work_path(spark, "review-models")
    fit_review_models(spark, root, model_path)
    return labelled_reviews(spark, root, model_path)


def review_star_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    """Stars that each review's words suggest, beside the stars it was given; null without text."""
    t = Tables(spark, root)
    vectors, _ = review_vectors(t)
    estimates = star_estimates(vectors.select("ReviewID", "Ratings", "features")).select("ReviewID", "estimate")
    return t.product_reviews.select("ReviewID", "OrderItemID", "Ratings").join(estimates, "ReviewID", "left")
