"""Review cleaning, TF-IDF, lexicon sentiment, clusters and topics.

The pure-Python scorers below are slow, obvious restatements of the rules,
used only to check the Spark expressions row by row.
"""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from basketflow.functions.text import Lexicon, WordLists, clean_batches, clean_text, dictionary, terms, with_batch_sentiment, with_sentiment
from basketflow.operators import textmodels as tm
from basketflow.plans import text as jobs
from basketflow.sources.tables import Tables
from tests.conftest import data_root


def py_clean(text, words):
    if text is None:
        return None
    t = re.sub(r"[^a-zA-Z\s]", "", text).lower()
    out = []
    for w in t.split():
        out.extend(["can", "not"] if w == "cannot" else [w])
    out = [w for w in out if w not in set(words.stops)]
    return " ".join(words.lemmas.get(w, w) for w in out)


def py_sentiment(text, lex):
    if text is None:
        return None
    toks = [w for w in text.split(" ") if len(w) > 1]
    vals = []
    for i, t in enumerate(toks):
        v = lex.valence.get(t, 0.0)
        if v != 0:
            for dist, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i - dist < 0:
                    break
                w = toks[i - dist]
                if w in lex.valence:
                    continue
                k = lex.kind.get(w)
                if k == "booster":
                    v += math.copysign(0.293 * scale, v)
                elif k == "dampener":
                    v -= math.copysign(0.293 * scale, v)
                elif k == "negator":
                    v *= -0.74
        vals.append(v)
    s = sum(vals)
    p = sum(v + 1 for v in vals if v > 0)
    m = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    total = p + m + z
    if total == 0:
        return (0.0, 0.0, 0.0, 0.0)
    return (m / total, z / total, p / total, s / math.sqrt(s * s + 15))


def test_clean_examples(spark):
    words = WordLists(stops=["the", "not"], lemmas={"lamps": "lamp"})
    df = spark.createDataFrame([("Well-made, didn’t break!",), ("The 123",), (None,), ("Très BON\tlamps",),
                                ("It cannot work",)], "t string")
    got = [r[0] for r in df.select(clean_text("t", words)).collect()]
    assert got == ["wellmade didnt break", "", None, "trs bon lamp", "it can work"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_clean_matches_python(spark, dataset):
    t = Tables(spark, data_root(dataset))
    words = WordLists.from_table(t.word_forms)
    rows = t.product_reviews.select("Reviews", clean_text("Reviews", words).alias("c")).collect()
    for r in rows:
        assert r.c == py_clean(r.Reviews, words), r.Reviews


def test_clean_ignores_case(spark, root):
    t = Tables(spark, root)
    words = WordLists.from_table(t.word_forms)
    df = t.product_reviews.select(clean_text("Reviews", words).alias("a"), clean_text(F.upper("Reviews"), words).alias("b"))
    assert df.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "aa aa bb"), (2, "aa cc"), (3, "aa"), (4, "")], "id long, text string")
    docs = docs.withColumn("_terms", terms("text"))
    model = tm.TfidfModel.fit(docs, "_terms")
    got = {(r.id, r.term): round(r.weight, 6) for r in model.long_form(model.vectors(docs, "_terms"), "id").collect()}
    assert got == {(1, "aa"): 0.787223, (1, "bb"): 0.616668, (2, "aa"): 0.538029, (2, "cc"): 0.842926, (3, "aa"): 1.0}


def test_tfidf_matches_python(spark, root):
    long = jobs.tfidf_features_job(spark, root).collect()
    t = Tables(spark, root)
    words = WordLists.from_table(t.word_forms)
    docs = {r.ReviewID: py_clean(r.Reviews, words) for r in t.product_reviews.collect() if r.Reviews is not None}
    toks = {k: re.findall(r"[^\W\d_]{2,}", v) for k, v in docs.items()}
    counts = {}
    for ts in toks.values():
        for w in ts:
            counts[w] = counts.get(w, 0) + 1
    vocab = [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:1000]]
    n = len(docs)
    df = {w: sum(1 for ts in toks.values() if w in ts) for w in vocab}
    want = {}
    for k, ts in toks.items():
        raw = {w: ts.count(w) * (math.log((1 + n) / (1 + df[w])) + 1) for w in set(ts) if w in df}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for w, v in raw.items():
            want[(k, w)] = v / norm
    got = {(r.ReviewID, r.term): r.weight for r in long}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_sentiment_example(spark):
    lex = Lexicon(valence={"good": 2.0}, kind={"didnt": "negator", "really": "booster"})
    df = spark.createDataFrame([("good lamp",), ("didnt good lamp",), ("really good lamp",), ("",), (None,)], "t string")
    got = [tuple(r) for r in with_sentiment(df, "t", lex).select("neg", "neu", "pos", "compound").collect()]
    assert got == [(0.0, 0.25, 0.75, 0.4588), (0.554, 0.446, 0.0, -0.357), (0.0, 0.378, 0.622, 0.5095),
                   (0.0, 0.0, 0.0, 0.0), (None, None, None, None)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sentiment_matches_python(spark, dataset):
    t = Tables(spark, data_root(dataset))
    words, lex = WordLists.from_table(t.word_forms), Lexicon.from_table(t.sentiment_lexicon)
    scored = with_sentiment(t.product_reviews.withColumn("c", clean_text("Reviews", words)), "c", lex).collect()
    for r in scored:
        want = py_sentiment(r.c, lex)
        if want is None:
            assert r.compound is None
            continue
        assert abs(r.compound - round(want[3], 4)) < 1.01e-4
        for got, w in zip((r.neg, r.neu, r.pos), want[:3]):
            assert abs(got - w) < 1.01e-3


@pytest.fixture(scope="module")
def clusters(spark, small_root):
    t = Tables(spark, small_root)
    assigned, model, vectors = jobs.review_clusters(t)
    return assigned.cache(), model, vectors


def test_cluster_laws(spark, small_root, clusters):
    assigned, model, vectors = clusters
    t = Tables(spark, small_root)
    labels = jobs.cleaned_reviews(t).select("ReviewID", "CleanedReviews").join(assigned, "ReviewID")
    per_text = labels.groupBy("CleanedReviews").agg(F.countDistinct("Cluster").alias("k"))
    assert per_text.where(F.col("k") > 1).count() == 0
    sizes = [r["count"] for r in assigned.groupBy("Cluster").count().orderBy("Cluster").collect()]
    assert sizes == sorted(sizes, reverse=True)
    # Every member is at least as close to its own centre as to any other.
    scored = model.assign(vectors).select("ReviewID", F.col("Cluster").alias("nearest"), "distance")
    joined = scored.join(assigned, "ReviewID")
    x = joined.collect()
    centres = model.centres
    vec = {r.ReviewID: r.features.toArray() for r in vectors.select("ReviewID", "features").collect()}
    for r in x:
        own = math.dist(vec[r.ReviewID], centres[r.Cluster])
        assert own <= r.distance + 1e-9


def test_kmeans_job_nulls(spark, small_root):
    out = jobs.kmeans_clusters_job(spark, small_root)
    reviews = Tables(spark, small_root).product_reviews
    j = out.join(reviews.select("ReviewID", "Reviews"), "ReviewID")
    assert j.where(F.col("Reviews").isNull() != F.col("Cluster").isNull()).count() == 0
    assert out.count() == reviews.count()


def test_topic_mixtures_sum_to_one(spark, small_root):
    shares = jobs.lda_document_topics_job(spark, small_root).groupBy("ReviewID").agg(F.sum("share").alias("s"))
    assert shares.where((F.abs(F.col("s") - 1) > 1e-6) & (F.col("s") != 0)).count() == 0
    topics = jobs.lda_topics_job(spark, small_root).collect()
    assert len(topics) == 50
    assert all(0 < r.weight <= 1 for r in topics)


def test_scoring_uses_saved_model(spark, small_root, tmp_path):
    path = str(tmp_path / "model")
    model = jobs.fit_review_cluster_model(spark, small_root, path)
    scored = jobs.review_cluster_scoring(spark, small_root, path).collect()
    assert scored
    for r in scored:
        if r.Cluster is not None:
            assert 0 <= r.Cluster < len(model.centres)


def test_large_word_table_gives_same_text(spark, root):
    t = Tables(spark, root)
    # Made-up forms that occur in no review.
    more = spark.range(150_000).select(F.concat(F.lit("zz"), "id").alias("form"), F.lit("zz").alias("lemma"), F.lit(False).alias("stop"))
    large = t.word_forms.select("form", "lemma", "stop").unionByName(more)
    a, b = ({r.ReviewID: r.c for r in t.product_reviews.select("ReviewID", clean_text("Reviews", WordLists.from_table(w)).alias("c")).collect()}
            for w in (t.word_forms, large))
    assert a == b


def test_documents_are_cleaned_once(spark, small_root):
    docs = jobs.review_documents(jobs.cleaned_reviews(Tables(spark, small_root)))
    assert docs._jdf.queryExecution().optimizedPlan().toString().count("array_join") == 1


def test_kmeans_recovers_planted_groups(spark):
    # Five made-up vocabularies; every document draws its words from one of them.
    groups = [["apple", "banana", "cherry"], ["drill", "hammer", "wrench"], ["violin", "cello", "flute"],
              ["tiger", "zebra", "panda"], ["comet", "nebula", "quasar"]]
    rows = []
    for g, words in enumerate(groups):
        for i in range(40):
            rows.append((g * 1000 + i, g, " ".join(" ".join([w] * (1 + (i + k) % 3)) for k, w in enumerate(words))))
    docs = spark.createDataFrame(rows, "id long, g int, text string").withColumn("_terms", terms("text"))
    model = tm.TfidfModel.fit(docs, "_terms")
    assigned, centres = tm.fit_kmeans(model.vectors(docs, "_terms"), "id")
    pairs = {(r.g, r.Cluster) for r in assigned.join(docs.select("id", "g"), "id").collect()}
    assert len(pairs) == 5 and len({c for _, c in pairs}) == 5 and len(centres) == 5


def test_tfidf_rows_have_unit_length(spark, root):
    long = jobs.tfidf_features_job(spark, root)
    norms = long.groupBy("ReviewID").agg(F.sum(F.col("weight") * F.col("weight")).alias("n2"))
    assert norms.where(F.abs(F.col("n2") - 1) > 1e-9).count() == 0


def test_topic_term_distributions_sum_to_one(spark, small_root, tmp_path):
    lda, tfidf, _ = jobs.fit_topic_model(spark, small_root, str(tmp_path / "topics"))
    full = tm.topic_terms(lda, tfidf.vocabulary, n=len(tfidf.vocabulary))
    sums = full.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert len(sums) == 5 and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_equal_texts_get_equal_topic_shares(spark, small_root):
    shares = jobs.lda_document_topics_job(spark, small_root)
    texts = jobs.cleaned_reviews(Tables(spark, small_root)).select("ReviewID", "CleanedReviews")
    spread = (shares.join(texts, "ReviewID").groupBy("CleanedReviews", "topic")
              .agg((F.max("share") - F.min("share")).alias("d")))
    assert spread.where(F.col("d") > 1e-6).count() == 0


def test_scored_review_with_a_training_text_gets_its_cluster(spark, root, tmp_path):
    from basketflow.plans.text import SCORING_CUTOFF
    path = str(tmp_path / "model")
    model = jobs.fit_review_cluster_model(spark, root, path)
    t = Tables(spark, root)
    cleaned = jobs.cleaned_reviews(t)
    train = jobs.review_documents(cleaned.where(F.col("SubmittedAt") < F.lit(SCORING_CUTOFF).cast("timestamp_ntz")))
    train_labels = (model.assign(model.tfidf.vectors(train, "_terms"))
                    .select("CleanedReviews", F.col("Cluster").alias("train_cluster")).distinct())
    scored = jobs.review_cluster_scoring(spark, root, path).join(cleaned.select("ReviewID", "CleanedReviews"), "ReviewID")
    both = scored.join(train_labels, "CleanedReviews")
    assert both.count() > 0
    assert both.where(F.col("Cluster") != F.col("train_cluster")).count() == 0


def test_dictionary_finds_every_word(spark):
    words = {f"word{i}": float(i) for i in range(500)} | {"été": -1.0}
    rows = spark.createDataFrame([(w,) for w in [*words, "other", None]], "word string")
    got = {r.word: r.value for r in rows.select("word", dictionary(words, "double")(F.col("word")).alias("value")).collect()}
    assert got == words | {"other": None, None: None}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_batches_give_the_same_text_and_sentiment(spark, dataset):
    t = Tables(spark, data_root(dataset))
    words, lexicon = WordLists.from_table(t.word_forms), Lexicon.from_table(t.sentiment_lexicon)
    # Made-up texts: every character of the basic plane between letters, and chains of words that change each other's valence.
    odd = [f"a{chr(c)}B cannot {chr(c)}" for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000] + ["", " ", "cannot", None]
    listed = [*lexicon.valence, *lexicon.kind, "a", "lamp"]
    draw = random.Random(5)
    odd += [" ".join(draw.choices(listed, k=12)) for _ in range(2000)]
    texts = t.product_reviews.select("Reviews").union(spark.createDataFrame([(x,) for x in odd], "Reviews string"))
    for r in texts.select("Reviews", clean_text("Reviews", words).alias("a"), clean_batches("Reviews", words).alias("b")).collect():
        assert r.a == r.b, r.Reviews
    columns = ["Reviews", "neg", "neu", "pos", "compound"]
    one, other = (sorted(map(repr, scored(texts, "Reviews", lexicon).select(columns).collect())) for scored in (with_sentiment, with_batch_sentiment))
    assert one == other
