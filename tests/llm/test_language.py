import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import language
from tests.llm.frames import odd_documents


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("common", [50, 200_000])
def test_counts_and_base_scores(spark, small_root, monkeypatch, common):
    """Also with most words looked up by a join."""
    monkeypatch.setattr(language, "COMMON", common)
    rows = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()
    rows += odd_documents(spark).select((F.col("doc_id") + 10 ** 6).alias("doc_id"), "text").collect()
    learned = Counter(w for r in rows[::2] for w in words_of(r.text))
    total, distinct = sum(learned.values()), len(learned)
    schema = "doc_id long, text string"
    model, words = language.train(spark.createDataFrame(rows[::2], schema))
    found = language.score(spark.createDataFrame(rows, schema), model, words).collect()
    expected = sorted((r.doc_id or 0, len(w := words_of(r.text)), sum(x in learned for x in w),
                       round(sum(math.log10((learned[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w), 6)) for r in rows)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_better_than_frequencies_on_unseen_texts(spark, root):
    found = language.document_likelihood_job(spark, root).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert found[0] > found[1] + 0.05 * found[2]


def test_probabilities_add_up_to_one(spark, monkeypatch):
    """Over all words that were learned from and one that was not, after any word."""
    monkeypatch.setattr(language, "COMMON", 30)
    texts = [" ".join(f"w{(k * i) % 7 ** (i % 4)}" for i in range(60)) for k in range(40)]
    model, words = language.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    every = {w for t in texts for w in t.split()}
    assert len(every) > 60 > 30 > len(model.before) > 5
    for first in ("w0", "w5", "new"):
        rows = [(f"{first}",), *((f"{first} {w}",) for w in [*every, "other"])]
        scores = {r.t: r.score for r in language.score(spark.createDataFrame(rows, "t string").withColumn("text", F.col("t")), model, words).collect()}
        # A text ends after its last word; taking the ends off leaves the probability of the second word.
        end = {w: ending(model, w) for w in [*every, "other", first]}
        start = scores[first] - end[first]
        second = [10 ** (scores[f"{first} {w}"] - start - end[w]) for w in [*every, "other"]]
        assert sum(second) + 10 ** end[first] == pytest.approx(1, abs=1e-3)


def ending(model, word):
    keys = language.tokens(word)
    entry = model.entries(keys)[1]
    return float(model.log10(entry[:1], entry[1:])[0] + model.part[model.entries(keys[1:])[0]][0])


def test_learns_what_follows_a_word(spark):
    """Made-up texts: after each of 40 words always comes the same other one."""
    texts = [(" ".join(f"a{i} b{i}" for i in np.random.default_rng(k).permutation(40)),) for k in range(60)]
    model, _ = language.train(spark.createDataFrame(texts, "text string"))
    entry = {w: model.entries(language.tokens(w))[1][:1] for w in (f"{c}{i}" for c in "ab" for i in range(40))}
    right = [10 ** float(model.log10(entry[f"a{i}"], entry[f"b{i}"])[0]) for i in range(40)]
    wrong = [10 ** float(model.log10(entry[f"a{i}"], entry[f"b{(i + 1) % 40}"])[0]) for i in range(40)]
    assert np.mean(right) > max(5 * np.mean(wrong), 0.1)  # by frequency alone: 1 in 81


def test_other_columns_and_no_corpus(spark):
    documents = odd_documents(spark).withColumns({c: F.lit(f"my {c}") for c in ("row", "b", "rare", "more", "key", "n")})
    model, words = language.train(documents)
    rows = language.score(documents, model, words).collect()
    assert len(rows) == documents.count() and {(r.row, r.b, r.rare, r.more, r.key, r.n, r.source) for r in rows} == {("my row", "my b", "my rare", "my more", "my key", "my n", "kept")}
    assert language.score(documents.limit(0), model, words).count() == 0
    model, words = language.train(documents.limit(0))
    assert language.score(documents, model, words).where("n_known = 0 and score <= 0").count() == documents.count()
