import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import quality, toxicity
from basketflow.llm.rows import one_label
from tests.llm.frames import odd_documents


@pytest.mark.parametrize("job, label, least", [(quality.document_quality_job, "quality", 0.93), (toxicity.document_toxicity_job, "toxic", 0.9)])
def test_held_out_accuracy(spark, root, job, label, least):
    found = job(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    labels = one_label(spark.read.parquet(f"{root}/labels.parquet"), label)
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("label")).cast("int")), F.countDistinct("label")).first()
    assert right[0] >= least and right[1] == 2


@pytest.mark.parametrize("module, column", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows_and_empty_tables(spark, module, column):
    documents = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (3, 0), (None, 1)], f"doc_id long, {column} int")
    model = module.train(documents, one_label(labels, column))
    found = module.score(documents, model)
    assert found.columns == ["doc_id", "text", "source", "score", "predicted"]
    rows = found.collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    empty = odd_documents(spark, [])
    assert module.score(empty, module.train(empty, one_label(labels.limit(0), column))).count() == 0


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(3)
    links, counts = draw.normal(size=(2, 2)), np.array([3, 1, 4])
    evidence = draw.normal(size=counts.sum())
    found, start = quality.posteriors(evidence, counts, links)[0], 0
    for n in counts:
        totals = np.zeros((n, 2))
        for code in range(2 ** n):
            y = [code >> k & 1 for k in range(n)]
            weight = np.exp(sum(evidence[start + k] * y[k] for k in range(n)) + sum(links[a, b] for a, b in zip(y, y[1:])))
            for k in range(n):
                totals[k, y[k]] += weight
        assert np.allclose(found[start:start + n], np.log(totals[:, 1] / totals[:, 0]))
        start += n


def test_words_are_found_behind_any_sign():
    model = toxicity.ToxicModel({"bad": 1.0, "awful": 1.0}, 0.0)
    for text in ("bad awful", "\u201cbad\u201d \u00abawful\u00bb", "\u00a1bad! \u00bfawful?", "bad: awful;", "1bad2awful"):
        assert model.hits(toxicity.words(text)) == {"bad", "awful"}, text
