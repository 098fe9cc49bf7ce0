import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import codebooks, negatives

SCHEMA = "vec_id long, label int, embedding array<float>, Score int, part string"
NAN, INF = float("nan"), float("inf")


def odd_vectors(spark, size=600, width=32, seed=1):
    """Made-up vectors in clusters, with ties, copies, nulls, short, huge and undefined ones."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(6, width)).repeat(2, axis=0)[:6] / 5
    rows = [(k * 10, int(k % 4), (centres[k % 6] + chance.normal(size=width) / 30).round(2).tolist()) for k in range(size)]
    rows += [(7001, 1, rows[5][2]), (7002, 2, rows[5][2]), (7003, None, rows[5][2]), (7004, 1, None), (7005, 1, [NAN] * width), (7006, 2, [INF] * width),
             (7007, 1, [None] * width), (7010, 3, [1.0, -0.5]), (7020, 3, []), (7030, 0, [1e30] * width)]
    return spark.createDataFrame([(*r, 1, "kept") for r in rows], SCHEMA)


def whole(rows, width=32):
    kept = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    vectors = np.zeros((len(kept), width), np.int64)
    for k, r in enumerate(kept):
        vectors[k, :len(r.embedding)] = np.clip(np.floor(np.array(r.embedding, float) * 256), -2 ** 20, 2 ** 20)
    return kept, vectors


def brute_negatives(rows, every):
    kept, vectors = whole([r for r in rows if r.label is not None])
    ids, labels = np.array([r.vec_id for r in kept]), np.array([r.label for r in kept])
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            out |= {tuple(map(int, (ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]))) for k, i in enumerate(fit)}
    return out


@pytest.mark.parametrize("part", [1, 64])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(negatives, "PART", part)  # a small value deals the rows to many parts
    frame = odd_vectors(spark)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()
    assert len(found) > 500
    assert sorted(map(tuple, found)) == sorted(brute_negatives(frame.collect(), 50))


def test_hard_negatives_of_odd_tables(spark):
    frame = odd_vectors(spark, 40)
    every = F.lit(True)
    once = negatives.hard_negatives(frame, every).collect()
    assert sorted(negatives.hard_negatives(frame.union(frame), every).collect()) == sorted(once)
    assert negatives.hard_negatives(frame.limit(0), every).count() == 0
    assert negatives.hard_negatives(frame.limit(1), every).count() == 0
    assert negatives.hard_negatives(frame.withColumn("label", F.lit(None).cast("int")), every).count() == 0


def test_bounds_hold_and_rule_rows_out():
    chance = np.random.default_rng(0)
    vectors = np.repeat(chance.integers(-200, 200, (300, 4)), 16, axis=1) + chance.integers(-9, 9, (300, 64))
    summaries, exact = negatives.Summaries(vectors), vectors @ vectors.T
    for level in range(len(negatives.SEGMENTS)):
        lower, upper = summaries.bounds(level, summaries, np.arange(300))
        assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower).mean() < exact.std() / 10


def brute_codes(rows, parts=16, entries=64, rounds=2):
    kept, vectors = whole(rows)
    order = sorted(range(len(kept)), key=lambda k: kept[k].vec_id)
    cut = vectors.reshape(len(kept), parts, -1)
    books = cut[order[:entries]].copy()
    for last in [False] * rounds + [True]:
        away = ((cut[:, None] - books[None]) ** 2).sum(axis=3)
        nearest, error = away.argmin(axis=1), away.min(axis=1).sum(axis=1)
        for p in range(0 if last else parts):
            for e in set(nearest[:, p]):
                books[e, p] = cut[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    codes = ["".join(f"{c:02x}" for c in row) for row in nearest]
    return sorted((r.vec_id, c, int(e)) for r, c, e in zip(kept, codes, error)), books.transpose(1, 0, 2)


@pytest.mark.parametrize("size", [600, 50])
def test_codes_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(codebooks, "BLOCK", 100)
    frame = odd_vectors(spark, size).where("vec_id != 7030")
    coded, books = codebooks.compress(frame)
    codes, wanted = brute_codes(frame.collect())
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == codes
    assert (books == wanted).all()


def test_codes_of_odd_tables(spark):
    frame = odd_vectors(spark, 60)
    coded = codebooks.coded_vectors(frame.union(frame)).collect()
    assert len(coded) == 2 * 66 and len({(r.vec_id, r.code) for r in coded}) == 66
    labels = {r.vec_id: r.label for r in frame.collect()}
    for label in (0, 3, None):
        same = [r for r in coded if labels[r.vec_id] == label]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}
    assert codebooks.coded_vectors(frame.limit(0)).count() == 0
    assert codebooks.coded_vectors(frame.withColumn("vec_id", F.lit(None).cast("long"))).count() == 66


def test_groups_go_to_an_entry_as_a_whole():
    chance = np.random.default_rng(2)
    books = chance.integers(-1000, 1000, (2, 16, 4))
    points = books[:, chance.integers(0, 16, 4000)] + chance.integers(-3, 3, (2, 4000, 4))
    (_, begin, end, _), single = codebooks.nearest(codebooks.Trees(points, codebooks.LEAF), books)
    assert (end - begin).sum() > 7000 and (end - begin).sum() + len(single[0]) == 8000
