import re

import numpy as np
import pytest

from basketflow.llm import neardup, spots, templates
from tests.llm.frames import BASE, odd_documents


def exact_components(rows, width):
    """Components by comparing all pairs of sets."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets[doc] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    home = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = {d: low if h == high else h for d, h in home.items()}
    return {doc: (len(sets[doc]), home[doc]) for doc in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_components_equal_all_pairs(spark, small_root, width):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == exact_components(rows, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_chain_of_edits_is_one_component(spark):
    words = [f"w{k}" for k in range(60)]
    rows = []
    for k in range(12):  # each text differs from the one before in two words
        rows.append((k, " ".join(words)))
        words[5 * k % 60] = f"new{k}"
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.component_id for r in found} == {0}


def test_one_of_each_keeps_odd_rows(spark):
    kept = neardup.one_of_each(odd_documents(spark), width=2)
    assert kept.columns == ["doc_id", "text", "Score", "source"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11, 12]
    assert neardup.one_of_each(odd_documents(spark, [])).count() == 0


def test_one_of_each_without_usable_ids(spark):
    """Rows that share an id, or have none, are judged by their texts."""
    other = "what is written here has nothing in common with the rest and must therefore stay whatever number it carries today"
    rows = [(1, BASE), (1, other), (None, BASE.replace("quick", "slow")), (None, other + " too"), (None, "a third text of its own that nothing else resembles in any way at all"), (2, BASE)]
    kept = neardup.one_of_each(odd_documents(spark, rows), width=2).collect()
    assert sorted((r.doc_id or 0, r.text[:7]) for r in kept) == [(0, "a third"), (1, "the qui"), (1, "what is")]


def test_sketches_let_pairs_at_the_limit_pass():
    """Of 20,000 pairs of sample sets that are 80 per cent alike, next to none is ruled out."""
    draw, lost = np.random.default_rng(6), 0
    for _ in range(20_000):
        a = draw.integers(0, 2 ** 32, neardup.SAMPLES, dtype=np.uint32)
        b = np.where(draw.random(neardup.SAMPLES) < 0.8, a, draw.integers(0, 2 ** 32, neardup.SAMPLES, dtype=np.uint32))
        differ = sum(int(x).bit_count() for x in (neardup.odd_sketch(a) ^ neardup.odd_sketch(b)).view(np.uint64))
        lost += differ > neardup.most_bits(0.8 - neardup.SLACK)
    assert lost == 0


def test_short_and_capitalised_questions(spark):
    # Made-up questions.
    items = ["What is the capital of France?", "WHO WROTE THE FAMOUS BOOK ABOUT WHALES AND MEN?", "12 15 18 21 24 27 30 33 36", "Paris", "Name it"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [f"He asked: {items[0]} Nobody knew.", f"Quiz: {items[1]}", f"Go on: {items[2]} ...", "What is the capital of Spain? Paris is not. Name it", "12 15 18 22 25 28 31 34 37", None, "who wrote"]
    documents = odd_documents(spark, list(enumerate(texts)))
    assert sorted((r.doc_id, r.item_id) for r in templates.leaks(documents, benchmark).collect()) == [(0, 0), (1, 1), (2, 2)]
    assert sorted(r.doc_id for r in templates.without_leaks(documents, benchmark).collect()) == [3, 4, 5, 6]


def test_reparameterised_questions(spark):
    # Made-up questions.
    benchmark = spark.createDataFrame([(1, "Anna has 12 apples and gives 5 of them to her friend Bob who then has 5 apples too."), (2, "too short"), (3, None), (None, BASE)],
                                      "item_id long, text string")
    same = "Intro here. Maria has 31 apples and gives 7 of them to her friend Jon who then has {} apples too. End."
    rows = [(1, same.format(7)), (1, same.format(7)), (2, same.format(8)), (3, None), (4, ""), (5, BASE)]
    found = templates.leaks(odd_documents(spark, rows), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]
    assert sorted(r.doc_id for r in templates.without_leaks(odd_documents(spark, rows), benchmark).collect()) == [2, 3, 4, 5]
    assert templates.leaks(odd_documents(spark, []), benchmark.limit(0)).count() == 0


def test_planted_questions_are_found(spark, root):
    benchmark = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id for r in documents if any(" ".join(q.split()[1:-1]) in " ".join(r.text.split()) for q in benchmark)}
    assert want and {r.doc_id for r in templates.benchmark_leaks_job(spark, root).collect()} == want


def test_fingerprints(spark):
    frame = odd_documents(spark).selectExpr("*", "text as other")
    assert all(r.near == 1 and r.text_fingerprint == r.other_fingerprint for r in spots.compared(frame, "text", {"other": "near"}).collect())
    edited = BASE.replace("lazy", "idle")
    assert 0.3 < spots.likeness(spots.fingerprint(BASE), spots.fingerprint(edited)) < 1
    assert spots.likeness(spots.fingerprint(BASE), spots.fingerprint("und der Hund schläft in dem Haus")) == 0
    assert spots.likeness(spots.fingerprint(BASE), spots.fingerprint("word"), least=0.5) == 0


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_fingerprints_equal_all_pairs(spark, small_root, percent):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_root}/documents.parquet").limit(150).collect()]
    rows += [(10 ** 6 + i, t[:len(t) * (70 + i % 30) // 100]) for i, t in rows[:100] if t] + [(None, BASE), (10 ** 7, None), (10 ** 7 + 1, BASE), (10 ** 7 + 2, BASE)]
    named = {}
    for i, text in rows:
        if i is not None and (mark := spots.fingerprint(text or "")):
            named[mark] = min(i, named.get(mark, i))
    marks = sorted(named, key=named.get)
    expected = {(named[x], named[y]): near for k, x in enumerate(marks) for y in marks[k + 1:] if (near := spots.likeness(x, y)) >= percent / 100}
    found = spots.similar(odd_documents(spark, rows), percent).collect()
    assert {(r.a, r.b): r.likeness for r in found} == expected and len(found) == len(expected) and (expected or percent == 100)
