"""Review text cleaning and lexicon sentiment as Spark expressions.

Word lists grow with a language, not with the reviews.  They are collected
once, inlined into the plan as constants and applied with higher-order
functions, so cleaning and scoring run inside each task with no shuffle and
no Python worker, in batch jobs and streams alike.

Jobs that need Python workers anyway, as they fit clusters, use :func:`clean_batches`
and :func:`with_batch_sentiment`.  These give the same results from whole Arrow batches,
where each different word of a batch is looked up once.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word that tokenizers split into two words.
FUSED_FORMS = {"cannot": ["can", "not"]}

# Rule-based sentiment constants: booster/dampener step, negation factor,
# distance scaling of the 1st, 2nd and 3rd preceding word, and the
# normalization constant of the compound score.
BOOST_STEP = 0.293
NEGATION_FACTOR = -0.74
DISTANCE_SCALES = [1.0, 0.95, 0.9]
COMPOUND_ALPHA = 15.0

#: Unicode white space, for patterns that do not know it by a name.
WHITE_SPACE = "\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"


@dataclass
class WordLists:
    """Stop words and noun lemmas (``form -> lemma``)."""
    stops: list[str] = field(default_factory=list)
    lemmas: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, word_forms: DataFrame) -> "WordLists":
        rows = word_forms.select("form", "lemma", "stop").collect()
        stops = sorted({r["form"] for r in rows if r["stop"]})
        lemmas = {r["form"]: r["lemma"] for r in rows if r["lemma"] is not None}
        return cls(stops, lemmas)


@dataclass
class Lexicon:
    """Word valences plus booster, dampener and negator words."""
    valence: dict[str, float] = field(default_factory=dict)
    kind: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        rows = lexicon.select("word", "valence", "kind").collect()
        valence = {r["word"]: float(r["valence"]) for r in rows if r["valence"] is not None}
        kind = {r["word"]: r["kind"] for r in rows if r["kind"] in ("booster", "dampener", "negator")}
        return cls(valence, kind)


def dictionary(words: dict[str, str] | dict[str, float], kind: str = "string") -> Callable[[Column], Column]:
    """A lookup of words in ``words`` (null for others) whose cost does not grow with their number.

    Spark searches a map from its first key on, so the words are dealt to many
    small maps by their CRC-32 and only one of them is searched.
    """
    if not words:
        return lambda word: F.lit(None).cast(kind)
    parts = [{} for _ in range(len(words) // 2 + 1)]
    for word, value in words.items():
        parts[crc32(word.encode()) % len(parts)][word] = value
    # One constant, which Spark parses once while it plans the query.
    maps = F.from_json(F.lit(json.dumps(parts)), f"array<map<string,{kind}>>")
    return lambda word: F.get(maps, (F.crc32(word.cast("binary")) % len(parts)).cast("int"))[word]


def raw_words(c: Column | str) -> Column:
    """The words of a text before stop words and lemmas: ASCII letters only,
    lower case, split on (Unicode) white space, fused forms split."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.regexp_replace(c, r"(?U)[^a-zA-Z\s]", ""))
    tokens = F.filter(F.split(text, r"(?U)\s+"), lambda w: w != F.lit(""))

    def expand(w):
        e = None
        for fused, parts in FUSED_FORMS.items():
            split_form = F.array(*[F.lit(p) for p in parts])
            e = F.when(w == F.lit(fused), split_form) if e is None else e.when(w == F.lit(fused), split_form)
        return e.otherwise(F.array(w))

    return F.flatten(F.transform(tokens, expand))


def clean_text(c: Column | str, words: WordLists) -> Column:
    """Lower-case, stop-word-free, lemmatized words joined by single spaces.

    Every character that is not an ASCII letter or (Unicode) white space is
    deleted, so ``didn't`` becomes ``didnt`` and ``Très`` becomes ``trs``.
    Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    tokens = raw_words(c)
    if words.stops:
        tokens = F.filter(tokens, lambda w: ~w.isin(words.stops))
    if words.lemmas:
        lemma_of = dictionary(words.lemmas)
        tokens = F.transform(tokens, lambda w: F.coalesce(lemma_of(w), w))
    return F.when(c.isNotNull(), F.array_join(tokens, " "))


def clean_batches(c: Column | str, words: WordLists) -> Column:
    """The same text as :func:`clean_text`, by a Python worker and several times as fast."""
    stops, lemmas, fused, space = set(words.stops), words.lemmas, FUSED_FORMS, WHITE_SPACE

    def cleaned(word: str) -> str | None:
        kept = [lemmas.get(w, w) for w in fused.get(word, [word]) if w and w not in stops]
        return " ".join(kept) if kept else None

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        letters = pc.ascii_lower(pc.replace_substring_regex(texts, f"[^a-zA-Z{space}]+", ""))
        split = pc.split_pattern(pc.replace_substring_regex(letters, f"[{space}]+", " "), " ")
        found = split.flatten().dictionary_encode()
        new = pa.array([cleaned(w) for w in found.dictionary.to_pylist()], pa.string()).take(found.indices)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(split.value_lengths(), 0))])
        kept = np.concatenate([[0], np.cumsum(new.is_valid().to_numpy(zero_copy_only=False))])
        lists = pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), new.drop_null())
        return pc.if_else(texts.is_valid(), pc.binary_join(lists, " "), pa.scalar(None, pa.string()))

    return clean(c)


def terms(c: Column | str) -> Column:
    """Maximal runs of two or more letters: the terms of the TF-IDF features."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(c, F.lit(r"(\p{L}{2,})"), 1)


def with_sentiment(df: DataFrame, text_col: str, lexicon: Lexicon, prefix: str = "") -> DataFrame:
    """Add neg, neu, pos and compound of the rule-based lexicon method.

    Tokens are the space-separated words of ``text_col`` longer than one
    character.  A word's valence is its lexicon valence or 0; a non-zero
    valence is adjusted by the three preceding words that carry no valence:
    boosters push it 0.293 away from zero, dampeners 0.293 toward zero
    (scaled 1, 0.95, 0.9 by distance), negators multiply it by -0.74.
    A null text gives null scores, an empty one four zeros.
    """
    val = dictionary(lexicon.valence, "double")
    kind = dictionary(lexicon.kind)
    toks, base, vals = "_sent_tokens", "_sent_base", "_sent_values"
    text = F.col(text_col)

    def step(v, word, scale):
        k = kind(word)
        return (F.when(word.isNull() | val(word).isNotNull(), v)
                .when(k == "booster", v + F.signum(v) * F.lit(BOOST_STEP) * scale)
                .when(k == "dampener", v - F.signum(v) * F.lit(BOOST_STEP) * scale)
                .when(k == "negator", v * F.lit(NEGATION_FACTOR))
                .otherwise(v))

    def scale_of(d):
        return (F.when(d == 1, F.lit(DISTANCE_SCALES[0])).when(d == 2, F.lit(DISTANCE_SCALES[1]))
                .otherwise(F.lit(DISTANCE_SCALES[2])))

    def adjusted(v0, i):
        return F.when(v0 == 0, v0).otherwise(F.aggregate(
            F.array(*[F.lit(d) for d in range(1, len(DISTANCE_SCALES) + 1)]), v0,
            lambda acc, d: step(acc, F.get(F.col(toks), i - d), scale_of(d))))

    v = F.col(vals)
    scored = (df.withColumn(toks, F.filter(F.split(text, " "), lambda w: F.length(w) > 1))
              .withColumn(base, F.transform(F.col(toks), lambda t: F.coalesce(val(t), F.lit(0.0)).cast("double")))
              .withColumn(vals, F.transform(F.col(base), adjusted))
              .withColumn("_sent_sum", F.aggregate(v, F.lit(0.0), lambda a, x: a + x))
              .withColumn("_sent_pos", F.aggregate(v, F.lit(0.0), lambda a, x: a + F.when(x > 0, x + 1).otherwise(F.lit(0.0))))
              .withColumn("_sent_neg", F.aggregate(v, F.lit(0.0), lambda a, x: a + F.when(x < 0, F.lit(1.0) - x).otherwise(F.lit(0.0))))
              .withColumn("_sent_zero", F.size(F.filter(v, lambda x: x == 0)).cast("double")))
    return with_shares(scored, text_col, prefix).drop(toks, base, vals)


def with_batch_sentiment(df: DataFrame, text_col: str, lexicon: Lexicon, prefix: str = "") -> DataFrame:
    """The same scores as :func:`with_sentiment`, by a Python worker and several times as fast."""
    valence, kind = lexicon.valence, lexicon.kind
    step, negation, scales = BOOST_STEP, NEGATION_FACTOR, DISTANCE_SCALES

    @F.arrow_udf("sum double, pos double, neg double, zero double")
    def score(texts: pa.Array) -> pa.Array:
        split = pc.split_pattern(texts, " ")
        row = np.repeat(np.arange(len(texts)), pc.fill_null(split.value_lengths(), 0))
        found = split.flatten().dictionary_encode()
        listed, code = found.dictionary.to_pylist(), found.indices.to_numpy()
        long = np.array([len(w) > 1 for w in listed], bool)[code]
        row, code = row[long], code[long]
        known = np.array([w in valence for w in listed], bool)[code]
        value = np.array([valence.get(w, 0.0) for w in listed], float)[code]
        # Words with a valence of their own do not change that of others.
        shift = np.array([{"booster": step, "dampener": -step}.get(kind.get(w), 0.0) for w in listed], float)[code] * ~known
        negates = np.array([kind.get(w) == "negator" for w in listed], bool)[code] & ~known
        at = np.flatnonzero(value)
        near = value[at]
        for distance, scale in enumerate(scales, 1):
            before = np.maximum(at - distance, 0)
            same = (at >= distance) & (row[before] == row[at])
            near = np.where(same & negates[before], near * negation, near + np.sign(near) * shift[before] * scale * same)
        value[at] = near
        sums = [value, np.where(value > 0, value + 1, 0), np.where(value < 0, 1 - value, 0), value == 0]
        return pa.StructArray.from_arrays([pa.array(np.bincount(row, x, len(texts)).astype(float)) for x in sums], ["sum", "pos", "neg", "zero"])

    scored = df.withColumn("_sent", score(text_col))
    return with_shares(scored.select("*", *[F.col("_sent")[k].alias(f"_sent_{k}") for k in ("sum", "pos", "neg", "zero")]), text_col, prefix).drop("_sent")


def with_shares(scored: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """neg, neu, pos and compound from the sums of a text's valences."""
    text = F.col(text_col)
    s_, p_, m_, z_ = (F.col(c) for c in ("_sent_sum", "_sent_pos", "_sent_neg", "_sent_zero"))
    total = p_ + m_ + z_

    def share(x):
        return F.when(text.isNull(), F.lit(None)).when(total == 0, F.lit(0.0)).otherwise(F.bround(x / total, 3))

    compound = F.when(text.isNotNull(), F.bround(s_ / F.sqrt(s_ * s_ + F.lit(COMPOUND_ALPHA)), 4))
    return (scored.withColumn(f"{prefix}neg", share(m_)).withColumn(f"{prefix}neu", share(z_))
            .withColumn(f"{prefix}pos", share(p_)).withColumn(f"{prefix}compound", compound)
            .drop("_sent_sum", "_sent_pos", "_sent_neg", "_sent_zero"))
