"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

A short list of English insults starts the lexicon. The rest is learned from labelled texts: words
and word beginnings that toxic texts use and others hardly do, in any language that the labels
cover. The
trees then see how dense such words are, how close they stand to "you", and how a text uses
capitals, punctuation and disguised spellings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import TEXTS_AT_ONCE, Memo, cut, held_out, tidy, whole
from crossledger.llm.labelled import MAX_ROWS, labelled_rows

#: Second-person words in English, German, French and Spanish.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
#: English insults that count without any label.
INSULTS = frozenset("bastard bitch clown creep disgusting dumb fool idiot imbecile loser moron pathetic scum shit stupid trash ugly vermin worthless".split())
#: Signs and digits that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
STEMS = (4, 5, 6)
NEAR_WORDS = 5
MIN_TEXTS = 5

_WORD = re.compile(r"[^\W\d_]+")
_SPACED = {c: " " for c in range(128) if not chr(c).isalpha()}
#: Starts at the beginning of words only and never gives letters back, so long words are read once.
_HIDDEN = re.compile(r"(?<![^\W\d_])[^\W\d_]++[\d@$!*]++[^\W\d_]++")


def lower_words(text: str) -> list[str]:
    """Runs of letters in lower case; splitting finds them faster than the pattern, but in ASCII only."""
    low = text.lower()
    return low.translate(_SPACED).split() if low.isascii() else _WORD.findall(low)


def forms(word: str) -> list[str]:
    """A word and its beginnings, which end in '-'."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def toxic_words(lexicon: frozenset[str]) -> Memo:
    """Whether a word has a form in the lexicon."""
    return Memo(lambda word: any(f in lexicon for f in forms(word)))


def toxic_starts(lexicon: frozenset[str]) -> frozenset[str]:
    """First letters of all insults and words with a form in the lexicon; they rule out most other words."""
    return frozenset(form[: STEMS[0]] for form in lexicon | INSULTS)


def features(text: str, known: Memo, starts: frozenset[str]) -> list[float]:
    """Dense features of a whole text by its `toxic_words` and `toxic_starts`; an empty one has zeros."""
    known.trim()
    words, tokens = lower_words(text), text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    likely = [(i, w) for i, w in enumerate(words) if w[: STEMS[0]] in starts]
    insults = sum(w in INSULTS for _, w in likely)
    hits = [i for i, w in likely if w in INSULTS or known[w]]
    you = np.array([i for i, w in enumerate(words) if w in YOU])
    near = 0
    if len(you) and hits:
        at = np.searchsorted(you, hits)
        gap = np.minimum(np.abs(you[np.minimum(at, len(you) - 1)] - hits), np.abs(you[np.maximum(at - 1, 0)] - hits))
        near = int((gap <= NEAR_WORDS).sum())
    hidden = _HIDDEN.findall(" ".join(filterfalse(str.isalpha, tokens)))
    plain = ["".join(_WORD.findall(h.lower().translate(DISGUISE))) for h in hidden]
    return [
        insults / n,
        len(hits) / n,
        float(np.log1p(len(hits))),
        len({words[i] for i in hits}) / n,
        near / n,
        len(you) / n,
        sum(map(text.count, filter(str.isupper, set(text)))) / chars,
        (text.count("!") + text.count("?")) / chars,
        sum(map(text.count, ".,;:*#%&$|")) / chars,
        len(hidden) / n,
        sum(map(known.__getitem__, plain)) / n,
        float(np.log1p(len(tokens))),
    ]


def _text_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, half, forms) for (label, half, text); few texts at once, as their forms outweigh them."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            label, half, texts = batch.slice(at, TEXTS_AT_ONCE).columns
            found = [list({f for w in set(lower_words(t)) for f in forms(w)}) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([label, half, pa.array(found, pa.list_(pa.string()))], ["label", "half", "forms"])


def learn_lexicons(rows: DataFrame) -> tuple[frozenset[str], ...]:
    """Lexicons from all ``rows`` (text, label, half) and from the halves 0 and 1 alone.

    A form counts once a text. It is taken if the share of toxic texts that hold it is ten times
    that of the others, and at least five toxic texts hold it, three in a half. All such forms
    reach the driver; the limit on labelled rows bounds them.
    """
    cells = [(0, 0.0), (0, 1.0), (1, 0.0), (1, 1.0)]
    texts = dict.fromkeys(cells, 0) | {(r["half"], r["label"]): r["count"] for r in rows.groupBy("half", "label").count().collect()}
    held = rows.select("label", "half", "text").mapInArrow(tidy(_text_forms), "label double, half int, forms array<string>")
    counted = held.select("label", "half", F.explode("forms").alias("form")).groupBy("form")
    counted = counted.agg(*[F.count_if((F.col("half") == h) & (F.col("label") == k)).alias(f"n{h}{k:.0f}") for h, k in cells])

    def typical(halves: tuple[int, ...], least: int) -> str:
        other, toxic = (" + ".join(f"n{h}{k}" for h in halves) for k in (0, 1))
        n = [max(1, sum(texts[h, k] for h in halves)) for k in (0.0, 1.0)]
        return f"({toxic}) >= {least} AND ({toxic}) / {n[1]}D >= 10 * (({other}) + 0.5D) / {n[0]}D"

    kinds = [typical((0, 1), MIN_TEXTS), typical((0,), 3), typical((1,), 3)]
    marked = counted.where(f"n01 + n11 >= {MIN_TEXTS}").selectExpr("form", *[f"{kind} AS k{i}" for i, kind in enumerate(kinds)])
    chosen = marked.where("k0 OR k1 OR k2").collect()
    return tuple(frozenset(r["form"] for r in chosen if r[f"k{i}"]) for i in range(3))


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without both kinds of labels only a constant score."""

    lexicon: frozenset[str]
    trees: object
    calibration: object
    constant: float

    def with_features(self, rows: DataFrame, text: str) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(self.lexicon)

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known, starts = toxic_words(shared.value), toxic_starts(shared.value)
            for texts in batches:
                yield texts.map(lambda t: features(t, known, starts))

        @F.pandas_udf("array<double>")
        def dense(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            yield from tidy(run)(batches)

        return rows.withColumn("features", array_to_vector(dense(text)))

    def score(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """``rows`` (no column of theirs may be named like the model's own) with ``score``, 0 to 1."""
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.constant))
        raw = self.trees.transform(self.with_features(rows, text).drop(text))
        raw = raw.withColumn("margin", vector_to_array("probability")[1])
        scored = self.calibration.transform(raw).withColumn("score", F.col("calibrated"))
        return scored.drop("features", "rawPrediction", "probability", "prediction", "margin", "calibrated")


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Learn from labelled rows that aren't held out, ``max_rows`` at most.

    Each half of them gets its features by the lexicon of the other half, and the calibration has
    rows of its own, so that no step judges rows that an earlier one has learned by heart.
    """
    rows = labelled_rows(docs, labels, "toxic", max_rows)
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(6)).cast("int")
    rows = rows.withColumn("part", part).withColumn("half", part % 2)
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    lexicon, *by_half = learn_lexicons(rows)
    model = ToxicityModel(lexicon, None, None, share)
    other = [ToxicityModel(by_half[1 - h], None, None, share).with_features(rows.where(f"half = {h}"), "text") for h in (0, 1)]
    dense = cut(other[0].union(other[1]).drop("text"))
    kinds = [dense.where(f"part {sign} 4").select("label").distinct().count() for sign in ("<", ">=")]
    if kinds[0] < 2 or not kinds[1]:
        return model
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(dense.where("part < 4"))
    judged = trees.transform(dense.where("part >= 4")).withColumn("margin", vector_to_array("probability")[1])
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated")
    return ToxicityModel(lexicon, trees, isotonic.fit(judged.select("margin", "label")), share)


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1), predicted (1 from 0.5).

    NULL texts count as empty and are scored like any other. Rows without an id are held out.
    Without labels of both kinds every text gets the labelled rows' mean, or 0.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), held_out(doc_id).alias("held_out"), whole(text).alias("text"))
    scored = train_toxicity(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), labels).score(rows)
    return scored.select("doc_id", "held_out", "score", F.expr("CAST(score >= 0.5 AS int)").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    rows = docs.select(F.struct("*").alias("row"), whole().alias("text"))
    return train_toxicity(docs, labels).score(rows).where(F.col("score") < threshold).select("row.*")
