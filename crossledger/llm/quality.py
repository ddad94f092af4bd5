"""Quality scores: a Bradley-Terry ranking of texts, cut at a quantile.

The model learns from all pairs of a good and a bad labelled text. The chance that the first is
better is a logistic function of the difference of their scores, and a score is linear in the
text's features. The threshold is the score below which the labelled texts' share of bad ones lies.

Pairs are never listed. How likely a pair is depends on its two scores alone, so sums over texts of
nearly equal score hold all that a step of the fit needs, and its work grows with the texts.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossledger.llm.common import cut, held_out, whole
from crossledger.llm.labelled import usable_labels

#: Groups of texts by score on either side of the middle; the closer to it, the finer.
GROUPS = 200
#: Penalty on squared weights of features with a mean squared difference of 1.
RIDGE = 1e-4
MAX_STEPS = 50
#: The fit ends when a step promises to lower the mean loss of a pair by less.
TOLERANCE = 1e-6
#: A text at the threshold gets this score.
AT_THRESHOLD = 0.3
STRETCH_WORDS = 100

_TAIL = re.compile(r"[^\w\s]{2,}(?:\s|$)")
_ALONE = re.compile(r"(?:^|\s)[^\w\s]+(?=\s|$)")


def features(text: str) -> list[float]:
    """Dense features of a whole text: shares of its words or characters; an empty one has zeros."""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    repeats = sum(
        len(part) - len(set(part)) for part in (words[i : i + STRETCH_WORDS] for i in range(0, len(words), STRETCH_WORDS))
    )
    capitals = sum(map(str.isupper, words)) / n
    tails, alone = len(_TAIL.findall(text)) / n, len(_ALONE.findall(text)) / n
    return [
        capitals,
        min(capitals, 0.2),
        tails,
        min(tails, 0.2),
        alone,
        min(alone, 0.2),
        repeats / n,
        max(0.0, repeats / n - 0.5),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        sum(map(text.count, "0123456789")) / chars,
        sum(map(text.count, "*#%&$|!~^<>{}")) / chars,
        math.log1p(len(words)) / 10,
        min(chars / n, 20) / 20,
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def dense_features(texts: pd.Series) -> pd.Series:
    return texts.map(features)


def weighted(weights: list[float], x: str = "x") -> str:
    """SQL for the sum of the features in column ``x`` by their weights."""
    return " + ".join(f"{w!r}D * {x}[{i}]" for i, w in enumerate(weights))


@dataclass
class QualityModel:
    """Weights of the features and the threshold on their sum; no weights without both kinds of labels."""

    weights: list[float]
    threshold: float
    constant: float = 0.0

    def score(self, x: str = "x"):
        """Column of scores from 0 to 1 for the `dense_features` in column ``x``; the threshold is at 0.3."""
        if not self.weights:
            return F.lit(self.constant)
        shift = math.log(AT_THRESHOLD / (1 - AT_THRESHOLD)) - self.threshold
        return F.expr(f"1 / (1 + exp(-({weighted(self.weights, x)} + {shift!r}D)))")


def score_groups(rows: DataFrame, weights: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Good and bad texts of ``rows`` (label, x) in groups of nearly equal score, as one matrix a group.

    It sums the products of all features, with a constant 1 before them: so its corner is the
    number of texts and its first row sums their features. Scores count from the ``middle``.
    """
    size = len(weights)
    column = ["1D", *(f"x[{i}]" for i in range(size))]
    i, j = np.tril_indices(size + 1)
    scored = rows.selectExpr("label", "x", f"{weighted(weights.tolist())} - {float(weights @ middle)!r}D AS s")
    grouped = scored.groupBy("label", F.expr(f"round({GROUPS} * s / (1 + abs(s)))"))
    found = grouped.agg(*[F.expr(f"sum({column[a]} * {column[b]})") for a, b in zip(i, j, strict=True)]).collect()
    table = np.array(found, float).reshape(len(found), 2 + len(i))
    sums = np.zeros((len(found), size + 1, size + 1))
    sums[:, i, j] = sums[:, j, i] = table[:, 2:]
    return sums[table[:, 0] == 1], sums[table[:, 0] == 0]


def pair_loss(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a bad text, with its first and second derivatives."""
    (n, x, xx), (m, y, yy) = ((g[:, 0, 0], g[:, 0, 1:], g[:, 1:, 1:]) for g in (good, bad))
    pairs = n.sum() * m.sum()
    lead = (y @ weights / m)[None, :] - (x @ weights / n)[:, None]
    loss = np.logaddexp(0, lead)
    wrong = np.exp(lead - loss)
    doubt = wrong * np.exp(-loss)
    both = x.T @ doubt @ y
    slope = (n @ wrong) @ y - (wrong @ m) @ x
    bend = np.tensordot(doubt @ m, xx, 1) + np.tensordot(n @ doubt, yy, 1) - both - both.T
    return n @ loss @ m / pairs, slope / pairs, bend / pairs


def rank(rows: DataFrame, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weights with the least loss over all pairs, by Newton's method; the groups are those of zero weights."""
    middle = sum(g[:, 0, 1:].sum(0) / g[:, 0, 0].sum() for g in (good, bad)) / 2
    weights = np.zeros(len(middle))
    loss, slope, bend = pair_loss(good, bad, weights)
    # With zero weights the second derivative is a quarter of the mean squared difference. Where that
    # is mere rounding, all texts are alike, and the full penalty keeps the weight at zero.
    spread = 4 * np.diag(bend)
    ridge = RIDGE * np.where(spread > 1e-10, spread, 1)
    step = -np.linalg.solve(bend + np.diag(ridge), slope)
    for _ in range(MAX_STEPS):
        tried = weights + step
        new, slope, bend = pair_loss(*score_groups(rows, tried, middle), tried)
        new += ridge @ tried**2 / 2
        if new > loss + TOLERANCE:
            step = step / 2
            continue
        weights, loss, slope = tried, new, slope + ridge * tried
        step = -np.linalg.solve(bend + np.diag(ridge), slope)
        if -slope @ step < TOLERANCE:
            break
    return weights


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Rank all labelled texts that aren't held out; ``docs`` has doc_id and x, the `dense_features`."""
    marks = usable_labels(labels, "quality")
    rows = cut(docs.select(F.col("doc_id").alias("id"), "x").join(marks, "id").select("label", "x"))
    size = len(features(""))
    good, bad = score_groups(rows, np.zeros(size), np.zeros(size))
    n_good, n_bad = float(good[:, 0, 0].sum()), float(bad[:, 0, 0].sum())
    if not n_good or not n_bad:
        return QualityModel([], 0.0, n_good / max(1.0, n_good + n_bad))
    weights = rank(rows, good, bad).tolist()
    share = n_bad / (n_good + n_bad)
    around = rows.selectExpr(f"{weighted(weights)} AS s").approxQuantile("s", [max(0.0, share - 0.003), min(1.0, share + 0.003)], 0.0005)
    return QualityModel(weights, sum(around) / 2)


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1), predicted (1 from 0.3).

    NULL texts count as empty and are scored like any other. Rows without an id are held out.
    Without labels of both kinds every text gets the labelled rows' mean, or 0.
    """
    # Kept, as training and scoring both read the features: they are far smaller than the texts.
    rows = cut(docs.select(F.col(doc_id).alias("doc_id"), held_out(doc_id).alias("held_out"), dense_features(whole(text)).alias("x")))
    scored = rows.select("doc_id", "held_out", train_quality(rows, labels).score().alias("score"))
    return scored.withColumn("predicted", F.expr(f"CAST(score >= {AT_THRESHOLD} AS int)"))
