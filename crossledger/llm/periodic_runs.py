"""Periodic runs: stretches of a text that repeat the same words over and over.

A run with period q is a passage that equals itself moved by q words and can't be extended. Its
first word and the one q words later start the same words up to the end of the run, and what stands
before them differs: they are a maximal pair, closer together than what they share is long. So the
pairs with this property are the runs, and no match is ever extended word by word. Maximal pairs
come from the tree of LCP intervals over a text's sorted suffixes. From the bottom up, each interval
merges the places of its parts, the smaller list into the larger one, and compares the words on the
left of neighbours. Neighbours are enough, as a repeated passage stands nowhere between its two
places unless its period is shorter still.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import TEXTS_AT_ONCE, whole, word_hashes, word_memo

#: Words of the shortest run.
RUN_WORDS = 12


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's suffixes in sorted order, and how many words each shares with the next one."""
    n, width = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        pairs = ranks[-1].astype(np.int64) * (n + 1)
        pairs[:-width] += ranks[-1][width:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        inside = (a < n) & (b < n)
        same = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        a[same] += width
        b[same] += width
        width //= 2
    return order, a - order[:-1]


def runs(words: np.ndarray, least: int = RUN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``least`` words or more and two periods, by start and period."""
    half = -(-least // 2)  # a run shares at least half its words with itself
    if len(words) < least:
        return []
    grams = sum(words[i : len(words) - half + 1 + i] * np.uint64(2 * i * i + 3 * i + 1) for i in range(half))
    if len(np.unique(grams)) == len(grams):
        return []
    order, shared = suffixes(words)
    before = [None, *words.tolist()]
    order, lengths = order.tolist(), shared.tolist()
    found: dict[tuple[int, int], int] = {}
    # An interval of suffixes is known by its first and last number; its places are kept at the first.
    first, last, places = {}, {}, {}
    for k in np.argsort(-shared, kind="stable")[: int((shared >= half).sum())].tolist():
        length, low, high = lengths[k], first.get(k, k), last.get(k + 1, k + 1)
        into, other = places.pop(low, [order[k]]), places.pop(k + 1, [order[k + 1]])
        if len(into) < len(other):
            into, other = other, into
        for place in other:
            at = bisect_left(into, place)
            for near in into[max(0, at - 1) : at + 1]:
                start, period = min(near, place), abs(near - place)
                if period <= length and period + length >= least and before[near] != before[place]:
                    run = start, period + length
                    found[run] = min(period, found.get(run, period))
        for place in other:
            insort(into, place)
        places[low], first[high], last[low] = into, low, high
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: all of a run after its first period."""
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(steps[:-1]).tolist(), strict=True) if not inside]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = word_memo()
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            listed, texts = [], []
            for text in part.column(1):
                words = text.as_py().encode().split()
                found = runs(word_hashes(words, memo))
                memo.trim()
                listed.append([dict(zip(_RUN.names, run, strict=True)) for run in found])
                texts.append(b" ".join(collapse(words, found) if found else words))
            columns = [pa.array(listed, pa.list_(_RUN)), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, runs (start, length, period in words), collapsed.

    Words are runs of anything but ASCII white space, numbered from 0. A run has 12 words or more
    and holds its shortest period twice at least; runs may overlap. collapsed is the text with one
    period left of every run, its words joined by single spaces. NULL, empty and short texts have no
    runs. Repeated rows and rows without an id each give a row; an empty table gives none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_runs, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Per row of `periodic_runs`: number of runs, the longest one (ties: first start), and digests of all runs and of the text left."""
    longest = found.selectExpr("*", "array_min(transform(runs, r -> struct(-r.length AS size, r.start AS start, r.period AS period))) AS top")
    listed = r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return longest.selectExpr(
        "doc_id",
        "CAST(size(runs) AS long) AS n_runs",
        "top.start AS start",
        "-top.size AS length",
        "top.period AS period",
        "(-1000 * top.size) div top.period AS exponent_milli",
        f"sha2({listed}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
