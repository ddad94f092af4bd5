"""Run detection against a comparison of every text with itself at every distance."""

from __future__ import annotations

import random

import numpy as np

from crossledger.llm.periodic_runs import periodic_runs, run_report, runs


def plain_runs(words) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, size, p) for (s, size), p in found.items())


def test_runs_equal_a_plain_search():
    draw = random.Random(8)
    texts = [[draw.randrange(k) for _ in range(draw.randrange(160))] for k in (1, 2, 2, 3, 4) for _ in range(60)]
    for period in (1, 5, 9):
        part = [draw.randrange(50) for _ in range(period)]
        texts.append([*range(100, 110), *(part * 12), *part[: period // 2], *range(200, 230), *(part * 3)])
    for words in texts:
        assert runs(np.array(words, np.uint64)) == plain_runs(words), words


def test_rows_and_texts(spark):
    long = "na " * 30_000
    rows = [(1, "a b " * 8 + "end", 1), (1, "a b " * 8 + "end", 1), (2, None, 2), (3, "", 3), (None, "x", 4), (4, long, 5), (5, "one two\tthree", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r["doc_id"], r["collapsed"], tuple(map(tuple, r["runs"]))) for r in periodic_runs(docs).collect()}
    assert found == {
        (1, "a b end", ((0, 16, 2),)), (2, "", ()), (3, "", ()), (None, "x", ()), (4, "na", ((0, 30_000, 1),)), (5, "one two three", ()),
    }
    report = {r["doc_id"]: r for r in run_report(periodic_runs(docs)).collect()}
    assert (report[1]["n_runs"], report[1]["start"], report[1]["length"], report[1]["period"], report[1]["exponent_milli"]) == (1, 0, 16, 2, 8000)
    assert report[2]["length"] is None and report[2]["runs_sha256"] == report[3]["collapsed_sha256"]
    assert periodic_runs(docs.limit(0)).count() == 0
