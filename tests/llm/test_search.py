"""Lexical search against a plain ranking of every text for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from crossledger.llm import lexical_search
from crossledger.llm.lexical_search import ranked_search

DOCS, QUERIES = "doc_id long, text string, item_id string", "item_id string, text string, doc_id long"


def terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[a-z0-9\u0080-\U0010FFFF]+", lowered)


def ranking(docs, queries, best=10):
    held = [(i, Counter(terms(t))) for i, t, *_ in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    asked: dict = {}
    for q, t, *_ in queries:
        asked.setdefault(q, set()).update(terms(t))
    rows = set()
    for q, wanted in asked.items():
        scores = []
        for i, counts, n in held:
            m = 10 + 90 * n * n_docs // n_terms
            parts = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in wanted & set(counts)]
            if i is not None and sum(parts) > 0:
                scores.append((-sum(parts), i))
        rows |= {(q, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best], 1)}
    return rows


@pytest.fixture()
def texts():
    draw = random.Random(3)
    names = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(draw.choices(names, weights, k=draw.randint(1, 40)))) for i in range(150)]
    docs += [(200 + i, "W1, w2; w40 w40") for i in range(30)]  # ties beyond the best ten
    docs += [(300, None), (301, " \n"), (302, "é w1 É"), (303, "w7 " * 20_000), (5, docs[5][1]), (None, "w3 w50")]
    queries = [(f"q{i}", " ".join(draw.choices(names, k=12))) for i in range(12)]
    queries += [("q1", "w59 w58"), ("none", None), ("blank", "--"), ("unknown", "zzz"), ("é", "é"), (None, "w40")]
    return [(*d, "x") for d in docs], [(*q, 1) for q in queries]


@pytest.mark.parametrize("block", [4096, 16])
def test_results_equal_a_plain_ranking(spark, texts, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_QUERIES", 256 if block > 1000 else 5)
    docs, queries = texts
    found = ranked_search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set((r[0], r[1]) for r in rows))
    assert set(rows) == ranking(docs, queries)


def test_empty_tables_give_no_rows(spark, texts):
    docs, queries = texts
    assert ranked_search(spark.createDataFrame([], DOCS), spark.createDataFrame(queries, QUERIES)).count() == 0
    assert ranked_search(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], QUERIES)).count() == 0
