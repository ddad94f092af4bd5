"""Benchmark decontamination: find every passage of a test set inside training documents.

The test items' windows of ten words are broadcast as a hash set. Each document is scanned once
with a rolling window; a hash that matches is verified word by word. A test set beyond the size
bound is scanned in several parts, each within the bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import mix, tidy, whole

WINDOW_WORDS = 10
MAX_BROADCAST_CHARS = 50_000_000

# ASCII letters fold to lower case, digits and all bytes of other characters stay, the rest separates.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLACES = mix(np.arange(1, WINDOW_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class WindowSet:
    """The windows of a set of test items, by word count and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text or "")]
            for i in range(max(1, len(found) - WINDOW_WORDS + 1) if found else 0):
                self.holders.setdefault(tuple(found[i : i + WINDOW_WORDS]), set()).add(item or "")
        self.hashes = {}
        for size in sorted({len(w) for w in self.holders}):
            rows = np.array([w for w in self.holders if len(w) == size], np.uint64)
            self.hashes[size] = np.unique((rows * _PLACES[:size]).sum(axis=1, dtype=np.uint64))

    def scan(self, text: str) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, a mark for each word inside a window, and the items found."""
        known = np.fromiter(map(self.numbers.get, found := words(text), [0] * len(found)), np.uint64, len(found))
        hit, items = np.zeros(len(found), bool), set()
        for size, hashes in self.hashes.items():
            n = len(known) - size + 1
            if n < 1:
                continue
            total = np.zeros(n, np.uint64)
            for i in range(size):
                total += known[i : i + n] * _PLACES[i]
            at = np.minimum(np.searchsorted(hashes, total), len(hashes) - 1)
            for i in np.flatnonzero(hashes[at] == total):
                held = self.holders.get(tuple(known[i : i + size].tolist()))
                if held:
                    hit[i : i + size] = True
                    items |= held
        return len(found), hit, items


def _parts(benchmark: DataFrame, item_id: str, text: str, max_chars: int) -> list[list[tuple]]:
    """The items in lists of about ``max_chars`` characters at most."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), whole(text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // max_chars) or 1
    part = F.pmod(F.xxhash64("item"), F.lit(n))
    return [[tuple(r) for r in items.where(part == i).toLocalIterator()] for i in range(n)]


def _scan(docs: DataFrame, items: list[tuple]) -> DataFrame:
    """(row, n_words, hits, items) with the positions of hit words, for rows (row, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSet(shared.value)
        for batch in batches:
            found = [windows.scan(t.as_py()) for t in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([np.flatnonzero(hit) for _, hit, _ in found], pa.list_(pa.int64())),
                pa.array([sorted(i) for _, _, i in found], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "hits", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(tidy(run), f"doc_id {kind}, n_words long, hits array<long>, items array<string>")


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, hits (positions of words in test passages), items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A window is
    ten words of an item in a row, or the whole item if it is shorter. NULL and blank texts have no
    words; NULL items count as the item ''. Repeated items count once, repeated documents each.
    If the test set needs several parts, rows with the same id are told apart by their text.
    """
    parts = _parts(benchmark, item_id, item_text, max_chars)
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(text).alias("text"))
    if len(parts) == 1:
        return _scan(rows, parts[0])
    keyed = rows.select(F.struct("doc_id", F.xxhash64("text").alias("print")).alias("doc_id"), "text")
    found = [_scan(keyed.dropDuplicates(["doc_id"]) if i else keyed, items) for i, items in enumerate(parts)]
    more = found[1]
    for other in found[2:]:
        more = more.union(other)
    more = more.groupBy("doc_id").agg(
        F.flatten(F.collect_list("hits")).alias("more_hits"), F.flatten(F.collect_list("items")).alias("more_items")
    )
    return found[0].join(more, "doc_id", "left").selectExpr(
        "doc_id.doc_id AS doc_id",
        "n_words",
        "array_sort(array_union(hits, coalesce(more_hits, array()))) AS hits",
        "array_sort(array_union(items, coalesce(more_items, array()))) AS items",
    )


def contamination_report(found: DataFrame) -> DataFrame:
    """Counts and digests of `contamination`: n_hit, n_items, items_sha256, contaminated."""
    return found.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hits) AS long) AS n_hit",
        "CAST(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hits) > 0 AS contaminated",
    )


def _without(windows: WindowSet, text: str | None) -> str | None:
    _, hit, _ = windows.scan(text or "")
    if not hit.any():
        return text
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, end in edges.reshape(-1, 2):
        kept.append(text[at : spans[first][0]])
        at = spans[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """``docs`` without test passages: whole ``documents`` that hold one, or only the ``spans``.

    All columns stay as they are; clean texts, NULL ones included, are left alone.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    for items in _parts(benchmark, item_id, item_text, max_chars):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def windows(shared=shared) -> WindowSet:
            return WindowSet(shared.value)

        if remove == "documents":

            @F.pandas_udf("boolean")
            def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
                own = windows()
                for texts in batches:
                    yield texts.map(lambda t: not own.scan(t or "")[1].any()).astype(bool)

            docs = docs.where(clean(F.col(text)))
        else:

            @F.pandas_udf("string")
            def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
                own = windows()
                for texts in batches:
                    yield texts.map(lambda t: _without(own, t))

            docs = docs.withColumn(text, cleaned(F.col(text)))
    return docs
