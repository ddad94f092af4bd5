"""Repeated passages: align documents that share lines, and delete what the later one repeats.

A text is cut at line breaks and sentence ends, and long sentences at commas; these pieces are
its lines. Its anchors are every two neighbouring lines, so short lines count as well and common
ones are told apart by their surroundings, and every line that is long enough to go alone. The
n-th occurrence of an anchor gets a hash of its own, so every hash is unique within its document,
which is what patience diff needs. A document is aligned with each earlier one that was the first
to hold one of its anchors. So an anchor in a million documents gives a million pairs with its
first holder, not a million times a million. Further occurrences also match the first one, for
passages that the later document holds more often. The longest run of lines in the same order on
both sides is aligned, and so is every other run of a block's size, for passages in another order;
blocks of aligned lines are deleted from the later document.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossledger.llm.common import TEXTS_AT_ONCE, cut, give_back, tidy, whole

#: Shorter lines are always deleted between two aligned lines.
BRIDGE_WORDS = 3
#: A block of aligned lines is deleted if it has at least this many words.
BLOCK_WORDS = 25

#: Sentences of more characters are cut at commas as well.
LONG_SENTENCE = 120

#: Where sentences and clauses end. Patterns that begin with a set of letters are searched fastest.
_ENDS, _COMMAS = re.compile(r"([.!?\n](?:(?<=\n)\s*|\s+))"), re.compile(r"(,\s+)")
#: The same for texts that hold one of these marks, which need no space behind them.
_WIDE = "。！？，、"
_WIDE_ENDS = re.compile(r"([.!?\n。！？](?:(?<=[\n。！？])\s*|\s+))")
_WIDE_COMMAS = re.compile(r"([,，、](?:(?<=[，、])\s*|\s+))")
#: Letters of scripts without spaces between words: Thai to Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _cut(text: str, at: re.Pattern) -> list[str]:
    parts = at.split(text)  # texts and marks in turn
    found = list(map(add, parts[::2], parts[1::2]))
    return [*found, parts[-1]] if parts[-1] else found


def lines(text: str) -> list[str]:
    """The text's lines, sentences and clauses with the white space behind them; joined they give the text."""
    ends, commas = (_WIDE_ENDS, _WIDE_COMMAS) if any(mark in text for mark in _WIDE) else (_ENDS, _COMMAS)
    return [x for s in _cut(text, ends) for x in ([s] if len(s) <= LONG_SENTENCE else _cut(s, commas))]


def size(line: str) -> int:
    """Number of words; where the script puts no spaces between them, two letters count as one."""
    return len(line.split()) + (0 if line.isascii() else len(_UNSPACED.findall(line)) // 2)


def anchors(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's text (its number), place and hash. Places are 4i for line i alone, 4i + 1 for line i with the next one.

    A further occurrence has a second hash, that of the first one, and there its place is 2 higher.
    """
    keys = [[" ".join(line.split()) for line in lines(text)] for text in texts]
    counts = np.array([len(k) for k in keys], np.int64)
    flat = list(chain.from_iterable(keys))
    values = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
    owner = np.repeat(np.arange(len(texts)), counts)
    line = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)

    pair = np.flatnonzero(owner[1:] == owner[:-1])
    long = [
        i
        for i, key in enumerate(flat)
        if len(key) >= 2 * BLOCK_WORDS - 1
        and (key.count(" ") >= BLOCK_WORDS - 1 or not key.isascii() and size(key) >= BLOCK_WORDS)
    ]
    at = np.concatenate([pair, np.array(long, np.int64)])
    places = 4 * line[at] + (np.arange(len(at)) < len(pair))
    hashes = np.concatenate([np.uint64(3) * values[pair] + values[pair + 1], values[long]])

    order = np.lexsort((places, hashes, owner[at]))
    owners, places, hashes = owner[at][order], places[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    numbers = np.arange(len(order))
    earlier = numbers - np.maximum.accumulate(np.where(new, numbers, 0))
    again = np.flatnonzero(~new)
    further = hashes[again] + earlier[again].astype(np.uint64) * _STEP
    places = np.concatenate([places + 2 * ~new, places[again]])
    return np.concatenate([owners, owners[again]]), places, np.concatenate([hashes, further]).view(np.int64)


def in_order(pairs: list[tuple[int, int]]) -> list[int]:
    """Places of the longest run of (place, other place) that rises on both sides (patience sorting)."""
    pairs = sorted(set(pairs), key=lambda p: (p[0], -p[1]))  # so a place is taken once
    tops, at, back = [], [], []
    for i, (_, other) in enumerate(pairs):
        pile = bisect_left(tops, other)
        back.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1], at[pile : pile + 1] = [other], [i]
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(pairs[i][0])
        i = back[i]
    return found[::-1]


def runs(pairs: list[tuple[int, int]]) -> list[list[int]]:
    """Places of all (place, other place), dealt to runs that rise on both sides.

    Each pair continues the run that ended closest before it on the other side, so a passage stays
    in one run wherever it stands.
    """
    tops, found = [], []
    for place, other in sorted(set(pairs), key=lambda p: (p[0], -p[1])):
        at = bisect_left(tops, other) - 1
        run = found.pop(at) if at >= 0 else []
        if at >= 0:
            del tops[at]
        run.append(place)
        at = bisect_right(tops, other)
        tops.insert(at, other)
        found.insert(at, run)
    return found


def repeated_lines(parts: list[str], matches: Iterable[tuple], block_words: int = BLOCK_WORDS) -> tuple[set[int], set]:
    """Lines to delete and the earlier documents that hold them, from matches (place, owner, owner_place) of anchors."""
    by_owner: dict = {}
    for place, owner, other in matches:
        by_owner.setdefault(owner, []).append((place, other // 4))
    sizes = [len(p.split()) if p.isascii() else size(p) for p in parts]
    found: dict[int, set[int]] = {}
    sure: set[int] = set()
    for owner, places in by_owner.items():
        every = _line_pairs(places)
        if _rises(every) and all(place % 4 < 2 for place, _ in places):
            aligned = {place for place, _ in every}
        else:
            others = [run for run in runs(every) if sum(sizes[i] for i in run) >= block_words]
            aligned = set(chain(in_order(_line_pairs(p for p in places if p[0] % 4 < 2)), *others))
        found[owner] = aligned
        sure.update(*blocks(aligned, sizes, block_words))
    if not sure:
        return set(), set()
    # Repeated lines beside a block go with it, whichever earlier document was the first to hold them.
    together = blocks(set().union(*found.values()), sizes, block_words)
    gone = {i for block in together if not sure.isdisjoint(block) for i in block}
    return gone, {owner for owner, aligned in found.items() if not gone.isdisjoint(aligned)}


def _line_pairs(places: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The different (line, other line) of anchors, in order."""
    found = set()
    for place, other in places:
        line = place // 4
        found.add((line, other))
        if place % 2:
            found.add((line + 1, other + 1))
    return sorted(found)


def _rises(pairs: list[tuple[int, int]]) -> bool:
    """Whether all pairs are one run, as in copies."""
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


def blocks(aligned: set[int], sizes: list[int], block_words: int) -> list[list[int]]:
    """Blocks of ``block_words`` words or more: aligned lines, and very short ones between them."""
    found: list[list[int]] = [[]]
    for i in sorted(aligned):
        last = found[-1][-1] if found[-1] else i - 1
        if i > last + 1:
            if any(sizes[j] >= BRIDGE_WORDS for j in range(last + 1, i)):
                found.append([])
            else:
                found[-1] += range(last + 1, i)
        found[-1].append(i)
    return [block for block in found if sum(sizes[j] for j in block) >= block_words]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            owners, places, hashes = anchors(part.column(1).to_pylist())
            columns = [part.column(0).take(pa.array(owners)), pa.array(places, pa.int32()), pa.array(hashes)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "place", "hash"])


_CLEANED = pa.struct([("text", pa.string()), ("removed_words", pa.int64()), ("repeats", pa.list_(pa.int64()))])


def _clean(text: str | None, found: list[tuple]) -> tuple[str | None, int, list[int]]:
    """What is left of a text, the number of words deleted, and the documents that hold them."""
    if not found or text is None:
        return text, 0, []
    parts = lines(text)
    gone, owners = repeated_lines(parts, found)
    left = "".join(p for i, p in enumerate(parts) if i not in gone) if gone else text
    return left, sum(len(parts[i].split()) for i in gone), sorted(owners)


@F.arrow_udf(
    T.StructType(
        [
            T.StructField("text", T.StringType()),
            T.StructField("removed_words", T.LongType()),
            T.StructField("repeats", T.ArrayType(T.LongType())),
        ]
    )
)
def _cleaned(texts: pa.Array, matches: pa.Array) -> pa.Array:
    done = [pa.array([], _CLEANED)]
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        part = matches.slice(at, TEXTS_AT_ONCE)
        found = list(zip(*(column.to_pylist() for column in part.flatten().flatten()), strict=True))
        ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        bounds = zip([0, *ends], ends, strict=False)
        rows = [_clean(text, found[a:b]) for text, (a, b) in zip(texts.slice(at, TEXTS_AT_ONCE).to_pylist(), bounds, strict=True)]
        columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _CLEANED, strict=True)]
        done.append(pa.StructArray.from_arrays(columns, fields=list(_CLEANED)))
        del rows, found
    give_back()
    return pa.concat_arrays(done)


def _aligned(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(row, result): every row of ``docs`` and what is left of its text."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), whole(text).alias("text")).where("id IS NOT NULL")
    held = texts.mapInArrow(tidy(_anchor_rows), "id long, place int, hash long")
    # A window sees each line's first holder beside every other one, so the lines are shuffled once.
    first = F.min(F.struct("id", "place")).over(Window.partitionBy("hash"))
    matches = (
        held.withColumn("first", first)
        .where("id > first.id")
        .groupBy("id")
        .agg(F.collect_list(F.expr("struct(place, first.id AS owner, first.place AS owner_place)")).alias("matches"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"))
    rows = rows.join(cut(matches), "id", "left")
    # Deterministic functions are worked out again, by further Python workers, for a filter on their result.
    cleaned = _cleaned.asNondeterministic()
    return rows.select("row", cleaned(F.col("row")[text].cast("string"), F.col("matches")).alias("result"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages deleted from all but the document with the smallest id.

    A passage is a block of lines or sentences, 25 words or more of which one earlier document holds
    in the same order; repeated lines right beside them go too. Shorter repeats stay. A full copy is left with an empty text. All
    rows and columns stay; NULL and empty texts and rows without an id are left alone. Rows with
    the same id count as one document and never repeat each other.
    """
    found = _aligned(docs, doc_id, text)
    return found.select(
        *[(F.col("result.text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def line_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text (what is left), removed_words, repeats (earlier documents' ids)."""
    return _aligned(docs, doc_id, text).select(F.col("row")[doc_id].alias("doc_id"), "result.*")
