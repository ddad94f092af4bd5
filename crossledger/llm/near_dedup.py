"""Near duplicates: min-max hashing proposes clusters, whole shingle sets confirm the links.

1. Every text becomes its set of 5-word shingles. Texts with equal sets are one node from here on.
2. Min-max hashing keeps the smallest and the largest value under each permutation, so 144
   permutations give 288 signature values. These form bands, 36 of 8 values for a similarity of
   0.85 and 38 of 6 for 0.80: two sets that are just similar enough share no band with a
   probability of about 0.00001, whatever the similarity asked for.
3. Every holder of a band links to the band's smallest id. The connected clusters contain all
   true links, and no group is ever expanded into pairs.
4. Clusters are confirmed on the whole sets. A search starts at one text, takes out of the
   rest all that it links to, and goes on from those; what is already reached is never compared
   again. Large clusters are cut into blocks of similar set size. A pair of blocks is a task of
   bounded size, and blocks whose sizes rule out a link never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import components, cut, mix, tidy, whole, word_hashes, word_memo

SHINGLE_WORDS = 5
#: Signature values, unless a very low similarity needs more; values of a band at most; chance to miss a link.
VALUES, BAND_VALUES, MISSED = 288, 8, 1.1e-5
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000

_random = np.random.default_rng(20240229)
_FACTORS, _OFFSETS = _random.integers(0, 1 << 63, (2, 600), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and values in each, so that hardly any pair of ``percent`` similarity is missed."""
    for rows in range(BAND_VALUES, 0, -1):
        shared = min(0.99999, (percent / 100) ** rows)
        bands = math.ceil(math.log(MISSED) / math.log(1 - shared))
        if bands * rows <= VALUES:
            break
    return bands, rows


def shingles(text: str, memo, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A shorter text is
    one shingle; a text without words has none.
    """
    h = word_hashes(text.encode().lower().split(), memo)
    memo.trim()
    if not len(h):
        return h
    n = max(1, len(h) - size + 1)
    total = np.full(n, min(len(h), size), np.uint64)
    for i in range(min(size, len(h))):
        total += h[i : i + n] * _PLACES[i]
    return np.unique(mix(total))


def signature(hashes: np.ndarray, values: int = VALUES) -> np.ndarray:
    """Smallest and largest value of a set under every permutation, ``values`` in all."""
    n = (values + 1) // 2
    low, high = np.full(n, ~np.uint64(0)), np.zeros(n, np.uint64)
    for at in range(0, len(hashes), 4096):
        moved = np.multiply.outer(_FACTORS[:n], hashes[at : at + 4096]) + _OFFSETS[:n, None]
        np.minimum(low, moved.min(axis=1), out=low)
        np.maximum(high, moved.max(axis=1), out=high)
    return np.concatenate([low, high])[:values]


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of signature values; equal values in different bands differ."""
    rows = values.reshape(bands, -1)
    rows = rows * _PLACES[: rows.shape[1]]
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _sketch(percent: int):
    """Texts to the size, digest and band hashes of their shingle sets."""
    n_bands, rows = band_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_memo()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), memo)
                sizes.append(len(found))
                digests.append(xxhash.xxh128_digest(found.tobytes()))
                bands.append(band_keys(signature(found, n_bands * rows), n_bands) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "size", "digest", "bands"],
            )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = word_memo()
    for batch in batches:
        found = [shingles(text.as_py(), memo).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "hashes"])


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every two of the sets that are connected by similarity at all.

    Each set is compared exactly, and in one sweep, with all sets that no earlier one has reached.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marks = np.zeros(flat.max() + 1, bool)
    rest, queue, links = np.arange(len(sets)), [], []
    joined, offsets, listed = flat, starts[:-1], rest
    while len(rest) or queue:
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        if not len(rest):
            continue
        if len(rest) < 0.7 * len(listed):
            listed = rest
            joined = np.concatenate([flat[starts[i] : starts[i + 1]] for i in listed])
            offsets = np.concatenate([[0], np.cumsum(sizes[listed])[:-1]])
        own = flat[starts[at] : starts[at + 1]]
        marks[own] = True
        shared = np.add.reduceat(marks[joined], offsets, dtype=np.int64)
        marks[own] = False
        near = listed[100 * shared >= percent * (sizes[listed] + sizes[at] - shared)]
        near = near[np.isin(near, rest, assume_unique=True)]
        links += [(int(ids[at]), int(ids[i])) for i in near]
        queue.extend(near)
        rest = np.setdiff1d(rest, near, assume_unique=True)
    return links


def _confirm(percent: int):
    """Runs of rows with the same task key, as sorting leaves them, to confirmed links."""

    def links(run: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([b.column(1).to_numpy() for b in run])
        sets = [s.values.to_numpy() for b in run for s in b.column(2)]
        found = linked_pairs(ids, sets, percent)
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                if keys[a] != key and held:
                    yield links(held)
                    held = []
                key = keys[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield links(held)

    return run


def _tasks(members: DataFrame, percent: int) -> DataFrame:
    """(id, task) for members (id, component, size): every two sets that may link share a task."""
    step = 1.0001 * math.log(100 / percent)  # sizes of linked sets differ by less than one step
    grades = members.withColumn("grade", F.floor(F.log("size") / step))
    whole_size = grades.groupBy("component").agg(F.count("*").alias("texts"), F.sum("size").alias("total"))
    parts = "greatest(ceil(count(*) / {t}), ceil(sum(size) / {s}))".format(t=BLOCK_TEXTS, s=BLOCK_SHINGLES)
    blocks = grades.groupBy("component", "grade").agg(F.expr(parts).alias("blocks"))
    small = (F.col("texts") <= BLOCK_TEXTS) & (F.col("total") <= BLOCK_SHINGLES)
    sized = grades.join(whole_size, "component")
    one = sized.where(small).select("id", F.xxhash64("component").alias("task"))

    # A set links only within its own grade of size and the two next to it.
    near = blocks.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("grade", "blocks"))).alias("grades"))
    cells = """flatten(transform(array(grade - 1, grade, grade + 1),
        g -> transform(IF(coalesce(try_element_at(grades, g), 0) > 0, sequence(0L, grades[g] - 1), array()), b -> struct(g AS grade, b AS block))))"""
    many = (
        sized.where(~small)
        .join(near, "component")
        .withColumn("own", F.expr("struct(grade AS grade, pmod(xxhash64(id), grades[grade]) AS block)"))
        .withColumn("other", F.explode(F.expr(cells)))
        .select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )
    return one.union(many)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100. component_id is the smallest id that a document reaches over links, and
    only the document with that id is kept. NULL, empty and blank texts have no shingles and link
    to nothing. Repeated rows share one result. Rows that share an id but not the text are each
    placed by their own text. Rows without an id take no part: component_id is NULL, and they are
    kept. An empty table gives no rows.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), whole(text).alias("text"))
    sketches = cut(texts.mapInArrow(tidy(_sketch(percent)), "id long, size long, digest binary, bands array<long>"))
    sets = cut(
        sketches.where("id IS NOT NULL AND size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    )
    bands = sets.select("id", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    clusters = components(bands.join(heads, "band").selectExpr("id AS a", "head AS b"))

    members = cut(sets.select("id", "size").join(clusters.withColumnRenamed("node", "id"), "id"))
    hashes = texts.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(tidy(_sets), "id long, hashes array<long>")
    tasks = hashes.where("size(hashes) > 0").join(_tasks(members, percent), "id").select("task", "id", "hashes")
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(tidy(_confirm(percent)), "a long, b long")

    found = components(links)
    named = sets.select("digest", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("digest", F.coalesce("component", "id").alias("component"))
    return (
        sketches.join(named, "digest", "left")
        .selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "IF(id IS NULL, NULL, IF(size = 0, id, component)) AS component_id",
        )
        .withColumn("kept", F.expr("component_id IS NULL OR doc_id = component_id"))
    )
