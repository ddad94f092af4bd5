"""Exact duplicates: a two-pass Bloom filter picks the few rows that have to be compared.

The first pass sets bits for every text hash in two bitmaps: ``once`` for bits that some hash
set, ``twice`` for bits set again. A hash that occurs twice has all its bits in ``twice``, so the
second pass lets every other row through untouched. Only possibly repeated rows are shuffled
and compared by their SHA-256. A false alarm costs a row a shuffle, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import cut, mix, whole

PROBES = 4
BITS_PER_ROW = 16
MAX_BITS = 1 << 28
BUILDERS = 256
BLOCK_BYTES = 1 << 16


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each hash, one row per probe."""
    h, step = hashes.astype(np.uint64), mix(hashes.astype(np.uint64)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)]).astype(np.int64)


def _add(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    """Record hashes; bits that were set before, or twice among these, go to ``twice`` as well."""
    rows = np.sort(_probes(hashes, bits), axis=0)
    rows[1:][rows[1:] == rows[:-1]] = -1  # one hash never counts twice for a bit
    at, n = np.unique(rows[rows >= 0], return_counts=True)
    byte, bit = at >> 3, np.left_shift(1, at & 7).astype(np.uint8)
    again = np.where(n > 1, bit, once[byte] & bit)
    np.bitwise_or.at(twice, byte, again)
    np.bitwise_or.at(once, byte, bit)


def _build(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            _add(once, twice, batch.column(0).to_numpy(zero_copy_only=False), bits)
        for block, start in enumerate(range(0, bits // 8, BLOCK_BYTES)):
            part = once[start : start + BLOCK_BYTES]
            if part.any():
                row = [[block], [part.tobytes()], [twice[start : start + BLOCK_BYTES].tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[0], pa.int32()), pa.array(row[1], pa.binary()), pa.array(row[2], pa.binary())],
                    ["block", "once", "twice"],
                )

    return run


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    once = twice = np.uint8(0)
    for a, b in zip(rows["once"], rows["twice"], strict=True):
        a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        once, twice = once | a, twice | b | (once & a)
    return pd.DataFrame({"block": rows["block"].iloc[:1], "twice": [twice.tobytes()]})


def repeated_filter(hashes: DataFrame, rows: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """The ``twice`` bitmap over a one-column frame of 64-bit hashes.

    It has 16 bits a row up to ``max_bits`` (32 MB by default), which bounds what reaches the
    driver and every executor. Past some 100 million rows more unique rows take the shuffle.
    """
    bits = min(max_bits, max(1 << 16, 1 << (BITS_PER_ROW * max(rows, 1) - 1).bit_length()))
    built = hashes.coalesce(BUILDERS).mapInArrow(_build(bits), "block int, once binary, twice binary")
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in built.groupBy("block").applyInPandas(_merge, "block int, twice binary").toLocalIterator():
        part = np.frombuffer(row["twice"], np.uint8)
        bitmap[row["block"] * BLOCK_BYTES :][: len(part)] = part
    return bitmap


def maybe_repeated(spark, bitmap: np.ndarray):
    """A column function: may this hash occur more than once?"""
    shared, bits = spark.sparkContext.broadcast(bitmap), len(bitmap) * 8

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        at = _probes(hashes.to_numpy(), bits)
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0))

    return test


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical without white space (space, tab to carriage return).
    The longest original stays, then the one with the smallest id. NULL texts are empty and
    equal to blank ones. A NULL id comes after all others; rows that repeat the id of the row
    that stays are marked kept as well, as nothing tells them apart. An empty table gives none.
    """
    spark = docs.sparkSession
    bare = F.regexp_replace(whole(text), r"[\x20\x09-\x0D]+", "")
    prints = cut(
        docs.select(F.col(doc_id).alias("doc_id"), F.length(whole(text)).alias("size"), F.sha2(bare, 256).alias("sha"))
    ).withColumn("hash", F.xxhash64("sha"))
    test = maybe_repeated(spark, repeated_filter(prints.select("hash"), prints.count()))
    marked = cut(prints.select("doc_id", "size", "sha", test("hash").alias("again")))

    groups = marked.where("again").groupBy("sha").agg(
        F.min(F.struct(-F.col("size"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))["id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    compared = marked.where("again").join(groups, "sha").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "sha AS text_sha256"
    )
    alone = marked.where("NOT again").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "sha AS text_sha256"
    )
    return alone.union(compared)


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in `exact_duplicates`."""
    bare = F.regexp_replace(whole(text), r"[\x20\x09-\x0D]+", "")
    rows = docs.select(F.struct("*").alias("row"), F.sha2(bare, 256).alias("sha"))
    hashes = cut(rows.select(F.xxhash64("sha").alias("hash")))
    test = maybe_repeated(docs.sparkSession, repeated_filter(hashes, hashes.count()))
    rows = rows.withColumn("again", test(F.xxhash64("sha")))
    key = F.col("row")[doc_id]
    first = F.struct(-F.length(F.coalesce(F.col("row")[text].cast("string"), F.lit(""))), key.isNull(), key)
    chosen = rows.where("again").groupBy("sha").agg(F.min_by("row", first).alias("row"))
    return rows.where("NOT again").select("row.*").union(chosen.select("row.*"))
