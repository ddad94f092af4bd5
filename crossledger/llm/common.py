"""What the text operators share: whole texts, lineage cuts, word hashes, connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.session import checkpoint_root

#: Some 40 MB. Workers keep such dictionaries while they serve other operators.
MEMO_ENTRIES = 200_000
#: Texts of a batch whose Python objects exist at the same time, where these outweigh the texts.
TEXTS_AT_ONCE = 500


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no rework."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def whole(text: str = "text"):
    """The text column as a string; NULL counts as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


class Memo(dict):
    """A dictionary that works out missing values with ``make`` and never exceeds ``limit`` entries for long."""

    def __init__(self, make, limit: int = MEMO_ENTRIES):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self, keep: Iterable = ()) -> None:
        """Start afresh once the limit is passed, but for the keys to ``keep``; call it between texts."""
        if len(self) > self.limit:
            kept = {key: self[key] for key in keep if key in self}
            self.clear()
            self.update(kept)


def give_back() -> None:
    """Return memory that is no longer used to the system; Python workers live on between stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` over a task's batches; once it has ended and let go of its objects, the memory goes back."""

    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        give_back()

    return task


def word_memo() -> Memo:
    """Words (bytes) to 64-bit hashes."""
    return Memo(xxhash.xxh64_intdigest)


def word_hashes(words: list[bytes], memo: Memo) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def components(links: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Large-star and small-star steps in turn: each hangs neighbours under a smaller node until
    only stars around the smallest nodes remain. All steps are joins and groupings of id pairs;
    a node with very many links is pre-aggregated before each shuffle.
    """
    pairs = cut(
        links.where("a <> b").selectExpr("greatest(a, b) AS child", "least(a, b) AS parent").distinct()
    )
    state = None
    while state != (state := tuple(pairs.selectExpr("count(*)", "bit_xor(xxhash64(child, parent))").first())):
        both = pairs.union(pairs.select("parent", "child")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.where("other > node").join(lowest, "node").selectExpr("other AS child", "low AS parent").distinct()
        lowest = large.groupBy("child").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "child").where("parent <> low").selectExpr("parent AS child", "low AS parent")
        pairs = cut(small.union(lowest).distinct())
    nodes = pairs.selectExpr("child AS node", "parent AS component")
    return nodes.union(pairs.selectExpr("parent", "parent").distinct())
