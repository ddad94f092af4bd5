"""Token ids of documents in ORC files that can be read in parallel and searched by document.

ORC stores the ids in stripes with its integer run-length encoding, and keeps minima, maxima and
a Bloom filter of the document ids for every few thousand rows. A reader that wants some
documents skips all other stripes and row groups by this metadata alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from crossledger.llm.bpe import TAILS
from crossledger.llm.common import tidy, whole

#: Texts that are encoded together: the more, the fewer words come up again. A worker needs some 12 times as much memory.
GROUP_BYTES = 16 << 20
STEMS_AT_ONCE = 200
#: Latin letters whose lower case is one letter too: Arrow and the library agree on it, and normalising changes nothing else.
LATIN = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "5000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class Encoder:
    """The tokenizers library, asked once for every different word of a group of texts.

    Holds for vocabularies that ignore case, drop white space, and split at it and between letters
    and punctuation. A text's ids are then those of its words in a row, and a word's are those of
    its lower-case stem and of the punctuation behind it.
    """

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(source)
        model = self.library.model
        # Lower-case Latin letters need no normalising, so many stems go to the model as one text.
        self.stems = Tokenizer(model)
        self.stems.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        names = map(self.library.id_to_token, range(self.library.get_vocab_size()))
        self.last = np.array([bool(name) and name.endswith(model.end_of_word_suffix) for name in names])

    def _stem_ids(self, stems: pa.Array) -> pa.ListArray:
        """Ids of lower-case Latin words. Only a word's last token bears the mark of a word's end."""
        starts = pa.array([*range(0, len(stems), STEMS_AT_ONCE), len(stems)], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(starts, stems), " ").to_pylist()
        found = self.stems.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(e.ids, np.int32) for e in found)])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.flatnonzero(self.last[ids]) + 1), pa.int32()), pa.array(ids))

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        stems = pc.ascii_rtrim(words, characters=TAILS)
        plain = pc.and_(pc.equal(pc.utf8_ltrim(stems, characters=LATIN), ""), pc.not_equal(stems, ""))
        low = pc.utf8_lower(stems.filter(plain)).dictionary_encode()
        tails = pc.utf8_ltrim(words.filter(plain), characters=LATIN)
        # All other words are left to the library as they are, also those with white space beyond ASCII.
        others = words.filter(pc.invert(plain))
        rest = pa.concat_arrays([pa.array([""], words.type), others, tails]).dictionary_encode()
        found = self.library.encode_batch_fast(rest.dictionary.to_pylist(), add_special_tokens=False)
        ids = pa.concat_arrays([self._stem_ids(low.dictionary), pa.array([e.ids for e in found], pa.list_(pa.int32()))])
        # Two parts a word: stem and tail, or the whole word and nothing.
        is_plain, places = plain.to_numpy(zero_copy_only=False), rest.indices.to_numpy() + len(low.dictionary)
        parts = np.full((len(words), 2), places[0])
        parts[is_plain, 0], parts[is_plain, 1] = low.indices.to_numpy(), places[1 + len(others) :]
        parts[~is_plain, 0] = places[1 : 1 + len(others)]
        both = ids.take(pa.array(parts.ravel()))
        return pa.ListArray.from_arrays(both.offsets.take(pa.array(np.arange(0, len(both) + 1, 2))), both.values)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each text, followed by ``end_id``."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        ends = ids.offsets.to_numpy()[split.offsets.to_numpy()]
        values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(values))


def text_groups(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about `GROUP_BYTES` together, or a single longer text more."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // GROUP_BYTES)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            yield batch.slice(a, b - a)


@lru_cache(maxsize=1)
def encoder(source: str) -> Encoder:
    """One encoder a process, so that later tasks of a worker need not read the vocabulary again."""
    return Encoder(source)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, as ORC files in ascending doc_id order.

    Columns: doc_id, shard (number of the file's part of the id range), shard_start (ids before
    this document in the shard), n_tokens, ids. NULL and blank texts hold just ``end_id``. Rows
    without an id come first; rows with equal ids follow each other in the order of their texts.
    ``path`` must not exist. An empty table leaves files without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, start = encoder(shared.value), 0
        for batch in batches:
            for part in text_groups(batch, 2):
                ids = coder.encode(part.column(2), end_id)
                ends = start + ids.offsets.to_numpy().astype(np.int64)
                columns = [part.column(0), part.column(1), pa.array(ends[:-1]), pa.array(np.diff(ends)), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                start = int(ends[-1])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(text).alias("text"))
    # Texts are dealt out by id before encoding: sampling the ids then costs a scan, not an encoding.
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    dealt = dealt.select("doc_id", F.spark_partition_id().alias("shard"), "text")
    tokens = dealt.mapInArrow(tidy(run), "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>")
    tokens.write.options(**ORC_OPTIONS).orc(path)


TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("shard_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files of `write_tokens`: doc_id, start (ids before it in all files), n_tokens, ids.

    A filter on doc_id reaches the files' metadata and skips stripes without it.
    """
    rows = spark.read.schema(TOKEN_SCHEMA).orc(path)
    # One row a shard: a few thousand for the largest corpora.
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    starts = totals.selectExpr("shard", "sum(total) OVER (ORDER BY shard) - total AS before")
    return rows.join(F.broadcast(starts), "shard").selectExpr("doc_id", "before + shard_start AS start", "n_tokens", "ids")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of ids as little-endian 32-bit integers."""
    values, cuts = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.int64())
