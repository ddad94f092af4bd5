"""Byte-pair encoding and decoding with a published vocabulary.

Merging works on a segment tree over the ranks of adjacent pairs. Its root holds the lowest rank
and, among equal ranks, the leftmost pair. A merge changes three leaves, so it costs a few steps
up the tree, also in a word of a hundred thousand letters. Words are merged many at a time:
row i of every array is word i.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossledger.llm.common import Memo, tidy, whole

NONE = np.int64(1) << 62
CELLS = 1 << 16

# Unicode's White_Space characters, at which the vocabulary's normaliser puts plain spaces.
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order for those from U+0100.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


# str.split() takes these for white space, the vocabulary doesn't.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Signs that end words and are a part of their own behind letters.
TAILS = ".,!?;:*$%&#|"
#: Some 40 MB, freed when a task ends.
KNOWN_WORDS = 100_000
#: Texts that are encoded together. The objects of their words take far more memory than the texts.
TEXTS = 250


def split_words(texts: list[str]) -> list[list[str]]:
    """The words between white space of each text."""
    return [WORD.findall(t) if SEPARATORS.search(t) else t.split() for t in texts]


class Codec:
    """Encoder and decoder of a BPE file of the tokenizers library with byte-level letters and word ends."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        # Only its normaliser and word splitter are used, so it needs no vocabulary, which takes 40 MB.
        bare = {**model, "vocab": {}, "merges": [], "unk_token": None}
        self.library = Tokenizer.from_str(json.dumps({**spec, "model": bare, "added_tokens": [], "post_processor": None}))
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.letters = byte_letters()
        self.byte_of = {c: b for b, c in enumerate(self.letters)}
        self.inner = np.array([vocab[c] for c in self.letters], np.int64)
        self.last = np.array([vocab[c + end] for c in self.letters], np.int64)
        ids = {**vocab, **self.added}
        self.names = [""] * (max(ids.values()) + 1)
        for name, i in ids.items():
            self.names[i] = name
        pairs = [(vocab[a] << 32 | vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])]
        table = np.array(sorted(pairs), np.int64).T.copy()
        self.keys, self.ranks, self.made = table
        self.words = Memo(None, KNOWN_WORDS)
        self.parts = Memo(None, KNOWN_WORDS)

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of token pairs; `NONE` where they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.made[at]

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Token ids of each part, packed as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(parts)
        order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
        at = 0
        while at < len(order):
            width = 1 << max(1, (len(parts[order[at]]) - 1).bit_length())
            end = at
            while end < len(order) and len(parts[order[end]]) <= width and (end - at) * width < CELLS:
                end += 1
            for i, ids in zip(order[at:end], self._merge_rows([parts[i] for i in order[at:end]], width), strict=True):
                out[i] = ids
            at = end
        return out

    def _merge_rows(self, parts: list[bytes], width: int) -> list[bytes]:
        n, sizes = len(parts), np.array([len(p) for p in parts])
        slots = np.arange(width)
        used = slots < sizes[:, None]
        tokens = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        tokens[:, :width][used] = self.inner[np.frombuffer(b"".join(parts), np.uint8)]
        ends = np.array([p[-1] for p in parts])
        tokens[np.arange(n), sizes - 1] = self.last[ends]
        after = np.where(slots + 1 < sizes[:, None], slots + 1, width)
        before = np.broadcast_to(np.where(slots > 0, slots - 1, width), (n, width)).copy()
        after, before = (np.pad(x, ((0, 0), (0, 1)), constant_values=width) for x in (after, before))

        tree = np.full((n, 2 * width), NONE)

        def leaf(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank and place of the pair that starts at a slot, as one number."""
            right = tokens[rows, after[rows, at]]
            rank, _ = self.pair(tokens[rows, at], right)
            return np.where((right < 0) | (rank == NONE), NONE, rank * width + at)

        rows, at = np.nonzero(used)
        tree[rows, width + at] = leaf(rows, at)
        low = width
        while low > 1:
            low //= 2
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            at = tree[rows, 1] % width
            gone = after[rows, at]
            _, made = self.pair(tokens[rows, at], tokens[rows, gone])
            then, first = after[rows, gone], before[rows, at]
            tokens[rows, at], tokens[rows, gone] = made, -1
            after[rows, at], before[rows, then] = then, at
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = leaf(rows, at)
            led = first < width
            tree[rows[led], width + first[led]] = leaf(rows[led], first[led])
            line = np.concatenate([rows, rows, rows[led]])
            node = np.concatenate([at, gone, first[led]]) + width
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[line, node] = np.minimum(tree[line, 2 * node], tree[line, 2 * node + 1])
            rows = rows[tree[rows, 1] < NONE]
        kept = tokens[:, :width] >= 0
        packed = tokens[:, :width][kept].astype("<u4").tobytes()
        cuts = np.concatenate([[0], np.cumsum(kept.sum(axis=1)) * 4]).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def split(self, word: str) -> list[bytes]:
        """The parts of a word that merge on their own, normalised, as bytes."""
        stem = word.rstrip(TAILS)
        if stem.isalpha() and max(stem) < "\u0250" and (low := stem.lower()).isalpha():
            return [low.encode(), word[len(stem) :].encode()] if len(stem) < len(word) else [low.encode()]
        if word.isascii():
            return [p.encode() for p in self.pieces.findall(word.lower())]
        if max(word) < "\u0250":
            return [p.encode() for p in self.pieces.findall(unicodedata.normalize("NFC", word).lower())]
        # Beyond Latin letters the library's own Unicode tables decide.
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        return [bytes(self.byte_of[c] for c in p) for p, _ in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, packed as little-endian 32-bit integers."""
        split = split_words(texts)
        used = set().union(*split)
        self.words.trim(keep=used)
        new = used.difference(self.words)
        cut: dict[str, list] = {}
        for word in new:
            runs = self.special.split(word) if self.special and "<" in word else [word]
            cut[word] = [x for r in runs if r for x in ([self.added[r]] if r in self.added else self.split(r))]
        used = {p for found in cut.values() for p in found if isinstance(p, bytes)}
        self.parts.trim(keep=used)
        parts = list(used.difference(self.parts))
        self.parts.update(zip(parts, self.merge(parts), strict=True))
        for word, found in cut.items():
            self.words[word] = b"".join(self.parts[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in found)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids. This vocabulary has no decoder: names are joined by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def bpe_round_trip(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (packed little-endian 32-bit integers), decoded.

    ``tokenizer`` is the content of a vocabulary file. NULL and blank texts have no ids and decode
    to an empty text; strings of special tokens in a text become those tokens. Repeated rows and
    NULL ids give a row each. An empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = coder.encode(part.column(1).to_pylist())
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tidy(run), f"doc_id {kind}, ids binary, decoded string")
