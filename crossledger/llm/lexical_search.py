"""Ranked lexical search: the best documents for every query of a set, by an integer form of BM25.

The index is partitioned by term. Terms are owned in stages, the rarest first, and the list of a
frequent term is cut into blocks of documents, so no owner holds a whole one. Queries travel in
bundles: at each stage a bundle meets the owners of its next terms (cogroup), adds their
contributions to the sparse scores that it carries, and moves on. What can no longer reach the best
of its block, whatever the remaining terms add, is left behind; this changes no result. After the
last stage the best of all blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossledger.llm.common import cut, tidy, whole, word_hashes, word_memo
from crossledger.llm.decontamination import words

#: Terms that this share of all documents hold or more belong to the next stage.
STAGE_SHARES = (0.01, 0.1)
BLOCK_DOCS, BUNDLE_QUERIES = 4096, 256
#: Bits of the filter that keeps words of no query out of the index: 1 MB, whatever the queries.
FILTER_BITS = 23
#: No term adds more than its weight times this.
MOST = 1_000_000

_QUERY = "block int, bundle int, query {kind}, terms array<long>, weights array<long>, stages array<int>, places array<int>, scores array<long>"


def _index(wanted):
    """(id, text) to id, print of the text, number of terms, and the queries' terms with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(wanted.value, np.uint8)).view(bool)
        memo = word_memo()
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = word_hashes(words(text.as_py()), memo)
                memo.trim()
                sizes.append(len(found))
                found, n = np.unique(found[known[found >> np.uint64(64 - FILTER_BITS)]], return_counts=True)
                terms.append(found.view(np.int64))
                counts.append(n.astype(np.int32))
            columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], ["id", "n", "terms", "counts", "print"])

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = word_memo()
    for batch in batches:
        terms = [np.unique(word_hashes(words(t.as_py()), memo)).view(np.int64) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["query", "terms"])


def _owned(frequent, stage: int):
    """Index rows with the terms of one stage alone. Rows without such terms stay, so places in a block never change."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, stages = frequent.value
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            flat, ends = terms.flatten().to_numpy(), np.cumsum(terms.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(listed, flat), max(0, len(listed) - 1))
            own = np.where(listed[at] == flat, stages[at], 0) == stage if len(listed) else np.full(len(flat), stage == 0)
            edges = np.concatenate([[0], np.cumsum(own)])[np.concatenate([[0], ends])]
            edges = pa.array(edges, pa.int32())
            kept = [pa.ListArray.from_arrays(edges, pa.array(x[own])) for x in (flat, counts.flatten().to_numpy())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("block", "id", "print", "length")], *kept], ["block", "id", "print", "length", "terms", "counts"])

    return run


class Owner:
    """The postings of a stage's terms in one block of documents."""

    def __init__(self, postings: pa.Table):
        rows = postings.combine_chunks().to_batches()[0]
        ids, prints, length = (rows.column(c).to_numpy() for c in ("id", "print", "length"))
        order = np.lexsort((prints, ids))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.ids = ids[order]
        sizes = rows.column("terms").value_lengths().to_numpy()
        terms, tf = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        part = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, sizes))
        by_term = np.argsort(terms, kind="stable")
        self.terms, self.places, self.parts = terms[by_term], np.repeat(place, sizes)[by_term], part[by_term]

    def add(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        first, end = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")
        for a, b, weight in zip(first.tolist(), end.tolist(), weights.tolist(), strict=True):
            scores[self.places[a:b]] += weight * self.parts[a:b]


def _visit(stage: int, last: bool, best: int):
    """A bundle's stop at the owners of one stage."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        owner, out = Owner(postings) if postings.num_rows else None, []
        for row in bundle.to_pylist() if owner else []:
            terms, weights, stages = (np.array(row[c], np.int64) for c in ("terms", "weights", "stages"))
            scores = np.zeros(len(owner.ids), np.int64)
            scores[np.array(row["places"], np.int64)] = row["scores"]
            now = stages == stage
            owner.add(scores, terms[now], weights[now])
            places = np.flatnonzero(scores)
            if last:
                # Places are in order of ids, which decide among equal scores.
                top = places[np.argsort(-scores[places], kind="stable")[:best]]
                out += [(row["query"], int(owner.ids[i]), int(scores[i])) for i in top]
            else:
                if len(places) > best:
                    least = np.partition(scores[places], -best)[-best]
                    places = places[scores[places] + MOST * weights[~now].sum() >= least]
                left = [x[~now] for x in (terms, weights, stages)]
                out.append((row["block"], row["bundle"], row["query"], *left, places, scores[places]))
        longs, ints, kind = pa.list_(pa.int64()), pa.list_(pa.int32()), bundle.schema.field("query").type
        if last:
            names, kinds = ["query", "id", "score"], [kind, pa.int64(), pa.int64()]
        else:
            names = ["block", "bundle", "query", "terms", "weights", "stages", "places", "scores"]
            kinds = [pa.int32(), pa.int32(), kind, longs, longs, ints, ints, longs]
        columns = [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)]
        return pa.Table.from_arrays(columns, names)

    return add


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    best: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``best`` documents for every query: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A
    term weighs floor(1000 ln((2N + 2) / (2 df + 1))) and adds weight * (10^9 tf div (1000 tf + 8 m))
    to documents that hold it, m being 10 + (90 n N) div L for a document of n terms, among N
    documents of L terms in all. Equal scores come in order of doc_id. NULL and blank texts match
    nothing and don't count. Queries with the same id are one query with the terms of all their
    texts; each repeated document is ranked on its own. Documents without an id count in N, L and
    df but are never returned. Without documents or queries there are no rows.
    """
    context = docs.sparkSession.sparkContext
    asked = queries.select(F.col(query_id).alias("query"), whole(query_text).alias("text"))
    kind = asked.schema["query"].dataType
    terms = cut(
        asked.mapInArrow(_query_terms, f"query {kind.simpleString()}, terms array<long>")
        .select("query", F.explode("terms").alias("term"))
        .distinct()
    )
    bits = np.zeros(1 << FILTER_BITS, bool)
    at = terms.selectExpr(f"CAST(shiftrightunsigned(term, {64 - FILTER_BITS}) AS int) AS bit").distinct().toArrow()
    bits[at["bit"].to_numpy()] = True  # no more rows than the filter has bits
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), whole(text).alias("text")).withColumn("print", F.xxhash64("text"))
    index = cut(
        rows.mapInArrow(tidy(_index(context.broadcast(np.packbits(bits).tobytes()))), "id long, n long, terms array<long>, counts array<int>, print long").where("n > 0")
    )
    n_docs, n_terms, with_id = index.selectExpr("count(*)", "coalesce(sum(n), 0)", "count(id)").first()

    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    stage = " + ".join(f"IF(df >= {share}D * {n_docs}, 1, 0)" for share in STAGE_SHARES)
    weighed = cut(
        terms.join(held, "term").selectExpr(
            "query", "term", f"CAST(floor(1000 * ln((2D * {n_docs} + 2) / (2D * df + 1))) AS long) AS weight", f"{stage} AS stage"
        )
    )
    # At most 100 times as many terms as a document holds on average can be in one document of a hundred.
    listed = weighed.where("stage > 0").select("term", "stage").distinct().orderBy("term").toArrow()
    frequent = context.broadcast((listed["term"].to_numpy(), listed["stage"].to_numpy()))

    blocks = -(-with_id // BLOCK_DOCS) or 1
    n_queries = weighed.select("query").distinct().count()
    bundles = -(-n_queries // BUNDLE_QUERIES) or 1
    lists = [F.col(f"held.{c}").alias(f"{c}s") for c in ("term", "weight", "stage")]
    state = (
        weighed.groupBy("query")
        .agg(F.collect_list(F.struct("term", "weight", "stage")).alias("held"))
        .select(F.expr(f"CAST(pmod(xxhash64(query), {bundles}) AS int) AS bundle"), "query", *lists)
        .select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "*")
        .selectExpr("*", "CAST(array() AS array<int>) AS places", "CAST(array() AS array<long>) AS scores")
    )
    placed = index.where("id IS NOT NULL").selectExpr(
        f"CAST(pmod(xxhash64(id, print), {blocks}) AS int) AS block", "id", "print",
        f"10 + (90 * n * {n_docs}) div {max(1, n_terms)} AS length", "terms", "counts",
    )
    for number in range(len(STAGE_SHARES) + 1):
        last = number == len(STAGE_SHARES)
        owned = placed.mapInArrow(_owned(frequent, number), "block int, id long, print long, length long, terms array<long>, counts array<int>")
        owned = owned.select("*", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"))
        visited = state.groupBy("block", "bundle").cogroup(owned.groupBy("block", "bundle"))
        schema = "query {kind}, id long, score long" if last else _QUERY
        state = visited.applyInArrow(_visit(number, last, best), schema.format(kind=kind.simpleString()))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
