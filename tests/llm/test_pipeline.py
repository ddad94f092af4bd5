"""All stages of the corpus pipeline over one small made-up table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_acts_and_clean_documents_stay(spark, scratch):
    draw = random.Random(4)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))

    # Made-up insults: no real person or text is meant.
    toxic = ["you stupid worthless idiot " + prose(8) for _ in range(60)]
    clean = [prose(60) for _ in range(150)]
    passage, leaked = prose(60), prose(30)
    changed = clean[0].split()
    changed[30] = "changed"
    texts = [*clean, *toxic, clean[1], " ".join(changed), f"{clean[2]}. {passage}.", f"{prose(50)}. {passage}.", f"{prose(40)} {leaked} {prose(5)}", None, "", "long " + prose(20_000)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int("idiot" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b", leaked), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, scratch).collect()}
    n = len(clean)
    assert len(set(range(n, n + 60)) & set(kept)) <= 3
    exact, near, leak = n + 60, n + 61, n + 64
    assert exact not in kept and leak not in kept
    assert len({0, near} & set(kept)) == 1
    assert set(range(3, n)) <= set(kept) and len(texts) - 1 in kept
    assert kept[n + 63] < kept[n + 62]  # the later holder of the passage has lost it


def test_texts_are_cleaned_once_though_empty_ones_are_filtered_out(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c", 5), (2, None, 0)], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.line_dedup(spark, docs, scratch)
    plan = spark._jvm.PythonSQLUtils.explainString(left._jdf.queryExecution(), "simple")
    assert plan.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, left.collect())) == [(1, "a b c", 5), (2, None, None)]
