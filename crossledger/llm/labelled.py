"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import cut, held_out, whole

#: A classifier learns from about this many labelled rows at most.
MAX_ROWS = 20_000


def usable_labels(labels: DataFrame, label: str) -> DataFrame:
    """(id, label) of the labels 0 and 1 that a model may see: those with an id that aren't held out."""
    marks = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label"))
    return marks.where(~held_out("id") & F.col("id").isNotNull() & F.col("label").isin(0.0, 1.0))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """(id, text, label) of labelled documents that aren't held out, evenly drawn down to ``max_rows``.

    Rows without an id, a label or a document are left out.
    """
    marks = usable_labels(labels, label)
    share = min(1.0, max_rows / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1_000_000)) < share * 1_000_000)
    # At most about max_rows pairs of numbers: small enough to go to every executor.
    return cut(docs.select(F.col("doc_id").alias("id"), whole().alias("text")).join(F.broadcast(marks), "id"))
