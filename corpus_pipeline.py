"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.llm.bpe import bpe_round_trip
from crossledger.llm.decontamination import decontaminate
from crossledger.llm.line_dedup import dedup_lines
from crossledger.llm.near_dedup import near_duplicates
from crossledger.llm.queries import table, vocabulary
from crossledger.llm.toxicity import drop_toxic
from crossledger.session import checkpoint_root


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds; documents of which nothing is left go.

    Documents that were blank before stay. n_chars follows the text.
    """
    blank = F.trim(F.coalesce("text", F.lit(""))) == ""
    marked = dedup_lines(docs.withColumn("n_chars", F.when(blank, -1).otherwise(F.col("n_chars"))))
    left = marked.where(~blank | (F.col("n_chars") == -1))
    kind = docs.schema["n_chars"].dataType
    return left.withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: texts with 80 % of their shingles in common."""
    dropped = near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, as an array and with their number."""
    found = bpe_round_trip(docs, vocabulary())
    return found.selectExpr("doc_id", "CAST(length(ids) / 4 AS long) AS n_tokens", "ids")


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again before the next."""
    docs = table(spark, sf_dir, "documents")
    folder = posixpath.join(checkpoint_root(spark), "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
