"""The text operators over a folder of tables: one function of (spark, folder) each."""

from __future__ import annotations

import os
import posixpath
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crossledger.llm.bpe import bpe_round_trip
from crossledger.llm.decontamination import contamination, contamination_report
from crossledger.llm.exact_dedup import exact_duplicates
from crossledger.llm.html_extraction import extract_text
from crossledger.llm.lexical_search import ranked_search
from crossledger.llm.line_dedup import line_report
from crossledger.llm.near_dedup import near_duplicates
from crossledger.llm.personal_data import personal_data, personal_data_report
from crossledger.llm.quality import quality_scores
from crossledger.llm.token_files import ids_crc32, read_tokens, write_tokens
from crossledger.llm.toxicity import toxicity_scores
from crossledger.session import checkpoint_root

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """Content of the vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are deleted."""
    return line_report(table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(table(spark, sf_dir, "documents"), percent=85)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    found = bpe_round_trip(table(spark, sf_dir, "documents"), vocabulary())
    return found.selectExpr(
        "doc_id",
        "CAST(length(ids) / 4 AS long) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and in which."""
    found = contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return contamination_report(found)


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "CAST(length(text) AS long) AS n_chars")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token files.

    The files stay in a new folder under the shared checkpoint folder, as the result reads them.
    """
    path = posixpath.join(checkpoint_root(spark), "tokens", uuid.uuid4().hex)
    write_tokens(table(spark, sf_dir, "documents"), path, vocabulary(), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds e-mail or IP addresses, card or phone numbers."""
    return personal_data_report(personal_data(table(spark, sf_dir, "documents")))
