"""General-purpose operators on small made-up frames."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from crossledger.operators import filters as FL
from crossledger.operators import joins as J
from crossledger.operators import ordering as O
from crossledger.operators import windows as W


@pytest.fixture()
def docs(spark):
    rows = [
        (1, "A", " x ", None, dt.datetime(2024, 1, 1), Decimal("1.5")),
        (2, "B", "E_1", "k", dt.datetime(2024, 1, 31), Decimal("2")),
        (3, None, None, None, dt.datetime(2024, 2, 1), Decimal("3")),
        (4, "A", "EX1", "k", dt.datetime(2024, 1, 31, 0, 0, 1), None),
    ]
    return spark.createDataFrame(rows, "id int, code string, ref string, other string, at timestamp_ntz, qty decimal(18,5)")


def test_projection_and_arrangement(docs):
    projected = FL.project_columns(docs, {"id": "doc_id", "code": "kind"}, {"source": "ops"})
    assert projected.columns == ["doc_id", "kind", "source"]
    arranged = FL.arrange_columns(docs, first=["qty"], after={"other": "id"}, last=["code"], hide=["ref"])
    assert arranged.columns == ["qty", "id", "other", "at", "code"]


def test_filters(docs):
    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(FL.filter_codes(docs, "code", ["a "])) == [1, 4]
    assert ids(FL.filter_date_range(docs, "at", "2024-01-01", "2024-01-31")) == [1, 2]
    assert ids(FL.filter_date_range(docs, "at", None, "2024-01-31")) == [1, 2]
    with pytest.raises(ValueError):
        FL.filter_date_range(docs, "at", "2024-02-01", "2024-01-01")
    assert ids(FL.filter_any_present(docs, ["code", "other"])) == [1, 2, 4]
    assert ids(FL.filter_blank(docs, "ref")) == [3]
    assert ids(FL.filter_blank(docs, "ref", negate=True)) == [1, 2, 4]
    assert ids(FL.filter_prefix(docs, "ref", "E")) == [2, 4]
    assert ids(FL.exclude_prefix(docs, "ref", "E_")) == [1, 3, 4]
    assert ids(FL.filter_exceptions(docs, F.col("qty") > 1)) == [1, 2, 3]


def test_optional_joins_and_documents(spark):
    left = spark.createDataFrame([(1, "k1"), (2, "k2"), (3, None)], "id int, key string")
    right = spark.createDataFrame([("k1", "x", 1), ("k1", "y", 0), (None, "z", 1)], "rkey string, v string, ok int")
    assert J.join_optional(left, right.withColumnRenamed("rkey", "key"), "key").count() == 4
    kept = J.join_optional_where(left, right.withColumnRenamed("rkey", "key"), "key", F.col("ok") == 1)
    assert sorted((r.id, r.v) for r in kept.collect()) == [(1, "x"), (2, None), (3, None)]
    exact = J.join_cross_system(left, right, "key", "rkey")
    assert sorted((r.id, r.v) for r in exact.collect() if r.v) == [(1, "x"), (1, "y")]
    nulls = J.join_cross_system(left, right, "key", "rkey", match_nulls=True)
    assert sorted((r.id, r.v) for r in nulls.collect() if r.v) == [(1, "x"), (1, "y"), (3, "z")]
    normalized = J.join_normalized(
        spark.createDataFrame([(" AB1 ",)], "a string"), spark.createDataFrame([("ab1",)], "b string"), "a", "b"
    )
    assert normalized.count() == 1
    header = spark.createDataFrame([(10, "k1"), (11, "k2")], "hid int, hkey string")
    detail = spark.createDataFrame([(10, "d1"), (10, "d2")], "hid int, d string")
    doc = J.join_optional_document(left, header, detail, "hid", "key", "hkey")
    assert sorted((r.id, r.d) for r in doc.collect()) == [(1, "d1"), (1, "d2"), (2, None), (3, None)]
    probe = J.scan_by_keys(
        spark.createDataFrame([("k1",), ("k1",), ("k9",)], "key string"), left, "key"
    )
    assert [r.key for r in probe.collect()] == ["k1"]
    unposted = J.find_unposted(left, spark.createDataFrame([("k2",)], "k string"), "key", "k")
    assert sorted(r.id for r in unposted.collect()) == [1, 3]


def test_top_one_per_key_and_ordering(spark):
    rows = spark.createDataFrame(
        [("k", 1, dt.datetime(2024, 1, 1)), ("k", 2, None), ("k", 3, dt.datetime(2024, 1, 2)), ("j", 4, None)],
        "key string, id int, at timestamp_ntz",
    )
    latest = {r.key: r.id for r in W.latest_per_key(rows, ["key"], "at", [F.col("id").desc()]).collect()}
    assert latest == {"k": 3, "j": 4}
    first = {r.key: r.id for r in W.first_per_key(rows, ["key"], [F.col("id").asc()]).collect()}
    assert first == {"k": 1, "j": 4}
    deduped = {r.key: r.id for r in W.dedupe_ordered(rows, ["key"], [F.col("id").desc()]).collect()}
    assert deduped == {"k": 3, "j": 4}
    ordered = [r.id for r in O.sort_report(rows, [F.col("at").desc_nulls_last(), "id"]).collect()]
    assert ordered == [3, 1, 2, 4]
    numbered = O.number_rows(rows.repartition(3), ["key", "id"]).collect()
    assert sorted((r.row_no, r.id) for r in numbered) == [(1, 4), (2, 1), (3, 2), (4, 3)]
