"""Column expressions: document numbers, durations, key folding, dates and rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crossledger.functions.documents import return_document_no, sales_document_no, store_document_no
from crossledger.functions.rules import replenishment_action, transfer_actions, transfer_completion
from crossledger.functions.text import code_in, code_is, fold, has_text, is_blank, is_space_only, normalize_key
from crossledger.functions.time import check_range, duration_parts, format_timestamp, lookback_start, month_start, prior_month_end

# Made-up store document numbers, valid and malformed, with the ledger numbers they derive to.
SALES_CASES = [
    ("SO_ABCD1234_20240131_101500", "ABCD1234240131101500"),
    ("SO_A_19991231_1", "A199912311"),
    ("SO_A_20200101_1", "A2001011"),
    ("SO_A_B", None),
    ("SO_A_B_C_D", None),
    ("so_A_20240131_1", None),
    ("SO___", ""),
    (None, None),
    ("XSO_A_B_C", None),
    ("SO_SO_A_B", "SOAB"),
]

RETURN_CASES = [
    ("CR_ABCD1234_20240131_101500", "ABCD1234240131101500"),
    ("CR_AB_20240131_101500", "AB20240131101500"),
    ("CR_AB_20240120_101500", "AB202401101500"),
    ("CR_ABCD1234_20", "ABCD123420"),
    ("CR_ACR_B_1", "B1"),
    ("CR_", None),
    ("X_1", None),
    (None, None),
    ("cr_ABC", None),
]


def _derive(spark, fn, cases):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, doc_no string")
    by_name = {r.i: r.d for r in df.select("i", fn("doc_no").alias("d")).collect()}
    by_column = {r.i: r.d for r in df.select("i", fn(F.col("doc_no")).alias("d")).collect()}
    return by_name, by_column


def test_sales_document_numbers(spark):
    by_name, by_column = _derive(spark, sales_document_no, SALES_CASES)
    for i, (text, expected) in enumerate(SALES_CASES):
        assert by_name[i] == expected, text
        assert by_column[i] == expected, text


def test_return_document_numbers(spark):
    by_name, by_column = _derive(spark, return_document_no, RETURN_CASES)
    for i, (text, expected) in enumerate(RETURN_CASES):
        assert by_name[i] == expected, text
        assert by_column[i] == expected, text


def test_store_document_no_by_kind(spark):
    df = spark.createDataFrame(
        [("SO", "SO_A_20240131_1"), ("cr ", "CR_AB_1"), ("XX", "SO_A_20240131_1")], "kind string, doc_no string"
    )
    assert [r.d for r in df.select(store_document_no("kind", "doc_no").alias("d")).collect()] == [
        "A240131" + "1", "AB1", None,
    ]


DURATION_CASES = [
    ("2024-01-03 02:03:59", (1, 2, 3)),
    ("2024-01-01 23:30:00", (-1, 23, 30)),
    ("2024-01-01 23:59:59.5", (-1, 23, 59)),
    ("2024-01-02 00:00:00", (0, 0, 0)),
    ("2023-12-30 00:00:00.000001", (-3, 0, 0)),
    (None, (None, None, None)),
]


def test_duration_parts_floor_negative_spans(spark):
    start = dt.datetime(2024, 1, 2)
    rows = [(start, None if e is None else dt.datetime.fromisoformat(e)) for e, _ in DURATION_CASES]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    d, h, m = duration_parts("a", "b")
    got = [tuple(r) for r in df.select(d, h, m).collect()]
    assert got == [expected for _, expected in DURATION_CASES]


def test_code_comparisons_ignore_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("CLOSED",), ("closed  ",), (" Closed",), (None,), ("Close",)], "s string")
    got = [r[0] for r in df.select(code_is("s", "Closed")).collect()]
    assert got == [True, True, False, None, False]
    got_col = [r[0] for r in df.select(code_is(F.col("s"), "Closed")).collect()]
    assert got_col == got
    assert [r[0] for r in df.select(code_in("s", ["x", "CLOSED"])).collect()] == got
    assert [r[0] for r in df.select(fold("s")).collect()] == ["closed", "closed", " closed", None, "close"]


def test_normalize_key_strips_any_white_space(spark):
    # Made-up keys padded with spaces, tabs, a no-break space and a line break.
    df = spark.createDataFrame([(" ab1 ",), ("\tAB1 ",), ("a b\n",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(normalize_key("s", "lower")).collect()] == ["ab1", "ab1", "a b", None, ""]
    assert [r[0] for r in df.select(normalize_key("s", "upper")).collect()] == ["AB1", "AB1", "A B", None, ""]
    assert [r[0] for r in df.select(normalize_key(F.col("s"), "upper")).collect()] == ["AB1", "AB1", "A B", None, ""]
    with pytest.raises(ValueError):
        normalize_key("s", "title")


def test_blank_tests(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("\t",), ("-",), (" x ",)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, True, True, False, False]
    assert [r[0] for r in df.select(is_space_only("s")).collect()] == [True, True, True, False, False, False]
    assert [r[0] for r in df.select(has_text("s")).collect()] == [False, False, False, True, True, True]


def test_month_helpers(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 15, 10, 0),), (dt.datetime(2024, 1, 31),), (dt.datetime(2025, 3, 1),)],
        "c timestamp_ntz",
    )
    rows = df.select(month_start("c"), prior_month_end("c")).collect()
    assert [r[0] for r in rows] == ["2024-03-01", "2024-01-01", "2025-03-01"]
    assert [r[1] for r in rows] == [dt.datetime(2024, 2, 29), dt.datetime(2023, 12, 31), dt.datetime(2025, 2, 28)]


def test_ranges_and_lookback():
    assert check_range("2024-01-01", "2024-01-31") == (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    with pytest.raises(ValueError):
        check_range("2024-02-01", "2024-01-31")
    assert lookback_start("2024-05-31", months=3) == dt.date(2024, 2, 29)
    assert lookback_start("2024-03-10", days=90) == dt.date(2023, 12, 11)
    assert lookback_start("2024-01-15", months=3) == dt.date(2023, 10, 15)


def test_replenishment_action_rules_first_match(spark):
    cases = [
        ("Closed", "Closed", "FALSE", "Completed"),
        ("Open", "Received", "TRUE", "There are Variance in Receiving - Require to Confirm Receipt Manually in Portal"),
        ("Open", "New", "TRUE", "TruckUnload must be Closed and Receiving must be Closed"),
        ("Closed", "New", "FALSE", "Receiving must be Closed"),
        ("Closed", None, "FALSE", "TruckUnload must be Closed"),
        ("Closed", "closed", "TRUE", ""),
        ("Open", None, "TRUE", ""),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "u string, r string, p string")
    got = [r[0] for r in df.select(replenishment_action("u", "r", "p")).collect()]
    assert got == [c[3] for c in cases]


def test_transfer_action_and_completion_rules(spark):
    # Made-up status spellings, padded and in mixed case as the ops system writes them.
    cases = [
        # order, load, unload, shipped, received -> action, completion
        ("New", " Invalid ", "New", True, True, "TOInvalid", "Invalid"),
        ("Closed", "CLOSED", "Closed", True, False, "", "Receiving yet Done in NAV"),
        ("Closed", "CLOSED", "Closed", True, True, "", "TOCompleted"),
        ("Closed", "closed", "Closed", False, False, "", "TODeleted(NAV)"),
        ("Closed", "Closed", "New", False, False, "TruckUnload need to be Closed", "Pending TruckUnload to Closed"),
        ("new ", "NEW", "New", False, False,
         "TO need to be Closed; TruckUnload need to be Closed; TruckLoad need to be Closed", "TO yet created in NAV"),
        ("Closed", "New", "New", False, False,
         "TruckUnload need to be Closed; TruckLoad need to be Closed", "Ship & Receiving yet Done in NAV"),
        (None, "CANCEL", "Closed", False, True, "", "In Progress or Unknown"),
    ]
    df = spark.createDataFrame(
        [c[:5] for c in cases], "o string, l string, u string, s boolean, r boolean"
    )
    rows = df.select(
        transfer_actions("o", "l", "u"), transfer_completion("o", "l", "u", "s", "r")
    ).collect()
    assert [tuple(r) for r in rows] == [(c[5], c[6]) for c in cases]


def test_times_ignore_the_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00' AS a, TIMESTAMP_NTZ '2025-03-09 04:00:00.5' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Clocks there went from 02:00 to 03:00 on that day.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert tuple(df.select(*duration_parts("a", "b")).first()) == (0, 1, 30)
        texts = df.selectExpr(format_timestamp("a"), format_timestamp("b")).first()
        assert tuple(texts) == ("2025-03-09 02:30:00", "2025-03-09 04:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
