"""Document numbers and durations on generated input with known results."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from crossledger.functions.documents import return_document_no, sales_document_no


# Made-up document numbers are put together from known parts, so the ledger's number is known too.
store = st.text("ABCXYZ0123456789", min_size=1, max_size=6)
day = st.sampled_from(["240131", "250601", "991231"])
clock = st.text("0123456789", min_size=6, max_size=6)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(store, day, clock), min_size=20, max_size=100))
def test_document_numbers_drop_prefix_separators_and_century(spark, parts):
    rows = [(f"SO_{s}_20{d}_{c}", f"{s}{d}{c}", f"CR_{s[:1] * 8}_20{d}_{c}", f"{s[:1] * 8}{d}{c}") for s, d, c in parts]
    df = spark.createDataFrame(rows, "so string, so_ledger string, cr string, cr_ledger string")
    got = df.select("*", sales_document_no("so").alias("s"), return_document_no("cr").alias("r")).collect()
    assert [(r.s, r.r) for r in got] == [(r.so_ledger, r.cr_ledger) for r in got]


def test_odd_document_numbers(spark):
    # Made-up malformed numbers; the ledger's forms are worked out by hand.
    sales = {"SO_A_B": None, "SO_A_B_C_D": None, "so_A_2024_1": None, "SO_A_24_1": "A241", "SO___": "", None: None}
    returns = {"CR_": None, "XCR_1_2": "12", "CR_9_CR_AB_1": "AB1", "CR_12345678_2": "123456782", "cr_1": None, None: None}
    for numbers, derive in ((sales, sales_document_no), (returns, return_document_no)):
        df = spark.createDataFrame([(n, e) for n, e in numbers.items()], "n string, expected string")
        for row in df.select("*", derive("n").alias("got")).collect():
            assert row.got == row.expected, row.n


def expected_parts(start, end):
    if start is None or end is None:
        return (None, None, None)
    delta = end - start
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    day, hour, minute = 86_400_000_000, 3_600_000_000, 60_000_000
    return (micros // day, (micros % day) // hour, (micros % hour) // minute)


moments = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 12, 31)),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=50, max_size=200))
def test_duration_parts_floor_like_integer_division(spark, pairs):
    from crossledger.functions.time import duration_parts

    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a timestamp_ntz, b timestamp_ntz")
    days, hours, minutes = duration_parts("a", "b")
    for row in df.select("i", days.alias("d"), hours.alias("h"), minutes.alias("m")).collect():
        a, b = pairs[row.i]
        assert (row.d, row.h, row.m) == expected_parts(a, b), (a, b)
