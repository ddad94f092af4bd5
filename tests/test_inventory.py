"""Inventory reports on small made-up tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import Window

from conftest import tables
from crossledger.operators.windows import running_sum

ACCOUNT = "CORP\\OPSLINK"


def _shortage_tables(spark):
    # Made-up transfers T1..T7 from L1, one line each, posted on 2024-01-0n.
    items = {1: ("A", 12), 2: ("A", 5), 3: ("B", 7), 4: ("C", 9), 5: ("D", 3), 6: ("D", 4), 7: ("B", 1)}
    transfers = [
        {
            "transfer_no": f"T{n}", "from_code": "L1", "to_code": "C9", "status": 0,
            "posting_date": dt.datetime(2024, 1, n), "ext_doc_no": f"H{n}",
            "ext_doc_no_2": None if n == 7 else f"EX{n}", "created_by_ws": 1,
            "created_by": "corp\\opslink " if n == 3 else ACCOUNT,
            "lines": [{"line_no": 10000, "item_no": item, "outstanding_qty": qty}],
        }
        for n, (item, qty) in items.items()
    ]
    transfers += [
        # Left out: another account, a closed transfer, an excluded external reference.
        {"transfer_no": "U1", "from_code": "L1", "to_code": "C9", "status": 0, "posting_date": dt.datetime(2024, 1, 1),
         "created_by": "CORP\\SOMEONE", "lines": [{"line_no": 10000, "item_no": "B", "outstanding_qty": 50}]},
        {"transfer_no": "U2", "from_code": "L1", "to_code": "C9", "status": 1, "posting_date": dt.datetime(2024, 1, 1),
         "created_by": ACCOUNT, "lines": [{"line_no": 10000, "item_no": "B", "outstanding_qty": 50}]},
        {"transfer_no": "U3", "from_code": "L1", "to_code": "C9", "status": 0, "posting_date": dt.datetime(2024, 1, 1),
         "created_by": ACCOUNT, "ext_doc_no_2": "E_9",
         "lines": [{"line_no": 10000, "item_no": "B", "outstanding_qty": 50}]},
    ]
    ledger = [
        {"entry_no": 1, "item_no": "A", "location_code": "L1", "entry_type": 0, "remaining_qty": 10, "quantity": 10,
         "posting_date": dt.datetime(2023, 1, 1)},
        {"entry_no": 2, "item_no": "C", "location_code": "L1", "entry_type": 4, "remaining_qty": 3, "quantity": 3,
         "posting_date": dt.datetime(2023, 1, 1)},
        {"entry_no": 3, "item_no": "D", "location_code": "L1", "entry_type": 2, "remaining_qty": 2, "quantity": 2,
         "posting_date": dt.datetime(2023, 1, 1)},
        # Not stock: a negative adjustment type, a consumed entry, a NULL remainder, another location.
        {"entry_no": 4, "item_no": "B", "location_code": "L1", "entry_type": 3, "remaining_qty": 9, "quantity": 9,
         "posting_date": dt.datetime(2023, 1, 1)},
        {"entry_no": 5, "item_no": "B", "location_code": "L1", "entry_type": 0, "remaining_qty": 0, "quantity": 5,
         "posting_date": dt.datetime(2023, 1, 1)},
        {"entry_no": 6, "item_no": "B", "location_code": "L1", "entry_type": 0, "remaining_qty": None, "quantity": 5,
         "posting_date": dt.datetime(2023, 1, 1)},
        {"entry_no": 7, "item_no": "B", "location_code": "L2", "entry_type": 0, "remaining_qty": 8, "quantity": 8,
         "posting_date": dt.datetime(2023, 1, 1)},
    ]
    reservations = [
        {"reservation_id": 1, "source_id": "T1", "source_line_no": 10000, "quantity": -4, "positive": 0},
        {"reservation_id": 2, "source_id": "T1", "source_line_no": 10000, "quantity": -6, "positive": 0},
        {"reservation_id": 3, "source_id": "T5", "source_line_no": 10000, "quantity": -3, "positive": 0},
        {"reservation_id": 4, "source_id": "  ", "source_line_no": 10000, "quantity": -3, "positive": 0},
        {"reservation_id": 5, "source_id": None, "source_line_no": 10000, "quantity": -3, "positive": 0},
    ]
    return tables(spark, transfer_doc=transfers, item_ledger=ledger, reservation=reservations)


def test_chunked_running_sum_equals_plain_window(spark):
    rnd = random.Random(7)
    rows = [
        (rnd.choice(["hot", "hot", "hot", "a", "b"]), rnd.choice(["L1", "L2"]), rnd.randrange(20), i, rnd.randrange(-9, 10))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "item string, loc string, day int, seq int, v int").repartition(5)
    plain = running_sum(df, "v", ["item", "loc"], ["day", "seq"], "run")
    chunked = running_sum(df.repartition("item", "loc", "day"), "v", ["item", "loc"], ["day", "seq"], "run",
                          chunk_by=["day"], totals_from=df)
    assert sorted(plain.collect()) == sorted(chunked.collect())
    w = Window.partitionBy("item", "loc").orderBy("day", "seq")
    expected = df.withColumn("run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(expected.collect()) == sorted(chunked.collect())
