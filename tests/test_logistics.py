"""Logistics reports on small made-up tables, and the percentile tolerance."""

from __future__ import annotations

import datetime as dt
import math

from conftest import tables
from crossledger.plans import logistics
from crossledger.sources.tables import Tables

D = dt.datetime(2024, 3, 1)


def _replen(key, details_status="Shipped Complete"):
    return {"replen_id": 1, "replen_no": "R1", "counter_code": "CT01", "replen_status": "WMSShipped",
            "created_at": D, "modified_at": D, "details": [{"wms_order_key": key, "wms_status": details_status}]}


def test_replenishment_status_pairs_receipt_details_and_postings(spark):
    replen = [_replen("0000111"), {**_replen("0000222"), "replen_id": 2, "replen_no": "R2"}]
    loads = [
        {"truck_load_id": 1, "to_no": "0000111", "counter_code": "DC01", "source_from": "orp", "load_status": "CLOSED",
         "created_at": D, "unload_closed_at": D},
        {"truck_load_id": 2, "to_no": "0000222 ", "counter_code": "DC01", "source_from": "orp", "load_status": "CLOSED",
         "created_at": D, "unload_closed_at": D},
    ]
    receipts = [
        {"receipt_id": 1, "receipt_no": "0000111", "wms_order_no": "0000111", "receipt_status": "New",
         "counter_code": "CT01", "ship_from_code": "DC01",
         "details": [{"receipt_line_id": i, "receive_closed_at": None} for i in (1, 2, 3)]},
        {"receipt_id": 2, "receipt_no": "0000222", "wms_order_no": "0000222", "receipt_status": "Closed",
         "counter_code": "CT01", "ship_from_code": "DC01", "closed_at": D, "details": []},
    ]
    posted = [{"posted_no": f"P{i}", "doc_kind": "receipt", "transfer_no": f"TR{i}", "ext_doc_no": "0000111",
               "posting_date": D} for i in (1, 2)]
    t = tables(spark, replen_order=replen, truck_load=loads, goods_receipt=receipts, posted_transfer=posted)
    rows = logistics.replenishment_status(t, "2024-03-01", "2024-03-01").collect()
    first = [r for r in rows if r.wms_order_key == "0000111"]
    assert len(first) == 6 and {r.action for r in first} == {"Receiving must be Closed"}
    assert {r.posted_receipt for r in first} == {"TRUE"}
    second = [r for r in rows if r.wms_order_key == "0000222"]
    assert [(r.action, r.receipt_status, r.posted_receipt) for r in second] == [
        ("TruckUnload must be Closed", None, "FALSE")]
    summary = {r.action: r.rows for r in logistics.replenishment_action_summary(t, "2024-03-01", "2024-03-01").collect()}
    assert summary == {"Receiving must be Closed": 6, "TruckUnload must be Closed": 1}


def test_delivery_delays_measure_each_leg(spark):
    loads = [{"truck_load_id": 1, "to_no": "0000111", "counter_code": "DC01", "source_from": "ORP ",
              "load_status": "CLOSED", "created_at": D, "load_closed_at": dt.datetime(2024, 3, 2),
              "unload_closed_at": dt.datetime(2024, 3, 1, 23, 30)}]
    receipts = [{"receipt_id": 9, "receipt_no": "0000111", "wms_order_no": "0000111", "receipt_status": "Closed",
                 "counter_code": "CT01", "ship_from_code": "DC01", "closed_at": dt.datetime(2024, 3, 3, 2, 3, 59)}]
    t = tables(spark, truck_load=loads, goods_receipt=receipts)
    (row,) = logistics.delivery_delays(t, "2024-03-01", "2024-03-02").collect()
    assert (row.unload_days, row.unload_hours, row.unload_minutes) == (-1, 23, 30)
    assert (row.receipt_days, row.receipt_hours, row.receipt_minutes) == (1, 2, 33)
    assert (row.counter_code, row.unload_status, row.receipt_status) == ("CT01", "Closed", "Closed")


def test_percentiles_within_rank_tolerance(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    start, end = "1900-01-01", "9999-12-31"
    delays = logistics.delivery_delays(t, start, end).where("unload_days IS NOT NULL")
    values = {}
    for r in delays.selectExpr(
        "counter_code", "CAST(unload_days AS BIGINT) * 1440 + unload_hours * 60 + unload_minutes AS u"
    ).collect():
        values.setdefault(r.counter_code, []).append(r.u)
    got = logistics.delivery_delay_percentiles(t, start, end).collect()
    assert len(got) == len(values)
    for r in got:
        sample = sorted(values[r.counter_code])
        n = len(sample)
        assert r.loads == n
        slack = max(1, int(0.01 * n))
        for p, value in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(sample) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack
