"""Integration reports on small made-up tables worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import tables
from crossledger.plans import integration

D = dt.datetime(2024, 3, 1)


def _log(log_id, log_type, msg, **kw):
    return {"log_id": log_id, "log_type": log_type, "log_status": kw.pop("status", "E"), "log_msg": msg,
            "created_at": D, **kw}


def test_create_errors_keep_newest_version_then_filter(spark):
    # Made-up replenishment with two header versions of one WMS key.
    replen = [
        {"replen_id": 1, "replen_no": "R1", "counter_code": "CT01", "replen_status": "WMSShipped",
         "created_at": dt.datetime(2024, 3, 1), "details": [
             {"wms_order_key": "0000123", "wms_status": "Shipped Complete", "erp_transfer_no": None}]},
        {"replen_id": 2, "replen_no": "R1", "counter_code": "CT01", "replen_status": "wmsshipped ",
         "created_at": dt.datetime(2024, 3, 2), "details": [
             {"wms_order_key": "0000123", "wms_status": "Shipped Complete", "erp_transfer_no": "TR1"}]},
        {"replen_id": 3, "replen_no": "R2", "counter_code": "CT02", "replen_status": "WMSShipped",
         "created_at": dt.datetime(2024, 3, 2), "details": [
             {"wms_order_key": "0000456", "wms_status": "Shipped Complete", "erp_transfer_no": " "}]},
    ]
    log = [
        _log(1, "ws_CA_TODc2Counter", "first try", wms_order_key="0000123"),
        _log(2, "ws_CA_TODc2Counter", "retry", wms_order_key="0000123 "),
        _log(3, "ws_CA_TODc2Counter", None, wms_order_key="0000456"),
        _log(4, "ws_CA_TODc2Counter", "no stock", wms_order_key="0000456", status="e"),
        _log(5, "ws_CA_TODc2Counter", "fine", wms_order_key="0000456", status="S"),
    ]
    t = tables(spark, replen_order=replen, integration_log=log)
    rows = {r.wms_order_key: r for r in integration.replenishment_create_errors(t, "2024-03-01", "2024-03-31").collect()}
    assert rows["0000123"].replen_no == "R1" and rows["0000123"].creation_status == "OK"
    assert rows["0000123"].error_msg == "retry" and rows["0000123"].erp_transfer_no == "TR1"
    assert rows["0000456"].creation_status == "Not OK" and rows["0000456"].error_msg == "no stock"
    missing = integration.replenishment_missing_transfer(t, "2024-03-01", "2024-03-31").collect()
    assert [r.wms_order_key for r in missing] == ["0000456"]


def test_transfer_create_errors_pair_every_error(spark):
    loads = [
        {"truck_load_id": 10, "to_no": "TO1", "counter_code": "CT01", "source_from": "TO ", "load_status": "closed",
         "erp_transfer_no": " ", "created_at": D},
        {"truck_load_id": 11, "to_no": "TO2", "counter_code": "CT01", "source_from": "TO", "load_status": "CLOSED",
         "erp_transfer_no": None, "created_at": D},
        {"truck_load_id": 12, "to_no": "TO3", "counter_code": "CT01", "source_from": "TO", "load_status": "CLOSED",
         "erp_transfer_no": "TR9", "created_at": D},
    ]
    log = [_log(i, "ws_CA_TOCounter2DC", f"dc{i}", ref_header_id=10) for i in (1, 2)]
    log += [_log(i, "ws_CA_TOCount2Count", None if i == 3 else f"ct{i}", ref_header_id=10) for i in (3, 4, 5)]
    orders = [{"to_no": "to1", "ship_to_code": "CT05", "cross_dock": "N", "purpose_code": "P"}]
    t = tables(spark, truck_load=loads, integration_log=log, transfer_order=orders)
    rows = integration.transfer_create_errors(t, "2024-03-01", "2024-03-01").collect()
    first = [r for r in rows if r.to_no == "TO1"]
    assert len(first) == 6
    assert {r.counter_error_msg for r in first} == {"", "ct4", "ct5"}
    assert all(r.ship_to_code == "CT05" and r.creation_status == "Failed" for r in first)
    second = [r for r in rows if r.to_no == "TO2"]
    assert [(r.dc_error_msg, r.counter_error_msg, r.ship_to_code) for r in second] == [("", "", None)]


def test_replenishment_posting_errors_normalize_keys(spark):
    replen = [{"replen_id": 1, "replen_no": "R1", "counter_code": "CT01", "replen_status": "x", "created_at": D,
               "details": [{"wms_order_key": " AB1 ", "wms_status": "shipped complete"}]}]
    loads = [{"truck_load_id": 7, "to_no": "ab1", "counter_code": "DC01", "source_from": "ORP", "load_status": "CLOSED",
              "created_at": D, "unload_closed_at": D}]
    log = [_log(1, "ws_CA_PostTO-TO(PostShip)", "ship failed", wms_order_key="AB1"),
           _log(2, "ws_CA_PostTO-TO(PostShip)", "ship failed", wms_order_key="ab1"),
           _log(3, "ws_CA_PostTO-ORP(PostReceipt)", "no receipt", wms_order_key="ab1 ")]
    posted = [{"posted_no": "P1", "doc_kind": "receipt", "transfer_no": "TR1", "ext_doc_no": "AB1",
               "posting_date": dt.datetime(2024, 4, 2)}]
    t = tables(spark, replen_order=replen, truck_load=loads, integration_log=log, posted_transfer=posted)
    rows = integration.replenishment_posting_errors(t, "2024-03-01", "2024-03-31").collect()
    assert [(r.wms_order_key, r.ship_error_msg, r.receipt_error_msg, r.is_posted_receipt) for r in rows] == [
        ("ab1", "ship failed", "no receipt", False)]
    rows = integration.replenishment_posting_errors(t, "2024-03-01", "2024-04-30").collect()
    assert [r.is_posted_receipt for r in rows] == [True]


def _posting_tables(spark, host="H1", ext="h1 "):
    transfers = [{"transfer_no": "TR1", "from_code": "CT01", "to_code": "DC01", "status": 1, "posting_date": D,
                  "ext_doc_no": ext, "created_by": "x", "lines": []}]
    loads = [{"truck_load_id": 7, "to_no": "TO1", "host_header_no": host, "counter_code": "CT01", "source_from": "TO",
              "load_status": "CLOSED", "created_at": D, "unload_closed_at": D}]
    log = [_log(1, "ws_CA_PostTO-TO(PostShip)", "both keys", wms_order_key="to1", ref_header_id=7)]
    posted = [{"posted_no": "S1", "doc_kind": "shipment", "transfer_no": "TR1", "ext_doc_no": ext, "posting_date": D}]
    return tables(spark, transfer_doc=transfers, truck_load=loads, integration_log=log, posted_transfer=posted)


def test_transfer_posting_errors_one_pair_per_log_row(spark):
    t = _posting_tables(spark)
    rows = integration.transfer_posting_errors(t, "2024-03-01", "2024-03-31").collect()
    assert [(r.ext_doc_no, r.host_header_no, r.status, r.ship_error_msg, r.receipt_error_msg, r.is_posted_shipment,
             r.is_posted_receipt, r.is_fully_posted) for r in rows] == [
        ("H1", "H1", "Released", "both keys", None, True, False, False)]
    pairs = integration.transfer_errors_any_key(t).collect()
    assert [(r.truck_load_id, r.log_id, r.matched_by) for r in pairs] == [(7, 1, "both")]


def test_missing_external_numbers_match_only_on_request(spark):
    t = _posting_tables(spark, host=None, ext=None)
    assert integration.transfer_posting_errors(t, "2024-03-01", "2024-03-31").count() == 0
    rows = integration.transfer_posting_errors(t, "2024-03-01", "2024-03-31", match_nulls=True).collect()
    assert [(r.ext_doc_no, r.is_posted_shipment) for r in rows] == [(None, True)]


def test_any_key_pairs_equal_direct_or_join(spark, data_dir):
    from crossledger.functions.text import code_in, code_is, fold
    from crossledger.sources.tables import Tables

    t = Tables(spark, str(data_dir / "sf0.01"))
    loads = t["truck_load"].where(code_is("source_from", "TO")).alias("l")
    errors = t["integration_log"].where(
        code_is("log_status", "E") & code_in("log_type", ["ws_CA_PostTO-TO(PostShip)", "ws_CA_PostTO-TO(PostReceipt)"])
    ).alias("e")
    direct = loads.join(
        errors, (fold("l.to_no") == fold("e.wms_order_key")) | (loads["truck_load_id"] == errors["ref_header_id"])
    ).select("l.truck_load_id", "e.log_id").distinct()
    ours = integration.transfer_errors_any_key(t).select("truck_load_id", "log_id")
    assert sorted(direct.collect()) == sorted(ours.collect())


def test_posting_flags_never_multiply_transfers(spark, data_dir):
    from crossledger.sources.tables import Tables

    t = Tables(spark, str(data_dir / "sf0.01"))
    flags = integration.transfer_posting_flags(t)
    assert flags.count() == t["transfer_doc"].count()
    receipts = integration.replenishment_receipt_match(t)
    with_receipts = receipts.where("posted_receipts > 0").count()
    assert with_receipts + receipts.where("posted_receipts = 0").count() == receipts.count()


def test_error_trend_counts_retried_documents_once(spark):
    day = dt.datetime(2024, 3, 1, 8)
    log = [
        {**_log(1, "ws_CA_TODc2Counter", "a", wms_order_key="0000123"), "created_at": day},
        {**_log(2, "WS_CA_TODC2COUNTER ", "a again", wms_order_key=" 0000123"), "created_at": day},
        {**_log(3, "ws_CA_TODc2Counter", "b", wms_order_key="0000456"), "created_at": day},
        {**_log(4, "ws_CA_TODc2Counter", "c", ref_header_id=77), "created_at": day},
        {**_log(5, "ws_CA_TODc2Counter", "no key"), "created_at": day},
        {**_log(6, "ws_CA_TODc2Counter", "fine", wms_order_key="0000789", status="S"), "created_at": day},
        {**_log(7, "ws_ItemJournal", "next day", ref_header_id=5), "created_at": day + dt.timedelta(days=1)},
    ]
    t = tables(spark, integration_log=log)
    rows = integration.integration_error_trend(t, "2024-03-01", "2024-03-31").collect()
    got = sorted((r.log_type, r.error_day.isoformat(), r.error_rows, r.documents) for r in rows)
    assert got == [("ws_ca_todc2counter", "2024-03-01", 5, 3), ("ws_itemjournal", "2024-03-02", 1, 1)]
