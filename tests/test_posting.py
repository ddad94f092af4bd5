"""Posting reports on small made-up tables and ledger-check laws."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import tables
from crossledger.plans import posting
from crossledger.sources.tables import Tables

D = dt.datetime(2024, 3, 5, 14, 30, 1)


def _log(log_id, log_type, msg, header, detail, status="E"):
    return {"log_id": log_id, "log_type": log_type, "log_status": status, "log_msg": msg,
            "ref_header_id": header, "ref_detail_id": detail, "created_at": D}


def test_unposted_sales_keeps_lowest_failing_line(spark):
    # A made-up sales order with lines 1-3; errors on lines 2 and 3.
    docs = [
        {"doc_id": 100, "doc_kind": "SO", "doc_no": "SO_ST01_20240305_143001", "sales_type": "POS", "doc_at": D,
         "lines": [{"line_id": 1}, {"line_id": 2}, {"line_id": 3}]},
        {"doc_id": 101, "doc_kind": "so", "doc_no": "SO_ST01_20240305_150000", "sales_type": "POS", "doc_at": D,
         "lines": [{"line_id": 4}]},
        {"doc_id": 102, "doc_kind": "SO", "doc_no": "SO_BAD", "sales_type": "POS", "doc_at": D,
         "lines": [{"line_id": 5}]},
    ]
    log = [
        _log(9, "ws_ItemJournal", "line three", 100, 3),
        _log(8, "ws_ItemJournal", "line two", 100, 2),
        _log(7, "ws_ItemJournal ", "line two again", 100, 2),
        _log(6, "ws_ItemJournal", "posted one", 101, 4),
        _log(5, "ws_ItemJournal", "bad number", 102, 5, status="e"),
        _log(4, "ws_ItemJournal", "wrong header", 100, 4),
    ]
    ledger = [
        {"entry_no": 1, "item_no": "I", "location_code": "L", "posting_date": D, "entry_type": 0,
         "document_no": "ST01240305143001", "quantity": 1},
        {"entry_no": 2, "item_no": "I", "location_code": "L", "posting_date": D, "entry_type": 1,
         "document_no": "ST01240305150000", "quantity": 1},
    ]
    t = tables(spark, store_document=docs, integration_log=log, item_ledger=ledger)
    rows = {r.sales_id: r for r in posting.unposted_sales(t, "2024-03-01", "2024-03-31").collect()}
    assert sorted(rows) == [100, 102]
    assert rows[100].log_msg == "line two again" and rows[100].document_no == "ST01240305143001"
    assert rows[100].sold_at == "2024-03-05 14:30:01" and rows[100].posting_status == "Not Posted"
    assert rows[102].document_no is None and rows[102].log_status == "e"
    first = {r.doc_id: r for r in posting.first_failing_sales_line(t).collect()}
    assert (first[100].line_id, first[100].log_id, first[100].failing_lines, first[100].error_rows) == (2, 7, 2, 3)
    with pytest.raises(ValueError):
        posting.unposted_sales(t, "2024-04-01", "2024-03-01")


def test_unposted_returns_match_any_log_type(spark):
    # A made-up return whose line carries a sales-interface error.
    docs = [{"doc_id": 200, "doc_kind": "CR", "doc_no": "CR_ABCD1234_20240305_101500", "doc_at": D, "closed_at": D,
             "lines": [{"line_id": 1, "return_type": "refund ", "created_at": D},
                       {"line_id": 2, "return_type": "Void", "created_at": D}]}]
    log = [_log(1, "ws_ItemJournal", "failed", 200, 1), _log(2, "ws_CA_TODc2Counter", "other", 200, 1),
           _log(3, "ws_ItemJournal", "void line", 200, 2)]
    t = tables(spark, store_document=docs, integration_log=log)
    rows = posting.unposted_returns(t, "2024-03-01", "2024-03-31").collect()
    assert sorted(r.log_id for r in rows) == [1, 2]
    assert {r.document_no for r in rows} == {"ABCD1234240305101500"}
    only = posting.unposted_returns_by_log_type(t, "2024-03-01", "2024-03-31", ["WS_ITEMJOURNAL"]).collect()
    assert [r.log_id for r in only] == [1]
    docs_report = posting.unposted_documents(t, "2024-03-01", "2024-03-31").collect()
    assert [(r.doc_id, r.failing_lines, r.error_rows, r.first_log_msg) for r in docs_report] == [(200, 1, 2, "failed")]


def test_posting_checks_add_up(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    for check, kind in ((posting.sales_posting_check, "so"), (posting.return_posting_check, "cr")):
        flags = check(t)
        total = t["store_document"].where(f"lower(rtrim(doc_kind)) = '{kind}'").count()
        assert flags.count() == total
        assert flags.where("is_posted").count() + flags.where("NOT is_posted").count() == total
        assert flags.where("document_no IS NULL AND is_posted").count() == 0
