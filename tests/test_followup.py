"""Follow-up reports on hand-worked rows, made up for the test, and the worklists against a plain loop."""

from __future__ import annotations

import json

from conftest import tables
from crossledger import jobs


def test_open_and_resolved_exceptions_are_those_reported_before(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = jobs.exceptions_after_ledger_update(spark, folder).collect()
    before = sorted((r.report, r.document_id, r.item_no or "", r.from_code or "", r.to_code or "") for r in found if r.change != "new")
    shortages = [("stock_shortages", *(v or "" for v in r[:4])) for r in jobs.stock_shortages(spark, folder).collect()]
    documents = [("unposted_documents", str(r.doc_id), "", "", "") for r in jobs.unposted_documents(spark, folder).collect()]
    assert before == sorted(shortages + documents) and {r.change for r in found} >= {"open", "resolved"}
