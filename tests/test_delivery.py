"""Deliveries, flat sources, the posting backlog and the streamed stock, on made-up and given tables."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import normalize_rows
from conftest import table, tables
from crossledger import jobs
from crossledger.plans import delivery, posting
from crossledger.plans.overview import exception_reports
from crossledger.sources.flat import DOCUMENT_LINES, POSITION, nest_lines
from crossledger.sources.tables import Tables
from crossledger.streaming import stock


def rows_of(df):
    return normalize_rows(df.collect())


# --- posting backlog


def test_backlog_counts_every_day_between_failure_and_posting(spark):
    def doc(i, kind, number, return_type=None):
        return {"doc_id": i, "doc_kind": kind, "doc_no": number, "lines": [{"line_id": i, "return_type": return_type}]}

    def error(i, day, kind="ws_ItemJournal", status="E"):
        return {"log_id": day * 10 + i, "log_type": kind, "log_status": status, "ref_header_id": i, "ref_detail_id": i, "created_at": dt.datetime(2025, 3, day, 23)}

    documents = [
        doc(1, "SO", "SO_1_20250301_1"), doc(2, "so ", "SO_2_20250301_1"), doc(3, "CR", "CR_3", "Refund"),
        doc(4, "CR", "CR_4", "Void"), doc(5, "SO", "SO_5_20250301_1"), doc(6, "SO", "bad"),
    ]
    log = [
        error(1, 2), error(1, 4), error(2, 2), error(3, 5, "anything", "e "), error(4, 2),
        error(5, 3), error(6, 2, "another"), error(6, 8),
    ]
    ledger = [
        {"entry_no": i, "entry_type": kind, "document_no": number, "posting_date": dt.datetime(2025, 3, day)}
        for i, (kind, number, day) in enumerate([(1, "12503011", 6), (1, "12503011", 4), (0, "22503011", 3), (1, "52503011", 3), (1, "3 ", 6)])
    ]
    t = tables(spark, store_document=documents, integration_log=log, item_ledger=ledger)
    found = [(r.day.day, r.opened, r.cleared, r.open_documents) for r in posting.posting_backlog_by_day(t).orderBy("day").collect()]
    assert found == [(2, 2, 0, 2), (3, 0, 0, 2), (4, 0, 1, 1), (5, 1, 0, 2), (6, 0, 0, 2), (7, 0, 0, 2), (8, 1, 0, 3)]
    assert posting.posting_backlog_by_day(tables(spark)).count() == 0


# --- flat sources


def test_lines_return_in_order_with_repeats(spark):
    header = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "count_id long, counter_code string")
    for name in ("count_name string", "count_type string", "confirmed_at timestamp_ntz"):
        header = header.selectExpr("*", f"CAST(NULL AS {name.split()[1]}) AS {name.split()[0]}")
    lines = [(1, 3, "x", 1), (1, 1, "x", 9), (1, 2, None, 1), (1, 4, "x", 1), (2, 1, "y", 1), (9, 1, "z", 1)]
    lines = spark.createDataFrame(lines, f"count_id long, {POSITION} int, sku string, n int").selectExpr(
        "count_id", POSITION, "sku", "CAST(NULL AS string) AS location", "CAST(n AS decimal(18,5)) AS qty_counted",
        "CAST(NULL AS decimal(18,5)) AS system_qty", "CAST(NULL AS decimal(18,5)) AS qty_adjusted",
    )
    rows = {r.count_id: [(x.sku, x.qty_counted) for x in r.lines] for r in nest_lines(header, lines, "stock_count").collect()}
    assert rows == {1: [("x", 9), (None, 1), ("x", 1), ("x", 1)], 2: [("y", 1)], 3: []}


@pytest.fixture(scope="module")
def flat(data_dir, tmp_path_factory):
    """The given document tables split into headers and lines, by a way of its own."""
    folder = tmp_path_factory.mktemp("flat")
    for name, (into, _) in DOCUMENT_LINES.items():
        rows = pq.read_table(data_dir / "odd" / f"{name}.parquet")
        key, schema = rows.schema.names[0], rows.schema.field(into).type.value_type
        keep = rows[key].to_pylist()
        first = [i for i, k in enumerate(keep) if k is not None and keep.index(k) == i]  # headers have a primary key
        rows = rows.take(first)
        found = [
            {key: k, POSITION: i, **line}
            for k, lines in zip(rows[key].to_pylist(), rows[into].to_pylist(), strict=True) for i, line in enumerate(lines or [], 1)
        ]
        line_schema = pa.schema([(key, rows.schema.field(key).type), (POSITION, pa.int32()), *[(f.name, f.type) for f in schema]])
        pq.write_table(rows, folder / f"{name}.parquet")
        pq.write_table(rows.drop([into]), folder / f"{name}_header.parquet")
        pq.write_table(pa.Table.from_pylist(found[::-1], line_schema), folder / f"{name}_line.parquet")
    return str(folder)


def rows_of_overview(df):
    return sorted((r.source, r.document_id, r.line_count, tuple(map(str, r.line_keys))) for r in df.collect())


# --- delivery


def test_delivered_files_hold_the_reports_in_order(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    manifest = {r.report: r for r in delivery.report_delivery(spark, t, f"{scratch}/out", "2025-12-31").collect()}
    assert set(manifest) == set(exception_reports(t, None, None))
    assert manifest["unposted_sales"].start_date == dt.date(2025, 9, 30)
    for name, row in manifest.items():
        report = exception_reports(t, row.start_date, row.end_date)[name]()
        assert row.end_date == dt.date(2025, 12, 31)
        found = []
        for part in sorted(Path(scratch, "out", name).glob("part-*.csv")):
            with part.open(encoding="utf-8", newline="") as f:
                header, *rows = csv.reader(f)
            assert header == report.columns
            found += rows
        text = report.selectExpr(*[f"coalesce(CAST({c} AS STRING), '')" for c in report.columns]).collect()
        assert sorted(map(tuple, found)) == sorted(map(tuple, text)), name
        assert row.row_count == len(found)
        order = delivery.REPORT_ORDER.get(name, [])
        keys = [tuple(r[report.columns.index(c.lstrip("-"))] for c in order) for r in found]
        if order and order[0].startswith("-"):
            assert keys == sorted(keys, reverse=True), name
        elif name != "unposted_sales":
            assert keys == sorted(keys), name
        else:
            assert [int(k[0]) for k in keys] == sorted(int(k[0]) for k in keys)


def test_csv_keeps_commas_quotes_and_line_breaks(spark, scratch):
    from crossledger.sources.sinks import sink_csv

    # Made-up messages with everything that CSV treats specially.
    messages = ['a "b", c', "two\nlines", "carriage\r\nreturn", "\r", " padded ", "\\", '"', ",", "", None, "#x", '\\"', "tab\t"]
    df = spark.createDataFrame([(i, m, "end") for i, m in enumerate(messages)], "id int, msg string, last string")
    assert sink_csv(df, f"{scratch}/csv") == len(messages)
    found = {}
    for part in Path(scratch, "csv").glob("part-*.csv"):
        with part.open(encoding="utf-8", newline="") as f:
            found |= {int(r["id"]): (r["msg"], r["last"]) for r in csv.DictReader(f)}
    assert found == {i: (m or "", "end") for i, m in enumerate(messages)}


# --- streamed stock


def entry(number, item, place, kind, left):
    return {"entry_no": number, "item_no": item, "location_code": place, "entry_type": kind, "remaining_qty": left, "quantity": 1}


def test_streamed_stock_takes_back_corrected_entries(spark, scratch, monkeypatch):
    monkeypatch.setattr(stock, "MERGE_EVERY", 2)
    ledger = [entry(1, "A", "L", 0, 5), entry(2, "A", "L", 1, 2), entry(3, "B", "L", 0, 4), entry(4, "C", "L", 3, 9), entry(5, "D", "L", 2, 1)]
    t = tables(spark, item_ledger=ledger)
    incoming, path = Path(scratch, "incoming"), f"{scratch}/stock"
    incoming.mkdir()

    def arrive(name, *rows):
        part = table(spark, "ledger_delta", list(rows)).toArrow()
        pq.write_table(part, incoming / f"{name}.parquet")
        return run()

    def run():
        stock.maintain_stock(t, str(incoming), path, f"{scratch}/checkpoint")
        return {(r.item_no, r.location_code): int(r.remaining_qty) for r in stock.read_stock(spark, path).collect()}

    start = {("A", "L"): 7, ("B", "L"): 4, ("D", "L"): 1}
    assert run() == start
    # B is used up, one entry of A moves to another place, D's remainder is unknown, E is new.
    first = [entry(3, "B", "L", 0, 0), entry(2, "A", "M", 1, 2), entry(5, "D", "L", 2, None), entry(9, "E", "L", 4, 8)]
    then = {("A", "L"): 5, ("A", "M"): 2, ("E", "L"): 8}
    assert arrive("a", *first) == then
    assert arrive("b", *first) == then  # the same entries sent again
    assert run() == then  # a restart without news
    assert arrive("c", entry(9, "E", "L", 4, 3), entry(3, "B", "L", 0, 1)) == {("A", "L"): 5, ("A", "M"): 2, ("E", "L"): 3, ("B", "L"): 1}


def test_jobs_run_over_a_folder(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert jobs.report_delivery(spark, folder).count() == 13
    assert jobs.stock_on_ledger_arrival(spark, folder).count() > 0
