"""Stored snapshots, streaming refresh jobs and file exports."""

from __future__ import annotations

import datetime as dt
import glob
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from compare import diff_rows, normalize_rows
from crossledger import jobs
from crossledger.plans import logistics, posting, serving
from crossledger.sources.sinks import CSV_OPTIONS, report_snapshot, sink_csv, sink_report
from crossledger.sources.tables import Tables
from crossledger.streaming import refresh

START, END = "1900-01-01", "9999-12-31"


def rows_of(df):
    return normalize_rows(df.collect())


def test_snapshot_reused_until_ttl_or_refresh(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    path = f"{scratch}/status"
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    built = serving.replenishment_status_snapshot(t, path, "2025-01-01", "2025-12-31", now=t0)
    expected = rows_of(logistics.replenishment_status(t, "2025-01-01", "2025-12-31"))
    assert rows_of(built) == expected

    # A build function that would fail shows that a young snapshot is served as stored.
    def broken():
        raise AssertionError("rebuilt although the snapshot was fresh")

    served = report_snapshot(spark, broken, path, {"start": dt.date(2025, 1, 1), "end": dt.date(2025, 12, 31)},
                             now=t0 + dt.timedelta(minutes=30))
    assert rows_of(served) == expected

    other = serving.replenishment_status_snapshot(t, path, "2025-06-01", "2025-06-30", now=t0)
    other_rows = rows_of(other)
    assert other_rows == rows_of(logistics.replenishment_status(t, "2025-06-01", "2025-06-30"))

    # Past the TTL (or on request) the set is rebuilt; here with an empty result, which
    # must still replace the stored rows of that set and leave the other set alone.
    empty = spark.createDataFrame([], built.schema)
    stale = report_snapshot(spark, lambda: empty, path, {"start": dt.date(2025, 1, 1), "end": dt.date(2025, 12, 31)},
                            now=t0 + dt.timedelta(hours=2))
    assert stale.count() == 0
    refreshed = report_snapshot(spark, lambda: empty, path, {"start": dt.date(2025, 6, 1), "end": dt.date(2025, 6, 30)},
                                refresh=True, now=t0 + dt.timedelta(minutes=1))
    assert refreshed.count() == 0
    again = serving.replenishment_status_snapshot(t, path, "2025-01-01", "2025-12-31", refresh=True,
                                                  now=t0 + dt.timedelta(hours=3))
    assert rows_of(again) == expected


def _split_log(data_dir: Path, folder: Path, parts: int) -> list[Path]:
    """Cut the sf0.01 log into files that arrive one by one, latest ids first."""
    log = pq.read_table(data_dir / "sf0.01" / "integration_log.parquet")
    log = log.sort_by([("log_id", "descending")])
    size = -(-log.num_rows // parts)
    chunks = []
    for i in range(parts):
        chunk = folder / f"part-{i:03d}.parquet"
        pq.write_table(log.slice(i * size, size), chunk)
        chunks.append(chunk)
    return chunks


def _arrive(chunks, incoming: Path, upto: int):
    for chunk in chunks[:upto]:
        target = incoming / chunk.name
        if not target.exists():
            target.write_bytes(chunk.read_bytes())


def test_unposted_sales_stream_equals_batch_with_late_rows_and_restart(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    staged, incoming = Path(scratch) / "staged", Path(scratch) / "incoming"
    staged.mkdir()
    incoming.mkdir()
    chunks = _split_log(data_dir, staged, 4)
    state, checkpoint = f"{scratch}/state", f"{scratch}/checkpoint"
    for upto in (1, 3):
        _arrive(chunks, incoming, upto)
        refresh.maintain_unposted_sales(t, str(incoming), START, END, state, checkpoint)
    # A restart with nothing new changes nothing; then the last rows arrive.
    before = rows_of(refresh.read_unposted_sales(t, state))
    refresh.maintain_unposted_sales(t, str(incoming), START, END, state, checkpoint)
    assert rows_of(refresh.read_unposted_sales(t, state)) == before
    _arrive(chunks, incoming, 4)
    refresh.maintain_unposted_sales(t, str(incoming), START, END, state, checkpoint)
    stored = refresh.read_unposted_sales(t, state).collect()
    expected = posting.unposted_sales(t, START, END).collect()
    assert not diff_rows(stored, expected), diff_rows(stored, expected)


def test_unposted_sales_stream_finds_late_orders_and_drops_posted_ones(spark, data_dir, scratch):
    source = data_dir / "sf0.01"
    folder = Path(scratch) / "tables"
    for name in ("store_document", "item_ledger"):
        (folder / f"{name}.parquet").mkdir(parents=True)
    documents, ledger = (pq.read_table(source / f"{n}.parquet") for n in ("store_document", "item_ledger"))
    half = documents.num_rows // 2
    pq.write_table(documents.slice(0, half), folder / "store_document.parquet" / "a.parquet")
    pq.write_table(ledger.slice(0, ledger.num_rows // 2), folder / "item_ledger.parquet" / "a.parquet")
    t = Tables(spark, str(folder))
    log = str(source / "integration_log.parque[t]")
    state, checkpoint = f"{scratch}/state", f"{scratch}/checkpoint"
    refresh.maintain_unposted_sales(t, log, START, END, state, checkpoint)
    early = refresh.read_unposted_sales(t, state).count()
    # The log is through; now the other orders and postings arrive, and the stream restarts.
    pq.write_table(documents.slice(half), folder / "store_document.parquet" / "b.parquet")
    pq.write_table(ledger.slice(ledger.num_rows // 2), folder / "item_ledger.parquet" / "b.parquet")
    refresh.maintain_unposted_sales(t, log, START, END, state, checkpoint)
    stored = refresh.read_unposted_sales(t, state).collect()
    expected = posting.unposted_sales(Tables(spark, str(source)), START, END).collect()
    assert not diff_rows(stored, expected), diff_rows(stored, expected)
    assert early and len(stored) != early


def test_status_refresh_reads_files_added_while_it_runs(spark, data_dir, scratch):
    source, folder = data_dir / "sf0.01", Path(scratch) / "tables"
    for name in ("replen_order", "truck_load", "goods_receipt", "posted_transfer"):
        (folder / f"{name}.parquet").mkdir(parents=True)
        rows = pq.read_table(source / f"{name}.parquet")
        pq.write_table(rows.slice(0, rows.num_rows // 2), folder / f"{name}.parquet" / "a.parquet")
    staged, incoming = Path(scratch) / "staged", Path(scratch) / "incoming"
    staged.mkdir()
    incoming.mkdir()
    chunks = _split_log(data_dir, staged, 2)
    t, snapshot = Tables(spark, str(folder)), f"{scratch}/snapshot"
    _arrive(chunks, incoming, 1)
    query = refresh.refresh_replenishment_status(
        t, str(incoming), START, END, snapshot, f"{scratch}/checkpoint", available_now=False
    )
    try:
        query.processAllAvailable()
        before = refresh.read_refreshed(spark, snapshot).count()
        for name in ("replen_order", "truck_load", "goods_receipt", "posted_transfer"):
            rows = pq.read_table(source / f"{name}.parquet")
            pq.write_table(rows.slice(rows.num_rows // 2), folder / f"{name}.parquet" / "b.parquet")
        _arrive(chunks, incoming, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    stored = refresh.read_refreshed(spark, snapshot).collect()
    assert not diff_rows(stored, logistics.replenishment_status(Tables(spark, str(source)), START, END).collect())
    assert before < len(stored)


def test_status_refresh_rebuilds_on_arrival(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    staged, incoming = Path(scratch) / "staged", Path(scratch) / "incoming"
    staged.mkdir()
    incoming.mkdir()
    chunks = _split_log(data_dir, staged, 2)
    snapshot, checkpoint = f"{scratch}/snapshot", f"{scratch}/checkpoint"
    for upto in (1, 2, 2):
        _arrive(chunks, incoming, upto)
        refresh.refresh_replenishment_status(t, str(incoming), START, END, snapshot, checkpoint)
    stored = refresh.read_refreshed(spark, snapshot).collect()
    assert not diff_rows(stored, logistics.replenishment_status(t, START, END).collect())


def test_csv_export_keeps_padding_and_quotes(spark, scratch):
    # Made-up report rows with quotes, padding and a NULL.
    df = spark.createDataFrame([("a \"quoted\" msg", "  padded "), (None, "")], "msg string, code string")
    sink_csv(df.coalesce(1), f"{scratch}/csv")
    (part,) = glob.glob(f"{scratch}/csv/part-*.csv")
    text = Path(part).read_text(encoding="utf-8")
    assert text.splitlines() == ['msg,code', '"a ""quoted"" msg",  padded ', ',']
    back = spark.read.options(**CSV_OPTIONS).csv(f"{scratch}/csv")
    assert back.collect()[0].code == "  padded "


def test_published_report_round_trips(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.001"))
    report = logistics.load_durations(t)
    path = sink_report(report, scratch, "load_durations", "2025-01-01_2025-12-31", partition_by=["unload_status"])
    back = spark.read.parquet(path).select(*report.columns)
    assert rows_of(back) == rows_of(report)


def test_command_line_exports_a_report(spark, data_dir, scratch):
    tables_dir = str(data_dir / "sf0.001")
    jobs.main(["delivery_delays", "--tables", tables_dir, "--out", scratch, "--start", "2025-01-01",
               "--end", "2025-12-31"])
    exported = spark.read.parquet(f"{scratch}/delivery_delays/2025-01-01_2025-12-31")
    expected = jobs.delivery_delays(spark, tables_dir, start="2025-01-01", end="2025-12-31")
    assert rows_of(exported.select(*expected.columns)) == rows_of(expected)
    jobs.main(["load_durations", "--tables", tables_dir, "--out", scratch, "--format", "csv"])
    assert glob.glob(f"{scratch}/load_durations/*/part-*.csv")


def test_command_line_refuses_dates_that_a_report_does_not_take(capsys):
    with pytest.raises(SystemExit):
        jobs.main(["load_durations", "--tables", "t", "--out", "o", "--start", "2025-01-01"])
    assert "takes no --start" in capsys.readouterr().err
