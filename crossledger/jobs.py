"""Report jobs over a folder of source tables, and a command line to run and export them.

Each job takes a Spark session and a folder holding the source tables as
``<name>.parquet`` and returns the report as a lazy DataFrame. Jobs run over the whole
history (``WHOLE_HISTORY``) unless a narrower range is given; the reports' own
parameters keep their defaults.

    python -m crossledger.jobs stock_shortages --tables /data/erp --out /data/reports \\
        --start 2025-01-01 --end 2025-03-31

exports the report as Parquet under ``/data/reports/stock_shortages/<start>_<end>``.
"""

from __future__ import annotations

import argparse
import inspect
import uuid

from pyspark.sql import DataFrame, SparkSession

from crossledger.plans import audit, delivery, followup, integration, inventory, lifecycle, logistics, overview, posting, serving
from crossledger.session import checkpoint_root
from crossledger.sources.sinks import sink_report
from crossledger.sources.tables import ParquetSource, Tables
from crossledger.streaming import refresh, stock

# A range that holds every date a report can meet, for runs over the whole history.
WHOLE_HISTORY = ("1900-01-01", "9999-12-31")
START, END = WHOLE_HISTORY
# Interface types counted by the returns report restricted to item-journal postings.
RETURN_LOG_TYPES = ("ws_ItemJournal",)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The source tables under ``tables_dir``, read with their declared schemas."""
    return Tables(spark, ParquetSource(tables_dir))


def reservation_ledger(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.reservation_ledger(tables(spark, tables_dir), start, end)


def stock_shortages(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.stock_shortages(tables(spark, tables_dir), start, end)


def monthly_shortages(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.monthly_shortages(tables(spark, tables_dir), start, end)


def monthly_shortages_keep_null_keys(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.monthly_shortages(tables(spark, tables_dir), start, end, drop_null_keys=False)


def numbered_shortages(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.numbered_shortages(tables(spark, tables_dir), start, end)


def stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stock_on_hand(tables(spark, tables_dir))


def shortage_aging(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.shortage_aging(tables(spark, tables_dir), start, end)


def stock_count_adjustments(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.stock_count_adjustments(tables(spark, tables_dir), start, end)


def count_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.count_variance(tables(spark, tables_dir))


def replenishment_create_errors(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return integration.replenishment_create_errors(tables(spark, tables_dir), start, end)


def replenishment_missing_transfer(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return integration.replenishment_missing_transfer(tables(spark, tables_dir), start, end)


def transfer_create_errors(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return integration.transfer_create_errors(tables(spark, tables_dir), start, end)


def replenishment_posting_errors(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return integration.replenishment_posting_errors(tables(spark, tables_dir), start, end)


def transfer_posting_errors(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return integration.transfer_posting_errors(tables(spark, tables_dir), start, end)


def transfer_posting_errors_match_nulls(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return integration.transfer_posting_errors(tables(spark, tables_dir), start, end, match_nulls=True)


def integration_error_trend(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return integration.integration_error_trend(tables(spark, tables_dir), start, end)


def transfer_errors_any_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.transfer_errors_any_key(tables(spark, tables_dir))


def transfer_posting_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.transfer_posting_flags(tables(spark, tables_dir))


def replenishment_receipt_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.replenishment_receipt_match(tables(spark, tables_dir))


def sales_document_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.sales_document_numbers(tables(spark, tables_dir))


def return_document_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.return_document_numbers(tables(spark, tables_dir))


def sales_posting_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.sales_posting_check(tables(spark, tables_dir))


def return_posting_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.return_posting_check(tables(spark, tables_dir))


def ledger_document_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.ledger_document_lookup(tables(spark, tables_dir))


def first_failing_sales_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.first_failing_sales_line(tables(spark, tables_dir))


def unposted_sales(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return posting.unposted_sales(tables(spark, tables_dir), start, end)


def unposted_returns(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return posting.unposted_returns(tables(spark, tables_dir), start, end)


def unposted_returns_by_log_type(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return posting.unposted_returns_by_log_type(tables(spark, tables_dir), start, end, RETURN_LOG_TYPES)


def unposted_documents(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return posting.unposted_documents(tables(spark, tables_dir), start, end)


def load_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.load_durations(tables(spark, tables_dir))


def delivery_delays(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return logistics.delivery_delays(tables(spark, tables_dir), start, end)


def delivery_delay_percentiles(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return logistics.delivery_delay_percentiles(tables(spark, tables_dir), start, end)


def latest_replenishment_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.latest_replenishment_version(tables(spark, tables_dir))


def replenishment_status(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return logistics.replenishment_status(tables(spark, tables_dir), start, end)


def replenishment_action_summary(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return logistics.replenishment_action_summary(tables(spark, tables_dir), start, end)


def transfer_status(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return logistics.transfer_status(tables(spark, tables_dir), start, end)


def completion_status_summary(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return logistics.completion_status_summary(tables(spark, tables_dir), start, end)


def transfer_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.transfer_lifecycle(tables(spark, tables_dir))


def replenishment_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.replenishment_lifecycle(tables(spark, tables_dir))


def ledger_sales_without_store_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.ledger_sales_without_store_document(tables(spark, tables_dir))


def counted_stock_against_erp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.counted_stock_against_erp(tables(spark, tables_dir))


def error_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.error_message_patterns(tables(spark, tables_dir))


def store_postings_by_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.store_postings_by_counter(tables(spark, tables_dir))


def key_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit; the keys that it counts as unknown are written as a table under the checkpoint root."""
    t = tables(spark, tables_dir)
    sink_report(audit.unknown_link_keys(t), checkpoint_root(spark), "unknown_link_keys", uuid.uuid4().hex)
    return audit.key_link_audit(t)


def unknown_link_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unknown_link_keys(tables(spark, tables_dir))


def interface_error_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.interface_error_runs(tables(spark, tables_dir))


def replenishment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.replenishment_timeline(tables(spark, tables_dir))


def exceptions_after_ledger_update(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return followup.exceptions_after_ledger_update(tables(spark, tables_dir), start, end)


def counter_worklist(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Write every store's list to a new folder under the checkpoint root, and return all lists."""
    out = f"{checkpoint_root(spark)}/worklists/{uuid.uuid4().hex}"
    return followup.write_worklists(followup.counter_worklist(tables(spark, tables_dir), start, end), out)


def posting_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.posting_backlog_by_day(tables(spark, tables_dir))


def report_delivery(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Deliver the reports of the last months to a new folder under the checkpoint root."""
    out = f"{checkpoint_root(spark)}/deliveries/{uuid.uuid4().hex}"
    return delivery.report_delivery(spark, tables(spark, tables_dir), out, as_of)


def exception_counts(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return overview.exception_counts(tables(spark, tables_dir), start, end)


def exceptions_by_counter(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return overview.exceptions_by_counter(tables(spark, tables_dir), start, end)


def replenishment_status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replenishment status served from its stored snapshot under the checkpoint root."""
    path = refresh.stream_location(spark, "replenishment_status_snapshot", tables_dir)
    return serving.replenishment_status_snapshot(tables(spark, tables_dir), path, START, END)


def _stream_path(tables_dir: str, name: str) -> str:
    # A glob matches a table whether it is one Parquet file or a folder of them.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def replenishment_status_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole integration log and return the snapshot it kept current."""
    base = refresh.stream_location(spark, "replenishment_status_refresh", tables_dir, START, END)
    refresh.refresh_replenishment_status(
        tables(spark, tables_dir), _stream_path(tables_dir, "integration_log"), START, END, f"{base}/snapshot", f"{base}/checkpoint"
    )
    return refresh.read_refreshed(spark, f"{base}/snapshot")


def unposted_sales_on_log_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole integration log and return the unposted sales it kept current."""
    base = refresh.stream_location(spark, "unposted_sales_on_log_arrival", tables_dir, START, END)
    current = tables(spark, tables_dir)
    refresh.maintain_unposted_sales(
        current, _stream_path(tables_dir, "integration_log"), START, END, f"{base}/state", f"{base}/checkpoint"
    )
    return refresh.read_unposted_sales(current, f"{base}/state")


def stock_on_ledger_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all arriving ledger entries and return the stock that they leave."""
    base = refresh.stream_location(spark, "stock_on_ledger_arrival", tables_dir)
    stock.maintain_stock(
        tables(spark, tables_dir), _stream_path(tables_dir, "ledger_delta"), f"{base}/stock", f"{base}/checkpoint"
    )
    return stock.read_stock(spark, f"{base}/stock")


REPORTS = {
    name: fn
    for name, fn in dict(globals()).items()
    if callable(fn) and getattr(fn, "__module__", None) == __name__ and not name.startswith("_") and name != "tables"
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run a reconciliation report and export it.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="root folder the report is published under")
    parser.add_argument("--start", default=None)
    parser.add_argument("--end", default=None)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    job = REPORTS[args.report]
    if (args.start or args.end) and "start" not in inspect.signature(job).parameters:
        parser.error(f"{args.report} covers all dates and takes no --start or --end")

    from crossledger.session import build_session
    from crossledger.sources.sinks import report_stamp

    spark = build_session()
    if args.start or args.end:
        df = job(spark, args.tables, start=args.start or START, end=args.end or END)
    else:
        df = job(spark, args.tables)
    path = sink_report(df, args.out, args.report, report_stamp(args.start, args.end), fmt=args.format)
    print(path)


REPORTS.pop("main", None)

if __name__ == "__main__":
    main()
