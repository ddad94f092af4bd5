"""Posting reports: store sales and returns that never reached the ERP ledger.

The ERP records a posted store document as a sale entry (entry type 1) of the item ledger
under a document number derived from the store number. The ledger is probed by join on
that derived number: the derivation and the probe run on the executors, and no key list
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.functions.documents import (
    return_document_no,
    sales_document_no,
    sales_document_no_sql,
    store_document_no,
)
from crossledger.functions.text import code_in, code_is
from crossledger.functions.time import check_range, format_timestamp, lookback_start, to_date
from crossledger.operators.filters import date_range_condition
from crossledger.operators.joins import error_rows, find_unposted, flag_exists, join_on_keys, scan_by_keys

LOG_ITEM_JOURNAL = "ws_ItemJournal"
# Return types whose posting the returns reports follow.
RETURN_TYPES = ("SalesReconcile", "Refund", "Exchange")
SALE_ENTRY_TYPE = 1
NOT_POSTED = "Not Posted"


def sale_entries(t: Mapping[str, DataFrame]) -> DataFrame:
    """Document numbers of the ledger's sale entries (one row per entry, NULLs dropped)."""
    return (
        t["item_ledger"]
        .where(f"entry_type = {SALE_ENTRY_TYPE} AND document_no IS NOT NULL")
        .selectExpr("document_no")
    )


def sales_document_numbers(t: Mapping[str, DataFrame]) -> DataFrame:
    """The ledger document number derived for every store sales order."""
    docs = t["store_document"].where(code_is("doc_kind", "SO"))
    return docs.select("doc_id", "doc_no", sales_document_no("doc_no").alias("document_no"))


def return_document_numbers(t: Mapping[str, DataFrame]) -> DataFrame:
    """The ledger document number derived for every customer return."""
    docs = t["store_document"].where(code_is("doc_kind", "CR"))
    return docs.select("doc_id", "doc_no", return_document_no("doc_no").alias("document_no"))


def sales_posting_check(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every sales order flagged posted or not, whatever its integration log says."""
    return flag_exists(sales_document_numbers(t), sale_entries(t), "document_no", "document_no", "is_posted")


def return_posting_check(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every customer return flagged posted or not."""
    return flag_exists(return_document_numbers(t), sale_entries(t), "document_no", "document_no", "is_posted")


def ledger_document_lookup(t: Mapping[str, DataFrame]) -> DataFrame:
    """Derived store document numbers that already exist as sale entries in the ledger.

    A semi-join: each number appears once however many documents or entries share it.
    """
    derived = (
        t["store_document"]
        .select(store_document_no("doc_kind", "doc_no").alias("document_no"))
        .where(F.col("document_no").isNotNull())
        .distinct()
    )
    return scan_by_keys(sale_entries(t), derived, "document_no")


def _sales_lines(t: Mapping[str, DataFrame], start=None, end=None) -> DataFrame:
    docs = t["store_document"].where(code_is("doc_kind", "SO") & date_range_condition("doc_at", start, end))
    return docs.selectExpr("doc_id", "explode(lines) AS l").selectExpr("doc_id", "l.line_id AS line_id")


def _failing_errors(lines: DataFrame, log: DataFrame, types: Sequence[str] | None) -> DataFrame:
    """Error rows of the given types pointing at one of ``lines`` (each log row once)."""
    errors = error_rows(log, types).where("ref_header_id IS NOT NULL AND ref_detail_id IS NOT NULL")
    return join_on_keys(
        errors, lines.selectExpr("doc_id", "line_id"),
        ["ref_header_id", "ref_detail_id"], ["doc_id", "line_id"], "left_semi",
    ).selectExpr(
        "log_id", "log_type", "log_status", "log_msg", "ref_header_id AS doc_id", "ref_detail_id AS line_id", "created_at"
    )


def _first_failure(errors: DataFrame) -> DataFrame:
    """Per document: lowest failing line, its lowest error row, and failure counts.

    Reduced per line first, then per document; both steps aggregate map-side.
    """
    per_line = errors.groupBy("doc_id", "line_id").agg(
        F.expr("min(struct(log_id, log_msg, log_status)) AS _first"),
        F.expr("count(1) AS _rows"),
        F.expr("min(struct(log_id, log_msg)) AS _lowest_log"),
    )
    return per_line.groupBy("doc_id").agg(
        F.expr("min(struct(line_id, _first)) AS _line"),
        F.expr("count(1) AS failing_lines"),
        F.expr("sum(_rows) AS error_rows"),
        F.expr("min(_lowest_log) AS _lowest_log"),
    )


def document_errors(t: Mapping[str, DataFrame]) -> DataFrame:
    """Error rows of store documents: item-journal errors on the lines of sales, and errors of any type
    on lines of the followed return types."""
    log = t["integration_log"]
    sales = _failing_errors(_sales_lines(t), log, [LOG_ITEM_JOURNAL])
    return sales.union(_failing_errors(_return_lines(t).select("doc_id", "line_id"), log, None))


def failed_documents(t: Mapping[str, DataFrame]) -> DataFrame:
    """Ids of store documents whose posting logged an error."""
    return document_errors(t).select("doc_id").distinct()


def posting_backlog_by_day(t: Mapping[str, DataFrame]) -> DataFrame:
    """Store documents between their first failed and their successful posting, for every calendar day.

    A document counts from the day of its first error until the day of its first sale entry in the
    ledger. Documents posted no later than they failed never count. Days without change are listed
    too, from the first change to the last.
    """
    failed = document_errors(t).groupBy("doc_id").agg(F.expr("to_date(min(created_at)) AS failed_on"))
    numbers = t["store_document"].select("doc_id", store_document_no("doc_kind", "doc_no").alias("number"))
    entries = t["item_ledger"].where(f"entry_type = {SALE_ENTRY_TYPE}").select("document_no", "posting_date")
    # Only failed documents meet the ledger; the few that are found there are joined back by id.
    found = failed.join(numbers, "doc_id").join(entries, F.expr("number = document_no"))
    posted = found.groupBy("doc_id").agg(F.expr("to_date(min(posting_date)) AS posted_on"))
    stuck = failed.join(posted, "doc_id", "left").where("posted_on IS NULL OR posted_on > failed_on")
    changes = stuck.selectExpr("stack(2, failed_on, 1L, 0L, posted_on, 0L, 1L) AS (day, opened, cleared)")
    changes = changes.where("day IS NOT NULL").groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("cleared").alias("cleared"))
    # From here on there is one row a day, so the running balance of all history is small.
    days = changes.selectExpr("min(day) AS first", "max(day) AS last").selectExpr("explode(sequence(first, last)) AS day")
    return days.join(changes, "day", "left").selectExpr(
        "day",
        "coalesce(opened, 0L) AS opened",
        "coalesce(cleared, 0L) AS cleared",
        "sum(coalesce(opened, 0L) - coalesce(cleared, 0L)) OVER (ORDER BY day) AS open_documents",
    )


def first_failing_sales_line(t: Mapping[str, DataFrame]) -> DataFrame:
    """For every sales order with a failed item-journal line: its lowest failing line and message."""
    errors = _failing_errors(_sales_lines(t), t["integration_log"], [LOG_ITEM_JOURNAL])
    first = _first_failure(errors)
    return first.select(
        "doc_id",
        F.col("_line.line_id").alias("line_id"),
        F.col("_line._first.log_id").alias("log_id"),
        F.col("_line._first.log_msg").alias("log_msg"),
        F.col("failing_lines").cast("long"),
        F.col("error_rows").cast("long"),
    )


def default_sales_range(start=None, end=None, as_of=None):
    """Sales report range: three calendar months back from ``end`` (today when absent)."""
    import datetime as dt

    end = to_date(end) or to_date(as_of) or dt.date.today()
    start = to_date(start) or lookback_start(end, months=3)
    return start, end


def unposted_sales(t: Mapping[str, DataFrame], start=None, end=None) -> DataFrame:
    """Sales orders with a failed item-journal line and no sale entry in the ledger.

    One row per order, for its lowest failing line (ties: lowest log id). A number that
    does not parse stays in the report: it cannot have been posted under it.
    """
    start, end = check_range(*default_sales_range(start, end))
    docs = t["store_document"].where(code_is("doc_kind", "SO") & date_range_condition("doc_at", start, end))
    errors = _failing_errors(_sales_lines(t, start, end), t["integration_log"], [LOG_ITEM_JOURNAL])
    first = _first_failure(errors).select("doc_id", "_line")
    orders = docs.join(first, "doc_id").selectExpr("*", f"{sales_document_no_sql('doc_no')} AS document_no")
    unposted = find_unposted(orders, sale_entries(t), "document_no", "document_no")
    return unposted.selectExpr(
        "doc_id AS sales_id", "_line._first.log_msg AS log_msg", "doc_no AS sales_no", "sales_type",
        f"{format_timestamp('doc_at')} AS sold_at", "_line._first.log_status AS log_status",
        "document_no", f"'{NOT_POSTED}' AS posting_status",
    )


def _return_lines(t: Mapping[str, DataFrame], start=None, end=None) -> DataFrame:
    docs = t["store_document"].where(code_is("doc_kind", "CR"))
    lines = docs.select("doc_id", "doc_no", "closed_at", F.inline("lines"))
    return lines.where(code_in("return_type", RETURN_TYPES) & date_range_condition("created_at", start, end))


def unposted_returns(
    t: Mapping[str, DataFrame], start, end, log_types: Sequence[str] | None = None
) -> DataFrame:
    """Customer return lines whose posting logged an error and whose number has no sale entry.

    Every error row on the line counts, whatever its interface type, unless ``log_types``
    names the types to count. One row per return line and error row.
    """
    start, end = check_range(start, end)
    if log_types is not None and not list(log_types):
        raise ValueError("log_types must name at least one interface type")
    lines = _return_lines(t, start, end)
    errors = error_rows(t["integration_log"], log_types).select(
        "ref_header_id", "ref_detail_id", "log_id", "log_msg", "log_status"
    )
    pairs = join_on_keys(lines, errors, ["doc_id", "line_id"], ["ref_header_id", "ref_detail_id"])
    pairs = pairs.withColumn("document_no", return_document_no("doc_no"))
    unposted = find_unposted(pairs, sale_entries(t), "document_no", "document_no")
    return unposted.select(
        "log_id", "log_msg", F.col("doc_no").alias("return_no"), "document_no",
        F.lit(NOT_POSTED).alias("posting_status"), "closed_at", "return_type", "created_at", "log_status",
    )


def unposted_returns_by_log_type(
    t: Mapping[str, DataFrame], start, end, log_types: Sequence[str] = (LOG_ITEM_JOURNAL,)
) -> DataFrame:
    """Unposted customer returns, counting only error rows of the chosen interface types."""
    return unposted_returns(t, start, end, log_types=list(log_types))


def unposted_documents(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """All failed store sales and returns absent from the ledger, one row per document.

    Sales fail through item-journal errors on their lines; returns through errors of any
    type on lines of the followed return types. ``first_log_msg`` is the message of the
    document's lowest matched log id.
    """
    start, end = check_range(start, end)
    log = t["integration_log"]
    sales_errors = _failing_errors(_sales_lines(t, start, end), log, [LOG_ITEM_JOURNAL])
    return_lines = _return_lines(t, start, end).select("doc_id", "line_id")
    return_errors = _failing_errors(return_lines, log, None)
    errors = sales_errors.unionByName(return_errors)
    per_doc = _first_failure(errors).select("doc_id", "failing_lines", "error_rows", "_lowest_log")
    docs = t["store_document"].select("doc_id", "doc_kind", "doc_no")
    failed = docs.join(per_doc, "doc_id").withColumn("document_no", store_document_no("doc_kind", "doc_no"))
    unposted = find_unposted(failed, sale_entries(t), "document_no", "document_no")
    return unposted.select(
        "doc_id", "doc_kind", "doc_no", "document_no",
        F.col("failing_lines").cast("long"), F.col("error_rows").cast("long"),
        F.col("_lowest_log.log_msg").alias("first_log_msg"),
    )
