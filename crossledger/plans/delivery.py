"""Regular delivery: every exception report of the last months as sorted CSV files, with a manifest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crossledger.functions.time import lookback_start, to_date
from crossledger.operators.ordering import sort_report
from crossledger.plans.inventory import SHORTAGE_KEYS
from crossledger.plans.overview import exception_reports
from crossledger.sources.sinks import sink_csv

LOOKBACK_DAYS, SALES_LOOKBACK_MONTHS = 90, 3
_NEWEST_FIRST = ["-created_at"]
#: The order that readers of a report expect; the others have none.
REPORT_ORDER = {
    "stock_shortages": SHORTAGE_KEYS,
    "monthly_shortages": ["posting_month", "item_no", "location_code", "ext_doc_no", "ext_doc_no_2"],
    "unposted_sales": ["sales_id"],
    "replenishment_create_errors": _NEWEST_FIRST,
    "replenishment_missing_transfer": _NEWEST_FIRST,
    "transfer_create_errors": _NEWEST_FIRST,
    "unposted_returns": _NEWEST_FIRST,
    "replenishment_status": [*_NEWEST_FIRST, "-unload_closed_at"],
}


def report_delivery(spark: SparkSession, t: Mapping[str, DataFrame], out: str, as_of=None) -> DataFrame:
    """Write every exception report up to ``as_of`` (today if absent) and return the manifest.

    Reports cover 90 days, unposted sales three calendar months. Each is a folder ``<out>/<report>``
    of CSV files that continue each other in the order of their names. The manifest has a row per
    report, empty ones included: report, start_date, end_date, row_count. Rows are counted while
    they are written, so no report is computed twice. ``out`` must not hold reports yet.
    """
    import datetime as dt

    end = to_date(as_of) or dt.date.today()
    starts = {"unposted_sales": lookback_start(end, months=SALES_LOOKBACK_MONTHS)}
    manifest = []
    for name in exception_reports(t, end, end):
        start = starts.get(name, lookback_start(end, LOOKBACK_DAYS))
        report = exception_reports(t, start, end)[name]()
        order = REPORT_ORDER.get(name)
        written = sink_csv(sort_report(report, order) if order else report, f"{out.rstrip('/')}/{name}")
        manifest.append((name, start, end, written))
    return spark.createDataFrame(manifest, "report string, start_date date, end_date date, row_count bigint")
