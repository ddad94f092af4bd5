"""Overview reports: how many exceptions each reconciliation report finds."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.functions.time import check_range
from crossledger.operators.aggregates import count_exceptions
from crossledger.plans import integration, inventory, logistics, posting


def exception_reports(t: Mapping[str, DataFrame], start, end) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the thirteen exception reports for one date range, other parameters at defaults."""
    start, end = check_range(start, end)
    return {
        "stock_shortages": lambda: inventory.stock_shortages(t, start, end),
        "monthly_shortages": lambda: inventory.monthly_shortages(t, start, end),
        "replenishment_create_errors": lambda: integration.replenishment_create_errors(t, start, end),
        "replenishment_missing_transfer": lambda: integration.replenishment_missing_transfer(t, start, end),
        "transfer_create_errors": lambda: integration.transfer_create_errors(t, start, end),
        "replenishment_posting_errors": lambda: integration.replenishment_posting_errors(t, start, end),
        "transfer_posting_errors": lambda: integration.transfer_posting_errors(t, start, end),
        "unposted_sales": lambda: posting.unposted_sales(t, start, end),
        "delivery_delays": lambda: logistics.delivery_delays(t, start, end),
        "unposted_returns": lambda: posting.unposted_returns(t, start, end),
        "stock_count_adjustments": lambda: inventory.stock_count_adjustments(t, start, end),
        "replenishment_status": lambda: logistics.replenishment_status(t, start, end),
        "transfer_status": lambda: logistics.transfer_status(t, start, end),
    }


def exception_counts(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Number of rows each reconciliation report returns for the range; 0 when empty.

    The reports are built and counted concurrently, each as its own Spark job.
    """
    return count_exceptions(exception_reports(t, start, end))


def exceptions_by_counter(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Exception rows per retail counter and report, for the reports that name a counter.

    The six per-counter aggregates are built concurrently (plan construction only) and
    unioned into one lazy plan.
    """
    from concurrent.futures import ThreadPoolExecutor

    start, end = check_range(start, end)
    by_counter = {
        "replenishment_create_errors": (integration.replenishment_create_errors, "ship_to_counter"),
        "transfer_create_errors": (integration.transfer_create_errors, "from_counter"),
        "replenishment_posting_errors": (integration.replenishment_posting_errors, "counter_code"),
        "delivery_delays": (logistics.delivery_delays, "counter_code"),
        "stock_count_adjustments": (inventory.stock_count_adjustments, "counter_code"),
        "replenishment_status": (logistics.replenishment_status, "counter_code"),
    }

    def per_counter(name: str) -> DataFrame:
        report, column = by_counter[name]
        return (
            report(t, start, end)
            .groupBy(F.col(column).alias("counter_code"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .selectExpr(f"'{name}' AS report", "counter_code", "row_count")
        )

    with ThreadPoolExecutor(max_workers=len(by_counter)) as pool:
        parts = list(pool.map(per_counter, by_counter))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
