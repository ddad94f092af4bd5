"""Logistics reports: delivery delays and the next action for unfinished transfers.

Replenishments travel DC -> truck load -> unload -> counter receipt -> ERP posted receipt;
counter transfers travel counter -> truck load -> ERP shipment -> ERP receipt. The status
reports follow each document through these steps and name what is still to be done.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.functions.rules import (
    ACTION_COMPLETED,
    TRANSFER_COMPLETED,
    label_status,
    replenishment_action,
    transfer_actions,
    transfer_completion,
)
from crossledger.functions.text import code_is, code_is_sql, fold_sql
from crossledger.functions.time import check_range, duration_parts
from crossledger.operators.filters import date_range_condition
from crossledger.operators.joins import join_on_keys
from crossledger.operators.windows import first_per_key
from crossledger.plans.integration import SHIPPED_COMPLETE, replenishment_entries

# WMS order keys of replenishment truck loads start with this prefix.
WMS_KEY_PREFIX = "0000"
# Relative error of the approximate percentiles (1 / accuracy of the sketch).
PERCENTILE_ACCURACY = 10_000


def load_durations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Elapsed days, hours and minutes from load close to unload close, for every truck load."""
    loads = t["truck_load"]
    days, hours, minutes = duration_parts("load_closed_at", "unload_closed_at")
    return loads.select(
        "truck_load_id", "source_from", "load_closed_at", "unload_closed_at",
        label_status("unload_closed_at IS NULL", "New", "Closed").alias("unload_status"),
        days.alias("days"), hours.alias("hours"), minutes.alias("minutes"),
    )


def delivery_delays(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Time from replenishment load close to unload close to counter receipt close.

    Each replenishment load closed in the range pairs with every receipt numbered like
    its WMS key; a load without receipt keeps NULL receipt fields.
    """
    start, end = check_range(start, end)
    loads = t["truck_load"].where(
        code_is("source_from", "orp") & date_range_condition("load_closed_at", start, end)
    ).select("truck_load_id", "to_no", "load_closed_at", "unload_closed_at")
    receipts = t["goods_receipt"].select(
        "receipt_id", "receipt_no", "counter_code", "ship_from_code",
        F.col("closed_at").alias("receipt_closed_at"),
    ).where(F.col("receipt_no").isNotNull())
    joined = join_on_keys(loads, receipts, [fold_sql("to_no")], [fold_sql("receipt_no")], "left")
    unload = duration_parts("load_closed_at", "unload_closed_at")
    receipt = duration_parts("unload_closed_at", "receipt_closed_at")
    return joined.select(
        "truck_load_id", "receipt_id", "counter_code", "ship_from_code", "to_no", "receipt_no",
        "load_closed_at", "unload_closed_at", "receipt_closed_at",
        label_status("unload_closed_at IS NULL", "New", "Closed").alias("unload_status"),
        label_status("receipt_closed_at IS NULL", "New", "Closed").alias("receipt_status"),
        unload[0].alias("unload_days"), unload[1].alias("unload_hours"), unload[2].alias("unload_minutes"),
        receipt[0].alias("receipt_days"), receipt[1].alias("receipt_hours"), receipt[2].alias("receipt_minutes"),
    )


def delivery_delay_percentiles(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Approximate median and 90th percentile of load-to-unload minutes per receiving counter.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built map-side, so
    a counter with a third of all loads is summarised without gathering its values.
    """
    delays = delivery_delays(t, start, end).where(F.col("unload_days").isNotNull())
    minutes = (
        F.col("unload_days").cast("long") * 1440 + F.col("unload_hours") * 60 + F.col("unload_minutes")
    ).cast("long")
    staged = delays.select("counter_code", minutes.alias("_u"))
    return staged.groupBy("counter_code").agg(
        F.count(F.lit(1)).alias("loads"),
        F.percentile_approx("_u", 0.5, PERCENTILE_ACCURACY).cast("long").alias("p50_minutes"),
        F.percentile_approx("_u", 0.9, PERCENTILE_ACCURACY).cast("long").alias("p90_minutes"),
    )


def latest_replenishment_version(t: Mapping[str, DataFrame]) -> DataFrame:
    """Most recently modified header version per (order number, WMS key), as written.

    NULL modification times rank lowest; ties go to the larger header id, then to the
    first details entry. A NULL WMS key forms its own group.
    """
    entries = replenishment_entries(t)
    chosen = first_per_key(
        entries,
        ["replen_no", "wms_order_key"],
        ["modified_at DESC NULLS LAST", "replen_id DESC", "entry_pos ASC"],
    )
    return chosen.select(
        "replen_no", "wms_order_key", "replen_id", "modified_at", "created_at", "counter_code",
        "replen_status", "wms_status", "erp_transfer_no",
    )


REPLENISHMENT_STATUS_COLUMNS = [
    "action", "replen_no", "counter_code", "created_at", "wms_order_key", "wms_status", "load_status",
    "unload_closed_at", "unload_status", "receipt_status", "receive_closed_at", "transfer_no",
    "ext_doc_no", "posted_receipt",
]


def replenishment_status(
    t: Mapping[str, DataFrame], start, end, keep_completed: bool = False
) -> DataFrame:
    """Next action for every unfinished replenishment.

    The newest version of each (order, WMS key) created in the range meets its truck
    loads, every details entry of its counter receipts and every ERP posted receipt under
    the exact key; the first matching rule names the action. Completed rows are dropped
    unless ``keep_completed``.
    """
    start, end = check_range(start, end)
    entries = replenishment_entries(t, start, end).where(code_is("wms_status", SHIPPED_COMPLETE))
    latest = first_per_key(
        entries,
        ["replen_no", "wms_order_key"],
        ["modified_at DESC NULLS LAST", "replen_id DESC", "entry_pos ASC"],
    ).selectExpr("replen_no", "counter_code", "created_at", "wms_order_key", "wms_status")
    trucks = t["truck_load"].where(f"startswith(to_no, '{WMS_KEY_PREFIX}')").selectExpr(
        "to_no AS _truck_to_no", "load_status", "unload_closed_at"
    )
    rows = join_on_keys(latest, trucks, [fold_sql("wms_order_key")], [fold_sql("_truck_to_no")]).drop("_truck_to_no")
    receipts = t["goods_receipt"].where("wms_order_no IS NOT NULL").selectExpr(
        "wms_order_no AS _receipt_key", "receipt_status", "explode(details) AS _d"
    ).selectExpr("_receipt_key", "receipt_status", "_d.receive_closed_at AS receive_closed_at")
    rows = join_on_keys(rows, receipts, [fold_sql("wms_order_key")], [fold_sql("_receipt_key")], "left").drop(
        "_receipt_key"
    )
    posted = t["posted_transfer"].where(f"{code_is_sql('doc_kind', 'receipt')} AND ext_doc_no IS NOT NULL").selectExpr(
        "transfer_no", "ext_doc_no", "true AS _posted"
    )
    rows = join_on_keys(rows, posted, ["wms_order_key"], ["ext_doc_no"], "left")
    rows = rows.select(
        "*",
        label_status("unload_closed_at IS NOT NULL", "Closed", "Open").alias("unload_status"),
        label_status("_posted IS NOT NULL", "TRUE", "FALSE").alias("posted_receipt"),
    )
    rows = rows.withColumn("action", replenishment_action("unload_status", "receipt_status", "posted_receipt"))
    if not keep_completed:
        rows = rows.where(f"action <> '{ACTION_COMPLETED}'")
    return rows.selectExpr(*REPLENISHMENT_STATUS_COLUMNS)


def replenishment_action_summary(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Number of replenishment status rows per next action, completed ones included."""
    rows = replenishment_status(t, start, end, keep_completed=True)
    return rows.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))


TRANSFER_STATUS_COLUMNS = [
    "to_no", "to_status", "load_status", "load_closed_at", "unload_closed_at", "unload_status",
    "shipment_ext_doc_no", "shipment_ext_doc_no_2", "action", "completion_status",
]


def transfer_status(
    t: Mapping[str, DataFrame], start, end, keep_completed: bool = False
) -> DataFrame:
    """State, pending actions and completion status of every unfinished counter transfer load.

    Each ops transfer order pairs with its counter loads created in the range; each load
    takes every ERP (shipment, receipt) pair whose shipment carries exactly its host
    header number. A receipt without a shipment is not seen. Completed rows are dropped
    unless ``keep_completed``.
    """
    start, end = check_range(start, end)
    orders = t["transfer_order"].selectExpr("to_no", "to_status")
    loads = t["truck_load"].where(code_is_sql("source_from", "TO")).where(
        date_range_condition("created_at", start, end)
    ).selectExpr("to_no AS _load_to_no", "load_status", "load_closed_at", "unload_closed_at", "host_header_no")
    rows = join_on_keys(orders, loads, [fold_sql("to_no")], [fold_sql("_load_to_no")]).drop("_load_to_no")
    posted = t["posted_transfer"]
    shipments = posted.where(f"{code_is_sql('doc_kind', 'shipment')} AND ext_doc_no IS NOT NULL").selectExpr(
        "ext_doc_no AS shipment_ext_doc_no", "ext_doc_no_2 AS shipment_ext_doc_no_2"
    )
    # Only shipments some selected load refers to can reach the report: reduce to them
    # before pairing shipments with receipts, so a busy external number that no load in the
    # range carries never multiplies.
    wanted = loads.selectExpr("host_header_no AS _wanted").where("_wanted IS NOT NULL").distinct()
    shipments = join_on_keys(shipments, wanted, ["shipment_ext_doc_no"], ["_wanted"], "left_semi")
    receipts = posted.where(code_is_sql("doc_kind", "receipt")).selectExpr("ext_doc_no AS _receipt_ext")
    pairs = join_on_keys(shipments, receipts, [fold_sql("shipment_ext_doc_no")], [fold_sql("_receipt_ext")], "left")
    rows = join_on_keys(rows, pairs, ["host_header_no"], ["shipment_ext_doc_no"], "left")
    shipped = "(shipment_ext_doc_no IS NOT NULL)"
    received = "(_receipt_ext IS NOT NULL)"
    rows = rows.withColumn("unload_status", label_status("unload_closed_at IS NOT NULL", "Closed", "New"))
    rows = rows.select(
        "*",
        transfer_actions("to_status", "load_status", "unload_status").alias("action"),
        transfer_completion("to_status", "load_status", "unload_status", shipped, received).alias(
            "completion_status"
        ),
    )
    if not keep_completed:
        rows = rows.where(f"completion_status <> '{TRANSFER_COMPLETED}'")
    return rows.selectExpr(*TRANSFER_STATUS_COLUMNS)


def completion_status_summary(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Number of counter transfer loads per completion state, completed ones included."""
    rows = transfer_status(t, start, end, keep_completed=True)
    return rows.groupBy("completion_status").agg(F.count(F.lit(1)).alias("rows"))
