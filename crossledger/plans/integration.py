"""Integration reports: documents that failed to cross between the ops system and the ERP.

Each report joins ops documents to the error rows the integration logged for them, and
checks the ERP for the document the interface should have created or posted. Codes and
ops-side keys compare ignoring case and trailing spaces; cross-system keys are stripped
of white space at both ends and case-folded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.functions.quantities import all_posted_sql
from crossledger.functions.rules import decode_code, label_status
from crossledger.functions.text import (
    code_is,
    code_is_sql,
    fold,
    fold_sql,
    has_text_sql,
    is_blank,
    is_space_only,
    normalize_key,
    normalize_key_sql,
)
from crossledger.functions.time import check_range
from crossledger.operators.filters import date_range_condition
from crossledger.operators.joins import error_rows, flag_exists, join_any_key, join_error_roles, join_on_keys
from crossledger.operators.windows import first_per_key

# Interface codes of the integration log.
LOG_REPLEN_CREATE = "ws_CA_TODc2Counter"
LOG_TRANSFER_TO_DC = "ws_CA_TOCounter2DC"
LOG_TRANSFER_TO_COUNTER = "ws_CA_TOCount2Count"
LOG_POST_SHIP = "ws_CA_PostTO-TO(PostShip)"
LOG_POST_RECEIPT_TRANSFER = "ws_CA_PostTO-TO(PostReceipt)"
LOG_POST_RECEIPT_REPLEN = "ws_CA_PostTO-ORP(PostReceipt)"

SHIPPED_COMPLETE = "Shipped Complete"
# ERP transfer status labels by status code.
TRANSFER_STATUS = {0: "Open", 1: "Released"}
# ERP transfer numbers created for counter transfers start with this prefix.
CREATED_TRANSFER_PREFIX = "EDTO"

CREATE_ERROR_COLUMNS = [
    "error_msg", "created_at", "replen_no", "ship_to_counter", "replen_status", "erp_transfer_no",
    "creation_status", "wms_order_key", "wms_status",
]

# What links a counter transfer load to a log row: its transfer number or its id.
TRANSFER_LOG_KEYS = [(fold_sql("to_no"), fold_sql("wms_order_key")), ("truck_load_id", "ref_header_id")]


def replenishment_entries(t: Mapping[str, DataFrame], start=None, end=None) -> DataFrame:
    """Replenishment header versions created in the range, one row per details entry.

    ``entry_pos`` is the entry's position in the header's list.
    """
    headers = t["replen_order"].where(date_range_condition("created_at", start, end))
    return headers.selectExpr(
        "replen_id", "replen_no", "counter_code", "replen_status", "created_at", "modified_at",
        "posexplode(details) AS (entry_pos, d)",
    ).selectExpr(
        "replen_id", "replen_no", "counter_code", "replen_status", "created_at", "modified_at", "entry_pos",
        "d.wms_order_key AS wms_order_key", "d.wms_status AS wms_status", "d.erp_transfer_no AS erp_transfer_no",
    )


def replenishment_create_errors(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Shipped replenishments whose ERP transfer creation logged an error.

    One row per WMS key (exact text): the newest header version, then the larger header
    id, the larger log id and the earlier details entry. Only the newest error per key can
    win, so the log is reduced to it before the join: retries never multiply rows.
    """
    start, end = check_range(start, end)
    entries = replenishment_entries(t, start, end).where(
        code_is("replen_status", "WMSShipped") & code_is("wms_status", SHIPPED_COMPLETE)
    )
    errors = (
        error_rows(t["integration_log"], [LOG_REPLEN_CREATE])
        .where(F.col("log_msg").isNotNull() & F.col("wms_order_key").isNotNull())
        .groupBy(fold("wms_order_key").alias("_key"))
        .agg(F.max(F.struct("log_id", "log_msg")).alias("_last"))
    )
    pairs = join_on_keys(entries, errors, [fold_sql("wms_order_key")], ["_key"])
    chosen = first_per_key(
        pairs,
        ["wms_order_key"],
        ["created_at DESC NULLS LAST", "replen_id DESC", "_last.log_id DESC", "entry_pos ASC"],
    )
    return chosen.select(
        F.col("_last.log_msg").alias("error_msg"),
        "created_at", "replen_no",
        F.col("counter_code").alias("ship_to_counter"),
        "replen_status", "erp_transfer_no",
        label_status(has_text_sql("erp_transfer_no"), "OK", "Not OK").alias("creation_status"),
        "wms_order_key", "wms_status",
    )


def replenishment_missing_transfer(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Creation errors whose newest version still has no ERP transfer number.

    The filter runs after the one-row-per-key choice: when the newest version of a key
    has a number, the key is absent even if an older version lacked one.
    """
    return replenishment_create_errors(t, start, end).where(is_blank("erp_transfer_no"))


def transfer_create_errors(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Closed counter transfer loads that never got an ERP transfer, with every creation error.

    Each load pairs with every error of the DC interface and, independently, every error
    of the counter interface: m and n errors give m x n rows (none acts as one, with '').
    """
    start, end = check_range(start, end)
    loads = t["truck_load"].where(
        code_is("source_from", "TO")
        & code_is("load_status", "CLOSED")
        & date_range_condition("created_at", start, end)
        & is_space_only("erp_transfer_no")
    )
    with_errors = join_error_roles(
        loads, t["integration_log"], "truck_load_id", "ref_header_id",
        {"dc_error_msg": LOG_TRANSFER_TO_DC, "counter_error_msg": LOG_TRANSFER_TO_COUNTER},
    )
    orders = t["transfer_order"].select(
        fold("to_no").alias("_order_key"), "ship_to_code", "cross_dock", "purpose_code"
    ).where(F.col("_order_key").isNotNull())
    joined = join_on_keys(with_errors, orders, [fold_sql("to_no")], ["_order_key"], "left").drop("_order_key")
    return joined.select(
        F.coalesce("dc_error_msg", F.lit("")).alias("dc_error_msg"),
        F.coalesce("counter_error_msg", F.lit("")).alias("counter_error_msg"),
        "load_status",
        F.col("counter_code").alias("from_counter"),
        "ship_to_code", "to_no", "host_header_no", "created_at", "erp_transfer_no",
        label_status(f"startswith(erp_transfer_no, '{CREATED_TRANSFER_PREFIX}')", "OK", "Failed").alias(
            "creation_status"
        ),
        "cross_dock", "purpose_code",
    )


def replenishment_posting_errors(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Unloaded replenishments whose ERP shipment or receipt posting logged an error.

    Posted rows are flagged, not removed: ``is_posted_receipt`` tells whether the ERP has a
    receipt posted in the range for the WMS key. Rows are distinct, so each error role is
    reduced to its distinct messages per load before pairing.
    """
    start, end = check_range(start, end)
    orders = replenishment_entries(t, start, end).where(code_is("wms_status", SHIPPED_COMPLETE)).select(
        "replen_no", "counter_code", "created_at", "wms_order_key", "wms_status"
    )
    trucks = t["truck_load"].where(
        code_is("source_from", "orp")
        & F.col("unload_closed_at").isNotNull()
        & date_range_condition("created_at", start, end)
    ).select("truck_load_id", "to_no", "load_status", "unload_closed_at")
    trucks = join_error_roles(
        trucks, t["integration_log"], fold_sql("to_no"), fold_sql("wms_order_key"),
        {"ship_error_msg": LOG_POST_SHIP, "receipt_error_msg": LOG_POST_RECEIPT_REPLEN},
        distinct_messages=True,
    ).where(F.coalesce("_has_ship_error_msg", "_has_receipt_error_msg", F.lit(False)))
    trucks = trucks.select(
        "ship_error_msg", "receipt_error_msg", "load_status", "unload_closed_at",
        normalize_key("to_no", "lower").alias("_truck_key"),
    )
    joined = join_on_keys(
        orders.withColumn("wms_order_key", normalize_key("wms_order_key", "lower")),
        trucks, ["wms_order_key"], ["_truck_key"],
    ).drop("_truck_key")
    receipts = t["posted_transfer"].where(
        code_is("doc_kind", "receipt") & date_range_condition("posting_date", start, end)
    )
    flagged = flag_exists(
        joined, receipts, "wms_order_key", normalize_key_sql("ext_doc_no", "lower"), "is_posted_receipt"
    )
    return flagged.select(
        "ship_error_msg", "receipt_error_msg", "replen_no", "counter_code", "created_at",
        "wms_order_key", "wms_status", "load_status", "unload_closed_at", "is_posted_receipt",
    ).distinct()


def _transfer_posting_error_loads(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Unloaded counter transfer loads with their distinct ship and receipt posting errors.

    A log row belongs to a load when its WMS key matches the load's transfer number OR its
    header id is the load id. Messages are gathered per load and role, so retries count once and
    the log is read once.
    """
    loads = t["truck_load"].where(
        f"{code_is_sql('source_from', 'TO')} AND unload_closed_at IS NOT NULL"
    ).where(date_range_condition("created_at", start, end))
    errors = error_rows(t["integration_log"], [LOG_POST_SHIP, LOG_POST_RECEIPT_TRANSFER]).selectExpr(
        "wms_order_key", "ref_header_id", "struct(log_msg) AS message", f"{code_is_sql('log_type', LOG_POST_SHIP)} AS is_ship"
    )
    found = join_any_key(loads, errors, TRANSFER_LOG_KEYS, ["truck_load_id"], ["message", "is_ship"])
    # Wrapped in a struct, a missing message is kept as one of its own.
    messages = found.groupBy("truck_load_id").agg(
        F.expr("collect_set(CASE WHEN is_ship THEN message END) AS ship"),
        F.expr("collect_set(CASE WHEN NOT is_ship THEN message END) AS receipt"),
    )
    pairs = loads.join(messages, "truck_load_id").selectExpr("*", "explode_outer(ship) AS s").selectExpr("*", "explode_outer(receipt) AS r")
    return pairs.selectExpr(
        "s.log_msg AS ship_error_msg", "r.log_msg AS receipt_error_msg", "to_no", "host_header_no", "load_status",
        "unload_closed_at", "created_at",
    )


def transfer_posting_errors(
    t: Mapping[str, DataFrame], start, end, match_nulls: bool = False
) -> DataFrame:
    """Open or released ERP transfers whose unloaded truck logged posting errors.

    Transfers meet trucks on the external document number (stripped, upper-cased), and are
    flagged with whether a shipment and a receipt were posted in the range under it. With
    ``match_nulls`` a missing number matches a missing number, in the join and the flags.
    """
    start, end = check_range(start, end)
    statuses = ", ".join(str(code) for code in TRANSFER_STATUS)
    transfers = t["transfer_doc"].where(f"status IN ({statuses})").where(
        date_range_condition("posting_date", start, end)
    ).select(
        "transfer_no",
        decode_code("status", TRANSFER_STATUS).alias("status"),
        normalize_key("ext_doc_no", "upper").alias("ext_doc_no"),
        "from_code", "to_code", "posting_date",
    )
    loads = _transfer_posting_error_loads(t, start, end).selectExpr(
        "ship_error_msg", "receipt_error_msg", "to_no",
        f"{normalize_key_sql('host_header_no', 'upper')} AS host_header_no",
        "load_status", "unload_closed_at", "created_at",
    )
    joined = join_on_keys(transfers, loads, ["ext_doc_no"], ["host_header_no"], "inner", match_nulls)
    posted = t["posted_transfer"].where(date_range_condition("posting_date", start, end))
    key = normalize_key_sql("ext_doc_no", "upper")
    joined = flag_exists(
        joined, posted.where(code_is("doc_kind", "shipment")), "ext_doc_no", key, "is_posted_shipment", match_nulls
    )
    joined = flag_exists(
        joined, posted.where(code_is("doc_kind", "receipt")), "ext_doc_no", key, "is_posted_receipt", match_nulls
    )
    return joined.selectExpr(
        "ship_error_msg", "receipt_error_msg", "transfer_no", "status", "ext_doc_no", "from_code",
        "to_code", "posting_date", "to_no", "host_header_no", "load_status", "unload_closed_at",
        "created_at", "is_posted_shipment", "is_posted_receipt",
        f"{all_posted_sql('is_posted_shipment', 'is_posted_receipt')} AS is_fully_posted",
    ).distinct()


def transfer_errors_any_key(t: Mapping[str, DataFrame]) -> DataFrame:
    """Counter transfer loads paired with posting errors matched by WMS key or by load id.

    ``matched_by`` tells which: 'key', 'id' or 'both'. Equals the direct OR join,
    de-duplicated on the (load, log row) pair.
    """
    loads = t["truck_load"].where(code_is("source_from", "TO"))
    errors = error_rows(t["integration_log"], [LOG_POST_SHIP, LOG_POST_RECEIPT_TRANSFER])
    pairs = join_any_key(loads, errors, TRANSFER_LOG_KEYS, ["truck_load_id"], ["log_id", "log_type"])
    matched_by = "CASE WHEN min(matched) < max(matched) THEN 'both' WHEN min(matched) = 0 THEN 'key' ELSE 'id' END AS matched_by"
    return pairs.groupBy("truck_load_id", "log_id", "log_type").agg(F.expr(matched_by))


def transfer_posting_flags(t: Mapping[str, DataFrame]) -> DataFrame:
    """Whether each ERP transfer's external document has a posted shipment and receipt, any date.

    Posted documents are counted per normalized key before the join, so several matches
    never multiply transfers.
    """
    key = normalize_key("ext_doc_no", "upper")
    counts = (
        t["posted_transfer"]
        .select(key.alias("_key"), "doc_kind")
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(
            F.count_if(code_is("doc_kind", "shipment")).alias("shipments"),
            F.count_if(code_is("doc_kind", "receipt")).alias("receipts"),
        )
    )
    transfers = t["transfer_doc"].select("transfer_no", key.alias("key_norm"))
    joined = join_on_keys(transfers, counts, ["key_norm"], ["_key"], "left")
    shipments = F.coalesce("shipments", F.lit(0)).cast("long")
    receipts = F.coalesce("receipts", F.lit(0)).cast("long")
    return joined.select(
        "transfer_no", "key_norm", shipments.alias("shipments"), receipts.alias("receipts"),
        (shipments > 0).alias("is_posted_shipment"),
        (receipts > 0).alias("is_posted_receipt"),
        ((shipments > 0) & (receipts > 0)).alias("is_fully_posted"),
    )


def replenishment_receipt_match(t: Mapping[str, DataFrame]) -> DataFrame:
    """Shipped replenishment WMS keys matched to ERP posted receipts on normalized keys.

    One row per distinct normalized key, with the number of posted receipts (any date)
    and their first and last posting dates.
    """
    keys = (
        replenishment_entries(t)
        .where(code_is("wms_status", SHIPPED_COMPLETE))
        .select(normalize_key("wms_order_key", "lower").alias("wms_order_key"))
        .where(F.col("wms_order_key").isNotNull())
        .distinct()
    )
    receipts = (
        t["posted_transfer"]
        .where(code_is("doc_kind", "receipt"))
        .select(normalize_key("ext_doc_no", "lower").alias("_key"), "posting_date")
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("posted_receipts"),
            F.min("posting_date").alias("first_posting_date"),
            F.max("posting_date").alias("last_posting_date"),
        )
    )
    joined = join_on_keys(keys, receipts, ["wms_order_key"], ["_key"], "left")
    return joined.select(
        "wms_order_key",
        F.coalesce("posted_receipts", F.lit(0)).cast("long").alias("posted_receipts"),
        "first_posting_date", "last_posting_date",
    )


def integration_error_trend(t: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Error rows per interface type and day, and the documents they concern.

    ``documents`` counts each document once however often it was retried that day: a
    document is its WMS key (stripped, lower-cased) or, without one, the header id it
    points at. Rows without either count as rows but not as documents. Interface types
    are grouped as folded (case and trailing spaces ignored).
    """
    start, end = check_range(start, end)
    errors = error_rows(t["integration_log"]).where(date_range_condition("created_at", start, end))
    document = (
        f"coalesce(nullif({normalize_key_sql('wms_order_key', 'lower')}, ''), CAST(ref_header_id AS STRING))"
    )
    staged = errors.selectExpr(
        f"{fold_sql('log_type')} AS log_type", "to_date(created_at) AS error_day", f"{document} AS _document"
    )
    per_document = staged.groupBy("log_type", "error_day", "_document").agg(F.count(F.lit(1)).alias("_rows"))
    return per_document.groupBy("log_type", "error_day").agg(
        F.sum("_rows").cast("long").alias("error_rows"),
        F.count("_document").alias("documents"),
    )
