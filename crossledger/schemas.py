"""Declared schemas of the source tables.

Reports read every table through these schemas instead of inferring one, so a source that
drifts (a renamed or retyped column) fails at the scan rather than deep inside a report.
Timestamps carry no time zone, quantities are exact decimals, ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(18, 5)
TS = TimestampNTZType()
S = StringType()
I = IntegerType()
L = LongType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRANSFER_LINE = _struct(("line_no", I), ("item_no", S), ("outstanding_qty", QTY))
REPLEN_DETAIL = _struct(("wms_order_key", S), ("wms_status", S), ("erp_transfer_no", S))
RECEIPT_DETAIL = _struct(("receipt_line_id", L), ("receive_closed_at", TS))
STORE_LINE = _struct(("line_id", L), ("return_type", S), ("created_at", TS))
COUNT_LINE = _struct(
    ("location", S), ("sku", S), ("qty_counted", QTY), ("system_qty", QTY), ("qty_adjusted", QTY)
)

LEDGER_ENTRY = _struct(
    ("entry_no", L), ("item_no", S), ("location_code", S), ("posting_date", TS),
    ("entry_type", I), ("document_no", S), ("quantity", QTY), ("remaining_qty", QTY),
)

SCHEMAS: dict[str, StructType] = {
    # ERP side
    "transfer_doc": _struct(
        ("transfer_no", S), ("from_code", S), ("to_code", S), ("status", I),
        ("posting_date", TS), ("ext_doc_no", S), ("ext_doc_no_2", S),
        ("created_by_ws", I), ("created_by", S), ("lines", ArrayType(TRANSFER_LINE, True)),
    ),
    "item_ledger": LEDGER_ENTRY,
    # Entries posted or changed since item_ledger was extracted.
    "ledger_delta": LEDGER_ENTRY,
    "reservation": _struct(
        ("reservation_id", L), ("source_id", S), ("source_line_no", I),
        ("quantity", QTY), ("positive", I),
    ),
    "posted_transfer": _struct(
        ("posted_no", S), ("doc_kind", S), ("transfer_no", S), ("ext_doc_no", S),
        ("ext_doc_no_2", S), ("created_by_ws", I), ("posting_date", TS),
    ),
    # Ops side
    "truck_load": _struct(
        ("truck_load_id", L), ("to_no", S), ("host_header_no", S), ("counter_code", S),
        ("source_from", S), ("load_status", S), ("erp_transfer_no", S), ("created_at", TS),
        ("load_closed_at", TS), ("unload_closed_at", TS),
    ),
    "transfer_order": _struct(
        ("to_no", S), ("to_status", S), ("ship_to_code", S), ("cross_dock", S), ("purpose_code", S),
    ),
    "replen_order": _struct(
        ("replen_id", L), ("replen_no", S), ("counter_code", S), ("replen_status", S),
        ("created_at", TS), ("modified_at", TS), ("details", ArrayType(REPLEN_DETAIL, True)),
    ),
    "goods_receipt": _struct(
        ("receipt_id", L), ("receipt_no", S), ("wms_order_no", S), ("receipt_status", S),
        ("counter_code", S), ("ship_from_code", S), ("closed_at", TS),
        ("details", ArrayType(RECEIPT_DETAIL, True)),
    ),
    "store_document": _struct(
        ("doc_id", L), ("doc_kind", S), ("doc_no", S), ("sales_type", S), ("doc_at", TS),
        ("closed_at", TS), ("lines", ArrayType(STORE_LINE, True)),
    ),
    "document_counter": _struct(("doc_id", L), ("counter_code", S)),
    "integration_log": _struct(
        ("log_id", L), ("log_type", S), ("log_status", S), ("log_msg", S),
        ("wms_order_key", S), ("ref_header_id", L), ("ref_detail_id", L), ("created_at", TS),
    ),
    "stock_count": _struct(
        ("count_id", L), ("counter_code", S), ("count_name", S), ("count_type", S),
        ("confirmed_at", TS), ("lines", ArrayType(COUNT_LINE, True)),
    ),
    "stock_adjustment": _struct(
        ("counter_code", S), ("sku", S), ("quantity", QTY), ("adjusted_at", TS), ("source_from", S),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)
