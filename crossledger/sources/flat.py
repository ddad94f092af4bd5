"""Documents that a database delivers as two flat tables: headers, and lines that point at them.

The reports read documents with their lines nested. ``FlatSource`` stands in for any source whose
tables are flat: it reads ``<table>_header`` and ``<table>_line``, and nests the lines under their
header in the order of ``line_pos``. So every report runs on a relational database as it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crossledger.schemas import SCHEMAS

#: Per document table: its list of lines, and the field that tells lines apart.
DOCUMENT_LINES = {
    "transfer_doc": ("lines", "line_no"),
    "replen_order": ("details", "wms_order_key"),
    "goods_receipt": ("details", "receipt_line_id"),
    "store_document": ("lines", "line_id"),
    "stock_count": ("lines", "sku"),
}
POSITION = "line_pos"


@dataclass(frozen=True)
class FlatSource:
    """A Parquet or JDBC source that holds documents as header and line tables.

    Tables without lines are read from the source under their own names.
    """

    source: object


def flat_schemas(name: str) -> tuple[StructType, StructType]:
    """Schemas of a document's header table and of its line table.

    A line has the header's key, its position from 1, and its own fields. Where a field is named
    like the header's key or the position, the names would clash, so lines must not use them.
    """
    nested = SCHEMAS[name]
    header = StructType([f for f in nested.fields if f.name != DOCUMENT_LINES[name][0]])
    line = nested[DOCUMENT_LINES[name][0]].dataType.elementType
    return header, StructType([header.fields[0], StructField(POSITION, IntegerType()), *line.fields])


def nest_lines(header: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    """The documents of table ``name`` with their declared schema, from flat headers and lines.

    Lines stand in the order of their position; equal lines all stay. A header without lines has an
    empty list. Keys compare exactly; lines without a header are left out.
    """
    schema, into = SCHEMAS[name], DOCUMENT_LINES[name][0]
    key, fields = schema.fields[0].name, schema[into].dataType.elementType.names
    packed = lines.selectExpr(f"{key} AS _line_key", POSITION, f"struct({', '.join(fields)}) AS line")
    grouped = packed.groupBy("_line_key").agg(F.array_sort(F.collect_list(F.struct(POSITION, "line"))).alias("_lines"))
    documents = header.join(grouped, F.expr(f"{key} = _line_key"), "left")
    nested = f"coalesce(transform(_lines, x -> x.line), array()) AS {into}"
    rows = documents.selectExpr(*[nested if f.name == into else f.name for f in schema.fields])
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_documents(t: Mapping[str, DataFrame], path: str) -> None:
    """Store the document tables, nested and with their declared schemas, as ``<path>/<table>.parquet``."""
    for name in DOCUMENT_LINES:
        t[name].write.mode("errorifexists").parquet(f"{path}/{name}.parquet")


def document_overview(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per document of every document table: how many lines it has, and which, in list order."""
    rows = [
        t[name].selectExpr(
            f"'{name}' AS source",
            f"CAST({SCHEMAS[name].fields[0].name} AS STRING) AS document_id",
            f"CAST(coalesce(array_size({lines}), 0) AS BIGINT) AS line_count",
            f"coalesce(transform({lines}, l -> CAST(l.{key} AS STRING)), array()) AS line_keys",
        )
        for name, (lines, key) in DOCUMENT_LINES.items()
    ]
    return reduce(DataFrame.union, rows)
