"""Window operators: running totals and top-1 per key.

Every ordering ends in a unique tie-breaker and every running total states its frame
(``ROWS`` from the partition start to the current row); the default frame would lump
rows with equal sort keys together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnSpec = str | Column


def _c(c: ColumnSpec) -> Column:
    """A column given as SQL text (a name or an expression) or as a Column."""
    return F.expr(c) if isinstance(c, str) else c


_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _all_text(*groups) -> bool:
    return all(isinstance(x, str) for group in groups for x in group)


def _over(partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    spec = f"PARTITION BY {', '.join(partition_by)}"
    if order_by:
        spec += f" ORDER BY {', '.join(order_by)}"
    return f"OVER ({spec} {frame})".replace(" )", ")")


def running_sum(
    df: DataFrame,
    value: ColumnSpec,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnSpec],
    out: str,
    chunk_by: Sequence[str] = (),
    totals_from: DataFrame | None = None,
    with_chunks: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per partition, in ``order_by`` order.

    ``value`` and the order are SQL text (``"reservation_id ASC NULLS FIRST"``) or Columns.
    A window puts a whole partition in one task, so a hot key (one item at one location
    carrying a large share of the rows) would make one straggler. With ``chunk_by`` (a
    leading prefix of the order, such as the posting day) the partition is split into
    chunks: chunk totals are aggregated (partial, map-side), turned into per-chunk
    offsets by a window over at most one row per chunk, and added to a running sum
    computed within each chunk. The result is identical; no task holds more than one chunk.

    With ``chunk_by`` the partition and chunk keys must not be NULL (give a NULL-able key
    a non-NULL surrogate first). When ``df`` is already hash-partitioned on exactly
    ``partition_by + chunk_by``, neither the window nor the offset join shuffles the rows
    again; only the small chunk totals move. ``totals_from`` names the same rows before
    that repartitioning: the chunk totals are then aggregated map-side from it instead of
    going through the row shuffle a second time.

    ``with_chunks`` adds columns that depend on the partition alone. It gets the chunk offsets, one
    row per chunk and already dealt by partition, so a join there spares the rows a shuffle.
    """
    if not (isinstance(value, str) and _all_text(order_by)):
        return _running_sum_columns(df, value, partition_by, order_by, out, chunk_by, totals_from, with_chunks)
    if not chunk_by:
        return df.selectExpr("*", f"sum({value}) {_over(partition_by, order_by, _FRAME)} AS {out}")
    keys = [*partition_by, *chunk_by]
    within = df.selectExpr("*", f"sum({value}) {_over(keys, order_by, _FRAME)} AS _rs_within")
    source = df if totals_from is None else totals_from
    totals = source.selectExpr(*keys, f"{value} AS _rs_value").groupBy(*keys).agg(F.expr("sum(_rs_value) AS _rs_chunk"))
    offsets = totals.selectExpr(
        *keys, f"sum(_rs_chunk) {_over(partition_by, chunk_by, _FRAME)} - _rs_chunk AS _rs_offset"
    )
    if with_chunks:
        offsets = with_chunks(offsets)
    joined = within.join(offsets, list(keys), "inner")
    return joined.selectExpr("*", f"_rs_offset + _rs_within AS {out}").drop("_rs_within", "_rs_offset")


def _running_sum_columns(df, value, partition_by, order_by, out, chunk_by, totals_from, with_chunks) -> DataFrame:
    """``running_sum`` for Column arguments, through the Window API."""
    value_col = _c(value)
    order = [_c(o) for o in order_by]
    if not chunk_by:
        w = Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value_col).over(w))
    staged = df.withColumn("_rs_value", value_col)
    keys = [*partition_by, *chunk_by]
    w_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = staged.withColumn("_rs_within", F.sum("_rs_value").over(w_rows))
    source = staged if totals_from is None else totals_from.withColumn("_rs_value", value_col)
    totals = source.groupBy(*keys).agg(F.sum("_rs_value").alias("_rs_chunk"))
    w_chunks = Window.partitionBy(*partition_by).orderBy(*chunk_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = totals.withColumn("_rs_offset", F.sum("_rs_chunk").over(w_chunks) - F.col("_rs_chunk")).drop(
        "_rs_chunk"
    )
    if with_chunks:
        offsets = with_chunks(offsets)
    joined = within.join(offsets, [*keys], "inner")
    return joined.withColumn(out, F.col("_rs_offset") + F.col("_rs_within")).drop(
        "_rs_value", "_rs_within", "_rs_offset"
    )


def running_unreserved(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnSpec],
    quantity: str = "transfer_qty",
    reserved: str = "reserved_qty",
    out: str = "unreserved_qty",
) -> DataFrame:
    """Line quantity minus the running absolute reservation (NULL as 0) of the line."""
    from crossledger.functions.quantities import net_quantity_sql

    rows = running_sum(df, f"abs(coalesce({reserved}, 0))", partition_by, order_by, "_reserved_run")
    return rows.selectExpr("*", f"{net_quantity_sql(quantity, '_reserved_run')} AS {out}").drop("_reserved_run")


def running_available(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnSpec],
    chunk_by: Sequence[str] = (),
    totals_from: DataFrame | None = None,
    with_chunks: Callable[[DataFrame], DataFrame] | None = None,
    stock: str = "initial_stock",
    reserved: str = "reserved_qty",
    out: str = "available_qty",
) -> DataFrame:
    """Opening stock plus the running signed reservation (NULL as 0), in posting order.

    The column ``stock`` is one of ``df``, or one that ``with_chunks`` adds (see `running_sum`).
    """
    from crossledger.functions.quantities import QTY_SQL

    rows = running_sum(
        df, f"coalesce({reserved}, 0)", partition_by, order_by, "_signed_run", chunk_by, totals_from, with_chunks
    )
    return rows.selectExpr("*", f"CAST({stock} + _signed_run AS {QTY_SQL}) AS {out}").drop("_signed_run")


def first_per_key(df: DataFrame, keys: Sequence[ColumnSpec], order: Sequence[ColumnSpec]) -> DataFrame:
    """Keep the first row per key in ``order`` (which must end in a unique tie-breaker).

    Keys and order are SQL text (``"modified_at DESC NULLS LAST"``) or Columns.
    ``row_number() = 1`` lets Spark insert a group limit before the shuffle, so each task
    forwards one row per key rather than all of them.
    """
    if _all_text(keys, order):
        ranked = df.selectExpr("*", f"row_number() {_over(keys, order)} AS _rn")
        return ranked.where("_rn = 1").drop("_rn")
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(*[_c(o) for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnSpec], ts: str, tie_breakers: Sequence[ColumnSpec] = ()
) -> DataFrame:
    """Most recent row per key by ``ts`` (NULL lowest), then the given tie-breakers."""
    if _all_text(keys, tie_breakers):
        return first_per_key(df, keys, [f"{ts} DESC NULLS LAST", *tie_breakers])
    return first_per_key(df, keys, [F.col(ts).desc_nulls_last(), *tie_breakers])


def dedupe_ordered(df: DataFrame, keys: Sequence[ColumnSpec], order: Sequence[ColumnSpec]) -> DataFrame:
    """Sort, then keep the first row per key; unlike ``dropDuplicates`` the kept row is fixed."""
    return first_per_key(df, keys, order)
