"""Keeping the stored ERP stock current while new and corrected ledger entries arrive.

The stock is never summed anew. Every batch of entries gives a small table of changes: what the
arriving entries add, less what the entries that they correct had added. Stock is the last merged
table plus the changes since. All tables are versioned by batch, so a batch that is run again after
a failure replaces its own first attempt and nothing counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.operators.aggregates import STOCK_ENTRY_TYPES
from crossledger.schemas import SCHEMAS
from crossledger.sources.sinks import read_builds, write_snapshot
from crossledger.sources.tables import Tables
from crossledger.streaming.refresh import run_stream

#: Batches after which their changes are merged into a new stock table.
MERGE_EVERY = 100
_BATCH = "CAST(param_batch AS BIGINT)"
_KEYS = ["item_no", "location_code"]


def _summed(entries: DataFrame) -> DataFrame:
    """Stock and number of entries that make it up, per item and location; ``sign`` takes entries back."""
    types = ", ".join(map(str, STOCK_ENTRY_TYPES))
    counted = entries.where(f"entry_type IN ({types}) AND remaining_qty > 0").groupBy(*_KEYS)
    return counted.agg(F.expr("sum(sign * remaining_qty) AS quantity"), F.expr("sum(sign) AS entries"))


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_KEYS).agg(F.sum("quantity").cast("decimal(38,5)").alias("quantity"), F.sum("entries").alias("entries"))


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    write_snapshot(rows, path, {"batch": batch_id}, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def _stock(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest merged table plus all changes since."""
    merged = read_builds(spark, f"{path}/merged")
    if merged is None:
        return None
    changes = read_builds(spark, f"{path}/changes")
    # The marker rows of a few batches tell which table is the newest; it may hold no stock at all.
    upto = spark.read.parquet(f"{path}/merged").selectExpr("max(CAST(param_batch AS BIGINT))").first()[0]
    parts = merged.where(f"{_BATCH} = {upto}").select(*_KEYS, "quantity", "entries")
    if changes is not None:
        parts = parts.union(changes.where(f"{_BATCH} > {upto}").select(*parts.columns))
    return _added(parts)


def maintain_stock(t: Tables, arrivals: str, path: str, checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Keep the stock table under ``path`` current while ledger entries arrive as files in ``arrivals``.

    An entry replaces the one with its number whole, whether that stands in ``item_ledger`` or
    arrived in an earlier batch; others are added. Entries that arrive again unchanged change
    nothing. Of different versions in one batch, the one with the highest values counts, as nothing
    tells which is newer. ``item_ledger`` itself must stand still.
    """
    spark, ledger = t.spark, t["item_ledger"]
    names = SCHEMAS["ledger_delta"].names

    def update(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("entry_no").agg(F.max(F.struct(*names)).alias("entry")).select("entry.*")
        _store(newest, f"{path}/entries", batch_id)
        stored = read_builds(spark, f"{path}/entries")
        arrived = stored.where(f"{_BATCH} = {batch_id}").select(*names)
        low, high = arrived.selectExpr("min(entry_no)", "max(entry_no)").first()
        if low is None:
            return
        # Numbers grow with time, so this range spares most of the ledger's files.
        near, numbers = f"entry_no BETWEEN {low} AND {high}", arrived.select("entry_no")
        former = stored.where(f"{near} AND {_BATCH} < {batch_id}").join(numbers, "entry_no", "left_semi")
        former = former.groupBy("entry_no").agg(F.max_by(F.struct(*names), F.expr(_BATCH)).alias("entry")).select("entry.*")
        first = ledger.where(near).select(*names).join(numbers, "entry_no", "left_semi").join(former, "entry_no", "left_anti")
        replaced = former.unionByName(first)
        change = arrived.selectExpr("*", "1L AS sign").unionByName(replaced.selectExpr("*", "-1L AS sign"))
        _store(_summed(change).selectExpr(*_KEYS, "CAST(quantity AS decimal(38,5)) AS quantity", "entries"), f"{path}/changes", batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            _store(_stock(spark, path), f"{path}/merged", batch_id)

    if read_builds(spark, f"{path}/merged") is None:
        start = _summed(ledger.selectExpr("*", "1L AS sign"))
        _store(start.selectExpr(*_KEYS, "CAST(quantity AS decimal(38,5)) AS quantity", "entries"), f"{path}/merged", -1)
    reader = spark.readStream.schema(SCHEMAS["ledger_delta"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return run_stream(reader.parquet(arrivals).writeStream.foreachBatch(update), checkpoint, available_now)


def read_stock(spark: SparkSession, path: str) -> DataFrame:
    """The stored stock: item_no, location_code, remaining_qty, for pairs that have any."""
    return _stock(spark, path).where("entries > 0").selectExpr(*_KEYS, "CAST(quantity AS decimal(18,5)) AS remaining_qty")
