"""Report ordering and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_report(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Multi-key sort in mixed directions, by column names (``"-name"`` descends) or Columns.

    NULLs sort lowest: first ascending, last descending.
    """
    keys = [F.desc_nulls_last(o[1:]) if isinstance(o, str) and o.startswith("-") else o for o in order]
    return df.orderBy(*keys)


def number_rows(df: DataFrame, order: Sequence[Column | str], out: str = "row_no") -> DataFrame:
    """Number the rows 1..n without gaps, in ``order`` (which must be a total order).

    A window without partitions would pull every row into one task. Instead the rows are
    range-partitioned and sorted by a global sort, and each row's number is its position
    within its partition plus the number of rows in earlier partitions. The partition
    counts (one row per partition, a bound fixed by the shuffle width) are broadcast.
    The sorted rows are checkpointed to the shared checkpoint folder first, so that both
    uses see the same partitions even if an executor is lost and a stage recomputed.
    """
    from crossledger.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    result = numbered.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    return result.select(out, *df.columns)
