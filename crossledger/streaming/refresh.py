"""Keeping stored reports current as integration-log rows arrive.

Both jobs read the integration log as a file stream (new Parquet files in its folder are
new rows) and act once per micro-batch through ``foreachBatch``. Stream progress lives in
a checkpoint folder, so a restarted job resumes after the last committed batch. Stored
results are only ever appended to, as new versions; readers take the newest complete
version, so replaying a batch gives the same stored result and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.functions.time import check_range
from crossledger.operators.joins import error_rows
from crossledger.plans.logistics import replenishment_status
from crossledger.plans.posting import LOG_ITEM_JOURNAL, unposted_sales
from crossledger.schemas import SCHEMAS
from crossledger.session import checkpoint_root
from crossledger.sources.sinks import new_build_id, read_snapshot, write_snapshot
from crossledger.sources.tables import Tables

# Version of the layout of stored results and stream progress. Stream progress and the
# results it produced belong together, so both live under one folder per layout version:
# a new layout starts from scratch instead of misreading or resuming an older one. A change to a
# stored report's rules needs a new version too.
STORE_LAYOUT = "v3"


def stream_location(spark: SparkSession, job: str, *identity: object) -> str:
    """A stable folder under the shared checkpoint root for one job and its inputs."""
    digest = hashlib.sha1("|".join(str(i) for i in identity).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/crossledger/{STORE_LAYOUT}/{job}/{digest}"


def log_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The integration log as a stream of new rows, read with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["integration_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(log_path)


def run_stream(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def refresh_on_arrival(
    spark: SparkSession,
    log_path: str,
    build: Callable[[], DataFrame],
    snapshot_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Rebuild a stored report whenever new integration-log rows arrive.

    Each non-empty micro-batch recomputes ``build()`` over the current tables and stores
    it as the newest build of the snapshot (``read_refreshed`` returns it whole). The
    rebuild does not depend on the batch, so arrival order, late rows and replays change
    nothing; stream progress in ``checkpoint`` makes a restart resume after the last
    committed batch.
    """

    def store(prefix: str) -> None:
        built_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        write_snapshot(build(), snapshot_path, {}, built_at, new_build_id(built_at, prefix))

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store(f"{batch_id:012d}-")

    def bootstrap() -> None:
        # Before the first arrival there is nothing to refresh: store the current report.
        if read_snapshot(spark, snapshot_path, {})[0] is None:
            store("initial-")

    if not available_now:
        bootstrap()
    stream = log_stream(spark, log_path).select("log_id")
    query = run_stream(stream.writeStream.foreachBatch(rebuild), checkpoint, available_now)
    if available_now:
        bootstrap()
    return query


def read_refreshed(spark: SparkSession, snapshot_path: str) -> DataFrame | None:
    """The newest build stored by ``refresh_on_arrival`` (None before the first one)."""
    rows, _ = read_snapshot(spark, snapshot_path, {})
    return rows


def refresh_replenishment_status(
    t: Tables,
    log_path: str,
    start,
    end,
    snapshot_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep the stored replenishment status for (start, end) current as log rows arrive."""
    start, end = check_range(start, end)
    return refresh_on_arrival(
        t.spark, log_path, lambda: replenishment_status(t.fresh(), start, end), snapshot_path, checkpoint, available_now
    )


def maintain_unposted_sales(
    t: Tables,
    log_path: str,
    start,
    end,
    state_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep the stored unposted-sales result current as item-journal errors stream in.

    The state holds the first error row of every failing line, whether or not its sales order has
    arrived yet. Each batch is merged into it and the whole state is stored as a new build, so a
    replayed batch changes nothing. The result is the batch report over this state instead of the
    log, and over the other tables as they stand at that moment: late orders appear, and orders
    posted since then go. A run over what is available ends with such a result even if no row
    arrived.
    """
    start, end = check_range(start, end)
    errors_path, result_path = f"{state_path}/errors", f"{state_path}/result"

    def store(rows: DataFrame, path: str, prefix: str) -> None:
        built_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        write_snapshot(rows, path, {}, built_at, new_build_id(built_at, prefix))

    def derive(prefix: str) -> None:
        errors, _ = read_snapshot(t.spark, errors_path, {})
        if errors is not None:
            store(unposted_sales(t.fresh().with_frames(integration_log=errors), start, end), result_path, prefix)

    def update(batch: DataFrame, batch_id: int) -> None:
        failing = error_rows(batch, [LOG_ITEM_JOURNAL]).where("ref_header_id IS NOT NULL AND ref_detail_id IS NOT NULL")
        failing = failing.select(*SCHEMAS["integration_log"].names)
        known, _ = read_snapshot(t.spark, errors_path, {})
        merged = failing if known is None else failing.unionByName(known)
        first = merged.groupBy("ref_header_id", "ref_detail_id").agg(F.min_by(F.struct("*"), "log_id").alias("row"))
        store(first.select("row.*"), errors_path, f"{batch_id:012d}-")
        derive(f"{batch_id:012d}-")

    stream = log_stream(t.spark, log_path)
    query = run_stream(stream.writeStream.foreachBatch(update), checkpoint, available_now)
    if available_now:
        derive("current-")
    return query


def read_unposted_sales(t: Tables, state_path: str) -> DataFrame:
    """The newest result stored by ``maintain_unposted_sales``; no rows before the first arrival."""
    rows, _ = read_snapshot(t.spark, f"{state_path}/result", {})
    if rows is None:
        nothing = t.spark.createDataFrame([], SCHEMAS["integration_log"])
        return unposted_sales(t.with_frames(integration_log=nothing), None, None)
    return rows
