"""Exporting reports and serving them from stored snapshots.

Reports are published as files under a shared root. Nothing here deletes or overwrites
existing files: an export refuses a target that exists, and a stored snapshot is a Parquet
table to which every build is appended as a new version (partitioned by parameter set and
build). Readers take the newest complete build of a parameter set, so a failed or repeated
build never damages the stored result and other parameter sets are never touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# CSV settings that reproduce a spreadsheet-style export: a header, quotes doubled inside
# quoted text, padding kept, and NULL written like the empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def sink_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write a report as UTF-8 CSV part files with a header, and return the number of rows written.

    Rows are counted on their way to the files. The target must not exist yet. Texts may hold line
    breaks, so readers need a parser for quoted fields of several lines (``multiLine`` in Spark).
    Times are written with the fractions of a second that they have.
    """
    counted = Observation()
    times = {name: F.col(name).cast("string") for name, kind in df.dtypes if kind == "timestamp_ntz"}
    observed = df.withColumns(times).observe(counted, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists").options(**CSV_OPTIONS)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)
    return counted.get["rows"]


def report_stamp(start=None, end=None, run_at: dt.datetime | None = None) -> str:
    """Name of one published version of a report: its date range, or its run time."""
    if start is not None or end is not None:
        return f"{start or 'open'}_{end or 'open'}"
    return (run_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S")


def sink_report(
    df: DataFrame,
    root: str,
    name: str,
    stamp: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Publish a report under ``root/name/stamp`` and return that path.

    An existing report under the same stamp is never replaced: the write fails instead, and
    a re-run publishes under a new stamp.
    """
    path = f"{root.rstrip('/')}/{name}/{stamp}"
    if fmt == "csv":
        sink_csv(df, path, partition_by)
        return path
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


PARAM_PREFIX = "param_"
BUILT_AT = "_built_at"
ROW_KIND = "_row_kind"
BUILD_ID = "_build_id"


def _param_columns(params: Mapping[str, object]) -> dict[str, str]:
    # A missing parameter is stored as 'none': an empty partition value would read back as NULL.
    return {f"{PARAM_PREFIX}{k}": "none" if v is None else str(v) for k, v in params.items()}


def new_build_id(built_at: dt.datetime, prefix: str = "") -> str:
    """A build name that sorts by build time and is unique across attempts."""
    return f"{prefix}{built_at.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    df: DataFrame, path: str, params: Mapping[str, object], built_at: dt.datetime, build_id: str | None = None
) -> str:
    """Append ``df`` as a new build of the snapshot of one parameter set; return its build id.

    A marker row (all report columns NULL) is stored with the rows: it records the build
    time and marks the build complete, so an empty result is still a build of its own.
    """
    spark = df.sparkSession
    build_id = build_id or new_build_id(built_at)
    meta = {c: F.lit(v) for c, v in _param_columns(params).items()}
    meta[BUILD_ID] = F.lit(build_id)
    # From text, so the stored build time does not depend on the session or process time zone.
    built = F.lit(built_at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    rows = df.select(
        *df.columns, F.lit("row").alias(ROW_KIND), built.alias(BUILT_AT), *[v.alias(k) for k, v in meta.items()]
    )
    marker = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
        F.lit("build").alias(ROW_KIND), built.alias(BUILT_AT), *[v.alias(k) for k, v in meta.items()],
    )
    rows.unionByName(marker).write.mode("append").partitionBy(*meta).parquet(path)
    return build_id


def read_text_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a partitioned table keeping partition values as text; None if absent."""
    inference = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(inference)
    spark.conf.set(inference, "false")
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
    finally:
        spark.conf.set(inference, previous)


def read_snapshot(spark: SparkSession, path: str, params: Mapping[str, object]):
    """Rows and build time of the newest complete build of one parameter set.

    Returns ``(None, None)`` when the parameter set has no build yet.
    """
    table = read_text_partitions(spark, path)
    if table is None or not {ROW_KIND, BUILT_AT, BUILD_ID} <= set(table.columns):
        return None, None
    cond = F.lit(True)
    for column, value in _param_columns(params).items():
        if column not in table.columns:
            return None, None
        cond = cond & (F.col(column) == F.lit(value))
    selected = table.where(cond)
    latest = (
        selected.where(F.col(ROW_KIND) == "build")
        .agg(F.max(F.struct(BUILT_AT, BUILD_ID)).alias("b"))
        .first()["b"]
    )
    if latest is None:
        return None, None
    rows = selected.where((F.col(ROW_KIND) == "row") & (F.col(BUILD_ID) == F.lit(latest[BUILD_ID])))
    report_columns = [
        c for c in table.columns if c not in (ROW_KIND, BUILT_AT, BUILD_ID) and not c.startswith(PARAM_PREFIX)
    ]
    return rows.select(*report_columns), latest[BUILT_AT]


def read_builds(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the newest complete build of every parameter set, with their ``param_`` columns; None if absent."""
    table = read_text_partitions(spark, path)
    if table is None or ROW_KIND not in table.columns:
        return None
    params = [c for c in table.columns if c.startswith(PARAM_PREFIX)]
    newest = table.where(F.col(ROW_KIND) == "build").groupBy(*params).agg(F.max_by(BUILD_ID, F.struct(BUILT_AT, BUILD_ID)).alias(BUILD_ID))
    return table.where(F.col(ROW_KIND) == "row").join(newest, [*params, BUILD_ID], "left_semi").drop(ROW_KIND, BUILT_AT, BUILD_ID)


def report_snapshot(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    params: Mapping[str, object],
    ttl_seconds: float = 3600,
    refresh: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Serve a report from its stored snapshot, rebuilding it when stale or on demand.

    If a snapshot for ``params`` exists, is younger than ``ttl_seconds`` and ``refresh``
    is false, its stored rows are returned unchanged. Otherwise ``build()`` is stored as a
    new build for ``params`` (other parameter sets are untouched) and its stored rows are
    returned.
    """
    now = (now or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None)
    if not refresh:
        rows, built_at = read_snapshot(spark, path, params)
        if rows is not None and (now - built_at).total_seconds() < ttl_seconds:
            return rows
    write_snapshot(build(), path, params, now)
    rows, _ = read_snapshot(spark, path, params)
    return rows
