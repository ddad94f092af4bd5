"""Spark session settings the reports are written for, and the shared checkpoint folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings every report relies on: UTC session time (timestamps carry no zone), adaptive
# execution for runtime join selection, partition coalescing and skew splitting, and ANSI
# mode so that overflows and bad casts fail instead of turning into NULL.
REPORT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "crossledger",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the report settings applied.

    On a cluster leave ``master`` unset so the launcher decides; ``shuffle_partitions``
    should then be sized so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REPORT_CONF)
    conf["spark.ui.enabled"] = "false"
    # Python call sites are captured for every Column function to enrich error messages;
    # each capture costs JVM round trips while a report's plan is built.
    conf["spark.python.sql.dataFrameDebugging.enabled"] = "false"
    # Checkpoint files of a run (row numbering) are removed once nothing refers to them.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_report_conf(spark)
    return spark


def apply_report_conf(spark: SparkSession) -> None:
    """Set the runtime settings the reports rely on in an existing session."""
    for key, value in REPORT_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored snapshots, stream progress and lineage cuts live under it, so that they survive
    the loss of any executor. The folder is never chosen here: a cluster names it, and
    tests set their own. The same root is returned on every run, which is what lets a
    restarted stream resume from its progress.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root and context_dir:
        # setCheckpointDir places the context's own folder one level below the named one.
        root = posixpath.dirname(context_dir.rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and snapshots"
        )
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
