"""Serving reports from stored snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from crossledger.functions.time import check_range
from crossledger.plans.logistics import replenishment_status
from crossledger.sources.sinks import report_snapshot

# How long a stored replenishment status stays current.
STATUS_TTL_SECONDS = 3600


def replenishment_status_snapshot(
    t: Mapping[str, DataFrame],
    path: str,
    start,
    end,
    refresh: bool = False,
    ttl_seconds: float = STATUS_TTL_SECONDS,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The replenishment status for (start, end), from a snapshot younger than the TTL.

    The snapshot table at ``path`` holds one stored result per (start, end); a rebuild
    replaces only the requested pair.
    """
    start, end = check_range(start, end)
    spark = t["replen_order"].sparkSession
    return report_snapshot(
        spark,
        lambda: replenishment_status(t, start, end),
        path,
        {"start": start, "end": end},
        ttl_seconds=ttl_seconds,
        refresh=refresh,
        now=now,
    )
