"""Shared fixtures: one local Spark session and builders for small test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from crossledger.schemas import SCHEMAS
from crossledger.session import build_session
from crossledger.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="crossledger-tests",
        shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _fill(schema, row):
    if row is None:
        return None
    if isinstance(row, dict):
        return tuple(_value(f.dataType, row.get(f.name)) for f in schema.fields)
    return row


def _value(dtype, v):
    from pyspark.sql.types import ArrayType, StructType

    if v is None:
        return None
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        return [_fill(dtype.elementType, e) for e in v]
    if dtype.typeName() == "decimal" and not isinstance(v, Decimal):
        return Decimal(str(v))
    if dtype.typeName() == "timestamp_ntz" and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``rows`` with the declared schema of table ``name``; missing fields are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([_fill(schema, r) for r in rows], schema=schema)


def tables(spark, **rows) -> Tables:
    """Test tables: the given ones from rows, every other table empty."""
    frames = {name: table(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Tables(spark, None, frames=frames)
