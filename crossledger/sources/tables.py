"""Reading the source tables.

Every table is read through its declared schema (``crossledger.schemas``). A source is
either a Parquet folder (one sub-path per table) or a JDBC database; one report can mix
both, which is how the ERP and the ops system meet in one Spark plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossledger.schemas import SCHEMAS
from crossledger.sources.flat import DOCUMENT_LINES, FlatSource, flat_schemas, nest_lines


@dataclass(frozen=True)
class ParquetSource:
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of files)."""

    root: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"


@dataclass(frozen=True)
class JdbcSource:
    """Tables in a database reached over JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)`` so that
    large tables are read by many tasks in parallel rather than through one connection.
    ``table_names`` maps our table names to the database's own, when they differ.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partitioning: Mapping[str, tuple[str, int, int, int]] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast to the declared schema, in declared column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, source: ParquetSource | JdbcSource | FlatSource, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Parquet scans get column pruning and filter pushdown from Catalyst. JDBC scans are
    split on a numeric column when ``partitioning`` names one for the table. A flat source's
    documents are nested from their header and line tables.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    if not isinstance(source, FlatSource):
        return _scan(spark, source, name, SCHEMAS[name])
    if name not in DOCUMENT_LINES:
        return _scan(spark, source.source, name, SCHEMAS[name])
    header, line = flat_schemas(name)
    headers, lines = _scan(spark, source.source, f"{name}_header", header), _scan(spark, source.source, f"{name}_line", line)
    return nest_lines(headers, lines, name)


def _scan(spark: SparkSession, source: ParquetSource | JdbcSource, name: str, schema: StructType) -> DataFrame:
    if isinstance(source, ParquetSource):
        return spark.read.schema(schema).parquet(source.path(name))
    db_table = source.table_names.get(name, name)
    reader = spark.read.format("jdbc").option("url", source.url).option("dbtable", db_table)
    for key, value in source.properties.items():
        reader = reader.option(key, value)
    if name in source.partitioning:
        column, lower, upper, partitions = source.partitioning[name]
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return _conform(reader.load(), schema)


def scan_date_bounded(
    spark: SparkSession,
    source: ParquetSource | JdbcSource,
    name: str,
    column: str,
    start,
    end,
) -> DataFrame:
    """Read a table keeping rows whose ``column`` lies in the inclusive range.

    The bounds are typed literals, so the predicate reaches the Parquet reader (row-group
    skipping) or the JDBC ``WHERE`` clause.
    """
    from crossledger.operators.filters import filter_date_range

    return filter_date_range(scan_table(spark, source, name), column, start, end)


class Tables(Mapping):
    """The source tables of one report run, read lazily with declared schemas.

    ``sources`` maps a table name to its source; ``default`` serves every other table.
    Passing a ``ParquetSource`` for the ERP tables and a ``JdbcSource`` for the ops tables
    feeds one report from two systems (a federated scan).
    """

    def __init__(
        self,
        spark: SparkSession,
        default: ParquetSource | JdbcSource | FlatSource | str | None = None,
        sources: Mapping[str, ParquetSource | JdbcSource | FlatSource] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        if isinstance(default, str):
            default = ParquetSource(default)
        self.spark = spark
        self.default = default
        self.sources = dict(sources or {})
        self._given: dict[str, DataFrame] = dict(frames or {})
        self._frames = dict(self._given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self.sources.get(name, self.default)
            if source is None:
                raise KeyError(f"no source for table {name!r}")
            self._frames[name] = scan_table(self.spark, source, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def fresh(self) -> "Tables":
        """The same tables opened anew: a DataFrame keeps the list of files it was made from."""
        return Tables(self.spark, self.default, self.sources, self._given)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.default, self.sources, merged)


def scan_federated(
    spark: SparkSession, sources: Mapping[str, ParquetSource | JdbcSource | FlatSource | str]
) -> Tables:
    """One table map over several systems: ``{table name: source}``."""
    resolved = {
        name: ParquetSource(src) if isinstance(src, str) else src for name, src in sources.items()
    }
    return Tables(spark, None, resolved)


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a date, datetime or ISO text."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
