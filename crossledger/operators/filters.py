"""Projections and row filters.

All filters are Column predicates, so Catalyst pushes the ones on plain source columns
into the Parquet scan (row-group skipping) or the JDBC query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.text import code_in, is_blank
from crossledger.functions.time import to_date
from crossledger.sources.tables import ts_literal


def project_columns(
    df: DataFrame,
    rename: Mapping[str, str] | Sequence[str],
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select columns (``{source: output}`` renames them) and append constant columns."""
    if isinstance(rename, Mapping):
        cols = [F.col(src).alias(dst) for src, dst in rename.items()]
    else:
        cols = [F.col(c) for c in rename]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def arrange_columns(
    df: DataFrame,
    first: Sequence[str] = (),
    after: Mapping[str, str] | None = None,
    last: Sequence[str] = (),
    hide: Sequence[str] = (),
) -> DataFrame:
    """Reorder columns: ``first`` to the front, ``after[c] = anchor`` right after the anchor,
    ``last`` to the end; ``hide`` drops columns."""
    after = dict(after or {})
    moved = set(first) | set(after) | set(last) | set(hide)
    middle = [c for c in df.columns if c not in moved]
    order = list(first) + middle
    for col, anchor in after.items():
        order.insert(order.index(anchor) + 1, col)
    order += list(last)
    return df.select(*order)


def filter_codes(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose code is one of ``values``, ignoring case and trailing spaces."""
    return df.where(code_in(column, values))


def date_range_condition(c: Column | str, start, end) -> Column:
    """Inclusive range in which the end means midnight of the end date.

    A missing bound leaves that side open. The bounds are typed ``timestamp_ntz``
    literals, so a range on a source column is pushed into the scan.
    """
    start, end = to_date(start), to_date(end)
    if isinstance(c, str):
        terms = []
        if start is not None:
            terms.append(f"{c} >= TIMESTAMP_NTZ '{start.isoformat()} 00:00:00'")
        if end is not None:
            terms.append(f"{c} <= TIMESTAMP_NTZ '{end.isoformat()} 00:00:00'")
        return F.expr(" AND ".join(terms) if terms else "true")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts_literal(start))
    if end is not None:
        cond = cond & (c <= ts_literal(end))
    return cond


def filter_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``column`` between ``start`` and ``end`` midnight, both inclusive."""
    start, end = to_date(start), to_date(end)
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")
    if start is None and end is None:
        return df
    return df.where(date_range_condition(column, start, end))


def filter_any_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``columns`` is not NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return df.where(cond)


def filter_blank(df: DataFrame, column: str, negate: bool = False) -> DataFrame:
    """Keep rows whose ``column`` is NULL, empty or white space (or the others, negated)."""
    cond = is_blank(column)
    return df.where(~cond if negate else cond)


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows whose ``column`` starts with ``prefix`` (a LIKE 'x%' test)."""
    return df.where(F.col(column).startswith(prefix))


def exclude_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop rows starting with ``prefix``; NULLs stay. The prefix is literal text."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.startswith(prefix))


def filter_exceptions(df: DataFrame, condition: Column) -> DataFrame:
    """Keep report rows that are exceptions under a computed condition."""
    return df.where(F.coalesce(condition, F.lit(False)))
