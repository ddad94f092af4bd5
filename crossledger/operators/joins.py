"""Join operators.

No operator forces a physical join: with adaptive execution Spark broadcasts a side only
after measuring it below ``spark.sql.autoBroadcastJoinThreshold`` at run time, and falls
back to a sort-merge join (with skewed partitions split) beyond it. Key expressions are
materialised as columns first, so every join is an equi-join (never a nested loop).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.text import code_in_sql, fold_sql, normalize_key_sql

KeySpec = str | Column


def _c(c: KeySpec) -> Column:
    """A key given as SQL text (a column name or any expression) or as a Column."""
    return F.expr(c) if isinstance(c, str) else c


def _keyed(df: DataFrame, keys: Sequence[KeySpec], prefix: str) -> tuple[DataFrame, list[str]]:
    names = [f"{prefix}{i}" for i in range(len(keys))]
    if all(isinstance(k, str) for k in keys):
        return df.selectExpr("*", *[f"{k} AS {n}" for k, n in zip(keys, names)]), names
    return df.withColumns({n: _c(k) for n, k in zip(names, keys)}), names


def _equi(left_names, right_names, null_safe: bool = False) -> Column:
    op = "<=>" if null_safe else "="
    return F.expr(" AND ".join(f"{ln} {op} {rn}" for ln, rn in zip(left_names, right_names)))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[KeySpec],
    right_keys: Sequence[KeySpec],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on key expressions; the temporary key columns are dropped afterwards.

    Keys are SQL text (column names or expressions) or Columns. Column names of the two
    sides must not overlap (rename first).
    """
    left_k, ln = _keyed(left, left_keys, "_lk")
    right_k, rn = _keyed(right, right_keys, "_rk")
    joined = left_k.join(right_k, _equi(ln, rn, null_safe), how)
    drop = ln if how in ("left_semi", "left_anti", "semi", "anti") else ln + rn
    return joined.drop(*drop)


def scan_by_keys(table: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Distinct values of ``on`` in ``table`` that also appear in ``keys``.

    The key list travels by semi-join on the executors; it is never collected into an
    IN-list or batched through the driver.
    """
    return table.select(on).join(keys.select(on).distinct(), on, "left_semi").distinct()


def join_header_detail(header: DataFrame, detail: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join of a document header to its detail rows."""
    return header.join(detail, on, "inner")


def join_line_errors(
    lines: DataFrame, log: DataFrame, header_id: str, detail_id: str,
    log_header: str = "ref_header_id", log_detail: str = "ref_detail_id", how: str = "inner",
) -> DataFrame:
    """Join document lines to integration-log rows that point at both the header and the line."""
    return join_on_keys(lines, log, [header_id, detail_id], [log_header, log_detail], how)


def join_optional(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left equi-join: every left row stays, unmatched ones with NULLs."""
    return left.join(right, on, "left")


def join_optional_where(left: DataFrame, right: DataFrame, on, condition: Column) -> DataFrame:
    """Left join with right-side predicates in the ON clause: unmatched left rows stay."""
    return left.join(right.where(condition), on, "left")


def join_stock(
    lines: DataFrame, stock: DataFrame, item: str, location: str, out: str, folded: bool = False
) -> DataFrame:
    """Attach stock on (item, location), ignoring case and trailing spaces; no stock becomes 0.

    Stock under several spellings of one key is summed first, so the join never multiplies lines.
    With ``folded`` the keys of both sides are folded already and ``stock`` has one row per key:
    it is then joined as it lies, without another shuffle.
    """
    if folded:
        s = stock.selectExpr("item_no AS _s_item", "location_code AS _s_loc", "remaining_qty AS _s_qty")
        joined = join_on_keys(lines, s, [item, location], ["_s_item", "_s_loc"], "left")
        return joined.selectExpr("*", f"coalesce(_s_qty, CAST(0 AS DECIMAL(18, 5))) AS {out}").drop("_s_item", "_s_loc", "_s_qty")
    s = stock.groupBy(F.expr(f"{fold_sql('item_no')} AS _s_item"), F.expr(f"{fold_sql('location_code')} AS _s_loc")).agg(
        F.expr("sum(remaining_qty) AS _s_qty")
    )
    joined = join_on_keys(lines, s, [fold_sql(item), fold_sql(location)], ["_s_item", "_s_loc"], "left")
    return joined.selectExpr("*", f"CAST(coalesce(_s_qty, 0) AS DECIMAL(18, 5)) AS {out}").drop("_s_item", "_s_loc", "_s_qty")


def error_rows(log: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Integration-log rows with error status, optionally of the given interface types."""
    cond = code_in_sql("log_status", ["E"])
    if types is not None:
        cond = f"{cond} AND {code_in_sql('log_type', types)}"
    return log.where(cond)


def join_error_roles(
    docs: DataFrame,
    log: DataFrame,
    doc_key: str,
    log_key: str,
    roles: Mapping[str, str],
    distinct_messages: bool = False,
) -> DataFrame:
    """Attach the error message of each role (interface type) with one left join per role.

    ``roles`` maps an output column to a log type; the keys are SQL text. A document with
    m errors of one role and n of another gives m x n rows. With ``distinct_messages`` each
    role is first reduced to its distinct messages per key, which gives the same rows after
    a final DISTINCT while keeping retried errors from multiplying. ``_has_<column>`` tells
    whether the role matched at all.
    """
    out = docs.selectExpr("*", f"{doc_key} AS _doc_key")
    for column, log_type in roles.items():
        role = error_rows(log, [log_type]).selectExpr(
            f"{log_key} AS _log_key", f"log_msg AS {column}", f"true AS _has_{column}"
        ).where("_log_key IS NOT NULL")
        if distinct_messages:
            role = role.distinct()
        out = out.join(role, F.expr("_doc_key = _log_key"), "left").drop("_log_key")
    return out.drop("_doc_key")


def join_any_key(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    left_columns: Sequence[str],
    right_columns: Sequence[str],
) -> DataFrame:
    """Rows of both sides where ANY of the key pairs match: the given columns, and ``matched``.

    Written directly, an OR condition plans as a nested-loop join, and one join per key pair reads
    both sides once each. Instead every row lists its keys with the number of their pair, so a
    single equi-join serves them all. A pair of rows comes once per matching key, and ``matched``
    is its number (from 0); group or de-duplicate by what the report counts. Keys are SQL text on
    each side and compare as text. NULL keys never match.
    """

    def keyed(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
        listed = ", ".join(f"{i}, CAST({key} AS string)" for i, key in enumerate(keys))
        return df.selectExpr(*columns, f"stack({len(keys)}, {listed}) AS (matched, _key)").where("_key IS NOT NULL")

    lefts = keyed(left, [lk for lk, _ in key_pairs], left_columns)
    rights = keyed(right, [rk for _, rk in key_pairs], right_columns)
    return lefts.join(rights, ["matched", "_key"]).select(*left_columns, *right_columns, "matched")


def join_prior_month_end(
    counts: DataFrame,
    adjustments: DataFrame,
    on: Sequence[tuple[KeySpec, KeySpec]],
    count_date: str,
    adjustment_date: str,
) -> DataFrame:
    """Match adjustments dated exactly midnight of the last day of the month before the count.

    The month end is a derived equi-join key, so this is a plain hash or sort-merge join.
    An adjustment with a time of day does not match.
    """
    left_keys = [lk for lk, _ in on] + [f"CAST(last_day(add_months(to_date({count_date}), -1)) AS TIMESTAMP_NTZ)"]
    right_keys = [rk for _, rk in on] + [adjustment_date]
    return join_on_keys(counts, adjustments, left_keys, right_keys, "inner")


def join_normalized(
    left: DataFrame,
    right: DataFrame,
    left_on: KeySpec,
    right_on: KeySpec,
    case: str = "lower",
    match_nulls: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Cross-system join on keys stripped of white space and case-folded.

    NULL keys match nothing unless ``match_nulls`` is set, in which case a NULL key
    matches every NULL key of the other side.
    """
    return join_on_keys(
        left, right, [normalize_key_sql(left_on, case)], [normalize_key_sql(right_on, case)], how, match_nulls
    )


def join_cross_system(
    left: DataFrame,
    right: DataFrame,
    left_on: KeySpec,
    right_on: KeySpec,
    match_nulls: bool = False,
    how: str = "left",
) -> DataFrame:
    """Cross-system join on exact keys; duplicates on the right multiply left rows."""
    return join_on_keys(left, right, [left_on], [right_on], how, match_nulls)


def flag_exists(
    df: DataFrame,
    other: DataFrame,
    left_on: str,
    right_on: str,
    flag: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Add a Boolean ``flag``: whether ``other`` has a row with the same key (SQL text).

    ``other`` is reduced to distinct keys first (map-side partial aggregation), so a key
    with many matches never multiplies rows. Written as a left join, the probe side can
    be pre-filtered by a runtime Bloom filter built from ``df``'s keys.
    """
    keys = other.selectExpr(f"{right_on} AS _fk")
    if not match_nulls:
        keys = keys.where("_fk IS NOT NULL")
    keys = keys.distinct().selectExpr("_fk", "true AS _fm")
    joined = join_on_keys(df, keys, [left_on], ["_fk"], "left", match_nulls)
    return joined.selectExpr("*", f"coalesce(_fm, false) AS {flag}").drop("_fk", "_fm")


def find_unposted(df: DataFrame, ledger_keys: DataFrame, left_on: KeySpec, right_on: KeySpec) -> DataFrame:
    """Rows of ``df`` whose key has no row in ``ledger_keys``; NULL keys are kept.

    An anti-join, written as a flag then a filter (not ``NOT IN``, which a single NULL
    would empty).
    """
    return flag_exists(df, ledger_keys, left_on, right_on, "_posted").where("NOT _posted").drop("_posted")


def join_optional_document(
    left: DataFrame,
    header: DataFrame,
    detail: DataFrame,
    header_id: str,
    left_on: KeySpec,
    header_on: KeySpec,
) -> DataFrame:
    """Left join to a header joined with its details; a header without details is absent."""
    document = header.join(detail, header_id, "inner")
    return join_on_keys(left, document, [left_on], [header_on], "left")
