"""Business rules as native column expressions.

A rule set is a list of ``(condition, label)`` pairs. ``first_match`` builds an ordered
CASE (the first true condition wins); ``all_matches`` joins the labels of every true
condition. Both stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossledger.functions.text import normalize_key_sql, sql_literal


def _col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def first_match_sql(rules: Sequence[tuple[str, str]], default: str | None = "") -> str:
    """SQL CASE of ``(condition, label)`` rules: the first true condition wins."""
    branches = " ".join(f"WHEN coalesce({cond}, false) THEN {sql_literal(label)}" for cond, label in rules)
    otherwise = "NULL" if default is None else sql_literal(default)
    return f"CASE {branches} ELSE {otherwise} END"


def first_match(rules: Sequence[tuple[Column | str, str]], default: str | None = "") -> Column:
    """Label of the first rule whose condition is true (NULL conditions count as false)."""
    if all(isinstance(cond, str) for cond, _ in rules):
        return F.expr(first_match_sql(rules, default))
    expr = None
    for condition, label in rules:
        cond = F.coalesce(_col(condition), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def all_matches_sql(rules: Sequence[tuple[str, str]], sep: str = "; ") -> str:
    """SQL joining the labels of every true rule, in rule order; '' when none holds."""
    parts = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN {sql_literal(label)} END" for cond, label in rules)
    return f"concat_ws({sql_literal(sep)}, {parts})"


def all_matches(rules: Sequence[tuple[str, str]], sep: str = "; ") -> Column:
    """Labels of every true rule, in rule order, joined by ``sep``; '' when none holds."""
    return F.expr(all_matches_sql(rules, sep))


def decode_code(c: str, labels: Mapping[int, str], default: str | None = None) -> Column:
    """Map an integer code to its label; other codes fall back to ``default`` or the code as text."""
    branches = " ".join(f"WHEN {c} = {int(code)} THEN {sql_literal(label)}" for code, label in labels.items())
    fallback = sql_literal(default) if default is not None else f"CAST({c} AS STRING)"
    return F.expr(f"CASE {branches} ELSE {fallback} END")


def label_status(condition: Column | str, yes: str, no: str) -> Column:
    """Two-way label from a test; a NULL test takes the ``no`` label."""
    if isinstance(condition, str):
        return F.expr(f"CASE WHEN coalesce({condition}, false) THEN {sql_literal(yes)} ELSE {sql_literal(no)} END")
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


# Labels of the replenishment next-action rules, first match wins.
ACTION_COMPLETED = "Completed"
ACTION_VARIANCE = "There are Variance in Receiving - Require to Confirm Receipt Manually in Portal"
ACTION_CLOSE_BOTH = "TruckUnload must be Closed and Receiving must be Closed"
ACTION_CLOSE_RECEIVING = "Receiving must be Closed"
ACTION_CLOSE_UNLOAD = "TruckUnload must be Closed"


def replenishment_action(unload: str, receipt: str, posted: str) -> Column:
    """Next action for a replenishment, from exact unload, receipt and posted-flag values."""
    return first_match(
        [
            (f"{unload} = 'Closed' AND {receipt} = 'Closed'", ACTION_COMPLETED),
            (f"{receipt} = 'Received'", ACTION_VARIANCE),
            (f"{unload} = 'Open' AND {receipt} = 'New'", ACTION_CLOSE_BOTH),
            (f"{unload} = 'Closed' AND {receipt} = 'New'", ACTION_CLOSE_RECEIVING),
            (f"{posted} = 'FALSE'", ACTION_CLOSE_UNLOAD),
        ],
        default="",
    )


def transfer_actions(order: str, load: str, unload: str) -> Column:
    """Pending actions for a counter transfer: an invalid load overrides the others."""
    order, load, unload = (normalize_key_sql(c, "lower") for c in (order, load, unload))
    listed = all_matches_sql(
        [
            (f"{order} = 'new'", "TO need to be Closed"),
            (f"{unload} = 'new'", "TruckUnload need to be Closed"),
            (f"{load} = 'new'", "TruckLoad need to be Closed"),
        ]
    )
    return F.expr(f"CASE WHEN coalesce({load} = 'invalid', false) THEN 'TOInvalid' ELSE {listed} END")


# Label of a counter transfer whose shipment and receipt are both posted.
TRANSFER_COMPLETED = "TOCompleted"


def transfer_completion(order: str, load: str, unload: str, shipped: str, received: str) -> Column:
    """Completion state of a counter transfer, first matching rule of eight.

    ``shipped`` and ``received`` are SQL tests that are never NULL.
    """
    order, load, unload = (normalize_key_sql(c, "lower") for c in (order, load, unload))
    return first_match(
        [
            (f"{load} = 'invalid'", "Invalid"),
            (f"{shipped} AND NOT {received}", "Receiving yet Done in NAV"),
            (f"{shipped} AND {received}", TRANSFER_COMPLETED),
            (f"NOT {shipped} AND NOT {received} AND {load} = 'closed' AND {unload} = 'closed'", "TODeleted(NAV)"),
            (f"{order} = 'closed' AND {load} = 'closed' AND {unload} = 'new'", "Pending TruckUnload to Closed"),
            (f"{order} = 'new' AND {load} = 'new' AND {unload} = 'new'", "TO yet created in NAV"),
            (f"{order} = 'closed' AND {load} = 'new' AND {unload} = 'new'", "Ship & Receiving yet Done in NAV"),
        ],
        default="In Progress or Unknown",
    )
