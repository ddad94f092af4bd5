"""Ledger document numbers derived from store document numbers.

The ERP posts a store sale or return under a compact form of the store's number. These
expressions derive that form so the ledger can be probed by join; a number that does not
parse gives NULL, which never matches a ledger entry and so counts as not posted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALES_PREFIX = "SO_"
RETURN_PREFIX = "CR_"


def _col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def sales_document_no_sql(c: str) -> str:
    parts = f"split(substring({c}, {len(SALES_PREFIX) + 1}), '_', -1)"
    derived = f"concat(get({parts}, 0), regexp_replace(get({parts}, 1), '^20', ''), get({parts}, 2))"
    return f"CASE WHEN startswith({c}, '{SALES_PREFIX}') AND size({parts}) = 3 THEN {derived} END"


def return_document_no_sql(c: str) -> str:
    tail = f"replace(substring_index({c}, '{RETURN_PREFIX}', -1), '_', '')"
    cut = (
        f"CASE WHEN length({tail}) > 10 AND substring({tail}, 9, 2) = '20' "
        f"THEN concat(substring({tail}, 1, 8), substring({tail}, 11)) ELSE {tail} END"
    )
    return f"CASE WHEN instr({c}, '{RETURN_PREFIX}') > 0 THEN nullif({cut}, '') END"


def sales_document_no(c: Column | str) -> Column:
    """Ledger number of a sales order: ``SO_a_b_c`` gives ``a || b' || c``.

    The prefix is case-sensitive and exactly three ``_``-separated parts must follow it;
    one leading ``20`` is dropped from the middle part (the century of the date). Anything
    else gives NULL; three empty parts give ''.
    """
    if isinstance(c, str):
        return F.expr(sales_document_no_sql(c))
    parts = F.split(F.substring(c, len(SALES_PREFIX) + 1, 1 << 30), "_", -1)
    derived = F.concat(
        F.get(parts, 0),
        F.regexp_replace(F.get(parts, 1), "^20", ""),
        F.get(parts, 2),
    )
    return F.when(c.startswith(SALES_PREFIX) & (F.size(parts) == 3), derived)


def return_document_no(c: Column | str) -> Column:
    """Ledger number of a customer return.

    Takes the text after the last ``CR_`` and removes every ``_``; when that is longer
    than ten characters and characters 9-10 are ``20``, those two go (a position rule that
    can also cut a day ``20``). No ``CR_``, or nothing left, gives NULL.
    """
    if isinstance(c, str):
        return F.expr(return_document_no_sql(c))
    tail = F.replace(F.substring_index(c, RETURN_PREFIX, -1), F.lit("_"), F.lit(""))
    cut = F.when(
        (F.length(tail) > 10) & (F.substring(tail, 9, 2) == F.lit("20")),
        F.concat(F.substring(tail, 1, 8), F.substring(tail, 11, 1 << 30)),
    ).otherwise(tail)
    return F.when(F.instr(c, RETURN_PREFIX) > 0, F.nullif(cut, F.lit("")))


def store_document_no(kind: str, doc_no: str) -> Column:
    """Ledger number of any store document, by its kind ('SO' or 'CR', case-insensitive)."""
    from crossledger.functions.text import code_is_sql

    return F.expr(
        f"CASE WHEN {code_is_sql(kind, 'SO')} THEN {sales_document_no_sql(doc_no)} "
        f"WHEN {code_is_sql(kind, 'CR')} THEN {return_document_no_sql(doc_no)} END"
    )
