"""Text keys and codes.

The two systems spell the same code differently ('CLOSED', 'Closed ', 'closed'). Two
comparison rules are used throughout:

* ``fold``: database-style equality, which ignores letter case and trailing spaces.
* ``normalize_key``: trims white space at both ends and changes case, as the
  cross-system joins do.

Every helper takes a column name (or any SQL expression text) or a ``Column``. Text
input is turned into one SQL expression, which the JVM parses in a single call; building
the same expression through the Column API costs a round trip per function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space, as a regex class that both
# Java and RE2 read the same way.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_BLANK_PATTERN = f"^{WHITESPACE_CLASS}*$"


def sql_literal(value: str) -> str:
    """A Spark SQL string literal for ``value`` (raw, so backslashes stay as they are)."""
    if "'" in value:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"r'{value}'"


def _col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def fold_sql(c: str) -> str:
    return f"lower(rtrim({c}))"


def strip_sql(c: str) -> str:
    return f"regexp_replace(cast({c} AS STRING), {sql_literal(_STRIP_PATTERN)}, '')"


def normalize_key_sql(c: str, case: str = "lower") -> str:
    if case not in ("lower", "upper", "keep"):
        raise ValueError(f"case must be 'lower', 'upper' or 'keep', not {case!r}")
    stripped = strip_sql(c)
    return stripped if case == "keep" else f"{case}({stripped})"


def is_blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} RLIKE {sql_literal(_BLANK_PATTERN)})"


def is_space_only_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def has_text_sql(c: str) -> str:
    return f"NOT {is_space_only_sql(c)}"


def fold_literal(value: str) -> str:
    """The folded form of a constant, for comparing with ``fold`` of a column."""
    return value.rstrip(" ").lower()


def code_is_sql(c: str, value: str) -> str:
    return f"{fold_sql(c)} = {sql_literal(fold_literal(value))}"


def code_in_sql(c: str, values) -> str:
    listed = ", ".join(sql_literal(fold_literal(v)) for v in values)
    return f"{fold_sql(c)} IN ({listed})"


def fold(c: Column | str) -> Column:
    """Lower-case with trailing spaces removed: equality that ignores case and padding."""
    if isinstance(c, str):
        return F.expr(fold_sql(c))
    return F.lower(F.rtrim(c))


def code_is(c: Column | str, value: str) -> Column:
    """``c`` equals the code ``value``, ignoring case and trailing spaces."""
    if isinstance(c, str):
        return F.expr(code_is_sql(c, value))
    return fold(c) == F.lit(fold_literal(value))


def code_in(c: Column | str, values) -> Column:
    """``c`` is one of the codes ``values``, ignoring case and trailing spaces."""
    if isinstance(c, str):
        return F.expr(code_in_sql(c, values))
    return fold(c).isin([fold_literal(v) for v in values])


def strip(c: Column | str) -> Column:
    """Remove white space at both ends (any Unicode space, tab or line break)."""
    if isinstance(c, str):
        return F.expr(strip_sql(c))
    return F.regexp_replace(c.cast("string"), _STRIP_PATTERN, "")


def normalize_key(c: Column | str, case: str = "lower") -> Column:
    """Cast to text, strip both ends and change case: the cross-system join key."""
    if isinstance(c, str):
        return F.expr(normalize_key_sql(c, case))
    stripped = strip(c)
    if case == "lower":
        return F.lower(stripped)
    if case == "upper":
        return F.upper(stripped)
    if case == "keep":
        return stripped
    raise ValueError(f"case must be 'lower', 'upper' or 'keep', not {case!r}")


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or white space only."""
    if isinstance(c, str):
        return F.expr(is_blank_sql(c))
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def is_space_only(c: Column | str) -> Column:
    """NULL, empty, or spaces only (the database notion of an empty code)."""
    if isinstance(c, str):
        return F.expr(is_space_only_sql(c))
    return c.isNull() | (F.trim(c) == F.lit(""))


def has_text(c: Column | str) -> Column:
    """Has at least one character other than a space."""
    if isinstance(c, str):
        return F.expr(f"NOT {is_space_only_sql(c)}")
    return ~is_space_only(c)


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(_col(c), F.lit(value))
