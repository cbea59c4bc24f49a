"""Column expressions shared by the cleaning, modelling and serving jobs.

Every function returns a native Spark ``Column`` so that the work stays
inside whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A number as landed from CSV: optional spaces, optional sign, ASCII digits,
# optionally a dot and more digits, optional spaces. Group 1 is the integer part.
INT_TEXT_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]+)? *\z"

# First whitespace-delimited token when it is an optional sign and ASCII digits.
# (?U) makes \s and \S follow Unicode whitespace, like Python's str.split().
LEADING_INT_PATTERN = r"(?U)^\s*([+-]?[0-9]+)(?!\S)"

# Platform labels of the dashboard: first case-insensitive substring match wins.
PLATFORM_KEYWORDS = (("netflix", "Netflix"), ("amazon", "Amazon"), ("disney", "Disney"))
PLATFORM_DEFAULT = "Movies"

MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL-text forms of the expressions below. Building an expression from SQL
# text costs one call into the JVM however large it is, which keeps the
# driver's planning time small for wide projections.


def quote(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_int_sql(name: str, default: int = 0) -> str:
    """SQL text of :func:`to_int` over a named column."""
    text = f"CAST({quote(name)} AS STRING)"
    whole = f"regexp_extract({text}, {sql_string(INT_TEXT_PATTERN)}, 1)"
    return f"coalesce(try_cast({whole} AS INT), {int(default)})"


def leading_int_sql(name: str) -> str:
    """SQL text of :func:`leading_int` over a named column."""
    return f"try_cast(regexp_extract({quote(name)}, {sql_string(LEADING_INT_PATTERN)}, 1) AS INT)"


def classify_keywords_sql(name: str, rules, default: str) -> str:
    """SQL text of :func:`classify_keywords` over a named column."""
    lowered = f"lower({quote(name)})"
    cases = " ".join(
        f"WHEN coalesce(contains({lowered}, {sql_string(word.lower())}), false) THEN {sql_string(label)}"
        for word, label in rules
    )
    return f"CASE {cases} ELSE {sql_string(default)} END" if cases else sql_string(default)


def platform_label_sql(name: str) -> str:
    """SQL text of :func:`platform_label` over a named column."""
    return classify_keywords_sql(name, PLATFORM_KEYWORDS, PLATFORM_DEFAULT)


def surrogate_key_sql(*names: str, namespace: str = "") -> str:
    """SQL text of :func:`surrogate_key` over named columns."""
    parts = [sql_string(namespace + "|")]
    for n in names:
        text = f"CAST({quote(n)} AS STRING)"
        parts.append(f"coalesce(concat(CAST(length({text}) AS STRING), ':', {text}), '~')")
        parts.append("'|'")
    return f"CAST(conv(substring(md5(concat({', '.join(parts)})), 1, 15), 16, 10) AS BIGINT)"


def to_int(c: ColumnOrName, default: int = 0) -> Column:
    """Integer value of landed text, truncated toward zero.

    ``" 12 "`` is 12, ``"149.9"`` is 149, ``"-3.7"`` is -3. Text that is not a
    plain decimal number (``"1,200"``, ``"free"``, ``""``, ``"3D"``), a value
    outside 32 bits, and null all give ``default``.
    """
    if isinstance(c, str):
        return F.expr(to_int_sql(c, default))
    text = c.cast("string")
    whole = F.regexp_extract(text, INT_TEXT_PATTERN, 1)
    return F.coalesce(whole.try_cast("int"), F.lit(default).cast("int"))


def is_int_text(c: ColumnOrName) -> Column:
    """True when ``to_int`` reads a real value from the text (null stays null)."""
    text = _col(c).cast("string")
    whole = F.regexp_extract(text, INT_TEXT_PATTERN, 1)
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        whole.try_cast("int").isNotNull()
    )


def leading_int(c: ColumnOrName) -> Column:
    """First whitespace-separated token read as an int, else null.

    ``"90 min"`` is 90, ``"2 Seasons"`` is 2, ``"+4"`` is 4; ``"90min"``,
    ``"1.5 h"``, ``"Unknown"`` and null are null, as is a 32-bit overflow.
    """
    if isinstance(c, str):
        return F.expr(leading_int_sql(c))
    return F.regexp_extract(c, LEADING_INT_PATTERN, 1).try_cast("int")


def first_token(c: ColumnOrName, sep: str = ",") -> Column:
    """Text before the first ``sep``, untrimmed; the whole text without one."""
    return F.substring_index(_col(c), sep, 1)


def classify_keywords(c: ColumnOrName, rules, default: str) -> Column:
    """Label of the first (keyword, label) rule whose keyword occurs in the text, ignoring case.

    Text matching no rule, and null, get ``default``.
    """
    if isinstance(c, str):
        return F.expr(classify_keywords_sql(c, rules, default))
    lowered = F.lower(_col(c))
    expr = None
    for word, label in rules:
        cond = F.coalesce(lowered.contains(word.lower()), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def platform_label(c: ColumnOrName) -> Column:
    """Dashboard platform label from a platform name; anything else is Movies."""
    return classify_keywords(c, PLATFORM_KEYWORDS, PLATFORM_DEFAULT)


def format_label(name: ColumnOrName, qualifier: ColumnOrName) -> Column:
    """``name (qualifier)``; null when either part is null."""
    return F.concat(_col(name), F.lit(" ("), _col(qualifier), F.lit(")"))


def run_date(as_of: _dt.date | str | None = None) -> Column:
    """One calendar date for a whole run, as a ``DateType`` literal.

    Resolve it once per run and pass it down, so that every table written by
    the run carries the same date.
    """
    if as_of is None:
        as_of = _dt.date.today()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def surrogate_key(*columns: ColumnOrName, namespace: str = "") -> Column:
    """Stable 60-bit id from the content of the given columns.

    Each part is encoded as ``length:text`` (``~`` for null) so that
    ``(x, null)`` and ``(null, x)`` differ, then hashed with MD5; the first
    15 hex digits give a non-negative bigint. The same content always gets
    the same id, on any partitioning, so facts can compute the key of their
    dimension row without a lookup join.
    """
    if all(isinstance(c, str) for c in columns):
        return F.expr(surrogate_key_sql(*columns, namespace=namespace))
    parts = [F.lit(namespace + "|")]
    for c in columns:
        text = _col(c).cast("string")
        parts.append(
            F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))
        )
        parts.append(F.lit("|"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def half_up_pct(n: ColumnOrName, total: ColumnOrName) -> Column:
    """``100 * n / total`` rounded half up to one decimal, exactly, as a double.

    Integer arithmetic avoids binary rounding: 1 of 16 is 6.3, not 6.2.
    """
    n_, t_ = _col(n).cast("long"), _col(total).cast("long")
    num = F.lit(2000) * n_ + t_
    den = F.lit(2) * t_
    tenths = (num - num % den) / den  # exact: the numerator is a multiple of den
    return F.when(t_ > 0, (tenths / F.lit(10.0)).cast("double"))
