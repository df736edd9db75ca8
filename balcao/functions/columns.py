"""Column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never ships rows to Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is exact: a DECIMAL(12,2) price times a BIGINT quantity is widened to
# the largest decimal with two places so that sums never lose cents.
VALUE_TYPE = "decimal(38,2)"

# Text shapes accepted by the strict field parsers.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_MICROS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(*columns: Column) -> Column:
    """Evaluate ``columns`` once per row, as the output of a one-row generator
    (select it to get one column per argument).

    Columns produced this way are attributes for the rest of the plan, so the
    optimizer cannot copy their (text-scanning) expressions into every later
    reference or into a pushed-down filter.
    """
    return F.inline(F.array(F.struct(*columns)))


def order_value(price: str | Column = "valor_unitario", quantity: str | Column = "quantidade") -> Column:
    """Unit price times quantity, exact to the cent; null when either is null.

    Zero and negative quantities are kept as they are.
    """
    return (_col(price) * _col(quantity)).cast(VALUE_TYPE)


def drop_trailing_cr(text: str | Column) -> Column:
    """The line without one trailing carriage return (CRLF files).

    A suffix test and a substring, not a regex, so the line is not scanned.
    """
    t = _col(text)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def strict_bigint(text: str | Column) -> Column:
    """BIGINT from text that is an optional sign and digits and fits 64 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_decimal(text: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """DECIMAL from dot-decimal text (``300.0``, ``359.91``), else null.

    A decimal comma, spaces, exponents or words give null; so does a value
    that does not fit the precision.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def strict_timestamp_ntz(text: str | Column, micros: bool = False) -> Column:
    """TIMESTAMP_NTZ from ``yyyy-MM-ddTHH:mm:ss`` text (with six fractional
    digits when ``micros``); other formats and impossible dates give null."""
    t = _col(text)
    pattern = TIMESTAMP_MICROS_PATTERN if micros else TIMESTAMP_SECONDS_PATTERN
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def strict_date(text: str | Column) -> Column:
    """DATE from ``yyyy-MM-dd`` text; ``dd/mm/yyyy`` and impossible dates give null."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def numeric_text(text: str | Column) -> Column:
    """How a numeric reading would print the value.

    For text that is an optional sign and ASCII digits fitting 64 bits, the
    decimal integer it denotes (no leading zeros, no plus sign); else null.
    """
    return strict_bigint(text).cast("string")


def code_equals_number(code: str | Column, number: int) -> Column:
    """True when the code, read as an integer after trimming surrounding white
    space, equals ``number`` (``'0101'``, ``' 101'`` and ``'+101'`` equal 101).

    Text that is not an integer (``'101-A'``) or null is false, never an error.
    """
    c = _col(code)
    parsed = F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), c.try_cast("bigint"))
    return F.coalesce(parsed == F.lit(number), F.lit(False))


def bonus_amount(salary: str | Column, matches: Column, rate: float) -> Column:
    """``salary * rate`` where ``matches`` is true, 0.0 elsewhere.

    A null condition takes the else branch; a matching row with a null salary
    gets null.
    """
    return F.when(matches, _col(salary) * F.lit(float(rate))).otherwise(F.lit(0.0))


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[Jan 1, next Jan 1)`` bounds of a calendar year."""
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def in_year(ts: str | Column, year: int) -> Column:
    """True for zone-free timestamps inside ``year``.

    Written as a half-open range of TIMESTAMP_NTZ literals rather than
    ``year(ts) = y`` so that the predicate reaches the Parquet scan.
    """
    lo, hi = year_bounds(year)
    t = _col(ts)
    return (t >= _ntz_literal(lo)) & (t < _ntz_literal(hi))


def _ntz_literal(value: dt.datetime) -> Column:
    # Cast from text so the literal does not depend on any time zone.
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
