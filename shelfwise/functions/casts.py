"""Strict column casts used by the staging relations.

All casts run under ANSI mode: a non-null value that does not cast fails the
job, nulls stay null, and decimal casts round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.constants import OPEN_END

DATE_FORMAT = "yyyy-MM-dd"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half away from zero."""
    return col_of(c).cast(f"decimal({precision},{scale})")


def to_money(c: Column | str) -> Column:
    """Euro amounts as ``decimal(10,2)``."""
    return to_decimal(c, 10, 2)


def to_day(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; other spellings fail the job.

    The value is cast directly, which runs several times faster than a
    pattern-based parse. The cast rejects impossible dates such as 2024-02-30
    but takes one-digit months and trailing times, which the length, the
    dashes and the last digit rule out.
    """
    c = col_of(c)
    shaped = ((F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
              & F.substring(c, 10, 1).between("0", "9"))
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(shaped, c.cast("date"))
            .otherwise(F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), c)).cast("date")))


def valid_json(text: Column) -> Column:
    """The text itself when it is exactly one JSON document; otherwise the job fails.

    The parser stops after a first document, so the text is also tried as the only element of an array and
    as a member of an object: text after the document breaks one of them.
    """
    inside = F.concat(F.lit("["), text, F.lit("]"))
    one = (F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
           & F.try_parse_json(inside).isNotNull() & (F.json_array_length(inside) == 1))
    return F.when(text.isNull() | one, text).otherwise(
        F.raise_error(F.concat(F.lit("not a single valid JSON document: "), F.substring(text, 1, 80))))


def is_promo(flag: Column | str) -> Column:
    """A promotion flag read as a one-digit number equals 1 (``1.0`` too; ``2`` is false)."""
    return to_decimal(flag, 1, 0) == F.lit(1)


def revenue(units: Column, price: Column) -> Column:
    """Exact revenue of already typed units and price, ``decimal(21,2)``."""
    return (units * price).cast("decimal(21,2)")


def is_current(valid_to: Column | str) -> Column:
    """True when the interval is open (ends on the sentinel date), never by today."""
    return col_of(valid_to) == F.lit(OPEN_END)


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Inclusive length of a date range in days."""
    return (F.datediff(col_of(end), col_of(start)) + F.lit(1)).cast("int")


def number_text(c: Column | str) -> Column:
    """A decimal as text without trailing zeros: 12.00 gives 12, 12.50 gives 12.5."""
    text = col_of(c).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(text.contains("."), trimmed).otherwise(text)
