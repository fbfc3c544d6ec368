"""Safe text-to-value casts.

Each cast returns NULL instead of failing when the text is not a value of the
target type, so that a single bad field never fails a load; the quality
checks count what was lost.  Every cast is a built-in Spark expression (a
pattern guard plus ``try_cast``), so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes, matched against the value trimmed of blanks.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

MONEY_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column | str) -> Column:
    return F.trim(_col(c))


def _guarded(c: Column | str, pattern: str, target: str) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(pattern), t.try_cast(target))


def safe_cast_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd`` optionally followed by a blank or ``T`` and
    ``HH:mm[:ss[.fraction]]``; invalid calendar dates give NULL.  Read in the
    session time zone, which jobs pin to UTC."""
    return _guarded(c, TIMESTAMP_PATTERN, "timestamp")


def safe_cast_integer(c: Column | str) -> Column:
    """Optional sign and digits within 32 bits; ``'12.0'`` and ``'n/a'`` give NULL."""
    return _guarded(c, INTEGER_PATTERN, "int")


def safe_cast_smallint(c: Column | str) -> Column:
    """Optional sign and digits within 16 bits."""
    return _guarded(c, INTEGER_PATTERN, "smallint")


def safe_cast_decimal(c: Column | str, target: str = MONEY_TYPE) -> Column:
    """Plain decimal text (no grouping comma, currency sign or exponent),
    rounded half away from zero to the target scale; overflow gives NULL."""
    return _guarded(c, DECIMAL_PATTERN, target)


def safe_cast_double(c: Column | str) -> Column:
    """Plain decimal text as a double."""
    return _guarded(c, DECIMAL_PATTERN, "double")


def normalize_code(c: Column | str) -> Column:
    """Trim blanks at both ends and upper-case (state codes); NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


CASTS = {
    "timestamp": safe_cast_timestamp,
    "int": safe_cast_integer,
    "smallint": safe_cast_smallint,
    "money": safe_cast_decimal,
    "double": safe_cast_double,
    "code": normalize_code,
    "text": _col,
}


def apply_cast(kind: str, c: Column | str) -> Column:
    """Apply the cast named ``kind`` (one of :data:`CASTS`)."""
    return CASTS[kind](c)


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only blanks."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))
