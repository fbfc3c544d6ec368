"""CSV files held as text values: whether they are well-formed, and their records.

Fields follow RFC 4180: quotes are doubled inside quoted fields, which may hold
line breaks.  Lines end in LF or CRLF.  The first line is the header.  All
repeats in the patterns are possessive, so long files need no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_LINE_END = r"\r?\n"
_HEADER = r"[^\r\n]*+"


def _record(width: int) -> str:
    return _FIELD + f"(?:,{_FIELD})" * (width - 1)


def well_formed(text: Column, width: int) -> Column:
    """Whether every record after the header has exactly ``width`` fields.

    A blank line is a record of one field.  An empty text is well-formed."""
    return text.rlike(rf"\A{_HEADER}(?:{_LINE_END}{_record(width)})*+(?:{_LINE_END})?\z")


def records(text: Column, width: int) -> Column:
    """The records of a well-formed file of two or more columns, as text."""
    body = F.regexp_replace(text, rf"\A{_HEADER}(?:{_LINE_END}|\z)", "")
    return F.regexp_extract_all(body, F.lit(rf"({_record(width)})(?:{_LINE_END}|\z)"), 1)


def fields(record: Column, width: int) -> Column:
    """Field values of a record: NULL if empty, '' if quoted and empty."""

    def value(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != "", field)

    found = F.regexp_extract_all(record, F.lit(rf"({_FIELD})(?:,|\z)"), 1)
    return F.transform(F.slice(found, 1, width), value)
