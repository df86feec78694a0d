"""Tests on JSON text that build no rows, and numbers kept as they are written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AFTER = "end-8c1f0d52"  # stands behind the tested text; what JSON texts hold is never this

# A number outside strings, behind all that comes before it since the last one. Possessive, so each text is read once.
_NUMBER = r'\G((?:"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'
_NOT_PLAIN = r"[:,\[]\s*+(?:-?[0-9]++[.eE]|-0)"  # where a number may have a fraction or an exponent, or be a negative zero


def is_single_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing else. Spark's JSON functions stop after the
    first value, so something is put behind the text, which must come second."""
    second = F.get_json_object(F.concat(F.lit("["), text, F.lit(f',"{_AFTER}"]')), "$[1]")
    return F.coalesce(second == _AFTER, F.lit(False))


def is_object(text: Column) -> Column:
    """True when the text parses as one JSON object; white space around it is allowed."""
    return F.coalesce(F.regexp_like(text, F.lit(r"^[ \t\r\n]*+\{")), F.lit(False)) & is_single_value(text)


def is_array(text: Column) -> Column:
    """True when the text parses as one JSON array; white space around it is allowed."""
    return F.coalesce(F.regexp_like(text, F.lit(r"^[ \t\r\n]*+\[")), F.lit(False)) & is_single_value(text)


def numbers_as_text(text: Column) -> Column:
    """The JSON text with its numbers in quotes, so that a reader of strings gets them as written:
    34.50 stays '34.50' and 1e2 stays '1e2'. Texts with plain whole numbers only are left alone."""
    return F.when(F.regexp_like(text, F.lit(_NOT_PLAIN)), F.regexp_replace(text, F.lit(_NUMBER), F.lit('$1"$2"'))).otherwise(text)
