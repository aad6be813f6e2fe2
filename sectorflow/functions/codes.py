"""Expressions for classification codes and raw amounts.

Codes are text: leading zeros carry meaning, so they are never cast to
numbers.  Spark's ``lpad`` truncates strings longer than the target width;
classification cleaning must never shorten a code, so :func:`pad_code` only
pads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad a code with '0' to ``width`` characters, never shortening it."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def strip_all(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of the literal ``chars`` from a string."""
    return F.replace(_col(c), F.lit(chars), F.lit(""))


def parse_amount(c: Column | str) -> Column:
    """Parse a delivered amount such as ``1,234.50``: drop commas, read a double.

    Text that is not a number fails the job instead of turning silently into
    null, whatever the session's ANSI setting.
    """
    text = strip_all(c, ",")
    number = text.try_cast("double")
    return F.when(text.isNotNull() & number.isNull(), F.raise_error(
        F.concat(F.lit("not an amount: "), text)).cast("double")).otherwise(number)
