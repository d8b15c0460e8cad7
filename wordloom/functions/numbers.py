"""Column expressions for numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer literal: optional sign, then one or more ASCII digits.  \z is
# the absolute end; $ would also accept a trailing line terminator.
INT_LITERAL = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int64(c: Column | str) -> Column:
    """The value of an integer literal, or null.

    Leading zeros are allowed (``007`` is 7).  Anything that is not a sign
    and ASCII digits, or that overflows 64 bits, is null.  Spark's own cast
    would also accept surrounding spaces and a fraction, so the literal is
    checked first and ``try_cast`` only handles the range.
    """
    s = _col(c)
    return F.when(s.rlike(INT_LITERAL), s.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def format_two_decimals(c: Column | str) -> Column:
    """Render a double with at most two decimals, half-even, no trailing zeros.

    This is ``java.text.DecimalFormat("#.##")``, which Spark's
    ``format_number`` uses when given a pattern.
    """
    return F.call_function("format_number", _col(c), F.lit("#.##"))
