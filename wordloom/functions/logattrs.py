"""Column expressions that read attributes out of XML-like editor log lines.

The log is matched line by line and never parsed as XML: attributes are
found by plain substring search, only double quotes delimit values, entities
are not decoded, and when an attribute name occurs several times on a line
the last occurrence wins (also inside a longer name such as
``startTimestamp=``).

Substring functions (``instr``, ``substring_index``) are used instead of a
greedy ``.*NAME="(...)`` regular expression: on lines of tens of thousands of
characters that do not contain the name, a greedy regex backtracks from
every start position, while these functions scan the line once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.numbers import parse_int64

# Leading characters that a Java-style trim() removes: every code point up to U+0020.
LEADING_CONTROL = r"^[\x00-\x20]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_leading(line: Column | str) -> Column:
    """The line without leading characters up to U+0020 (tabs included)."""
    return F.regexp_replace(_col(line), LEADING_CONTROL, "")


def attribute_after_last(text: Column | str, opener: str) -> Column:
    """Text after the last ``opener`` up to the next ``"`` or line end; null if absent."""
    t = _col(text)
    value = F.substring_index(F.substring_index(t, opener, -1), '"', 1)
    return F.when(F.instr(t, opener) > 0, value)


def int_attribute_after_last(text: Column | str, opener: str) -> Column:
    """As ``attribute_after_last``, read as a 64-bit integer; null if not one."""
    return parse_int64(attribute_after_last(text, opener))
