"""Column expressions for splitting text into tokens.

Every function here returns a ``Column`` built from Spark's built-in
functions, so the work stays inside whole-stage code generation.

Four tokenizer profiles exist, and they are not interchangeable:

* ``whitespace`` - maximal runs of characters other than the five delimiters.
* ``stripped`` - delete ``,`` ``.`` ``"``, turn ``-`` into a space, lowercase,
  then split as ``whitespace``.
* ``terms`` - turn ``,`` ``-`` ``.`` into spaces, lowercase, then split.  These
  are the tokens that frequency and index jobs count.
* ``raw`` - split a whole line at every single space, the way a plain
  ``String.split(" ")`` does: empty words count, trailing ones do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters: space, tab, line feed, carriage return, form feed.
# Vertical tab and no-break space are deliberately not delimiters.
DELIMITERS = " \t\n\r\f"
DELIMITER_CLASS = r"[ \t\n\r\f]"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Normalised terms: the same runs, with ``,`` ``-`` and ``.`` as extra separators.
TERM_PATTERN = r"[^ \t\n\r\f,.\-]+"

# The start of a corpus line: optional leading delimiters, the document id
# (first token) and at most one delimiter that separates it from the text.
CORPUS_PREFIX_PATTERN = r"^[ \t\n\r\f]*[^ \t\n\r\f]+[ \t\n\r\f]?"

PROFILES = ("whitespace", "stripped", "terms", "raw")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Array of maximal runs of non-delimiter characters, verbatim."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def stripped_text(c: Column | str) -> Column:
    """Delete ``,`` ``.`` ``"``, replace ``-`` by a space, then lowercase."""
    return F.lower(F.translate(_col(c), '-,."', " "))


def terms_text(c: Column | str) -> Column:
    """Replace ``,`` ``-`` ``.`` by spaces, then lowercase (full Unicode mapping)."""
    return F.lower(F.translate(_col(c), ",-.", "   "))


def raw_terms(c: Column | str) -> Column:
    """The normalised terms of ``c`` before lowercasing.

    Splitting at the delimiters and at ``,`` ``-`` ``.`` yields the same
    runs as replacing those marks by spaces first, without rewriting the
    text.
    """
    return F.regexp_extract_all(_col(c), F.lit(TERM_PATTERN), 0)


def terms(c: Column | str) -> Column:
    """Normalised terms: ``raw_terms`` lowercased one by one.

    Lowercasing each term equals lowercasing the rewritten text: the only
    context-sensitive mapping without a locale (final sigma) looks across
    case-ignorable characters, and none of the separators is one.
    """
    return F.transform(raw_terms(c), lambda t: F.lower(t))


def raw_words(c: Column | str) -> Column:
    """Split at every U+0020 the way ``String.split(" ")`` does.

    Leading and inner empty words are kept, trailing ones dropped; an empty
    line is one empty word and a line of only spaces has none.  Tabs do not
    split, so an id and the first word joined by a tab are one word.
    """
    line = _col(c)
    body = F.rtrim(line)  # Spark's rtrim removes trailing U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def profile_tokens(c: Column | str, profile: str) -> Column:
    """Token array of ``c`` under one of the four profiles."""
    if profile == "whitespace":
        return tokens(c)
    if profile == "stripped":
        return tokens(stripped_text(c))
    if profile == "terms":
        return terms(c)
    if profile == "raw":
        return raw_words(c)
    raise ValueError(f"unknown tokenizer profile {profile!r}; expected one of {PROFILES}")


def token_count(c: Column | str, profile: str = "whitespace") -> Column:
    """Number of tokens of ``c`` under ``profile``, without exploding rows."""
    return F.size(profile_tokens(c, profile)).cast("bigint")
