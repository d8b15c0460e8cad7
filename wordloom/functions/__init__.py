"""Reusable column expressions: tokenizers, number parsing, log attributes."""

from wordloom.functions.logattrs import attribute_after_last, int_attribute_after_last, trim_leading
from wordloom.functions.numbers import format_two_decimals, parse_int64
from wordloom.functions.text import (
    CORPUS_PREFIX_PATTERN,
    DELIMITERS,
    PROFILES,
    TERM_PATTERN,
    TOKEN_PATTERN,
    profile_tokens,
    raw_terms,
    raw_words,
    stripped_text,
    terms,
    terms_text,
    token_count,
    tokens,
)

__all__ = [
    "CORPUS_PREFIX_PATTERN",
    "DELIMITERS",
    "PROFILES",
    "TERM_PATTERN",
    "TOKEN_PATTERN",
    "attribute_after_last",
    "format_two_decimals",
    "int_attribute_after_last",
    "parse_int64",
    "profile_tokens",
    "raw_terms",
    "raw_words",
    "stripped_text",
    "terms",
    "terms_text",
    "token_count",
    "tokens",
    "trim_leading",
]
