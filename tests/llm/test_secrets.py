"""Secrets that go over several lines."""

from __future__ import annotations

import base64
import random
import time

import pytest

from wordloom.llm import secrets

# Made up for the test: random bytes in the form of a key.
LINES = [base64.b64encode(random.Random(i).randbytes(48)).decode() for i in range(25)]


@pytest.mark.parametrize("end", ["-----END RSA PRIVATE KEY-----", ""])
def test_every_line_of_a_key_is_masked(end):
    text = "\n".join(["before", "-----BEGIN RSA PRIVATE KEY-----", *LINES, "c2hvcnQ=" if end else "", end, "after"])
    masked = secrets.mask(text)
    assert masked.startswith("before") and masked.endswith("after")
    assert not any(line in masked for line in LINES)
    assert not end or "c2hvcnQ=" not in masked


def test_lines_after_an_assigned_secret_are_masked():
    masked = secrets.mask("secret: " + "\n  ".join(LINES) + "\nplain words follow")
    assert not any(line in masked for line in LINES) and masked.endswith("plain words follow")


def test_random_lines_without_a_sensitive_word_stay():
    text = "checksums\n" + "\n".join(LINES)
    assert secrets.mask(text) == text


def test_names_are_not_secrets_and_random_strings_are():
    """Made-up names of words that the compressor knows or not, and random strings, each after "key name"."""
    draw = random.Random(4)
    unknown = "pool cape orbit velvet harbor quartz meadow lantern gravel sonnet walnut falcon copper thistle ledger invoice".split()
    known = secrets.IDENTIFIERS.split()
    names = ["_".join(draw.choices(draw.choice([known, unknown]), k=4)) + f"_v{draw.randint(1, 99)}" for _ in range(600)]
    names = [name for name in names if len(name) >= 20]
    random_strings = [base64.b64encode(draw.randbytes(draw.randint(15, 48))).decode().rstrip("=") for _ in range(600)]
    text = "The service reads its settings when it starts. The key name is {} and each region has its own."
    reported = lambda strings: sum(bool(secrets.find_secrets(text.format(s))) for s in strings) / len(strings)
    assert reported(names) < 0.05
    assert reported(random_strings) >= 0.9


def test_many_finds_in_one_text():
    """Made-up checksums: 100,000 of them take seconds."""
    text = "\n".join(f"session {i:032x}" for i in range(100_000))
    start = time.perf_counter()
    assert len(secrets.find_secrets(text)) == 100_000
    assert time.perf_counter() - start < 20
