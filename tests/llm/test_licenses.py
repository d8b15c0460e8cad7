"""Licences whose names or texts hold those of others, and texts with very many mentions."""

from __future__ import annotations

import time

import pytest

from wordloom.llm import licenses

MIT = (
    "Copyright (c) 2001 Someone. All rights reserved. Permission is hereby granted, free of charge, to any person "
    "obtaining a copy of this software"
)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("GNU Affero General Public License v3.0", ["agpl-3.0"]),
        ("GNU Library General Public License v2", ["lgpl"]),
        ("GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU General Public License v2.0", ["gpl", "gpl-2.0"]),
        ("the Apache License 2.0 or the MIT License", ["apache", "apache-2.0", "mit"]),
        (MIT, ["mit"]),
        ("Copyright 2020. All rights reserved.", []),
        ("CC BY-NC-SA 4.0", ["cc-by", "cc-by-nc-sa"]),
    ],
)
def test_a_name_inside_another_is_no_label(text, labels):
    assert licenses.find_licenses(text)["labels"] == labels


def test_many_mentions_in_one_text():
    start = time.perf_counter()
    found = licenses.find_licenses("see the mit license " * 100_000)
    assert (found["n_base"], found["first_word"], found["last_word"], found["labels"]) == (100_000, 2, 399_998, ["mit"])
    assert time.perf_counter() - start < 20
