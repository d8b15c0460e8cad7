"""Recognise licences by ordered signature rules.

Licence texts and headers are known by their own wording.  Each licence also
has the names under which notices mention it, and each name is looked for in
the phrases that notices use.  Plain words, one of which each match has, decide
first whether a rule is tried at all.  A detection that begins inside one of a
stronger rule doesn't count, so "GNU Affero General Public License" isn't also
reported as the General Public License.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import ship_package

#: Phrases whose plain mention is a licence label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label | keywords, of which each match of the name has one | regular expression of its name in lower-case words.
NAMES = """
agpl-3.0 | affero, agpl | (?:gnu )?affero general public licen[cs]e(?: v3| version 3)?|agpl ?(?:v ?|version )?3(?: 0)?
lgpl-2.1 | general public, lgpl | (?:gnu )?(?:lesser|library) general public licen[cs]e (?:v ?|version )?2 1|(?:gnu )?lgpl ?(?:v ?|version )?2 1
lgpl-3.0 | general public, lgpl | (?:gnu )?lesser general public licen[cs]e (?:v ?|version )?3(?: 0)?|(?:gnu )?lgpl ?(?:v ?|version )?3(?: 0)?
lgpl | general public, lgpl | (?:gnu )?(?:lesser|library) general public licen[cs]e|(?:gnu )?lgpl
gpl-2.0 | general public, gpl | (?:gnu )?(?:general public licen[cs]e|gpl) ?(?:v ?|version )?2(?: 0)?
gpl-3.0 | general public, gpl | (?:gnu )?(?:general public licen[cs]e|gpl) ?(?:v ?|version )?3(?: 0)?
gfdl-1.3 | gnu | gnu free documentation licen[cs]e(?: version 1 3)?
apache-2.0 | apache | apache(?: software)? licen[cs]e(?: v| version)? ?2(?: 0)?|apache 2 0
apache-1.1 | apache | apache(?: software)? licen[cs]e(?: v| version)? ?1 1
mit-0 | mit no, mit 0 | mit no attribution(?: licen[cs]e)?|mit 0(?: licen[cs]e)?
mit | mit licen, mit style, expat | (?:mit|expat) licen[cs]e|mit style licen[cs]e
x11 | x11 | x11 licen[cs]e
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?
bsd-3-clause | bsd | (?:new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?
bsd-4-clause | bsd | (?:original|4 clause) bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?
0bsd | bsd | (?:zero clause|0) ?bsd(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
isc | isc | isc licen[cs]e
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: v| version)? ?1 1
mpl-2.0 | mozilla, mpl | mozilla public licen[cs]e(?: v| version)? ?2(?: 0)?|mpl ?(?:v ?)?2 0
mpl | mozilla | mozilla public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e(?: v| version)? ?1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e(?: v| version)? ?2(?: 0)?
eupl-1.2 | european | european union public licen[cs]e(?: v| version)?(?: 1 2)?
cddl-1.0 | common development | common development and distribution licen[cs]e(?: version 1 0)?
cpl-1.0 | common public | common public licen[cs]e(?: version 1 0)?
cecill-2.1 | cecill | cecill(?: free software)? licen[cs]e(?: agreement)?(?: version 2 1)?
artistic-2.0 | artistic | artistic licen[cs]e(?: version)? 2 0
artistic-1.0 | artistic | artistic licen[cs]e(?: version 1 0)?
bsl-1.0 | boost | boost software licen[cs]e(?: version 1 0)?
zlib | zlib | zlib(?: libpng)? licen[cs]e
unlicense | unlicen | the unlicen[cs]e
wtfpl | wtfpl | wtfpl(?: licen[cs]e)?
psf-2.0 | python | python software foundation licen[cs]e(?: version 2)?
php-3.01 | php | php licen[cs]e(?: version 3 01)?
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
ofl-1.1 | open font | (?:sil )?open font licen[cs]e(?: version 1 1)?
odbl-1.0 | open database | open database licen[cs]e(?: version 1 0)?
odc-by-1.0 | open data commons | open data commons attribution licen[cs]e
pddl-1.0 | public domain | public domain dedication and licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
afl-3.0 | academic free | academic free licen[cs]e(?: version 3 0)?
osl-3.0 | open software | open software licen[cs]e(?: version 3 0)?
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
busl-1.1 | business source | business source licen[cs]e(?: 1 1)?
sspl-1.0 | server side | server side public licen[cs]e(?: version 1)?
elastic-2.0 | elastic | elastic licen[cs]e(?: 2 0)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: licen[cs]e)?
cc-by-nc-nd | cc by, creative commons | cc by nc nd(?: [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | cc by, creative commons | cc by nc sa(?: [1-4] [05])?|creative commons attribution non ?commercial share ?alike
cc-by-nc | cc by | cc by nc(?: [1-4] [05])?
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nd | cc by, creative commons | cc by nd(?: [1-4] [05])?|creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa | cc by, creative commons | cc by sa(?: [1-4] [05])?|creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-4.0 | cc by | cc by 4 0
cc-by | creative commons | creative commons attribution(?: [1-4] [05])?(?: international)?
public-domain | public domain | (?:released into|dedicated to) the public domain
"""

#: What a notice says around the name, from the surest to a bare mention, each with its score.
FRAMES = (
    (r"spdx licen[cs]e identifier (?:{name})", 1.0),
    (r"(?:re)?licen[cs]ed (?:to you )?under (?:the )?(?:terms of (?:the )?)?(?:{name})", 0.95),
    (r"(?:distributed|released|published|available|provided|covered|governed) (?:under|by) (?:the )?(?:terms of (?:the )?)?(?:{name})", 0.9),
    (r"(?:subject to|under) the (?:terms|conditions)(?: and conditions)? of the (?:{name})", 0.85),
    (r"see (?:the )?(?:{name})", 0.6),
    (r"(?:{name})", 0.5),
)

#: label | regular expression of wording that the licence or its usual header has, the more specific first.
WORDINGS = r"""
bsl-1.0 | permission is hereby granted free of charge to any person or organization
ofl-1.1 | permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode | permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files
ncsa | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
x11 | permission is hereby granted free of charge(?: [^ ]+){60,200}? except as contained in this notice the name
json | permission is hereby granted free of charge(?: [^ ]+){60,200}? the software shall be used for good not evil
mit-0 | permission is hereby granted free of charge(?: [^ ]+){40,70}? is furnished to do so the software is provided as is
mit | permission is hereby granted free of charge
apache-1.1 | redistribution and use in source and binary forms(?: [^ ]+){60,300}? may not be called apache
openssl | redistribution and use in source and binary forms(?: [^ ]+){60,300}? developed by the openssl project
bsd-4-clause | redistribution and use in source and binary forms(?: [^ ]+){40,160}? all advertising materials mentioning features or use of this software
bsd-3-clause | redistribution and use in source and binary forms(?: [^ ]+){40,160}? (?:neither the names? of|the names? of the authors? may not be used to endorse)
bsd-2-clause | redistribution and use in source and binary forms(?: [^ ]+){40,100}? provided with the distribution this software is provided
bsd | redistribution and use in source and binary forms
0bsd | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
isc | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
hpnd | permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose
zlib | in no event will the authors? be held liable for any damages arising from the use of this software
zlib | permission is granted to anyone to use this software for any purpose including commercial applications
unlicense | this is free and unencumbered software released into the public domain
wtfpl | do what the fuck you want to
beerware | as long as you retain this notice you can do whatever you want with this stuff
apache-2.0 | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e
apache-2.0 | unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis
agpl-3.0 | gnu affero general public licen[cs]e as published by the free software foundation
agpl-3.0 | the gnu affero general public licen[cs]e is a free copyleft licen[cs]e
lgpl-2.1 | gnu lesser general public licen[cs]e as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | gnu lesser general public licen[cs]e as published by the free software foundation (?:either )?version 3
lgpl-3.0 | this version of the gnu lesser general public licen[cs]e incorporates the terms and conditions of version 3
lgpl-2.1 | this is the first released version of the lesser gpl
lgpl-2.0 | gnu library general public licen[cs]e as published by the free software foundation (?:either )?version 2
gpl-2.0 | gnu general public licen[cs]e (?:version 2 )?as published by the free software foundation (?:either )?version 2
gpl-3.0 | gnu general public licen[cs]e (?:version 3 )?as published by the free software foundation (?:either )?version 3
gpl-2.0 | the gnu general public licen[cs]e is intended to guarantee your freedom to share and change free software
gpl-3.0 | the gnu general public licen[cs]e is a free copyleft licen[cs]e
gfdl | the purpose of this licen[cs]e is to make a manual textbook or other functional and useful document free
mpl-2.0 | this source code form is subject to the terms of the mozilla public licen[cs]e
mpl-1.1 | the contents of this file are subject to the mozilla public licen[cs]e version 1 1
cddl-1.0 | the contents of this file are subject to the terms of the common development and distribution licen[cs]e
epl | the accompanying program is provided under the terms of this eclipse public licen[cs]e
cpl-1.0 | the accompanying program is provided under the terms of this common public licen[cs]e
artistic-2.0 | this licen[cs]e establishes the terms under which a given free software package may be copied
artistic-1.0 | the intent of this document is to state the conditions under which a package may be copied
ms-rl | this licen[cs]e governs use of the accompanying software(?: [^ ]+){60,500}? reciprocal grants
ms-pl | this licen[cs]e governs use of the accompanying software if you use the software you accept this licen[cs]e
psf-2.0 | psf hereby grants licensee a nonexclusive royalty free world wide licen[cs]e
busl-1.1 | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
sspl-1.0 | if you make the functionality of the program or a modified version available to third parties as a service
elastic-2.0 | you may not provide the software to third parties as a hosted or managed service
cc0-1.0 | has waived all copyright and related or neighbou?ring rights
cc0-1.0 | the person who associated a work with this deed has dedicated the work to the public domain
mit-0 | spdx licen[cs]e identifier mit 0
mit | spdx licen[cs]e identifier mit
isc | spdx licen[cs]e identifier isc
zlib | spdx licen[cs]e identifier zlib
x11 | spdx licen[cs]e identifier x11
unlicense | spdx licen[cs]e identifier unlicense
mpl-1.1 | spdx licen[cs]e identifier mpl 1 1
epl-1.0 | spdx licen[cs]e identifier epl 1 0
epl-2.0 | spdx licen[cs]e identifier epl 2 0
ofl-1.1 | spdx licen[cs]e identifier ofl 1 1
bsl-1.0 | spdx licen[cs]e identifier bsl 1 0
cddl-1.0 | spdx licen[cs]e identifier cddl 1 0
odbl-1.0 | the open database licen[cs]e odbl is a licen[cs]e agreement intended to allow users to freely share
"""

_KEEP = bytes(c for c in range(256) if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128)
#: Every byte that isn't part of a lower-case word becomes a space.
_TO_SPACE = bytes(c if c in _KEEP else 32 for c in range(256))


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    score: float
    rank: int


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, the strongest first: licences' own wording, then names by frame, each in the order listed."""
    lines = lambda table: [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]
    # What stands before the first group, set or optional letter is plain text.
    found = [(label, (re.split(r"[(\[]|.\?", wording)[0],), wording, 1.0) for label, wording in lines(WORDINGS)]
    found += [
        (label, tuple(keywords.split(", ")), frame.format(name=name), score)
        for frame, score in FRAMES
        for label, keywords, name in lines(NAMES)
    ]
    return [
        Rule(label, tuple(k.encode() for k in keywords), re.compile(rf" (?:{pattern})(?= )".encode()), score, rank)
        for rank, (label, keywords, pattern, score) in enumerate(found)
    ]


@lru_cache(maxsize=1)
def _by_keyword() -> dict[bytes, list[int]]:
    """The numbers of the rules that each keyword calls for."""
    found: dict[bytes, list[int]] = {}
    for rule in rules():
        for keyword in rule.keywords:
            found.setdefault(keyword, []).append(rule.rank)
    return found


def find_licenses(text: str | None) -> dict:
    """Counts, places and labels of one text; see ``scan_licenses``."""
    words = (text or "").encode().lower().translate(_TO_SPACE).split()
    out = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None, "base_labels": [], "labels": [], "score": 0.0}
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        wanted, at, before, number = f" {phrase} ".encode(), -1, 0, 0
        while (at := line.find(wanted, at + 1)) >= 0:
            number += line.count(b" ", before, at)
            before = at
            places.append(number)
            base.add(label)
    # Where a find begins inside a stronger one, it is a part of that one's name or wording.
    taken, labels = bytearray(len(line)), set()
    called = {rank for keyword, ranks in _by_keyword().items() if keyword in line for rank in ranks}
    for rule in (rules()[rank] for rank in sorted(called)):
        for m in rule.pattern.finditer(line):
            if not taken[m.start()]:
                taken[m.start() : m.end()] = b"\1" * (m.end() - m.start())
                labels.add(rule.label)
                out["score"] = max(out["score"], rule.score)
    if places:
        out |= {"n_base": len(places), "first_word": min(places), "last_word": max(places), "score": max(out["score"], 0.5)}
    return out | {"base_labels": sorted(base), "labels": sorted(base | labels)}


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``licenses`` about each whole text.

    Its fields: n_words; n_base, the places of PHRASES, and the smallest and
    largest word number where one starts (null without any); base_labels, the
    labels of those; labels, these and the rules' own; score, the surest
    rule's score, 0 without any.  A null or empty text has no words.
    Repeated rows get the same result; a column ``licenses`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(
        "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:array<string>,labels:array<string>,score:double>"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([find_licenses(t) for t in texts])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("licenses", scan(F.col(text)))
