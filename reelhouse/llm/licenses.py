"""Licence statements in texts, recognised by their sentences.

Texts are cut at blank lines and sentence ends. What lies between may be wrapped
over several lines, with comment marks before each: a known sentence may begin and
end at any line, and go on over line ends. Sentences are normalised (lower case,
runs of other characters than letters and digits as one space) and looked up among
known licence sentences. The numbers of the recognised sentences, in text order,
are then matched against rules: a rule names a licence and the sentences that
state it, in order.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import ship_package

# Licences by SPDX identifier, with the names that notices use for them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license", "Apache 2.0 License", "Apache 2 License", "Apache Software License, version 2.0", "ASL 2.0 license"],
    "MIT": ["MIT License", "MIT licence", "Expat License", "MIT/Expat License", "MIT (Expat) License", "MIT/X11 License", "MIT Open Source License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-Clause BSD License", "BSD-2-Clause Simplified License", "Two-Clause BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-Clause BSD License", "Three-Clause BSD License", "Modified BSD License", "Revised BSD License", "BSD 3-Clause New or Revised License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0 license", "MPL-2.0 licence"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "CC-BY-3.0": ["CC BY 3.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0"],
    "ISC": ["ISC License", "ISC licence"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License - v 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, version 1.0", "Boost Software License - version 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
# Names that are too short to state a licence by themselves, but do so in a notice.
SHORT_NAMES = {"MIT": ["MIT"], "Apache-2.0": ["Apache 2.0", "Apache-2.0"], "ISC": ["ISC"], "MPL-2.0": ["MPL 2.0"], "EPL-2.0": ["EPL 2.0"], "EPL-1.0": ["EPL 1.0"], "BSL-1.0": ["BSL 1.0"], "Zlib": ["zlib"], "0BSD": ["0BSD"]}
# The GNU licences: name, version and the dates in the titles of their texts.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
for _spdx, (_name, _version, _) in GNU.items():
    _short = _spdx.partition("-")[0]
    NAMES[_spdx] += [f"{_name} {_version}.0", f"{_name} (GPL) version {_version}", f"{_name} ({_short}) version {_version}", f"{_short} {_version}.0 license", f"{_short} version {_version} license", f"{_short}-{_version}.0"]
    NAMES[_spdx] += [f"{n} {more}" for n in NAMES[_spdx] for more in ("or later", "or any later version", "or (at your option) any later version", "only")]
    NAMES[_spdx] += [f"version {_version} of the {_name}"]
# The Creative Commons licences: the end of their address, their long names' middle, their version and its kind.
COMMONS = {
    "CC-BY-4.0": ("by", "Attribution", "4.0", "International"),
    "CC-BY-SA-4.0": ("by-sa", "Attribution-ShareAlike", "4.0", "International"),
    "CC-BY-NC-4.0": ("by-nc", "Attribution-NonCommercial", "4.0", "International"),
    "CC-BY-3.0": ("by", "Attribution", "3.0", "Unported"),
    "CC-BY-SA-3.0": ("by-sa", "Attribution-ShareAlike", "3.0", "Unported"),
}
for _spdx, (_code, _name, _version, _kind) in COMMONS.items():
    _long = f"Creative Commons {_name} {_version}"
    NAMES[_spdx] += [f"{_long} {_kind}", f"{_long} License", f"{_long} {_kind} License", f"{_long} {_kind} Public License"]
    NAMES[_spdx] += [f"CC {_code} {_version} license", f"CC {_code} {_version} {_kind}", f"{_long} {_kind} License (CC {_code} {_version})"]
# Openings of a notice that names its licence.
VERBS = ["Licensed", "Released", "Distributed", "Available", "Made available", "Published", "Provided", "Shared", "Offered", "Open-sourced", "Dual-licensed"]
OPENINGS = ["", *(f"{v} under{w}" for v in VERBS for w in ("", " the", " a", " an", " the terms of the", " the terms and conditions of the", " the conditions of the"))]
# Before these openings, a notice may say what it licenses: up to six words and a verb, but none that question or deny it.
_SUBJECT = re.compile(
    r"(?:(?!(?:if|whether|unless|when|where|what|which|who|no|not|nor|nothing|none|nobody|never|neither|until|once|is|are)\b)[a-z0-9]+ ){1,6}(?:is|are) (?:(?:also|now|hereby|open source and|free software|free and open source software) )?"
    rf"(?=(?:{'|'.join(sorted({v.lower().replace('-', ' ') for v in VERBS}))}) under)"
)
# What may follow a licence's name in a notice.
ENDINGS = ["", '(the "License")']
# The texts of the BSD licences share all but one condition.
BSD = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED '
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
]
# Licences stated by their own text: all sentences, in this order.
TEXTS = {
    "MIT": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "Apache-2.0": [
        "you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [BSD[0], BSD[1], BSD[3]],
    "BSD-3-Clause": BSD[:3],
}
# More texts and standard notices, a licence once for each.
NOTICES = [
    ("Apache-2.0", ["you may not use this file except in compliance with the License.", "You may obtain a copy of the License at", "http://www.apache.org/licenses/LICENSE-2.0"]),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    *(
        (k, [f"Permission to use, copy, modify, {more}distribute this software for any purpose with or without fee is hereby granted{end}"])
        for k, end in (("ISC", ", provided that the above copyright notice and this permission notice appear in all copies."), ("0BSD", "."))
        for more in ("and/or ", "and ")
    ),
    ("Zlib", ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"]),
    ("CC0-1.0", ["has waived all copyright and related or neighboring rights to this work."]),
    ("CC0-1.0", ["To view a copy of this license, visit http://creativecommons.org/publicdomain/zero/1.0/"]),
    *((k, [f"GNU {n[4:]} Version {v}, {date}"]) for k, (n, v, date) in GNU.items()),
    *((k, [f"To view a copy of this license, visit {w}creativecommons.org/licenses/{c}/{v}/"]) for k, (c, _, v, _) in COMMONS.items() for w in ("http://", "https://", "http://www.", "https://www.")),
]
for _spdx, (_name, _version, _) in GNU.items():
    for _begin in ("you can redistribute it and/or modify it under the terms of", "you may redistribute it and/or modify it under the terms of", "you can redistribute it and/or modify them under the terms of"):
        for _which in (f"either version {_version} of the License", f"version {_version} of the License", f"version {_version}", f"either version {_version}"):
            for _later in ("", ", or (at your option) any later version", ", or any later version"):
                NOTICES.append((_spdx, [f"{_begin} the {_name} as published by the Free Software Foundation, {_which}{_later}."]))
        for _later in ("", ", or (at your option) any later version", " or later", " only"):
            NOTICES += [(_spdx, [f"{_begin} the {_name} version {_version}{by}{_later}."]) for by in ("", " as published by the Free Software Foundation")]
# What SPDX marks may add to a licence.
EXCEPTIONS = ["LLVM-exception", "Classpath-exception-2.0", "GCC-exception-3.1", "Linux-syscall-note"]
# Known sentences that state none of these licences, but set a text apart from theirs.
OTHERS = ["All advertising materials mentioning features or use of this software must display the following acknowledgement:"]
# Parts that hold a name of the writer's choice, and what they are read as.
_FILLED = [
    (re.compile(r"\bneither\W+the\W+names?\W+of\b.{1,300}?\bnor\b.{1,200}?\bcontributors\s[^a-z]*may\b", re.S), "neither the name of the copyright holder nor the names of its contributors may"),
    (re.compile(r"\bthis\W+software\W+is\W+provided\W+by\b.{1,300}?\bas\W+is\b", re.S), "this software is provided by the copyright holders and contributors as is"),
    (re.compile(r"\bhas\W+waived\W+all\W+copyright\W+and\W+related\W+or\W+neighboring\W+rights\W+to\b[^.]{1,300}\."), "\n\nhas waived all copyright and related or neighboring rights to this work."),
]
# A notice that offers a choice of two licences, or both: what it says before them, and each.
_CHOICE = re.compile(
    rf"((?:[^.]{{0,80}}\s)?(?:{'|'.join(v.lower() for v in VERBS)})\s+under)\s+(?:the\s+terms\s+of\s+)?(?:either(?:\s+of)?|both)\s+"
    r"([^;]{3,80}?)\s+(?:or|and)\s+([^;]{3,80}?)(?=,?\s+at\s+your\s+option|[.!]?\s*\n[^a-z0-9\n]*\n|[.!](?:\s|$)|$)"
)
# A version's number behind "v", as in "v. 2.0" and "GPLv3".
_VERSION = re.compile(r"(?:\bv(?:ersion|er)?|(?<=gpl)v)[.\s]*(?=\d)")
# Every known sentence holds this pattern; other sentences need no lookup.
HINT = r"licen[sc]|cc[^a-z0-9]*(by|0)|gpl|software|redistribution|copyright|creative|\b(mit|apache|isc|mpl|epl|bsl|zlib|0bsd)\b"
# Sentences end at these marks, and at lines without letters and digits.
_ENDS = re.compile(r"""(?<![ (]v)[.!?]+["')\]*_]*\s+|\n[^a-z0-9\n]*(?=\n)""")
# Inside a sentence, a statement may begin or end here, or go on.
_JOINTS = re.compile(r"(?:^|\n)[^a-z0-9\n]*(?:[0-9]{1,2}|[a-z])\)\s+|[\n\r]+|[;:]\s+|[\s,(–—-]+(?=see\b)")


def filled(text: str) -> str:
    """A text in small letters, with the same words in place of names of the writer's choice."""
    text = text.lower()
    for pattern, plain in _FILLED:
        text = pattern.sub(plain, text)
    if "either" in text or "both" in text:
        text = _CHOICE.sub(r"\1 \2.\n\n\1 \3.\n\n", text)
    return text


def normal(sentence: str) -> str:
    """A sentence as it is looked up."""
    return re.sub("[^a-z0-9]+", " ", _VERSION.sub(" version ", sentence.lower())).strip()


def rules() -> list[tuple[str, list[str]]]:
    """Licence and normalised sentences, in order, of every rule."""
    notices = [(spdx, [f"{o} {name} {e}"]) for spdx, names in NAMES.items() for name in names for o in OPENINGS for e in ENDINGS]
    ids = [(spdx, f"{spdx}{more}") for spdx in NAMES for more in ("", *(["-only", "-or-later"] if spdx in GNU else []))]
    notices += [(spdx, [f"{o} {name} {e}"]) for spdx, names in SHORT_NAMES.items() for name in names for o in OPENINGS[1:] for e in ENDINGS]
    marks = [(spdx, [f"SPDX-License-Identifier: {own}{more}"]) for spdx, own in ids for more in ("", *(f" WITH {e}" for e in EXCEPTIONS))]
    for a, first in ids:
        for b, second in ids:
            marks += [(spdx, [f"SPDX-License-Identifier: {first} {word} {second}"]) for word in ("OR", "AND") for spdx in (a, b)]
    return [(spdx, [normal(s) for s in sentences]) for spdx, sentences in [*notices, *marks, *TEXTS.items(), *NOTICES]]


class LicenseFinder:
    """The known sentences and rules, ready for looking texts up."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.rules: dict[tuple[int, ...], set[str]] = {}
        for spdx, sentences in rules():
            key = tuple(self.numbers.setdefault(s, len(self.numbers)) for s in sentences)
            self.rules.setdefault(key, set()).add(spdx)
        for sentence in OTHERS:
            self.numbers.setdefault(normal(sentence), len(self.numbers))
        self.ordered = sorted(self.numbers)
        self.longest = max(map(len, self.rules))
        self.hint = re.compile(HINT)

    def sentences(self, text: str) -> Iterator[int]:
        """The numbers of the known sentences of a text, in order; of several from one place, the longest."""
        for part in _ENDS.split(filled(text)):
            if not self.hint.search(part):
                continue
            pieces = [p for p in map(normal, _JOINTS.split(_VERSION.sub(" version ", part))) if p]
            whole = " ".join(pieces)
            ends = list(accumulate(len(p) + 1 for p in pieces))
            piece = 0
            while piece < len(pieces):
                begin = ends[piece - 1] if piece else 0
                subject = _SUBJECT.match(whole, begin)
                begin = subject.end() if subject else begin
                number, after = None, piece + 1
                for last in range(bisect_right(ends, begin), len(pieces)):
                    found = whole[begin : ends[last] - 1]
                    at = bisect_left(self.ordered, found)
                    if at == len(self.ordered) or not self.ordered[at].startswith(found):
                        break
                    if self.ordered[at] == found:
                        number, after = self.numbers[found], last + 1
                if number is not None:
                    yield number
                piece = after

    def find(self, text: str | None) -> tuple[list[str], int]:
        """The licences that a text states, and how many known sentences it holds."""
        found = tuple(self.sentences(text or ""))
        runs = {found[i : i + n] for i in range(len(found)) for n in range(1, self.longest + 1)}
        return sorted(set().union(*(self.rules.get(r, ()) for r in runs))), len(found)


@cache
def finder() -> LicenseFinder:
    """One finder for all tasks of a worker."""
    return LicenseFinder()


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, n_sentences`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated
    rows stay. ``licenses`` holds the SPDX identifiers of all licences stated
    anywhere in the text, sorted and without repeats; ``n_sentences`` counts the
    known licence sentences. Null, empty and other texts get an empty list and 0.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder().find(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([x[0] for x in found], pa.list_(pa.string())), pa.array([x[1] for x in found], pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "licenses", "n_sentences"])

    # Only texts that may hold a known sentence are sent to Python.
    rows = docs.select("doc_id", F.when(F.lower("text").rlike(HINT), F.col("text")).alias("text"))
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, licenses array<string>, n_sentences int")
