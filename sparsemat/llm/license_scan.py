"""Finding license notices in text, also when words were changed, added or lost.

Notices are cut into three-word fingerprints, thinned by winnowing and kept in an
inverted index. Documents whose fingerprints meet the index give candidate
places. A banded alignment of the notice with the words there then yields the
share of the notice that is present, and where it stands. Words that tell licenses,
their variants and versions apart must agree, however well the rest fits.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from sparsemat.llm.benchmark_overlap import fold_words, word_spans
from sparsemat.llm.quality import word_hashes
from sparsemat.llm.texts import TextFunction, annotate

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express or implied warranties,"
    " including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are"
    " disclaimed."
)
# Public license notices as authors are asked to print them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation, either version 3 of the License,"
        " or (at your option) any later version."
    ),
    "MIT": "Released under the MIT License.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to"
        " the following conditions"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the"
        " MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "Apache-2.0-text": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
        " TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
    ),
    "BSD": "Released under the BSD License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-2-Clause-text": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSD-3-Clause-text": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to"
        f" endorse or promote products derived from this software without specific prior written permission. {_BSD_DISCLAIMER}"
    ),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "EPL-1.0": "Licensed under the Eclipse Public License, version 1.0.",
    "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0.",
    "ISC": "Released under the ISC License.",
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-1.1-short": "Licensed under the Mozilla Public License, version 1.1.",
    "MPL-2.0-short": "Licensed under the Mozilla Public License, version 2.0.",
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software"
    ),
}
# (name, version, what stands before "General Public License", date of its text)
for _name, _version, _kind, _date in (
    ("GPL-2.0", "2", "GNU", "June 1991"),
    ("GPL-3.0", "3", "GNU", "29 June 2007"),
    ("LGPL-2.0", "2", "GNU Library", "June 1991"),
    ("LGPL-2.1", "2.1", "GNU Lesser", "February 1999"),
    ("LGPL-3.0", "3", "GNU Lesser", "29 June 2007"),
    ("AGPL-3.0", "3", "GNU Affero", "19 November 2007"),
):
    _title, _short = f"{_kind} General Public License", _name.partition("-")[0]
    NOTICES |= {
        _name: f"This work is licensed under the {_title}, version {_version}.",
        f"{_name}-short": f"Licensed under the {_title}, version {_version}.",
        f"{_name}-initials": f"Licensed under the {_short}v{_version}.",
        f"{_name}-header": (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} as"
            f" published by the Free Software Foundation, either version {_version} of the License, or (at your option) any"
            " later version."
        ),
        f"{_name}-text": f"{_title} Version {_version}, {_date}",
    }
for _parts, _title in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NOTICES |= {
            f"CC-{_parts}-{_version}": f"Licensed under CC {_parts} {_version}.",
            f"CC-{_parts}-{_version}-long": (
                f"This work is licensed under a Creative Commons {_title} {_version} {_area} License."
            ),
        }
# Words that a notice must share with the text: names of licenses, and variants, which the text may not have beyond the notice's.
FAMILIES = frozenset(b"affero apache boost bsd cc cc0 commons eclipse general gnu isc mit mozilla".split())
VARIANTS = frozenset(
    b"affero alike commercial derivatives lesser nc nd noderivatives noderivs noncommercial sa sharealike".split()
)
NAMED = FAMILIES | VARIANTS
# Words that notices use for one another.
SAME = {b"released": b"licensed", b"distributed": b"licensed", b"licenced": b"licensed", b"licence": b"license", b"noderivs": b"noderivatives"}
GRAM = 3
WINNOW = 2
BAND = 6
MIN_COVERAGE = 0.85


def notice_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text, with one word for all that notices use for one another."""
    return [SAME.get(word, word) for word in fold_words(text)]


def telling_words(words: list[bytes]) -> set[bytes]:
    """Names, variants and versions among the words; ``2.0`` is the same version as ``2``."""
    found, version = set(), []
    for word in [*words, b""]:
        if word.isdigit():
            version.append(word)
            continue
        if version:
            found.add(b".".join(version[:-1] if len(version) > 1 and version[-1] == b"0" else version))
            version = []
        if word in NAMED:
            found.add(word)
    return found


def gram_hashes(words: list[bytes]) -> np.ndarray:
    """Hash of every run of three words."""
    hashes = word_hashes(words)
    if len(hashes) < GRAM:
        return np.empty(0, dtype=np.uint64)
    first, second = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    return (hashes[:-2] * first ^ hashes[1:-1]) * second ^ hashes[2:]


def winnow(hashes: np.ndarray, window: int = WINNOW) -> list[int]:
    """Positions of the smallest hash in every window of neighbouring ones."""
    starts = range(max(1, len(hashes) - window + 1) if len(hashes) else 0)
    return sorted({s + int(np.argmin(hashes[s : s + window])) for s in starts})


class NoticeIndex:
    """Fingerprints of all notices, each with the notices and positions it comes from."""

    def __init__(self, notices: Mapping[str, str]):
        self.words = {name: notice_words(notice.encode()) for name, notice in notices.items()}
        self.telling = {name: telling_words(words) for name, words in self.words.items()}
        self.places: dict[int, list[tuple[str, int]]] = {}
        for name, words in self.words.items():
            hashes = gram_hashes(words)
            for position in winnow(hashes):
                self.places.setdefault(int(hashes[position]), []).append((name, position))
        self.known = np.sort(np.array(list(self.places), dtype=np.uint64))

    def candidates(self, words: list[bytes]) -> list[tuple[str, int]]:
        """Notices and the word each may start at, one per group of close starts."""
        hashes = gram_hashes(words)
        if not len(self.known) or not len(hashes):
            return []
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        starts = {
            (name, place - position)
            for place in np.flatnonzero(self.known[at] == hashes).tolist()
            for name, position in self.places[int(hashes[place])]
        }
        found: list[tuple[str, int]] = []
        for name, start in sorted(starts):
            if not found or found[-1][0] != name or start - found[-1][1] > BAND // 2:
                found.append((name, start))
        return found


def align(notice: list[bytes], words: list[bytes], start: int) -> tuple[int, int, int]:
    """Most notice words found in order near the diagonal from ``start``, and the first and last place used.

    The band is narrower for short notices, so that it never reaches a second copy.
    """
    band = min(BAND, len(notice) // 4 + 1)
    nothing = (0, 0, 0)  # words matched, first place, last place negated: fewer words apart win ties
    above: dict[int, tuple[int, int, int]] = {}
    for row, word in enumerate(notice):
        here: dict[int, tuple[int, int, int]] = {}
        for place in range(max(0, start + row - band), min(len(words), start + row + band + 1)):
            best = max(above.get(place, nothing), here.get(place - 1, nothing))
            if words[place] == word:
                matched, first, _ = above.get(place - 1, nothing)
                best = max(best, (matched + 1, first if matched else place, -place))
            here[place] = best
        above = here
    matched, first, last = max(above.values(), default=nothing)
    return matched, first, -last


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    notices: Mapping[str, str] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``licenses``: name, coverage (share of the notice's words), start and end (code points) of each notice.

    Findings never overlap: where several notices fit, the one with most words in the text stays. NULL text has none.
    """

    def start() -> TextFunction:
        index = NoticeIndex(notices)

        def scan(texts: list[bytes | None]) -> dict[str, list]:
            licenses = []
            for body in texts:
                words = notice_words(body)
                found = []
                for name, place in index.candidates(words):
                    notice, telling = index.words[name], index.telling[name]
                    around = words[max(0, place - BAND) : place + len(notice) + BAND]
                    if not (telling & NAMED).issubset(around):
                        continue
                    matched, first, last = align(notice, words, place)
                    coverage = matched / len(notice)
                    if coverage < min_coverage:
                        continue
                    present = telling_words(words[first : last + 1])
                    if telling <= present and present & VARIANTS <= telling:
                        found.append((-matched, -coverage, first, last, name))
                taken: set[int] = set()
                rows = []
                for _, coverage, first, last, name in sorted(found):
                    if taken.isdisjoint(range(first, last + 1)):
                        taken.update(range(first, last + 1))
                        rows.append((first, last, name, -coverage))
                if rows:
                    starts, ends = word_spans(body)
                    rows = [
                        {"name": n, "coverage": c, "start": int(starts[a]), "end": int(ends[b])}
                        for a, b, n, c in sorted(rows)
                    ]
                licenses.append(rows)
            return {"licenses": licenses}

        return scan

    fields = "licenses array<struct<name: string, coverage: double, start: long, end: long>>"
    return annotate(docs, text, fields, start, keep)
