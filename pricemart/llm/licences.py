"""Find licence notices in documents, whole or slightly changed.

A text that holds most of a notice's words lacks only a few of them. So of any
few more words of the notice, some must be there, in their order. The rarest
words of every notice go into an inverted index, and where a document has
enough of them in place, the notice is aligned with the words around, within
a band, which tells how much of the notice is there and where.
"""

from __future__ import annotations

import math
import pkgutil
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm import exchange, hashing

_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE "
    "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
    "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as published by the Free Software Foundation, "
    "either version {1} of the License, or (at your option) any later version."
)
#: Licences whose whole text lies in a file of this package.
WHOLE = ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")

#: Notices as commonly written, by SPDX identifier: lines, standard headers and whole texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    "GPL-2.0-header": "This program " + _GNU.format("", 2),
    "GPL-3.0-header": "This program " + _GNU.format("", 3),
    "LGPL-2.1-header": "This library " + _GNU.format("Lesser", "2.1"),
    "LGPL-3.0-header": "This library " + _GNU.format("Lesser", 3),
    "AGPL-3.0-header": "This program " + _GNU.format("Affero", 3),
    "BSD-2-Clause-whole": _TWO_CLAUSES + _WARRANTY,
    "BSD-3-Clause-whole": _TWO_CLAUSES + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission. " + _WARRANTY,
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. "
    "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    "MIT-whole": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    **{f"{name}-whole": pkgutil.get_data(__package__, f"licence_texts/{name}.txt").decode() for name in WHOLE},
}

_WORD = hashing.char_class(inside=b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
_FOUND = "doc_id long, notice string, coverage double, begin long, end long, matched string"
#: A notice may shift by this many words, or by as many as may be missing.
_BAND = 3
#: The index is sent to every task, so it is for notices, not for corpora.
MAX_NOTICE_WORDS = 1_000_000


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, coverage: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where documents hold a licence notice, one row per finding.

    Words are letters and digits, A-Z in lower case. Returns ``doc_id``,
    ``notice``, ``coverage`` (share of the notice's words matched in order,
    at least ``coverage``), the span ``begin`` to ``end`` in characters and
    the ``matched`` text. Null and empty texts hold nothing; repeated rows and
    null identifiers report their findings each. Other columns are left out.
    """
    names = [n for n in sorted(notices) if notices[n]]
    hashes, first = hashing.words([notices[n].encode() for n in names], _WORD, lower=True)
    if len(hashes) > MAX_NOTICE_WORDS:
        raise ValueError(f"notices have {len(hashes)} words; split them into sets of at most {MAX_NOTICE_WORDS}")
    places, enough, bands = rarest(hashes, first, coverage)
    places = places[np.argsort(hashes[places], kind="stable")]
    index = (names, hashes, first, places, enough, bands)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_scan(index, coverage), _FOUND)


def rarest(hashes: np.ndarray, first: np.ndarray, coverage: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each notice's rarest words, how many of them any text with ``coverage`` of it must hold, and how far it may shift."""
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    places, enough, bands = [np.zeros(0, dtype=np.int64)], [], []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        needed = max(1, math.ceil(coverage * (b - a) - 1e-9))
        enough.append(min(needed, max(3, (b - a) // 20)))
        bands.append(max(_BAND, b - a - needed))
        places.append(a + np.argsort(counts[which[a:b]], kind="stable")[: b - a - needed + enough[-1]])
    return np.concatenate(places), np.array(enough, dtype=np.int64), np.array(bands, dtype=np.int64)


def align(notice: np.ndarray, words: np.ndarray, width: int) -> tuple[int, int, int]:
    """Most notice words matched in order: how many, first and last matched word.

    Word ``i`` of the notice may match any of the ``width`` words from
    ``words[i]`` on. Of equal alignments the one that starts last counts.
    """
    one = np.int64(1 << 32)
    # Each cell has the number of matches and, below it, the first matched word.
    best = np.zeros(len(words) + 1, dtype=np.int64)
    for i, wanted in enumerate(notice):
        a, b = i, min(i + width, len(words))
        if a >= b:
            break
        before = best[a:b]
        longer = np.where(before > 0, before, np.arange(a, b)) + one
        row = np.maximum(best[a + 1 : b + 1], np.where(words[a:b] == wanted, longer, 0))
        row[0] = max(row[0], best[a])
        best[a + 1 : b + 1] = np.maximum.accumulate(row)
    last = int(best.argmax())
    return int(best[last] >> 32), int(best[last] & (one - 1)), last - 1


def _candidates(hashes: np.ndarray, first: np.ndarray, index: tuple) -> dict[tuple[int, int], list[int]]:
    """Where notices may begin, by text and notice: enough of their rare words are in place."""
    _, notice_words, notice_first, places, enough, band = index
    marks = notice_words[places]
    low, high = (np.searchsorted(marks, hashes, side=s) for s in ("left", "right"))
    at = np.repeat(np.arange(len(hashes)), high - low)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    place = places[low[at] + nth]
    notice, doc = np.searchsorted(notice_first, place, side="right") - 1, np.searchsorted(first, at, side="right") - 1
    begin = at - first[doc] - (place - notice_first[notice])
    order = np.lexsort((begin, notice, doc))
    notice, doc, begin = notice[order], doc[order], begin[order]
    end = np.arange(len(at)) + enough[notice] - 1
    inside = np.minimum(end, len(at) - 1)
    near = (end < len(at)) & (doc[inside] == doc) & (notice[inside] == notice) & (begin[inside] - begin <= 2 * band[notice])
    covered = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(covered, np.flatnonzero(near), 1)
    np.add.at(covered, end[near] + 1, -1)
    found: dict[tuple[int, int], list[int]] = {}
    for i in np.flatnonzero(np.cumsum(covered[:-1])).tolist():
        begins = found.setdefault((int(doc[i]), int(notice[i])), [])
        if not begins or begin[i] - begins[-1] >= band[notice[i]] // _BAND:
            begins.append(int(begin[i]))
    return found


def _scan(index: tuple, coverage: float):
    names, notice_words, notice_first, *_, bands = index

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = exchange.arrow_schema(_FOUND)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for a, b in hashing.runs(texts):
                hashes, first = hashing.words(texts[a:b], _WORD, lower=True)
                rows = []
                for (doc, n), begins in sorted(_candidates(hashes, first, index).items()):
                    rows += _findings(ids[a + doc], texts[a + doc], hashes[first[doc] : first[doc + 1]], begins, names[n], notice_words[notice_first[n] : notice_first[n + 1]], int(bands[n]), coverage)
                yield from exchange.to_table(rows, schema).to_batches()

    return scan


def _findings(doc_id, text: bytes, words: np.ndarray, begins: list[int], name: str, notice: np.ndarray, band: int, coverage: float) -> Iterator[tuple]:
    """Alignments of one notice in one document that cover enough of it, without overlaps."""
    found = []
    # Beginnings close to one that is tried are left out, so each reaches that much further.
    band += band // _BAND - 1
    for begin in begins:
        # A notice may lack its first words where the text begins.
        low, skipped = max(0, begin - band), max(0, band - begin)
        around = np.concatenate((np.zeros(skipped, dtype=np.uint64), words[low : max(low, begin + len(notice) + band)]))
        n, first, last = align(notice, around, 2 * band + 1)
        if n >= coverage * len(notice) - 1e-9:
            found.append((-n, first + low - skipped, last + low - skipped))
    taken: list[tuple[int, int]] = []
    for n, first, last in sorted(set(found)):
        if all(last < x or first > y for x, y in taken):
            taken.append((first, last))
            buffer, _ = hashing.lay_out([text])
            inside = _WORD[hashing.LOWER[buffer]]
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            x, y = int(edges[2 * first]), int(edges[2 * last + 1])
            matched = text[x:y].decode()
            begin = len(text[:x].decode())
            yield doc_id, name, -n / len(notice), begin, begin + len(matched), matched
