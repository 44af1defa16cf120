"""License scans with a suffix automaton of license texts.

One automaton holds every run of words of all license texts and phrases.  A
document is streamed through it, which tells at each word how long a passage of
some license ends there.  Short phrases are reported where they stand; long
matches of one license are chained over edited words and gaps into spans.  A
chain counts if it covers half of the license text, or many words of a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taskweave.llm.text import ALNUM, chunks, split_words

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Texts that license files and file headers hold, and the label of each.
TEMPLATES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
        OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details. You should have received a copy of the GNU General Public License
        along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}

#: Whole licenses, as files of ``license_texts``, and the label of each.
FULL_TEXTS = {
    "apache-2.0": "apache",
    "artistic-1.0": "artistic",
    "bsd-3": "bsd",
    "cc0-1.0": "cc0",
    "gpl-2.0": "gpl",
    "gpl-3.0": "gpl",
    "lgpl-2.1": "lgpl",
    "lgpl-3.0": "lgpl",
    "mpl-2.0": "mpl",
}

#: Fewest words of a match that can join a chain, and most words between two of them.
MIN_MATCH, MAX_GAP = 6, 25
#: A chain gives a label if it covers this share of a license text, or has this many of its words.
MIN_COVER, MIN_WORDS = 0.5, 150


def full_text(name: str) -> str:
    """The text of the license ``name`` of ``FULL_TEXTS``."""
    return (files("taskweave.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")


class SuffixAutomaton:
    """The suffix automaton of several sequences of numbers."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state, the sequences it occurs in and where it ends there.
        self.places: list[dict[int, int]] = [{}]
        for number, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                at = state
                while at > 0 and number not in self.places[at]:
                    self.places[at][number] = end
                    at = self.link[at]

    def _add(self, length: int, copy_of: int | None = None) -> int:
        self.next.append({} if copy_of is None else dict(self.next[copy_of]))
        self.places.append({} if copy_of is None else dict(self.places[copy_of]))
        self.link.append(0 if copy_of is None else self.link[copy_of])
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, token: int) -> int:
        """The state of ``state``'s longest word followed by ``token``, which
        may first have to be told from longer words."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, target)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._add(self.length[last] + 1)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        self.link[new] = self._split(last, token) if last >= 0 else 0
        return new

    def stream(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """Matching statistics: at every token the state and the length of the
        longest passage of any sequence that ends there."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            yield state, length


class LicenseIndex:
    """The automaton of all phrases and templates, and what its states mean."""

    def __init__(self) -> None:
        texts = [*PHRASES, *TEMPLATES.values(), *map(full_text, FULL_TEXTS)]
        words = split_words(pa.array(texts), ALNUM)
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        self.labels = [*PHRASES.values(), *TEMPLATES, *FULL_TEXTS.values()]
        sequences = [ids[a:b].tolist() for a, b in zip(words.firsts, words.firsts[1:])]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)
        pairs = ids[:-1] * len(self.vocabulary) + ids[1:]
        self.pairs, self.phrase_pairs = np.unique(pairs), np.unique(pairs[:words.firsts[len(PHRASES)]])
        # The phrases that end wherever a state is reached.
        self.phrases: list[list[int]] = [[] for _ in self.automaton.next]
        ends = [list(self.automaton.stream(s))[-1][0] for s in sequences[:len(PHRASES)]]
        for state in range(1, len(self.phrases)):
            at = state
            while at > 0:
                self.phrases[state] += [p for p, end in enumerate(ends) if end == at]
                at = self.automaton.link[at]

    def candidates(self, hashes: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Runs of words in which every two neighbours also stand side by side in
        a license, if long enough for a match or with a pair of words of a
        phrase: first word and tokens."""
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == hashes
        near = known[:-1] & known[1:] & (texts[:-1] == texts[1:])
        pairs = ids[:-1] * len(self.vocabulary) + ids[1:]
        near[near] = np.isin(pairs[near], self.pairs)
        named = np.concatenate([[0], np.cumsum(near & np.isin(pairs, self.phrase_pairs))])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        wanted = (ends - starts + 1 >= MIN_MATCH) | (named[ends] > named[starts])
        for start, end in zip(starts[wanted].tolist(), ends[wanted].tolist()):
            yield start, ids[start:end + 1].tolist()

    def chain(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Spans from matches (template, start word, length, start in template)
        that follow each other in both texts.  Licenses share passages; of two
        spans that lie mostly over each other, the one with more words stays."""
        growing: dict[int, list] = {}
        spans = []
        for template, start, length, at in sorted(matches, key=lambda m: m[1]):
            near = [x for x in growing.get(template, []) if start - x[1] <= MAX_GAP]
            last = max((x for x in near if at >= x[3]), key=lambda x: x[2], default=None)
            if last:
                last[1], last[2], last[3] = start + length, last[2] + length, at + length
            else:
                near.append([start, start + length, length, at + length, template])
                spans.append(near[-1])
            growing[template] = near
        kept: list[list] = []
        for span in sorted(spans, key=lambda x: x[:2]):
            start, end, n, _, template = span
            if n < min(MIN_WORDS, MIN_COVER * self.sizes[template]):
                continue
            while kept and 2 * (min(end, kept[-1][1]) - start) > min(end - start, kept[-1][1] - kept[-1][0]):
                if kept[-1][2] >= n:
                    break
                kept.pop()
            else:
                kept.append(span)
        return [(self.labels[t], a, b, min(1.0, n / self.sizes[t])) for a, b, n, _, t in kept]


@cache
def license_index() -> LicenseIndex:
    """The index, built once in each Python worker."""
    return LicenseIndex()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named or quoted in ``docs`` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, without regard
    to the case of A-Z.  Returns doc_id, n_words, phrases (every place where a
    license is named: label, start) and passages (license texts quoted by half or
    at length: label, start and end word, cover).  NULL and empty texts have no
    words and no license; repeated rows get equal results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = license_index()
        for batch in chunks(batches):
            words = split_words(batch.column("text"), ALNUM)
            phrases: list[list] = [[] for _ in range(batch.num_rows)]
            matches: dict[int, list] = {}
            for first, tokens in index.candidates(words.hashes, words.texts):
                text = int(words.texts[first])
                first -= int(words.firsts[text])
                before = (0, 0)
                for i, (state, length) in enumerate([*index.automaton.stream(tokens), (0, 0)]):
                    # A match is complete when the next word does not extend it.
                    if before[1] >= MIN_MATCH and length <= before[1]:
                        for template, end in index.automaton.places[before[0]].items():
                            if template >= len(PHRASES):
                                matches.setdefault(text, []).append(
                                    (template, first + i - before[1], before[1], end - before[1]))
                    for p in index.phrases[state]:
                        if length >= index.sizes[p]:
                            phrases[text].append({"label": index.labels[p], "start": first + i + 1 - index.sizes[p]})
                    before = (state, length)
            passages = [[dict(zip(("label", "start", "end", "cover"), x)) for x in index.chain(matches[i])]
                        if i in matches else [] for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": words.counts.astype(np.int64),
                "phrases": pa.array(phrases, pa.list_(pa.struct({"label": pa.string(), "start": pa.int64()}.items()))),
                "passages": pa.array(passages, pa.list_(pa.struct({
                    "label": pa.string(), "start": pa.int64(), "end": pa.int64(), "cover": pa.float64()}.items())))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, phrases array<struct<label: string, start: long>>, "
        "passages array<struct<label: string, start: long, end: long, cover: double>>")
