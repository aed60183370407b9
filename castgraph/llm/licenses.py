"""Finding licence texts, whole or altered, with a suffix automaton of their wording.

The automaton holds every sequence of words that occurs in any of the templates.  A text
is streamed through it word by word, and after each word the automaton is in the state
of the longest such sequence that ends there.  Where it grows no further, a match ends.
Matches that follow each other in the text and in a template are chained into a span, so
a licence with words changed or left out is still one span, with the share of the
template that it covers.

Names of licences are templates too: the name ends wherever the longest match ends with
it, which each state knows beforehand.

Most of a text has no two words in a row that any template has.  These places are found
for the whole text at once, and the automaton runs on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from castgraph.llm.license_texts import NAMES, WORDINGS
from castgraph.llm.words import map_texts

LEAST_MATCH = 4  # words of a match that counts for a wording
LEAST_SHARE = 0.5  # of a wording's words, for a span
MOST_BETWEEN = 20  # words between two matches of a span

# A-Z in lower case; what is no letter or digit of ASCII, nor beyond ASCII, parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Span(NamedTuple):
    label: str
    start: int  # first word
    end: int  # word after the last
    share: float  # of the template's words


class Automaton:
    """All word sequences of several templates, each a list of word numbers above 0."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends = []
        for words in templates:
            state = 0
            for word in words:
                state = self._append(state, word)
        for number, words in enumerate(templates):
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                ends.append((state, number, at))
        # Per state, where its sequences end: the template and the number of words before.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.size]
        for state, number, at in ends:
            while state > 0:
                self.ends[state].append((number, at))
                state = self.link[state]

    def _state(self, size: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _append(self, last: int, word: int) -> int:
        """The state of the sequence of last with one more word."""
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """The follower of state by word, split off if it also stands for longer sequences."""
        found = self.next[state][word]
        if self.size[found] == self.size[state] + 1:
            return found
        split = self._state(self.size[state] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = split
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest known sequence that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


class Scanner:
    """Finds names and wordings of licences in texts."""

    def __init__(self, names: Mapping[str, str], wordings: Mapping[str, str]):
        texts = [words_of(t.encode()) for t in (*names, *wordings.values())]
        self.labels = [*names.values(), *wordings]
        self.n_names = len(names)
        self.numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        templates = [[self.numbers[w] for w in t] for t in texts]
        self.sizes = [len(t) for t in templates]
        self.automaton = Automaton(templates)
        self.pairs = np.zeros((len(self.numbers) + 1,) * 2, bool)
        for t in templates:
            self.pairs[t[:-1], t[1:]] = True
        # Per state, the names that its longest sequence ends with.
        self.named = [self._names_ending(state) for state in range(len(self.automaton.size))]

    def _names_ending(self, state: int) -> list[int]:
        found = set()
        while state > 0:
            found |= {n for n, at in self.automaton.ends[state]
                      if n < self.n_names and at == self.sizes[n] == self.automaton.size[state]}
            state = self.automaton.link[state]
        return sorted(found)

    def scan(self, text: bytes) -> tuple[int, list[Span], list[Span]]:
        """The number of words, the places of names, and the spans of wordings."""
        words = words_of(text)
        get = self.numbers.get
        numbers = np.fromiter((get(w, 0) for w in words), np.int32, len(words))
        known = np.zeros(len(words) + 1, np.int8)
        known[1:-1] = self.pairs[numbers[:-1], numbers[1:]]
        edges = np.diff(known)
        names: list[Span] = []
        matches: list[tuple[int, int, int]] = []
        for begin, end in zip(np.nonzero(edges == 1)[0].tolist(), np.nonzero(edges == -1)[0].tolist()):
            before = 0, 0
            for at, (state, length) in enumerate(self.automaton.stream(numbers[begin:end + 1].tolist()), begin + 1):
                if before[1] >= LEAST_MATCH and length <= before[1]:
                    matches.append((at - 1, *before))
                names += [Span(self.labels[n], at - self.sizes[n], at, 1.0)
                          for n in self.named[state] if self.sizes[n] <= length]
                before = state, length
            if before[1] >= LEAST_MATCH:
                matches.append((end + 1, *before))
        return len(words), names, self._chained(matches)

    def _chained(self, matches: list[tuple[int, int, int]]) -> list[Span]:
        """Spans of the matches (end in the text, state, length), given in text order."""
        open_spans: dict[int, list[int]] = {}  # per template: first word, last word, place in the template, words covered
        found = []

        def close(number: int) -> None:
            start, end, _, covered = open_spans.pop(number)
            share = covered / self.sizes[number]
            if share >= LEAST_SHARE:
                found.append(Span(self.labels[number], start, end, share))

        for end, state, length in matches:
            places: dict[int, list[int]] = {}
            for number, at in self.automaton.ends[state]:
                if number >= self.n_names:
                    places.setdefault(number, []).append(at)
            for number, ends in places.items():
                if number in open_spans:
                    start, last, reached, covered = open_spans[number]
                    later = [at for at in ends if at > reached]
                    if later and end - length - last <= MOST_BETWEEN:
                        at = min(later)
                        # Neither the text's words nor the template's count twice.
                        new = min(length, at - reached, end - last)
                        open_spans[number] = [start, end, at, covered + new]
                        continue
                    close(number)
                open_spans[number] = [end - length, end, min(ends), length]
        for number in list(open_spans):
            close(number)
        return sorted(found, key=lambda s: (s.start, s.end, s.label))


def license_spans(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), names: Mapping[str, str] = NAMES,
                  wordings: Mapping[str, str] = WORDINGS) -> DataFrame:
    """carry..., n_words, names, wordings: where each text names or holds a licence.

    docs has text and the carried columns.  Words are runs of ASCII letters, digits and
    characters beyond ASCII, without regard to the case of A-Z, and count from 0.  names
    lists every place of a licence's name, wordings the spans that cover half or more of a
    wording; both are arrays of label, start, end (exclusive) and share, in text order.
    Null texts are empty; texts without words, and an empty table, are no special case.
    """
    spans = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))
    kind = "array<struct<label: string, start: bigint, end: bigint, share: double>>"
    scanner = Scanner(names, wordings)

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        counts, named, worded = zip(*map(scanner.scan, texts)) if texts else ((), (), ())
        return {"n_words": pa.array(counts, pa.int64()),
                "names": pa.array([[s._asdict() for s in row] for row in named], spans),
                "wordings": pa.array([[s._asdict() for s in row] for row in worded], spans)}

    return map_texts(docs, list(carry), f"n_words bigint, names {kind}, wordings {kind}", work)
