"""Phrase mining against plain counting, with odd rows and with fingerprints that collide."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from castgraph.llm import phrases

ROWS = "text string, lang string, phrase string, n int"


def plain_counts(rows, longest):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, least, longest, top):
    out = set()
    for lang, f in plain_counts(rows, longest).items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in kept.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in kept.items()):
                continue
            score, k = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], f[()]))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def made_up_rows():
    rng = random.Random(8)
    words = ["Alpha", "beta", "gé", "漢字", "d'or", "x", "\x00y", "eta"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ", ", " \r\n", "?!"]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None]))
            for _ in range(120)]
    rows += [("new york city hall. " * 30, "en"), ("new york", "en"), (None, "en"), ("", None), (" \t.", "fr"), ("x " * 20000, "fr")]
    return rows + rows[:5]


def test_collocations_equal_plain_counting(spark):
    rows = made_up_rows()
    # Columns named like results must not get in the way.
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], ROWS)
    for least, top in ((20, 2000), (5, 7)):
        found = phrases.collocations(docs, least=least, top=top).collect()
        wanted = plain_collocations(rows, least, 5, top)
        assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 5


def test_no_rows(spark):
    docs = spark.createDataFrame([], ROWS)
    assert phrases.collocations(docs).count() == 0


def test_texts_longer_than_a_chunk_are_cut_between_pieces():
    text = b"one two, three four. " * (phrases.CHUNK // 8)
    parts = list(phrases._parts(text))
    assert len(parts) > 2 and b"".join(parts) == text
    assert all(p.endswith((b",", b".")) for p in parts[:-1])


def test_colliding_fingerprints_are_counted_by_their_words():
    s = phrases.Sequences(b"a b a c a b, d a b", "en")
    at = s.places(2)
    found = Counter()
    for words, n in phrases._spelled(s, at, 2, np.zeros(len(at), np.uint64)):
        found[words] += n
    assert found == {b"a b": 3, b"b a": 1, b"a c": 1, b"c a": 1, b"d a": 1}
