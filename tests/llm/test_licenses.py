"""Licence scanning against plain searching, and altered licence texts."""

from __future__ import annotations

import random
import re

from castgraph.llm import licenses
from castgraph.llm.license_texts import NAMES, WORDINGS


def plain_names(text: str):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(label, i, i + len(name.split())) for name, label in NAMES.items()
             for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
    return len(words), sorted(found)


def test_names_equal_a_plain_search(spark):
    rng = random.Random(4)
    words = "GNU General public License apache MIT cc BY the licénse 漢 public".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "-", ", ", "\n"]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", "...", "MIT License", "mit license " * 5000, texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, names int")
    found = {r["doc_id"]: r for r in licenses.license_spans(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        names = sorted((s["label"], s["start"], s["end"]) for s in found[i]["names"])
        assert (found[i]["n_words"], names) == plain_names(text)
    assert licenses.license_spans(docs.where("false")).count() == 0


def test_the_automaton_knows_the_longest_match():
    rng = random.Random(6)
    for _ in range(60):
        templates = [[rng.randint(1, 3) for _ in range(rng.randint(1, 12))] for _ in range(3)]
        text = [rng.randint(1, 4) for _ in range(40)]
        automaton = licenses.Automaton(templates)
        for end, (state, length) in enumerate(automaton.stream(text), 1):
            places = {n: [(t, at) for t, words in enumerate(templates) for at in range(n, len(words) + 1)
                          if words[at - n:at] == text[end - n:end]] for n in range(1, min(end, 12) + 1)}
            assert length == max((n for n, p in places.items() if p), default=0)
            assert not length or sorted(automaton.ends[state]) == places[length]


def test_altered_wordings_are_one_span():
    scanner = licenses.Scanner(NAMES, WORDINGS)
    for label, wording in WORDINGS.items():
        words = wording.split()
        whole = scanner.scan(f"some text before {wording} and after".encode())[2]
        assert [(s.label, s.share) for s in whole if s.label == label] == [(label, 1.0)]
        if len(words) > 40:
            changed = words[:12] + ["another"] + words[14:30] + words[33:]
            spans = [s for s in scanner.scan(" ".join(changed).encode())[2] if s.label == label]
            assert len(spans) == 1 and 0.7 < spans[0].share < 1
    assert scanner.scan(b"the rights of any person to use the files and the terms of use in the text")[1:] == ([], [])
