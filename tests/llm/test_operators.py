"""The corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from castgraph.llm import (bpe, exact_dedup, golay, knn, language_id, line_dedup, mixing, passages, pii, simhash,
                           toxicity)

WORDS = "alpha beta gamma delta omega sigma kappa lambda theta zeta rho tau".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, nulls, empty and long texts, repeated rows."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    shared = sentence(rng, 14)
    texts += [texts[0], " ".join(texts[1].split()) + "\n", texts[2].replace(" ", "  "), None, None, "", " \t\n"]
    texts += [sentence(rng, 9) + " " + shared + "\n" + sentence(rng, 8) for _ in range(6)]
    texts += ["\n".join([shared, sentence(rng, 7), shared + " more", shared]), "é漢🙂 " * 30, "a" * 3000, sentence(rng, 4000)]
    docs = [(i * 3, t, ["x", "y", None][i % 3]) for i, t in enumerate(texts)]
    return docs + [docs[5], (None, texts[7], "x"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like results must not get in the way.
    return spark.createDataFrame([(*r, 1, "k") for r in rows],
                                 "doc_id bigint, text string, source string, size int, kept string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_groups(docs, rows, empty):
    key = lambda t: re.sub(r"[ \t-\r]+", "", t or "")
    groups: dict[str, list] = {}
    for doc_id, text, _ in rows:
        groups.setdefault(key(text), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    for fan_in in (2, 16):
        found = exact_dedup.exact_groups(docs, fan_in=fan_in).collect()
        assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
        by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
        for r in found:
            _, unknown, first = min(by_hash[r["text_sha256"]])
            assert (r["keep_id"], r["group_size"]) == (None if unknown else first, len(by_hash[r["text_sha256"]]))
    assert exact_dedup.exact_groups(empty).count() == 0


def test_golay_keys_meet_for_every_flipped_bit():
    words = np.random.default_rng(3).integers(0, 1 << 23, 2000)
    for bit in range(23):
        assert (golay.nearby(words ^ (1 << bit)) == golay.nearest(words)[:, None]).any(1).all()


def test_fingerprint_links_lose_nothing(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-2**63, 2**63, 40)
    flips = [int(x) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), False)) for x in base for _ in range(6)]
    values = sorted({*base.tolist(), *flips})
    found = {(r["node"], r["other"]) for r in
             simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()}
    wanted = {(a, b) for a in values for b in values if b < a and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert found == wanted and wanted


def test_near_groups(docs, rows, empty):
    prints = [simhash.fingerprint((t or "").encode(), 3) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    found = simhash.near_groups(docs, 3).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in found) == sorted(
        (str(r[0]), smallest[g]) for r, g in zip(rows, group))
    assert sum(r["kept"] for r in found) == len(smallest)
    assert simhash.near_groups(empty, 3).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    found = mixing.mix(docs, carry=["source"]).collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix(docs, carry=["source"]).collect()), key=str)
    total = sum(r["size"] for r in found)
    assert sum({r["source"]: r["target"] for r in found}.values()) == pytest.approx(total)
    for source in ("x", "y", None):
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(r["taken"] <= 3 * r["size"] and own[0]["target"] <= 3 * r["source_size"] for r in own)
    assert mixing.mix(empty).count() == 0


def test_settling_keeps_both_totals():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(0, 900, 500), np.full(500, 0.37)
    out = mixing.settle(chance, size, rng, last=False)
    assert ((out > 1e-9) & (out < 1 - 1e-9)).sum() <= 2
    assert out.sum() == pytest.approx(chance.sum()) and out @ size == pytest.approx(chance @ size)
    assert set(mixing.settle(out, size, rng, last=True)) <= {0.0, 1.0}


def test_passages_of_earlier_documents_go(docs, rows, empty):
    found = passages.remove_repeats(docs).where("doc_id is not null").collect()
    texts = {i: (t or "").encode() for i, t, _ in rows if i is not None}
    first: dict[bytes, int] = {}
    kept = {}
    for i in sorted(texts):
        text, hit = texts[i], bytearray(len(texts[i]))
        for at in range(len(text) - passages.LENGTH + 1):
            if first.setdefault(text[at:at + passages.LENGTH], i) < i:
                hit[at:at + passages.LENGTH] = b"\1" * passages.LENGTH
        kept[i] = (bytes(c for c, h in zip(text, hit) if not h), sum(hit), len(re.findall(b"\1+", bytes(hit))))
    assert any(n for _, n, _ in kept.values())
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found} == kept
    assert passages.remove_repeats(empty).count() == 0


def test_near_lines_are_found(docs, rows, empty):
    def near(a: list, b: list) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(longer) < line_dedup.LEAST_WORDS or len(longer) - len(shorter) > 1:
            return False
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))

    earlier, wanted = [], {}
    for i, text in sorted({i: t or "" for i, t, _ in rows if i is not None}.items()):
        wanted[i] = []
        for number, line in enumerate(text.split("\n")):
            words = line.split()
            if words and any(words == e or near(words, e) for e in earlier):
                wanted[i].append(number)
            earlier += [words] if words else []
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(unique).collect()}
    assert found == wanted and any(wanted.values())
    assert line_dedup.repeated_lines(docs).count() == len(rows) and line_dedup.repeated_lines(empty).count() == 0


def test_personal_data(spark, empty):
    # All addresses, numbers and accounts here are made up for the test.
    cases = {
        "write to ann.b@mail.example.org, or x@y": [("email", 9, 31)],
        "host 10.0.0.255 and 10.0.0.256": [("ip", 5, 15)],
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112": [("card", 5, 24)],
        "call +44 (20) 1234-5678 or +1 23": [("phone", 5, 23)],
        "é🙂 IBAN GB82 WEST 1234 5698 7654 32.": [("iban", 8, 35)],
        "1 " * 20_000 + "a" * 100_000: [], "": [], None: [],
    }
    rows = pii.find_spans(spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")).collect()
    for r, wanted in zip(sorted(rows), cases.values()):
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == wanted
    assert pii.find_spans(empty).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.integers(-9, 9, (90, 5)))} | {90: None, 91: [1, 2], 92: []}
    vectors |= {i: vectors[0] for i in range(93, 99)}
    points = spark.createDataFrame([(i, v, i % 20 == 0) for i, v in vectors.items()], "id bigint, v array<bigint>, is_query boolean")
    wanted = []
    for q in range(0, 99, 20):
        score = lambda i: sum(a * b for a, b in zip(vectors[q], vectors[i]))
        order = sorted((i for i in vectors if i != q and vectors[i] is not None), key=lambda i: (-score(i), i))
        wanted += [(q, rank, i, score(i)) for rank, i in enumerate(order[:7], 1)]
    assert sorted(map(tuple, knn.nearest(points, 7).collect())) == wanted
    assert knn.nearest(points.where("id < 3"), 7).count() == 2
    assert knn.nearest(points.where("false"), 7).count() == 0


def test_toxicity_learns_from_labels(spark, empty):
    rng = random.Random(7)
    texts = [(i, sentence(rng, 30) + (" vile" if i % 5 == 0 else "")) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame([*texts, (None, None)], "doc_id bigint, text string")
    found = toxicity.score(docs, toxicity.train(docs, labels), ["doc_id"]).where("doc_id >= 600").collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in found)
    untrained = toxicity.score(docs, toxicity.train(docs, labels.where("false")), ["doc_id"])
    assert {r["score"] for r in untrained.collect()} == {0.5}


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcde" if i % 2 else "bcxyzé"), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "one"), (901, "12 ...", None), (902, "", None)],
                                 "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id % 3 <> 1"))
    found = {r["doc_id"]: r for r in language_id.predict(docs, model, ["doc_id"]).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    untrained = language_id.predict(docs, language_id.train(docs.where("false")), ["doc_id"])
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_tokens_equal_the_tokenizers_library(spark, docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, definition = Tokenizer.from_file(path), bpe.tokenizer_definition(spark, path)
    more = spark.createDataFrame([(-1, "a<|endoftext|> b  \n\n" + " " * 300), (-2, "=-" * 900), (-3, "don't é 漢字")],
                                 "doc_id bigint, text string")
    every = docs.select("doc_id", "text").union(more)
    for r in bpe.decode(bpe.encode(every, definition, ["text"]), definition).collect():
        ids = known.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == (r["text"] or "")
    assert bpe.encode(empty, definition).count() == 0
