"""Nearest vectors with several groups and blocks, and the counts that the language models learn from."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from castgraph.llm import knn, language_id


@pytest.mark.parametrize("spread", [0, 60])
def test_groups_and_blocks_give_the_plain_result(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.integers(-spread, spread + 1, (6, 5))
    vectors = centres[rng.integers(0, 6, 400)] + rng.integers(-9, 10, (400, 5))
    vectors[7] = vectors[8]  # equal scores go to the smaller id
    rows = [(i, v.tolist(), i % 4 == 0) for i, v in enumerate(vectors)]
    points = spark.createDataFrame([*rows, (None, [1] * 5, True), (900, None, True)],
                                   "id bigint, v array<bigint>, is_query boolean")
    got = knn.nearest(points, 6, pivots_per_root=0.5, block_queries=8, block_vectors=50)
    scores = vectors @ vectors.T
    wanted = {(q, rank, int(i), int(scores[q, i])) for q in range(0, 400, 4) for rank, i in enumerate(
        sorted(set(range(400)) - {q}, key=lambda i: (-scores[q, i], i))[:6], 1)}
    assert {tuple(r) for r in got.collect()} == wanted


def test_documents_without_id_are_kept_out_no_more_than_others(spark):
    docs = spark.range(5_000).selectExpr("cast(null as bigint) doc_id", "'en' lang", "concat('text ', id) text")
    known = language_id.labelled(docs, 200)
    assert 150 < known.where("kept_out").count() < 260 and known.count() == 5_000


def test_every_text_is_counted(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choice(["en", "fr"]), "".join(rng.choice("abÀ漢 .7") for _ in range(rng.randint(0, 90)))) for _ in range(300)]
    rows += [("en", "ab c" * 3000), ("fr", ""), rows[0]]
    wanted = Counter()
    for lang, text in rows:
        letters = "   " + "".join(c if c.isalpha() else " " for c in text.lower())
        wanted.update((lang, letters[i - 3:i + 1]) for i in range(3, len(letters)) if letters[i - 1:i + 1] != "  ")
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = language_id.gram_counts(docs)
    assert {(r["language"], r["gram"]): r["n"] for r in found.collect()} == wanted

    # In small blocks that are sent on early.
    monkeypatch.setattr(language_id, "BLOCK", 50)
    sizes = Counter()
    for keys, _, n in language_id.tallies([text for _, text in rows]):
        assert len(keys) <= 50
        sizes["all"] += int(n.sum())
    assert sizes["all"] == sum(wanted.values())


def test_a_model_keeps_the_most_frequent_n_grams(spark):
    rows = [("en", f"g{i:03}", 1 + (i < 300) + (i < 100)) for i in range(900)] + [("fr", "abcd", 1)]
    counts = spark.createDataFrame(rows, "language string, gram string, n bigint")
    kept = [tuple(r) for part in range(4) for r in language_id.in_part(counts, part, 4).collect()]
    english = [n for language, _, n in kept if language == "en"]
    assert english.count(3) == 100 and english.count(2) == 200 and english.count(1) == 600
    assert [gram for language, gram, _ in kept if language == "fr"] == ["abcd"]


def test_parts_of_the_n_grams_score_like_all_at_once(spark, monkeypatch):
    rng = random.Random(8)
    letters = {"en": "abcde fgh", "fr": "abcdé ijk", "zh": "漢字學文 語言"}
    rows = [(i, lang, "".join(rng.choice(letters[lang]) for _ in range(rng.randint(0, 60))))
            for i, lang in enumerate(rng.choices(list(letters), k=400))]
    docs = spark.createDataFrame([*rows, (400, None, "ωψ xyz"), (401, None, None)], "doc_id bigint, lang string, text string")

    def found():
        model = language_id.train(docs)
        scored = language_id._scored(docs, model, ["doc_id"]).orderBy("doc_id").collect()
        return model.parts, [(r["lang_pred"], r["accepted"]) for r in scored], [(r["score"], r["mean"]) for r in scored]

    parts, labels, scores = found()
    monkeypatch.setattr(language_id, "PART_CELLS", 3_000)
    more, labels_by_part, scores_by_part = found()
    assert parts == 1 and more > 2
    assert labels_by_part == labels and len(labels) == 402
    np.testing.assert_allclose(scores_by_part, scores, rtol=1e-5)


def test_a_language_with_one_document_is_learned(spark):
    rows = [(i, "en", "the house by the river was sold to the miller") for i in range(60)]
    odd = [(i, f"l{i}", chr(0x3B1 + i) * 40) for i in range(20)]
    docs = spark.createDataFrame([*rows, *odd, (None, None, "no language"), (99, "en", None)],
                                 "doc_id bigint, lang string, text string")
    model = language_id.train(docs)
    assert set(model.languages) == {"en", *(f"l{i}" for i in range(20))}
    found = language_id.predict(docs.where("lang like 'l%'"), model, ["lang"])
    assert found.where("lang = lang_pred").count() == 20
