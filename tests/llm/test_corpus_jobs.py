"""The corpus jobs over whole tables against plain Python, digests and span lists included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from castgraph.llm import queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string, kept string"
WORDS = {"en": "the and harbour wind ship with morning light under water stone".split(),
         "fr": "le et château forêt avec matin lumière sous eau pierre été".split()}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def made_up_documents():
    """Texts in two languages; insults, personal data, copies, shared passages, null, empty and repeated rows, all made up."""
    rng = random.Random(12)

    def text(lang, n):
        return " ".join(rng.choice(WORDS[lang]) for _ in range(n))

    rows = [(i, text(lang, rng.randint(20, 60)), lang, "ab"[i % 2]) for i, lang in enumerate(["en", "fr"] * 60)]
    rows += [(200 + i, f"you vile fool {text('en', 9)} you vile fool", "en", "a") for i in range(60)]
    shared = text("fr", 15)
    rows += [(300 + i, f"{text('en', 6)} {shared}\n{text('en', 5)}", "en", None) for i in range(5)]
    rows += [(310, rows[0][1].upper(), "en", "b"), (311, rows[1][1] + " \n", "fr", "b"), (312, rows[2][1] + " more", None, "b")]
    personal = ["é mail a.b@c.example.org, c@d and x@y.zz 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5",
                "cards 4111 1111 1111 1111, 4111-1111-1111-1112; phones +44 (20) 7946-0958 and +1 2",
                "🙂 +49.30.123456 4111111111111111 and 5500005555555559 at host 192.168.1.1"]
    rows += [(320 + i, t, "en", "a") for i, t in enumerate(personal)]
    rows += [(330, None, "en", "a"), (331, "", None, None), (332, " \t\n", "fr", "a"), (333, "漢" * 400, None, "a")]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(*r, "k") for r in rows], DOCUMENTS).write.parquet(str(folder / "documents.parquet"))
    labels = [(r[0], int("vile" in (r[1] or "")), 1) for r in rows[:-1]] + [(None, None, 1), (9999, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, score int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_rows")
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def same(found, columns, wanted):
    assert sorted((str(tuple(r[c] for c in columns)) for r in found.collect())) == sorted(map(str, wanted))


def test_near_copies(spark, tables, rows):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    same(queries.near_copies(spark, tables), ["doc_id", "fingerprint", "component_id"],
         [(r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group)])


def test_repeated_passages(spark, tables, rows):
    first: dict[bytes, int] = {}
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    for doc_id, text in texts:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(doc_id, first.get(text[i:i + 50], doc_id))
    wanted = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        wanted.append((doc_id, len(text), sum(gone), len(re.findall(b"\1+", gone)), sha(kept)))
    assert any(w[2] for w in wanted)
    same(queries.repeated_passages(spark, tables), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"], wanted)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, tables, rows):
    wanted = []
    for doc_id, text, *_ in rows:
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, good)) in enumerate(PERSONAL.items())
                 for m in re.finditer(pattern, text or "") if good(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        counts = Counter(s[2] for s in spans)
        wanted.append((doc_id, *(counts[k] for k in PERSONAL), sha(listed)))
    assert all(sum(w[i] for w in wanted) for i in range(1, 5))
    found = queries.personal_data(spark, tables)
    same(found, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"], wanted)


def test_exact_copies(spark, tables, rows):
    keys = [re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows]
    groups: dict[str, list] = {}
    for key, r in zip(keys, rows):
        groups.setdefault(key, []).append((-len(r[1] or ""), r[0]))
    same(queries.exact_copies(spark, tables), ["doc_id", "keep_id", "group_size", "text_sha256"],
         [(r[0], min(groups[k])[1], len(groups[k]), sha(k)) for k, r in zip(keys, rows)])


def test_document_tokens(spark, tables, rows):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    wanted = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    same(queries.document_tokens(spark, tables), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], wanted)


def test_nearest_vectors(spark, tmp_path):
    rng = random.Random(6)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(150)]
    vectors += [(150 + i, vectors[i][1]) for i in range(30)]
    odd = [(200, None), (220, [None] * 8), (240, [math.nan] * 8), (260, [math.inf] + [0.0] * 7)]
    spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    wanted = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    same(queries.nearest_vectors(spark, str(tmp_path)), ["query_id", "rank", "vec_id", "score"], wanted)


def test_held_out_documents_are_judged_right(spark, tables, rows):
    lang = {r[0]: r[2] for r in rows}
    found = queries.document_languages(spark, tables).collect()
    assert len(found) == len(rows)
    assert all(r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (330, 331, 332)} == {"und"}
    assert all(r["lang_pred"] == lang[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] < 300)

    found = queries.toxic_documents(spark, tables).collect()
    assert len(found) == len(rows)
    assert all(r["held_out"] == held_out(r["doc_id"]) and r["predicted"] == (r["score"] >= 0.7) for r in found)
    judged = [(r["predicted"], 200 <= r["doc_id"] < 260) for r in found if r["held_out"]]
    assert all(p == toxic for p, toxic in judged) and any(toxic for _, toxic in judged)


@pytest.mark.parametrize("job", [
    queries.document_languages, queries.source_mix, queries.repeated_passages, queries.near_copies, queries.personal_data,
    queries.exact_copies, queries.nearest_vectors, queries.toxic_documents, queries.repeated_lines, queries.document_tokens,
    queries.collocated_phrases, queries.vector_clusters, queries.document_licenses, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0
