"""Byte-pair encoding and decoding with a published tokenizer file.

Encoding does not replay the merges.  An Aho-Corasick automaton finds the tokens
that start at each place of a word, longest first, and a pair of tokens may stand
side by side only if merging their joined text would give exactly that pair.  A
sequence whose neighbours are all compatible is the one the merges produce, so the
encoder takes the longest compatible token, and steps back when none fits.  No
place is tried twice, which makes the work linear in the text.

Decoding copies each token's bytes from one buffer by an offset table.
"""

from __future__ import annotations

import json
import struct
from array import array
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.words import map_texts

# What byte-level tokenizers cut a text into before they merge: contractions, words,
# numbers and other marks with a space before them, and white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 500_000
CACHED_PAIRS = 300_000
CACHED_BYTES = 64
DECODE_TOKENS = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level tokenizer file (JSON)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, kind = spec["model"], (spec.get("pre_tokenizer") or {})
        if (model["type"], kind.get("type"), kind.get("add_prefix_space"), spec.get("normalizer")) != (
                "BPE", "ByteLevel", False, None):
            raise ValueError("a byte-level BPE tokenizer without normalizer and prefix space is needed")
        letters = byte_letters()
        as_bytes = {token: bytes(letters[c] for c in token) for token in model["vocab"]}
        self.ids = {as_bytes[token]: i for token, i in model["vocab"].items()}
        # A merge's rank is its place in the file; single bytes are there from the start.
        self.rank = dict.fromkeys(self.ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = model["vocab"][left], model["vocab"][right]
            self.merged.setdefault(pair, rank)
            token = model["vocab"][left + right]
            if token not in self.parts:
                self.parts[token], self.rank[token] = pair, rank
        self.added = {a["content"]: a["id"] for a in spec.get("added_tokens", [])}
        if any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in spec.get("added_tokens", [])):
            raise ValueError("added tokens that take in their surroundings are not supported")
        names = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self._added = regex.compile(f"({'|'.join(names)})") if names else None
        self._pieces = regex.compile(PIECES)
        self._finder = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self._finder.add_word(token.decode("latin-1"), i)
        self._finder.make_automaton()
        self._table: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        texts = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        ordered = [texts.get(i, b"") for i in range(max(texts, default=-1) + 1)]
        self._lengths = [len(t) for t in ordered]
        self._shorter = [self._prefix(t) for t in ordered]
        self._buffer = np.frombuffer(b"".join(ordered), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in ordered], dtype=np.int64)])

    def _prefix(self, token: bytes) -> int:
        """The longest token that token begins with, besides itself; -1 for none."""
        return next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), -1)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave left and right side by side.

        Going back in time, the tokens at the border are taken apart, the one
        built later first.  left and right do not stay apart if two tokens that
        meet at the border have a merge that comes before the one that takes
        either of them into its own side.  Of equal merges the leftmost comes first.
        """
        rank, parts, merged = self.rank, self.parts, self.merged
        left_end = right_end = len(merged)
        while True:
            meeting = merged.get((left, right))
            if meeting is not None and meeting < left_end and meeting <= right_end:
                return False
            left_rank, right_rank = rank[left], rank[right]
            if left_rank > right_rank:
                left, left_end = parts[left][1], left_rank
            elif right_rank >= 0:
                right, right_end = parts[right][0], right_rank
            else:
                return True

    def encode_piece(self, piece: bytes) -> array:
        """Token ids of one piece of text.

        The tokens taken so far are always the encoding of the text before
        them, and that has one last token, so a place left without a fitting
        token is never reached again.
        """
        if piece in self.ids:
            return array("i", [self.ids[piece]])
        lengths, shorter, table = self._lengths, self._shorter, self._table
        longest = [-1] * len(piece)
        for end, token in self._finder.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token  # the longest comes last
        taken, at, before, end = [], 0, -1, len(piece)
        while at < end:
            token = longest[at]
            while token >= 0 and before >= 0:
                fits = table.get((before, token))
                if fits is None:
                    fits = self._remember(before, token)
                if fits:
                    break
                token = shorter[token]
            if token >= 0:
                longest[at] = shorter[token]
                taken.append(token)
                at += lengths[token]
                before = token
            else:  # nothing fits here: give back the last token and try its shorter ones
                at -= lengths[taken.pop()]
                before = taken[-1] if taken else -1
        return array("i", taken)

    def _remember(self, left: int, right: int) -> bool:
        """compatible(left, right), kept in the table of pairs."""
        if len(self._table) >= CACHED_PAIRS:
            self._table.clear()
        fits = self._table[left, right] = self.compatible(left, right)
        return fits

    def _packed(self, piece: str) -> bytes:
        """The ids of a piece as 32-bit numbers; short pieces are remembered."""
        raw = piece.encode()
        ids = self.encode_piece(raw).tobytes()
        if len(raw) <= CACHED_BYTES:
            if len(self._known) >= CACHED_PIECES:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit numbers."""
        out, known = [], self._known
        for part in self._added.split(text) if self._added else [text]:
            if part in self.added:
                out.append(struct.pack("=i", self.added[part]))
            else:
                out += [known.get(piece) or self._packed(piece) for piece in self._pieces.findall(part)]
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        out = []
        for at in range(0, len(ids), DECODE_TOKENS):
            part = ids[at:at + DECODE_TOKENS]
            begin = self._offsets[part]
            length = self._offsets[part + 1] - begin
            shift = np.repeat(begin - np.cumsum(length) + length, length)
            out.append(self._buffer[shift + np.arange(len(shift))].tobytes())
        return b"".join(out).decode("utf-8", "replace")


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(definition: Broadcast) -> Vocabulary:
    """The vocabulary of this worker process, built once."""
    key = hash(definition.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(definition.value)
    return _loaded[key]


def tokenizer_definition(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at path (readable by the driver), sent to every executor.

    Its size is that of the vocabulary and does not depend on the corpus.
    """
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, definition: Broadcast, carry: Sequence[str] = ("doc_id",),
           decoded: bool = False) -> DataFrame:
    """carry..., ids (array<int>): the token ids of every text.

    docs has text (string); null is the empty text and has no ids.  The strings
    of added tokens in a text become those tokens.  With decoded set, the ids are
    decoded again at once, into the column decoded.  Every row gives one row,
    repeated ones too; an empty table gives an empty result.
    """
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        vocabulary = _vocabulary(definition)
        packed = [vocabulary.encode(t.decode("utf-8", "replace")) for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        out = {"ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)}
        if decoded:
            out["decoded"] = pa.array([vocabulary.decode(np.frombuffer(p, np.int32)) for p in packed], pa.string())
        return out

    return map_texts(docs, list(carry), "ids array<int>" + ", decoded string" * decoded, work)


def decode(encoded: DataFrame, definition: Broadcast) -> DataFrame:
    """encoded (with a column ids, array<int>) with the decoded text as column decoded.

    Null ids decode to the empty text.
    """
    columns = encoded.columns
    at = columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary = _vocabulary(definition)
            lists = batch.column(at)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [vocabulary.decode(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*columns, "decoded"])

    filled = encoded.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in filled.schema.fields)
    return filled.mapInArrow(run, f"{fields}, decoded string")
