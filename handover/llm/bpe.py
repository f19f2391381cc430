"""Byte-level BPE encoding by dynamic programming over prefixes.

Instead of replaying merges, a word is encoded from left to right. Every prefix of a
word has exactly one encoding, so it is enough to store the last token of each prefix.
An automaton over the vocabulary lists the tokens that end at a position; of these the
right one is the token whose pairing with the last token of the prefix before it
survives: no merge would have crossed the boundary between the two. Following the
stored tokens back from the end gives the ids.

The tokenizer file (`tokenizers` JSON, byte-level pre-tokenizer) supplies the vocabulary,
the merges and the special tokens, whose strings are cut out of a text first.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.arrow import map_slices

# The split pattern of byte-level BPE vocabularies: contractions, letters, digits, other
# characters, each with at most one space before it, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE = regex.compile(r" (?=\S)")
TWO_SPACES = regex.compile(r" (?:\s|$)")
NEVER = 1 << 60
# What a cache may hold of the words last met, and as much again of those before them.
KEPT_BYTES = 12 << 20
# Text that is encoded before its ids are handed on.
SLICE = 1 << 20
# Pairs of tokens that are remembered as staying apart or not.
KEPT_PAIRS = 1 << 18
# Memory of a cached word besides its characters and ids: two objects and a place in a table.
OVERHEAD = 150


class Remembered(dict):
    """Words met so far, each with its ids as unsigned 32-bit integers. When full,
    it forgets the words not used since it was last full, which bounds its memory."""

    def __init__(self, encode: Callable[[str], bytes], room: int | None = None):
        self.encode = encode
        self.room = self.free = room or KEPT_BYTES
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= 40 and "\n" not in word:
            self.free -= len(word) + len(ids) + OVERHEAD
            if self.free < 0:
                self.older, self.free = dict(self), self.room
                self.clear()
            self[word] = ids
        return ids


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file: itself if
    it is printable Latin-1 and no space, else the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PrefixEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, spec: dict):
        model, symbols = spec["model"], byte_symbols()
        vocab: dict[str, int] = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], i) for i, (a, b) in reversed(list(enumerate(merges)))}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes = {i: bytes(symbols[c] for c in t) for t, i in vocab.items() if t not in special}
        self.automaton = ahocorasick.Automaton()
        for i, b in self.bytes.items():
            if i in self.parts or len(b) == 1:
                self.automaton.add_word(b.decode("latin-1"), (len(b), i))
        self.automaton.make_automaton()
        self.special = special
        names = sorted(special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.bytes |= {i: t.encode() for t, i in special.items()}
        self.by_id = np.full(max(self.bytes, default=-1) + 1, b"", object)
        for i, b in self.bytes.items():
            self.by_id[i] = b
        self.compatible: dict[int, bool] = {}  # by left token << 20 | right token
        self.right_edge: dict[int, list[tuple[int, int]]] = {}
        self.left_edge: dict[int, list[tuple[int, int]]] = {}
        self.words = Remembered(self.encode_word, KEPT_BYTES // 8)
        self.after_space = Remembered(self._after_space)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one end of `token` while it was built, each with the
        rank of the merge that ended it."""
        known = self.left_edge if side == 0 else self.right_edge
        if token not in known:
            edge, ended = [], NEVER
            at = token
            while True:
                edge.append((at, ended))
                if at not in self.parts:
                    break
                left, right, ended = self.parts[at]
                at = (left, right)[side]
            known[token] = edge
        return known[token]

    def _survives(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no merge of what stood on both sides of the
        boundary came before the merges that used up those neighbours. Of equal merges
        the one further left comes first."""
        for a, a_ended in self._edge(left, 1):
            for b, b_ended in self._edge(right, 0):
                merged = self.rank.get((a, b), NEVER)
                if merged < a_ended and merged <= b_ended and merged < NEVER:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        raw = word.encode().decode("latin-1")
        last, sizes = [-1] * len(raw), [0] * len(raw)
        compatible = self.compatible
        done = -1
        for end, (size, token) in self.automaton.iter(raw):
            if end == done:
                continue
            if end >= size:
                before = last[end - size]
                pair = before << 20 | token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= KEPT_PAIRS:
                        compatible.clear()
                    fits = compatible[pair] = self._survives(before, token)
                if not fits:
                    continue
            last[end], sizes[end], done = token, size, end
        ids, at = [], len(raw) - 1
        while at >= 0:
            ids.append(last[at])
            at -= sizes[at]
        ids.reverse()
        return array("I", ids).tobytes()

    def _after_space(self, rest: str) -> bytes:
        """The ids of a space and the visible characters after it."""
        if rest.isalpha():
            return self.encode_word(" " + rest)
        first, *others = WORDS.findall(" " + rest)
        if not others:
            return self.encode_word(first)
        return self.after_space[first[1:]] + b"".join(map(self.words.__getitem__, others))

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit integers."""
        ids = []
        for piece in self.cut.split(text) if self.cut else [text]:
            if piece in self.special:
                ids.append(array("I", [self.special[piece]]).tobytes())
            else:
                # A space before a visible character always starts a word.
                first, *rest = SPACE.split(piece) if TWO_SPACES.search(piece) else piece.split(" ")
                ids.append(self._words(first))
                ids.extend(map(self.after_space.__getitem__, rest))
        return np.frombuffer(b"".join(ids), np.uint32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.by_id[np.asarray(ids, np.int64)].tolist()).decode("utf-8", "replace")


@cache
def encoder(path: str) -> PrefixEncoder:
    """One encoder per worker process."""
    return PrefixEncoder(json.loads(Path(path).read_text(encoding="utf-8")))


def _shared(docs: DataFrame, tokenizer: str) -> str:
    """Hand the vocabulary file to the executors; returns its name there."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return Path(tokenizer).name


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """doc_id and `ids`, the token ids of the whole text; null counts as empty."""
    name = _shared(docs, tokenizer)

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        encode = encoder(SparkFiles.get(name)).encode
        ids = pa.array([encode(t or "") for t in piece.column(1).to_pylist()], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([piece.column(0), ids], ["doc_id", "ids"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_slices(narrow, run, "doc_id long, ids array<int>", SLICE)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and `text` of encoded documents; null ids give an empty text."""
    name = _shared(encoded, tokenizer)

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        decode = encoder(SparkFiles.get(name)).decode
        return pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array([decode(i or []) for i in piece.column(1).to_pylist()], pa.string())], ["doc_id", "text"]
        )

    return map_slices(encoded.select("doc_id", "ids"), run, "doc_id long, text string", SLICE)


def encoding_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (the text decoded from the ids, in UTF-8), made in one pass."""
    name = _shared(docs, tokenizer)

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        bpe = encoder(SparkFiles.get(name))
        counts, of_ids, of_text = [], [], []
        for value in piece.column(1).to_pylist():
            ids = bpe.encode(value or "")
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
            of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_slices(narrow, run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", SLICE)
