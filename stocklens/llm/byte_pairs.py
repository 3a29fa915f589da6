"""Byte-level BPE encoding and decoding from a file of ranks.

A text is cut by the vocabulary's split pattern, and each match (pre-token) is
looked up in two tiers. Those that are in the vocabulary as a whole are
resolved by a minimal perfect hash: one slot per entry, no empty ones. The
others are merged pair by pair, least rank first and leftmost among equals, with a
heap over a linked list of their bytes.

A null or empty text has no ids. Repeated rows are encoded one by one. Only the
text column is read.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import functions as F

from stocklens.llm.common import text_or_empty

SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Without these a text falls apart before every blank and around every newline.
UNEVEN = re.compile(r"\s\s|[^\S \n]|\x00")
MOST_WORDS = 400_000  # bounds a worker's memory, not what is encoded
WORD_BITS = (1 << 64) - 1


class PerfectHash:
    """Minimal perfect hash of byte strings to 0..n-1.

    Keys fall into groups of about two; the groups, largest first, each get
    the smallest number that sends all their keys to free slots. With the
    numbers (``turns``) of an earlier build the table is laid out at once.
    """

    def __init__(self, keys: list[bytes], turns: array | None = None):
        self.n = len(keys)
        self.groups = max(1, self.n // 2)
        self.turns = turns or array("I", [0]) * self.groups
        self.keys: list[bytes] = [b""] * self.n
        if turns:
            for key in keys:
                h = xxhash.xxh64_intdigest(key)
                self.keys[self._slot(h, turns[h % self.groups])] = key
            return
        members: list[list[tuple[int, bytes]]] = [[] for _ in range(self.groups)]
        for key in keys:
            h = xxhash.xxh64_intdigest(key)
            members[h % self.groups].append((h, key))
        free = bytearray(b"\x01") * self.n
        for g in sorted(range(self.groups), key=lambda g: -len(members[g])):
            turn = 0
            while members[g]:
                slots = {self._slot(h, turn) for h, _ in members[g]}
                if len(slots) == len(members[g]) and all(free[s] for s in slots):
                    break
                turn += 1
            self.turns[g] = turn
            for h, key in members[g]:
                slot = self._slot(h, turn)
                free[slot], self.keys[slot] = 0, key

    def _slot(self, h: int, turn: int) -> int:
        x = (h ^ turn * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & WORD_BITS
        return (x >> 32) % self.n

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 for other strings."""
        if not self.n:
            return -1
        h = xxhash.xxh64_intdigest(key)
        slot = self._slot(h, self.turns[h % self.groups])
        return slot if self.keys[slot] == key else -1


class BytePairs:
    """Encoder and decoder for a file of ``base64(token) rank`` lines."""

    def __init__(self, file: bytes, turns: array | None = None):
        pairs = [line.split() for line in file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.whole = PerfectHash(list(self.ranks), turns)
        self.slot_ranks = array("I", [self.ranks[k] for k in self.whole.keys])
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # used again, a part moves to ``parts``
        self.chunks: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of a pre-token that the vocabulary lacks as a whole."""
        n, ranks = len(data), self.ranks
        text = [data[i:i + 1] for i in range(n)]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(ranks[data[i:i + 2]], i, 2) for i in range(n - 1) if data[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i] if text[i] else n
            if j >= n or len(text[i]) + len(text[j]) != size:
                continue  # one side has been merged since
            text[i] += text[j]
            text[j] = b""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pair = text[i] + text[k]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], i, len(pair)))
            h = before[i]
            if h >= 0:
                pair = text[h] + text[i]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], h, len(pair)))
        return [ranks[t] for t in text if t]

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            found = self.older.get(part)
            if found is None:
                data = part.encode()
                slot = self.whole.find(data)
                ids = [self.slot_ranks[slot]] if slot >= 0 else self.merge(data)
                found = array("I", ids).tobytes()
            self.parts[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text."""
        if len(self.parts) > MOST_WORDS:
            self.older, self.parts = self.parts, {}
        if UNEVEN.search(text):
            return b"".join(map(self._part, SPLIT.findall(text)))
        if len(self.chunks) > MOST_WORDS:
            self.chunks.clear()
        chunks = text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")
        try:
            return b"".join([self.chunks[c] for c in chunks])
        except KeyError:
            for c in set(chunks):  # a difference of sets would go through all known chunks
                if c not in self.chunks:
                    self.chunks[c] = b"".join(map(self._part, SPLIT.findall(c)))
            return b"".join([self.chunks[c] for c in chunks])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_coders: dict[int, BytePairs] = {}


def coder(file: bytes, turns: array | None = None) -> BytePairs:
    """This process's coder for a file; a worker's tasks share it."""
    if hash(file) not in _coders:
        _coders.clear()
        _coders[hash(file)] = BytePairs(file, turns)
    return _coders[hash(file)]


def encode_column(file: bytes):
    """A function of a text column: its ids as little-endian unsigned 32-bit numbers."""
    turns = coder(file).whole.turns

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([coder(file, turns).encode(t) for t in texts], dtype=object)

    return lambda text: encode(text_or_empty(text))


def decode_column(file: bytes):
    """A function of a column of ids: the bytes that they stand for."""
    turns = coder(file).whole.turns

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([coder(file, turns).decode(x) for x in ids], dtype=object)

    return decode


def round_trip_column(file: bytes):
    """A function of a text column: its ``ids`` and the bytes ``decoded`` from them."""
    turns = coder(file).whole.turns

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            of = coder(file, turns)
            ids = [of.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [of.decode(x) for x in ids]})

    return lambda text: both(text_or_empty(text))
