"""Best-fit-decreasing packing of tokenised documents into fixed sequences.

Longest pieces come first and each goes into the fullest open sequence that
still takes it, found by a segment tree over the remaining capacities. Only
the lengths matter for that, and there are at most ``capacity`` of them, so
the driver packs counts of lengths, not documents: pieces of one length and
sequences of one remaining capacity are handled as runs. The outcome is that of
packing all documents of the corpus one after the other in a single list,
while its size is bounded by the capacity. Documents then find their places
by their rank among those of their length.

A null or empty text becomes a document of the end id alone. Repeated rows
and equal lengths are packed one by one. An empty table gives no sequences.
Only the id and text columns are read.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.common import stored, text_or_empty
from stocklens.llm.tokens import encoder

RANKED = 50_000  # pieces of one length that are ranked by one task


def pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int,
           with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, crc, packed) of every document's pieces.

    ``crc`` is the checksum of little-endian unsigned 32-bit ids, with the end id last.
    ``packed`` holds these ids compressed, for their way to other tasks; it is null
    unless ``with_ids``.
    """
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(batch["text"].tolist())):
                ids += last
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, at // (4 * capacity), at // 4, len(part) // 4,
                                 zlib.crc32(part), zlib.compress(part, 1) if with_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "crc", "packed"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, crc long, packed binary")


class CapacityTree:
    """Runs of equal open sequences by remaining capacity.

    ``tightest(length)`` finds the smallest remaining capacity of at least
    ``length`` that some open sequence has, in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.filled[node] += change
            node //= 2

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.runs[room].append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.runs[room].pop()

    def tightest(self, length: int) -> int | None:
        node = length + self.size
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing over counts of lengths.

    Returns runs (length, rank, sequence, per, offset): the pieces of a
    length from ``rank`` on, until the next run, go ``per`` to a sequence from
    ``sequence`` on, the first of each at ``offset``.
    """
    tree, runs, opened = CapacityTree(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:  # open as many new sequences as the rest needs
                room = capacity
                first, count = opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = tree.take(room)
            per = room // length
            full, rest = min(count, left // per), 0
            if full < count and left > full * per:
                rest = left - full * per
            runs.append((length, rank, first, per, capacity - room))
            placed = full * per + rest
            tree.add(room - per * length, first, full)
            if rest:
                tree.add(room - rest * length, first + full, 1)
            used = full + (1 if rest else 0)
            tree.add(room, first + used, count - used)
            rank, left = rank + placed, left - placed
    return runs


def place(cut: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces."""
    sizes = cut.groupBy("length").count().collect()  # at most ``capacity`` rows
    runs = pack_lengths({r.length: r["count"] for r in sizes}, capacity)
    shift = 1 << 44  # ranks stay below it
    plan = np.array(sorted((n * shift + rank, first, per, offset, rank)
                           for n, rank, first, per, offset in runs), "i8").reshape(-1, 5)

    # Ranks among pieces of a length, in blocks so that no length meets in one task.
    most = {r.length: -(-r["count"] // RANKED) for r in sizes}
    table = ",".join(str(most.get(n, 1)) for n in range(capacity + 1))
    blocks = F.get(F.split(F.lit(table), ",").cast("array<long>"), F.col("length").cast("int"))
    key = F.xxhash64("doc_id", "piece", "crc")
    blocked = cut.withColumn("block", F.pmod(key, blocks))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = blocked.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "crc")
    ranked = (blocked.withColumn("rank", F.row_number().over(inside) - 1)
              .join(starts, ["length", "block"])
              .withColumn("rank", F.col("rank") + F.col("base")).drop("block", "base"))

    def find(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = plan[np.searchsorted(plan[:, 0], length * shift + rank, "right") - 1]
            nth = rank - run[:, 4]
            yield batch.drop(columns="rank").assign(
                sequence_id=run[:, 1] + nth // run[:, 2],
                offset=run[:, 3] + nth % run[:, 2] * length)

    columns = [f for f in ranked.schema.fields if f.name != "rank"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    return ranked.select(*[f.name for f in columns], "rank").mapInPandas(
        find, f"{schema}, sequence_id long, offset long")


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of every document with its place in a sequence and
    the checksum of its ids."""
    return place(stored(pieces(docs, vocabulary, capacity, end_id).drop("packed"), "pieces"), capacity)


def sequences(docs: DataFrame, vocabulary: bytes, capacity: int = 2048,
              end_id: int = 0) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids, pieces), where ``ids`` holds
    little-endian unsigned 32-bit ids and ``pieces`` tells which part of which document
    starts at each offset."""
    @F.pandas_udf("binary")
    def joined(parts: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(zlib.decompress, p)) for p in parts], dtype=object)

    cut = stored(pieces(docs, vocabulary, capacity, end_id, with_ids=True), "pieces")
    parts = F.array_sort(F.collect_list(F.struct(
        "offset", "doc_id", "piece", "start", "length", "packed")))
    return place(cut, capacity).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined("parts.packed").alias("ids"),
        F.transform("parts", lambda p: p.dropFields("packed")).alias("pieces"))
