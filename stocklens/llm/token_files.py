"""Token id files with Elias-Fano coded document boundaries.

A file is a row of blocks, each closed by one newline byte. A block holds

    4 bytes   ``EFT1``
    7 int64   bytes per id, documents, ids, shard, block in shard, null document
              ids (these come first), bytes of the block
    boundaries      Elias-Fano: where each document ends in the id array
    document ids    Elias-Fano: ascending, less the smallest
    ids             little-endian unsigned, 2 or 4 bytes each

Elias-Fano keeps n ascending numbers below u in about 2 + log2(u/n) bits each:
their low bits side by side, their high bits as a bit vector in which the
i-th one stands at (high part + i). Finding number i is finding the i-th one.

Spark writes and reads the files, so they may lie in any store it reaches.
Documents are written in ascending id order; rows of equal ids keep apart, in the
order of their texts' hash. A null or empty text has the end id alone. An
empty table gives no documents. Only the id and text columns are read.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.llm.common import running_start, shuffle_partitions, stored, text_or_empty
from stocklens.llm.tokens import encoder

MAGIC, HEADER = b"EFT1", "<7q"  # a struct.Struct could not be sent to executors
HEADER_SIZE = struct.calcsize(HEADER)
BLOCK_IDS = 1_000_000  # ids after which a block is closed
BLOCKS_PER_FILE = 8


class EliasFano:
    """Ascending non-negative numbers with random access."""

    STEP = 512  # bits between the stored counts of ones

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.add.reduceat(np.unpackbits(high), np.arange(0, 8 * len(high), self.STEP),
                               dtype="i8") if len(high) else np.zeros(0, "i8")
        self.before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        n = len(numbers)
        if not n:
            return cls(0, 0, np.zeros(0, "u1"), np.zeros(0, "u1"))
        numbers = numbers.astype("u8")
        low_bits = max(0, (int(numbers[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype="u8")
        low = np.packbits(((numbers[:, None] >> shifts) & np.uint64(1)).astype("u1").ravel())
        places = (numbers >> np.uint64(low_bits)).astype("i8") + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1, "u1")
        bits[places] = 1
        return cls(n, low_bits, low, np.packbits(bits))

    def _low(self, first: int, last: int) -> np.ndarray:
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)])[start % 8:][:end - start]
        weights = np.left_shift(np.uint64(1), np.arange(self.low_bits, dtype="u8"))
        return bits.reshape(last - first, self.low_bits).astype("u8") @ weights

    def select(self, i: int) -> int:
        """Number ``i``, read from one stretch of the high bits."""
        part = int(np.searchsorted(self.before, i, "right")) - 1
        size = self.STEP // 8
        ones = np.flatnonzero(np.unpackbits(self.high[part * size:(part + 1) * size]))
        place = part * self.STEP + int(ones[i - self.before[part]])
        return ((place - i) << self.low_bits) | int(self._low(i, i + 1)[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high))[:self.n]
        high = (places - np.arange(self.n)).astype("u8") << np.uint64(self.low_bits)
        return (high | self._low(0, self.n)).astype("i8")

    def dump(self) -> bytes:
        return struct.pack("<4q", self.n, self.low_bits, len(self.low), len(self.high)) + (
            self.low.tobytes() + self.high.tobytes())

    @classmethod
    def load(cls, data, at: int) -> tuple[EliasFano, int]:
        n, low_bits, low, high = struct.unpack_from("<4q", data, at)
        at += 32
        return cls(n, low_bits, np.frombuffer(data, "u1", low, at),
                   np.frombuffer(data, "u1", high, at + low)), at + low + high


def dump_block(doc_ids: list, ids: list[bytes], width: int, shard: int, number: int) -> bytes:
    """One block: ``doc_ids`` ascending with nulls first, and each one's ids."""
    nulls = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[nulls:], "i8")
    least = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(x) // width for x in ids])
    body = (EliasFano.of(ends).dump() + struct.pack("<q", least)
            + EliasFano.of((known - least).astype("u8")).dump() + b"".join(ids))
    return MAGIC + struct.pack(HEADER, width, len(ids), int(ends[-1]), shard, number, nulls,
                               len(MAGIC) + HEADER_SIZE + len(body)) + body


class Block:
    """A block read back; ``ids_of(i)`` is the id array of its document i."""

    def __init__(self, data, at: int = 0):
        if bytes(data[at:at + 4]) != MAGIC:
            raise ValueError("not a token id block")
        width, self.n, total, self.shard, self.number, nulls, self.size = struct.unpack_from(
            HEADER, data, at + 4)
        self.ends, place = EliasFano.load(data, at + 4 + HEADER_SIZE)
        least, = struct.unpack_from("<q", data, place)
        known, place = EliasFano.load(data, place + 8)
        self.doc_ids = [None] * nulls + (known.all() + least).tolist()
        self.ids = np.frombuffer(data, f"<u{width}", total, place)

    def ids_of(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


def blocks_of(data):
    at = 0
    while at < len(data):
        block = Block(data, at)
        yield block
        at += block.size + 1


def write_token_files(docs: DataFrame, vocabulary: bytes, path: str, end_id: int = 1,
                      width: int = 2) -> None:
    """Encode every document and write the files under ``path``.

    ``width`` is the bytes per id; 2 hold vocabularies of up to 65,536 ids.
    """
    last = np.array([end_id], f"<u{width}").tobytes()

    def encode(batches):
        shard, number, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        code = encoder(vocabulary, f"<u{width}").encode
        for batch in batches:
            texts = batch["text"].tolist()
            known = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for at in range(0, len(texts), 500):
                new = [x + last for x in code(texts[at:at + 500])]
                names += known[at:at + 500]
                ids += new
                size += sum(map(len, new)) // width
                if size >= BLOCK_IDS:
                    yield pd.DataFrame({"block": [dump_block(names, ids, width, shard, number)]})
                    number, names, ids, size = number + 1, [], [], 0
        if names:
            yield pd.DataFrame({"block": [dump_block(names, ids, width, shard, number)]})

    text = text_or_empty()
    ordered = (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"))
               .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    (ordered.mapInPandas(encode, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start among all ids,
    n_tokens, and the checksum of its ids as unsigned 32-bit numbers."""
    def read(batches):
        for batch in batches:
            for data in batch["content"]:
                for block in blocks_of(data):
                    ends = block.ends.all()
                    starts = np.concatenate([[0], ends[:-1]])
                    ids = block.ids.astype("<u4")
                    yield pd.DataFrame({
                        "doc_id": pd.array(block.doc_ids, "Int64"), "shard": block.shard,
                        "number": block.number, "start": starts, "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    rows = stored(
        spark.read.format("binaryFile").load(path).select("content").mapInPandas(
            read, "doc_id long, shard long, number long, start long, n_tokens long,"
                  " ids_crc32 long"), "token-documents")
    # Blocks follow one another within a shard, shards by their number.
    inside = Window.partitionBy("shard").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("shard", "number").agg(F.sum("n_tokens").alias("size")).select(
        "shard", "number", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("before"))
    shards = running_start(rows.groupBy("shard").agg(F.sum("n_tokens").alias("size")),
                           "shard", "size", "base").drop("size")
    return rows.join(blocks, ["shard", "number"]).join(shards, "shard").select(
        "doc_id", (F.col("base") + F.col("before") + F.col("start")).alias("start"), "n_tokens",
        "ids_crc32")
