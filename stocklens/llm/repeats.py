"""Remove byte strings that occur more than once in a corpus, wherever they start.

Every start of a string of ``SIZE`` bytes has a trigger: of the next ``REACH`` places, the
one with the smallest hash of its bytes. Equal strings have their trigger at the same
place, however the texts around them differ. Starts that share a trigger form a
phrase; so texts are parsed alike wherever they are alike, and a dictionary of phrases
stands for all of the text:

1. A phrase's core, the bytes that all its strings hold, must occur again, or none of
   its strings does. That settles nearly all text that is unique.
2. A phrase that occurs again whole, up to the end of its last string, repeats with all
   its strings. That settles the inside of copied text, however often it was copied.
3. What is left are edges, where copies begin, end or were edited. Each different
   phrase there is cut into shorter pieces, which are settled in the same way, down to
   single strings.

Only counts are kept by phrase or string, so one that a third of all documents share is
no heavier than others. Two hashes of 64 bits, of core and whole, tell strings apart.

A null text counts as an empty one; texts of fewer bytes than ``SIZE`` keep all. Texts
that occur twice are removed whole, repeated rows and ids included. An empty table
gives no rows. Only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import stored, text_or_empty

SIZE = 200  # bytes of a string that may not repeat
REACH = 128  # places that are searched for a trigger
WIDTHS = (16, 1)  # starts of the pieces that edges are cut into, turn by turn
STRETCH = 1 << 20  # starts that are parsed at a time


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of each ``reach`` neighbouring values, from running minima inside
    blocks of that length in both directions."""
    n = len(values) - reach + 1
    blocks = np.full(-(-len(values) // reach) * reach, np.iinfo("u8").max, "u8")
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, reach)
    onwards = np.minimum.accumulate(blocks, 1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backwards[:n], onwards[reach - 1:reach - 1 + n])


def phrases(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First starts, last starts and triggers of a text's phrases."""
    found = [np.zeros((3, 0), "i8")]
    for at in range(0, len(data) - SIZE + 1, STRETCH):
        starts = min(STRETCH, len(data) - SIZE + 1 - at)
        places = starts + REACH - 1
        gram = np.ndarray(places, "<u8", data, at, 1)  # the 8 bytes from each place on
        mixed = (gram ^ (gram >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        keys = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(places, dtype="u8")
        trigger = (_smallest(keys, REACH) & np.uint64(0xFFFFFFFF)).astype("i8")
        first = np.concatenate([[0], np.flatnonzero(trigger[1:] != trigger[:-1]) + 1])
        last = np.append(first[1:], starts) - 1
        found.append(np.stack([first, last, trigger[first]]) + at)
    return tuple(np.concatenate(found, 1))


def pieces(first: int, last: int, trigger: int, width: int) -> Iterator[tuple[int, int, int]]:
    """Cut a phrase into (first start, last start, latest possible start), where the
    distance to the trigger, and so the string alone, decides on a start's piece."""
    while first <= last:
        latest = trigger - (trigger - first) // width * width
        yield first, min(last, latest), latest
        first = latest + 1


def hashes(view: memoryview, first: int, last: int, latest: int, width: int) -> tuple[int, int]:
    """Hashes of what all strings of a piece of ``width`` hold, and of the whole piece."""
    return (xxhash.xxh3_64_intdigest(view[latest:latest - width + 1 + SIZE]),
            xxhash.xxh3_64_intdigest(view[first:last + SIZE], latest - first + 1))


PIECE = ["first", "more", "core", "whole"]  # more: the last start less the first


def _parsed(docs: DataFrame) -> DataFrame:
    """One row per document: its size and digest, and its phrases."""
    def parse(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                data = text.encode()
                view = memoryview(data)
                first, last, trigger = phrases(data)
                both = np.array([hashes(view, a, b, t, REACH) for a, b, t in zip(
                    first.tolist(), last.tolist(), trigger.tolist())], "u8").reshape(-1, 2).view("i8")
                rows.append((doc, len(data), hashlib.sha256(data).digest(), first.astype("i4"),
                             (last - first).astype("i2"), both[:, 0], both[:, 1]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "digest", *PIECE]).astype(
                {"doc_id": "Int64"})

    return stored(docs.mapInPandas(
        parse, "doc_id long, n_bytes long, digest binary, first array<int>, more array<short>,"
               " core array<long>, whole array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "parsed-texts")


def _cut(texts: DataFrame, before: int, width: int) -> DataFrame:
    """Pieces of ``width`` of those of width ``before`` that start at ``edges``."""
    def cut(batches):
        for batch in batches:
            rows = []
            for row, text, edges in zip(batch["row"], batch["text"], batch["edges"]):
                view = memoryview(text.encode())
                first, last, trigger = phrases(view.obj)
                within = np.searchsorted(first, edges, "right") - 1
                for a, b, t in zip(edges.tolist(), last[within].tolist(), trigger[within].tolist()):
                    _, b, latest = next(pieces(a, b, t, before))
                    rows += [(row, c, d - c, *hashes(view, c, d, e, width))
                             for c, d, e in pieces(a, b, latest, width)]
            found = np.array(rows, "u8").reshape(-1, 5).view("i8")
            yield pd.DataFrame(found, columns=["row", *PIECE])

    return stored(texts.select("row", "text", "edges").mapInPandas(
        cut, "row long, first int, more short, core long, whole long"), "pieces-at-edges")


def _settle(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(row, first, more) of the pieces that repeat whole, and per row the first starts
    of ``edges``: one of each different piece that may share strings with others."""
    again = found.groupBy("core").count().where("count > 1").select("core")
    shared = stored(found.join(again, "core"), "shared-pieces")
    kinds = stored(shared.groupBy("core", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "first")).alias("at")), "kinds-of-pieces")
    repeated = shared.join(kinds.where("times > 1").select("core", "whole"), ["core", "whole"]
                           ).select("row", "first", "more")
    unsettled = kinds.where("times = 1").select("core").distinct()
    return repeated, kinds.join(unsettled, "core").groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list("at.first").alias("edges"))


def _without(texts: DataFrame) -> DataFrame:
    """Texts without the strings that start in the pieces of ``repeated``."""
    def remove(batches):
        for batch in batches:
            rows = []
            for row, text, repeated in zip(batch["row"], batch["text"], batch["repeated"]):
                data = np.frombuffer(text.encode(), "u1")
                change = np.zeros(len(data) + 1, "i4")
                for piece in repeated:
                    change[piece["first"]] += 1
                    change[piece["first"] + piece["more"] + SIZE] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((row, int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                             hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["row", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.select("row", "text", "repeated").mapInPandas(
        remove, "row long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document's bytes without those in strings that occur elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256, and
    the bytes ``kept`` where any were removed (null: the text is as it was).
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    parsed = _parsed(docs)
    copies = parsed.groupBy("digest").agg(F.count("*").alias("copies"))
    single = parsed.select("row", "digest").join(copies.where("copies = 1"), "digest").select("row")
    repeated, edges = _settle(parsed.select("row", F.explode(F.arrays_zip(*PIECE)).alias("p")).select(
        "row", *[F.col(f"p.{c}").alias(c) for c in PIECE]))
    repeated = repeated.join(single, "row")  # copied texts go whole
    wanted = repeated.select("row").union(edges.select("row")).distinct().join(
        parsed.select("row", "digest"), "row")
    # The first row of a text stands for its copies.
    each = docs.select(F.unhex(F.sha2("text", 256)).alias("digest"), "text").dropDuplicates(["digest"])
    texts = stored(each.join(wanted, "digest").select("row", "text"), "texts-with-repeats")
    before = REACH
    for width in WIDTHS:
        more, edges = _settle(_cut(texts.join(edges, "row"), before, width))
        repeated, before = repeated.unionByName(more.join(single, "row")), width
    runs = repeated.groupBy("row").agg(F.collect_list(F.struct("first", "more")).alias("repeated"))
    left = _without(texts.join(runs, "row"))

    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= SIZE)
    nothing = F.lit(b"")
    return parsed.select("row", "doc_id", "n_bytes", "digest").join(copies, "digest").join(
        left, "row", "left").select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(nothing, 256)).otherwise(
            F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
        F.when(whole, nothing).when(F.col("n_removed") > 0, F.col("kept")).alias("kept"))
