"""Importance resampling: draw the documents that look most like a target set.

Features are the runs of 1 to ``longest`` words, hashed to buckets. A bucket's gain is
the logarithm of how much more often the target has it than the documents have; a
document weighs the sum of its features' gains. Adding Gumbel noise, fixed by the
document's id, to the weights and keeping the highest draws without replacement.

Counting works on distinct lines. A newline parts words, so a text's features are
those inside its lines and those that run across line ends. Lines that many documents
share are hashed once; their counts are multiplied by their occurrences, and their
weights are looked up. Runs across line ends are added for each document.

A null text has no features and weighs 0, as an empty one does. Rows of equal id are
separate documents with equal noise; a null id has the noise of the empty id. Without a
target all counts of the target are 0. An empty table gives no rows. Only the id and
text columns are read.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import stored, text_or_empty
from stocklens.llm.terms import words
from stocklens.operators.ranking import in_order

HASH_RANGE = 4294967296  # numbers of 8 hexadecimal digits


def buckets_of(tokens: list[bytes], longest: int, buckets: int, known: dict) -> list[int]:
    """Bucket of every run of up to ``longest`` words; ``known`` remembers some."""
    out = []
    for size in range(1, longest + 1):
        for at in range(len(tokens) - size + 1):
            run = b" ".join(tokens[at:at + size]) if size > 1 else tokens[at]
            if (bucket := known.get(run)) is None:
                if len(known) >= 200_000:
                    known.clear()
                bucket = known[run] = zlib.crc32(run) % buckets
            out.append(bucket)
    return out


def buckets_across(text: str, longest: int, buckets: int, known: dict) -> list[int]:
    """Bucket of every run of words that lies on more than one line."""
    lines = [words(line) for line in text.split("\n")]
    tokens = [w for line in lines for w in line]
    line_of = [i for i, line in enumerate(lines) for _ in line]
    out = []
    for size in range(2, longest + 1):
        for at in range(len(tokens) - size + 1):
            if line_of[at] != line_of[at + size - 1]:
                run = tokens[at:at + size]
                out += buckets_of([b" ".join(run)], 1, buckets, known)
    return out


def _coded(column: Column, one) -> Column:
    """Apply ``one(text, known)``, a list of buckets, to a text column."""
    @F.pandas_udf("binary")
    def code(texts: pd.Series) -> pd.Series:
        known = {}
        return pd.Series([np.array(one(t, known), "<u4").tobytes() for t in texts], dtype=object)

    return code(column)


class Parts:
    """A table's distinct lines with their features, and the lines of each row."""

    def __init__(self, docs: DataFrame, longest: int, buckets: int):
        text = text_or_empty()
        name = lambda line: F.unhex(F.md5(line))
        across = F.lit(None).cast("binary") if longest == 1 else _coded(
            text, lambda t, known: buckets_across(t, longest, buckets, known))
        self.rows = stored(docs.select(
            F.monotonically_increasing_id().alias("row"),
            *[F.col(c) for c in ["doc_id"] if c in docs.columns],
            F.transform(F.split(text, "\n"), name).alias("lines"), across.alias("across")),
            "document-lines")
        lines = docs.select(F.explode(F.split(text, "\n")).alias("line")).groupBy("line").agg(
            F.count("*").alias("times"))
        self.lines = stored(lines.select(
            name("line").alias("line"), "times",
            _coded(F.col("line"), lambda t, known: buckets_of(words(t), longest, buckets, known))
            .alias("features")), "distinct-lines")
        self.buckets = buckets

    def counts(self) -> np.ndarray:
        """Features of the whole table in each bucket."""
        size = self.buckets

        def tally(batches):
            total = np.zeros(size, "i8")
            for batch in batches:
                for times, features in zip(batch["times"], batch["features"]):
                    found, often = np.unique(np.frombuffer(features, "<u4"), return_counts=True)
                    total[found] += times * often
            found = np.flatnonzero(total)
            yield pd.DataFrame({"bucket": found, "n": total[found]})

        across = self.rows.where("across is not null").select(
            F.lit(1).cast("long").alias("times"), F.col("across").alias("features"))
        sums = self.lines.select("times", "features").unionByName(across).mapInPandas(
            tally, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        total = np.zeros(size, "i8")
        for bucket, n in sums.collect():  # one row per bucket at most
            total[bucket] = n
        return total

    def weights(self, gains: np.ndarray) -> DataFrame:
        """(row, doc_id, n_features, weight) of every row."""
        @F.pandas_udf("n long, weight long")
        def weigh(features: pd.Series) -> pd.DataFrame:
            of = [np.frombuffer(f, "<u4") if f is not None else np.zeros(0, "u4") for f in features]
            return pd.DataFrame({"n": [len(f) for f in of],
                                 "weight": [int(gains[f].sum()) for f in of]})

        known = self.lines.select("line", weigh("features").alias("w"))
        places = self.rows.select("row", F.explode("lines").alias("line"))
        inside = places.join(known, "line").select("row", "w.n", "w.weight")
        across = self.rows.where("across is not null").select(
            "row", weigh("across").alias("w")).select("row", "w.n", "w.weight")
        sums = inside.unionByName(across).groupBy("row").agg(
            F.sum("n").alias("n_features"), F.sum("weight").alias("weight"))
        return self.rows.select("row", "doc_id").join(sums, "row")


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the smoothed log ratio of each bucket's share."""
    size = len(documents)
    ratio = ((target + 1.0) * (documents.sum() + float(size))) / (
        (documents + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype("i8")


def noise(seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by the seed and the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / HASH_RANGE))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int, longest: int = 1,
             buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the documents of ``least_words`` words or more.

    Returns every document's doc_id, n_features, weight, score, and its rank among
    the drawn ones, null if it isn't drawn. Ties go to the smaller id.
    """
    parts = Parts(docs, longest, buckets)
    gain = gains(parts.counts(), Parts(target, longest, buckets).counts())
    # A text of n words has n features of one word, n - 1 of two, and so on.
    least = sum(max(0, least_words - k) for k in range(longest))
    scored = stored(parts.weights(gain).withColumn("score", F.col("weight") + noise(seed)),
                    "resampling-scores")
    allowed = scored.where(F.col("n_features") >= least)
    drawn = allowed.count() * percent // 100
    ranked = in_order(allowed.select("row", "doc_id", "score"),
                      [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")], "rank")
    return scored.join(ranked.where(F.col("rank") <= drawn).select("row", "rank"), "row",
                       "left").drop("row")
