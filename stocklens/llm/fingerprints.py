"""Document fingerprints: bottom-k sketches of shingle hashes.

A text's shingles are its runs of five words; a text of fewer words is one
shingle. The sketch is the ``SIZE`` smallest distinct shingle hashes, in
ascending order. Sketches of parts merge into that of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles. All of it
is built from SQL functions.

A null text counts as empty; a text without words has an empty sketch. Two
empty sketches resemble each other fully, an empty and another one not at all.
Equal texts have equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.common import shuffle_partitions, text_or_empty

WORDS = 5
SIZE = 128
SPAN = 1 << 31  # hashes lie below it


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(text_or_empty(text), "[ \\t-\\r]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def smallest(hashes: str, size: int = SIZE) -> Column:
    """The sketch of a text from its column of word hashes."""
    of = F.col(hashes)
    shingle = lambda i: F.xxhash64(*[F.get(of, i + k) for k in range(WORDS)])
    places = F.when(F.size(of) > 0, F.sequence(
        F.lit(0), F.greatest(F.size(of) - WORDS, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))
    hashed = F.transform(places, lambda i: F.shiftrightunsigned(shingle(i), 33).cast("int"))
    return F.slice(F.sort_array(F.array_distinct(hashed)), 1, size)


def merged(a: str, b: str, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: str, b: str, size: int = SIZE) -> Column:
    """Estimated share of common shingles among those of either text."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(
        common / F.greatest(F.size(both), F.lit(1)).cast("double"))


def distinct_shingles(a: str, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * float(SPAN) / F.element_at(a, -1))


def containment(a: str, b: str, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    union = F.struct(merged(a, b, size).alias("u"))["u"]
    total = F.when(F.size(union) < size, F.size(union).cast("double")).otherwise(
        (size - 1) * float(SPAN) / F.element_at(union, -1))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(
        F.lit(1.0), resemblance(a, b, size) * total
        / F.greatest(distinct_shingles(a, size), F.lit(1.0))))


def as_text(sketch: str) -> Column:
    """The sketch as hexadecimal digits, eight for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Every document with its sketch, and text and sketch of the next one.

    Documents follow each other in descending order of ids, rows of equal ids
    in that of their texts; the first one follows the last. Ids are cut into
    ranges of about equal counts, and each range is walked by itself after the
    first documents of the range below have been added to it.
    """
    ranges = 4 * shuffle_partitions(docs.sparkSession)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))  # null ids come last
    base = docs.select("doc_id", key.alias("key"), text_or_empty().alias("text"))
    cuts = base.agg(F.percentile_approx(
        "key", [i / ranges for i in range(1, ranges)])).first()[0] or []
    bounds = F.split(F.lit(",".join(map(str, sorted(set(cuts))))), ",").cast("array<long>")
    base = base.withColumn(
        "part", F.size(F.filter(bounds, lambda b: b < F.col("key"))) if cuts else F.lit(0))
    # The greatest id of each range, which follows the range above; the last range
    # is followed by the first.
    tops = [tuple(r) for r in base.groupBy("part").agg(F.max("key")).collect()]
    tops.sort()
    rows = base.withColumn("border", F.lit(False))
    if tops:
        goes_to = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
        target = F.create_map(*[F.lit(x) for pair in goes_to.items() for x in pair])
        rows = rows.unionByName(
            base.where(F.col("key").isin(list(goes_to)))
            .withColumn("part", target[F.col("key")]).withColumn("border", F.lit(True)))
    sketched = rows.withColumn("hashes", word_hashes(F.col("text"))).select(
        "doc_id", "key", "text", "part", "border", smallest("hashes").alias("sketch"))
    order = Window.partitionBy("part").orderBy("border", F.desc("key"), F.desc("text"))
    return sketched.select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars"), "border", "sketch",
        F.lead("text").over(order).alias("next_text"),
        F.lead("sketch").over(order).alias("next_sketch")).where(~F.col("border")).drop("border")
