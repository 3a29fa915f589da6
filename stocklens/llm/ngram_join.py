"""Join of documents whose word n-gram sets are nearly equal (Jaccard).

Documents with equal sets are joined by a checksum and stand for one
another from then on. For the others, order every set by hash. If two sets of
sizes m and n overlap enough, their first (n - needed + l) hashes have at least l
in common, ``needed`` being the least overlap. So a prefix of each set finds
all partners; a longer one finds them with more matches to ask for.

Frequent n-grams, such as those of a passage that many documents quote, would
make most candidates. A list of the most frequent ones is drawn up first, and they
come last in the order, for all documents alike; the result does not depend on what
is listed. Those left in a prefix are left out of the search. All prefixes exceed the
shortest safe length by the same rule. The matches that this allows to ask for, less
the document's frequent n-grams in the prefix, are asked of a pair before its whole sets
are compared. Documents for which none are left to ask for (large families of near
copies) use their whole sets against the rest. Among themselves they are described by
how they differ from what most of their family holds. Two sets with few differences link
whatever these are; others must have some of their differences in common, and
are found by those.

Null and empty texts have no n-grams and join nothing. A text of fewer words
than an n-gram is one n-gram. Where documents are grouped, rows of equal ids count as
one that has the links of all of them; where copies are dropped, every row goes by its
own text. Only the id and text columns are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.common import passing_tables, stored, text_or_empty
from stocklens.llm.components import components
from stocklens.llm.shingles import mix, shingle_sets

KEYS = ["key1", "key2", "n"]  # what equal sets have in common
FREQUENT = 50  # documents from which on an n-gram is frequent
LISTED = 500_000  # n-grams at most that are known to be frequent beforehand
COUNTED = 1_000_000  # hashes that a task counts at a time


def _sets(batch: pd.DataFrame, size: int) -> list[np.ndarray]:
    return shingle_sets(batch["text"].tolist(), size)


def _checksums(s: np.ndarray) -> tuple[int, int]:
    return (int(s.sum(dtype="u8").astype("i8")),
            int(mix(s + np.uint64(99)).sum(dtype="u8").astype("i8")))


def frequent_grams(docs: DataFrame, size: int, frequent: int) -> np.ndarray:
    """Hashes of up to ``LISTED`` most frequent n-grams, ascending."""
    def count(held: list[np.ndarray]) -> pd.DataFrame:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        many = counts > 2
        return pd.DataFrame({"gram": grams[many].astype("i8"), "seen": counts[many]})

    def run(batches):
        held, total = [np.zeros(0, "u8")], 0
        for batch in batches:
            for s in _sets(batch, size):
                held.append(s)
                total += len(s)
                if total > COUNTED:
                    yield count(held)
                    held, total = [np.zeros(0, "u8")], 0
        yield count(held)

    top = (docs.select(text_or_empty().alias("text")).mapInPandas(run, "gram long, seen long")
           .groupBy("gram").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= frequent)
           .orderBy(F.desc("seen"), "gram").limit(LISTED).select("gram").toPandas())
    return np.sort(top["gram"].to_numpy("i8").astype("u8"))


def _rare_first(s: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """The same hashes with the listed ones at the end."""
    if not len(listed) or not len(s):
        return s
    late = listed[np.minimum(np.searchsorted(listed, s), len(listed) - 1)] == s
    return np.concatenate([s[~late], s[late]])


def signatures(docs: DataFrame, size: int, percent: int, listed: np.ndarray) -> DataFrame:
    """(doc_id, n, key1, key2, spare, prefix): set size, checksums of the set, the
    number of hashes that may lack in a partner, and the set's first hashes."""
    def run(batches):
        for batch in batches:
            rows = []
            for doc, s in zip(batch["doc_id"], _sets(batch, size)):
                spare = len(s) - -(-percent * len(s) // 100)
                rows.append((doc, len(s), *_checksums(s), spare,
                             _rare_first(s, listed)[:spare + spare // 4 + 5].astype("i8")))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "key1", "key2", "spare", "prefix"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        run, "doc_id long, n long, key1 long, key2 long, spare long, prefix array<long>")


def whole_sets(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """(doc, hashes) of the chosen sets, each given as the number ``doc``, the
    id of a document that has it (``doc_id``) and its checksum ``key1``."""
    def run(batches):
        for batch in batches:
            found = _sets(batch, size)
            keep = [int(s.sum(dtype="u8").astype("i8")) == k
                    for s, k in zip(found, batch["key1"])]
            yield pd.DataFrame({"doc": batch["doc"], "hashes": [s.astype("i8").tobytes()
                                                                for s in found]}).loc[keep]

    rows = docs.select("doc_id", text_or_empty().alias("text")).join(
        chosen.select("doc", "doc_id", "key1").distinct(), "doc_id")
    return rows.mapInPandas(run, "doc long, hashes binary")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike enough."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = np.frombuffer(x, "u8"), np.frombuffer(y, "u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    return (pairs.select("a", "b")
            .join(sets.select(F.col("doc").alias("a"), F.col("hashes").alias("of_a")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("hashes").alias("of_b")), "b")
            .mapInPandas(run, "a long, b long"))


def _near_sizes(percent: int):
    return 100 * F.least("n", "n2") >= percent * F.greatest("n", "n2")


def candidates(groups: DataFrame, postings: DataFrame, counts: DataFrame, frequent: int,
               percent: int) -> tuple[DataFrame, DataFrame]:
    """(a, b, shared) pairs that match often enough, and the documents with
    too few rare n-grams to be found that way."""
    common = stored(postings.join(counts, "gram"), "common-grams")
    busy = common.where(F.col("count") >= frequent).groupBy("doc").agg(F.count("*").alias("busy"))
    needs = groups.select("doc", (F.size("prefix") - F.col("spare")).alias("room")).join(
        busy, "doc", "left").select(
        "doc", (F.col("room") - F.coalesce("busy", F.lit(0))).alias("need"))
    needs = stored(needs, "needed-matches")
    rare = (common.where(F.col("count") < frequent).select("doc", "gram", "n")
            .join(needs.select("doc", "need"), "doc"))
    other = rare.select(F.col("doc").alias("b"), "gram", F.col("n").alias("n2"),
                        F.col("need").alias("need2"))
    pairs = (rare.withColumnRenamed("doc", "a").join(other, "gram")
             .where((F.col("a") < F.col("b")) & _near_sizes(percent))
             .groupBy("a", "b").agg(F.count("*").alias("shared"),
                                    F.first(F.least("need", "need2")).alias("need"))
             .where("shared >= need and need > 0").select("a", "b", "shared"))
    return pairs, needs.where("need < 1")


def _grams(sets: DataFrame, listed: np.ndarray, percent: int | None = None) -> DataFrame:
    """One row per hash of each set, or per hash of its shortest safe prefix."""
    def run(batches):
        for batch in batches:
            found = [np.frombuffer(h, "i8") for h in batch["hashes"]]
            if percent is not None:
                found = [_rare_first(s.astype("u8"), listed)[
                    :len(s) - -(-percent * len(s) // 100) + 1].astype("i8") for s in found]
            yield batch[["doc"]].assign(n=[len(h) // 8 for h in batch["hashes"]], gram=found)

    return sets.mapInPandas(run, "doc long, n long, gram array<long>").select(
        "doc", "n", F.explode("gram").alias("gram"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, and component_id, the
    smallest id that links lead to. Two documents link if their sets have at least
    ``percent`` of all their n-grams of ``size`` words in common."""
    rows, group = _grouped_sets(docs, size, percent, frequent, by_id=True)
    named = group.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    group = group.drop("doc_id").join(named, "root").drop("root")
    return rows.select("doc_id", *KEYS).join(group, KEYS, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))


def _grouped_sets(docs: DataFrame, size: int, percent: int, frequent: int,
                  by_id: bool) -> tuple[DataFrame, DataFrame]:
    """The signatures of all rows, and for each different set its smallest id and
    the ``root`` of its group. ``by_id`` also links the sets of one id."""
    spark = docs.sparkSession
    with passing_tables(spark):
        rows, groups, roots = _roots(docs, size, percent, frequent, by_id)
        return stored(rows, "sets-of-rows", keep=True), stored(groups.select(
            *KEYS, "doc", "doc_id").join(roots.withColumnRenamed("node", "doc"), "doc", "left").select(
            *KEYS, "doc_id", F.coalesce("root", "doc").alias("root")), "groups", keep=True)


def _roots(docs: DataFrame, size: int, percent: int, frequent: int,
           by_id: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The keys of all rows' sets, the different sets, and the root of each linked one."""
    spark = docs.sparkSession
    listed = frequent_grams(docs, size, frequent)
    # Documents without n-grams and those of unknown id stay by themselves.
    grouped = "n > 0 and doc_id is not null"
    with passing_tables(spark):
        signed = stored(signatures(docs, size, percent, listed), "signatures")
        rows = stored(signed.select("doc_id", *KEYS), "sets-of-rows", keep=True)
        # Each different set gets a number, kept by the written table.
        groups = stored(signed.where(grouped).groupBy(*KEYS).agg(
            F.min("doc_id").alias("doc_id"), F.first("spare").alias("spare"),
            F.first("prefix").alias("prefix")).withColumn(
            "doc", F.monotonically_increasing_id()), "equal-sets", keep=True)
    alike = rows.where(grouped)
    postings = groups.select("doc", "n", F.explode("prefix").alias("gram"))
    counts = stored(postings.groupBy("gram").count().where("count > 1"), "gram-counts")
    with passing_tables(spark):
        pairs, dense = candidates(groups, postings, counts, frequent, percent)
        pairs = stored(pairs, "candidate-pairs", keep=True)
        dense = stored(dense, "dense-documents", keep=True)
    named = groups.select("doc", "doc_id", "key1")
    chosen = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).union(
        dense.select("doc")).distinct().join(named, "doc")
    sets = stored(whole_sets(docs, chosen, size), "whole-sets")

    # The best match of each document first: it joins most groups already.
    first = pairs.groupBy("b").agg(F.max_by("a", "shared").alias("a")).select("a", "b")
    rest = pairs.select("a", "b")
    differences = None
    if not dense.isEmpty():
        family = sets.join(dense.select("doc"), "doc", "left_semi")
        busy = counts.where(F.col("count") >= frequent)
        outside = postings.join(dense.select("doc"), "doc", "left_anti").select(
            F.col("doc").alias("b"), F.col("n").alias("n2"), "gram")
        mixed = stored(_grams(family, listed).join(busy, "gram", "left_anti")
                       .join(outside, "gram").where(_near_sizes(percent))
                       .select(F.col("doc").alias("a"), "b").distinct(), "mixed-pairs")
        crowd = stored(_grams(family, listed, percent), "dense-grams")
        heads = crowd.groupBy("gram").agg(F.min_by("doc", F.xxhash64("doc", "gram")).alias("a"))
        star = crowd.join(heads, "gram").where("a <> doc").select(
            F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")).distinct()
        more = whole_sets(docs, mixed.select(F.col("b").alias("doc")).distinct().join(
            named, "doc"), size)
        sets = stored(sets.union(more).distinct(), "whole-sets")
        first = first.union(mixed)
        differences = stored(_families(family, star, listed), "family-differences")
    links = linked(first, sets, percent)
    if differences is not None:
        links = links.union(_near_middle(differences, percent))
    links = stored(links.union(_shared_ids(alike, groups)) if by_id else links, "links")
    roots = stored(components(links), "roots")

    def apart(found: DataFrame) -> DataFrame:
        """Pairs that are not in one group yet."""
        for side in ("a", "b"):
            found = found.join(roots.select(F.col("node").alias(side), F.col("root").alias(
                f"root_{side}")), side, "left")
        return found.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")

    left = apart(rest)
    if differences is not None:
        left = left.union(_still_apart(differences, roots, percent))
    links = links.union(linked(left, sets, percent))
    return rows, groups, components(links)


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest id. Rows
    without an id all stay, and so do different texts of one id."""
    rows, group = _grouped_sets(docs, size, percent, FREQUENT, by_id=False)
    kept = group.groupBy("root").agg(F.min(F.struct("doc_id", *KEYS)).alias("kept")).select(
        "kept.*").union(rows.where("n = 0 and doc_id is not null").select("doc_id", *KEYS))
    kept = stored(kept.distinct(), "kept-sets")
    several = stored(_several_sets(rows.where("doc_id is not null")), "ids-of-several-sets")
    known = docs.where("doc_id is not null").join(kept.select("doc_id").distinct(), "doc_id",
                                                  "left_semi")
    names = [F.col(f"`{c}`") for c in docs.columns]
    found = known.join(several, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    if not several.isEmpty():  # only there an id does not tell which text is meant
        @F.pandas_udf("key1 long, key2 long, n long")
        def keys(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([(*_checksums(s), len(s)) for s in shingle_sets(
                texts.tolist(), size)], columns=KEYS)

        row = F.struct(*names).alias("row")
        own = known.join(several, "doc_id", "left_semi").select(
            row, "doc_id", keys(text_or_empty()).alias("of")).select("row", "doc_id", "of.*")
        found = found.select(*names).union(
            own.join(kept, ["doc_id", *KEYS], "left_semi").dropDuplicates(["doc_id", *KEYS])
            .select("row.*"))
    return found.select(*names).union(docs.where("doc_id is null"))


def _several_sets(rows: DataFrame) -> DataFrame:
    """Ids whose rows have different sets."""
    return rows.groupBy("doc_id").agg(F.count_distinct(*KEYS).alias("k")).where("k > 1").select(
        "doc_id")


def _shared_ids(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between the different sets of one id."""
    sets = rows.join(_several_sets(rows), "doc_id").join(groups.select(*KEYS, "doc"), KEYS)
    least = sets.groupBy("doc_id").agg(F.min("doc").alias("a"))
    return sets.join(least, "doc_id").select("a", F.col("doc").alias("b")).distinct()


def _families(family: DataFrame, star: DataFrame, listed: np.ndarray) -> DataFrame:
    """(root, doc, n, size, gram): how each set differs from what most sets of its family
    hold. ``size`` counts the differences; a set without any has one row without ``gram``.

    What most sets hold has at most twice the n-grams of a mean set, so it is passed
    to each set as a whole.
    """
    placed = stored(components(star).withColumnRenamed("node", "doc"), "families")
    held = _grams(family, listed).join(placed, "doc").groupBy("root", "gram").agg(
        F.count("*").alias("held"))
    most = held.join(placed.groupBy("root").agg(F.count("*").alias("docs")), "root").where(
        "2 * held > docs").groupBy("root").agg(F.collect_list("gram").alias("most"))

    def run(batches):
        for batch in batches:
            found = []
            for hashes, most in zip(batch["hashes"], batch["most"]):
                known = np.zeros(0, "i8") if most is None else np.asarray(most, "i8")
                found.append(np.setxor1d(np.frombuffer(hashes, "i8"), known, assume_unique=True))
            yield batch[["root", "doc"]].assign(n=[len(h) // 8 for h in batch["hashes"]],
                                                size=[len(d) for d in found], gram=found)

    return family.join(placed, "doc").join(most, "root", "left").select(
        "root", "doc", "hashes", "most").mapInPandas(
        run, "root long, doc long, n long, size long, gram array<long>").select(
        "root", "doc", "n", "size", F.explode_outer("gram").alias("gram"))


def _spread(percent: int):
    """Two sets link exactly if the sum of this over both is at most 2 * (100 + percent)
    times the number of differences that they have in common."""
    return (100 + percent) * F.col("size") - (100 - percent) * F.col("n")


def _near_middle(differences: DataFrame, percent: int) -> DataFrame:
    """Links that follow from the numbers of differences alone. Whoever has such a link
    has one with the set of its family that differs least."""
    sets = differences.select("root", "doc", _spread(percent).alias("spread")).distinct()
    middle = sets.groupBy("root").agg(F.min(F.struct("spread", "doc")).alias("m"))
    return sets.join(middle, "root").where("doc <> m.doc and spread + m.spread <= 0").select(
        F.least("doc", "m.doc").alias("a"), F.greatest("doc", "m.doc").alias("b"))


def _still_apart(differences: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of a family from different groups that can have enough differences in common.

    Each set's differences are ordered from rare to frequent. The first one that a pair
    has in common leaves at most the rest of either list to be common too.
    """
    often = differences.where("gram is not null").groupBy("root", "gram").agg(
        F.count("*").alias("held"))
    rare_first = Window.partitionBy("doc").orderBy("held", "gram")
    lists = differences.join(often, ["root", "gram"]).select(
        "root", "gram", "doc", "held", _spread(percent).alias("spread"),
        (F.col("size") - F.row_number().over(rare_first) + 1).alias("rest")).where("held > 1")
    group = roots.select(F.col("node").alias("doc"), F.col("root").alias("group"))
    lists = stored(lists.join(group, "doc", "left").select(
        "root", "gram", "doc", "spread", "rest", F.coalesce("group", "doc").alias("group")),
        "differences")
    other = lists.select("root", "gram", *[F.col(c).alias(f"{c}2") for c in (
        "doc", "spread", "rest", "group")])
    needed = F.col("spread") + F.col("spread2")
    return lists.join(other, ["root", "gram"]).where(
        (F.col("doc") < F.col("doc2")) & (F.col("group") != F.col("group2")) & (needed > 0)
        & (2 * (100 + percent) * F.least("rest", "rest2") >= needed)).select(
        F.col("doc").alias("a"), F.col("doc2").alias("b")).distinct()
