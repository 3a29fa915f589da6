"""Quality rules combined by weak supervision.

Every rule votes good (1), bad (-1) or abstains (0) on a document. No label
is read: expectation-maximisation over the counts of the vote patterns finds
how far each rule can be trusted, and a document's posterior probability of
being good replaces a list of tests that must all pass.

Everything that touches documents is a built-in SQL function. The driver
only sees one row per vote pattern, of which there are at most 3 to the
number of rules.

Null and empty texts have no words; every count of theirs is 0 and they fail
the base test. Repeated rows are judged one by one, and columns other than
the text are not read, whatever their names.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import stored, text_or_empty

WINDOW = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = "A-ZÀ-ÖØ-Þ"

# Rule: measure, voted bad at or above the first bound, good at or below the second.
RULES = {
    "symbols": ("symbols_per_word", 0.25, 0.05),
    "capitals": ("capital_share", 0.5, 0.15),
    "exclamations": ("exclamations_per_word", 0.25, 0.05),
    "repeated_lines": ("duplicate_line_share", 0.5, None),
    "repeated_passages": ("repeat_share", 0.3, 0.1),
    "vocabulary": ("repeats_per_distinct_word", 6.0, 2.5),
    "sentences": ("words_per_stop", 60.0, 59.9),
}
VOTES = (-1, 0, 1)
# How rules are taken to vote before any document is seen: on good documents, by the
# rule that finds a kind of junk, and by the other rules on that junk.
ON_GOOD, ON_OWN, ON_OTHER = (0.02, 0.28, 0.7), (0.9, 0.05, 0.05), (0.1, 0.3, 0.6)
# A rule votes bad on a share of good documents within these bounds. So one bad vote
# among good ones drops a document only where such documents are a common kind of junk.
FALSE_ALARMS = 0.01, 0.02


def _kept_length(text: Column, members: str) -> Column:
    """Number of characters of ``text`` that belong to a character class."""
    return F.length(F.regexp_replace(text, f"[^{members}]+", ""))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text: words, characters in words, symbols,
    repeated lines, words inside repeated 8-word windows, and a few more."""
    text = text_or_empty(text_col)
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    step = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.regexp_replace(text, "[ \\t-\\r]+", "")).alias("word_chars"),
        _kept_length(text, SYMBOLS).alias("n_symbols"),
        _kept_length(text, CAPITALS).alias("n_capitals"),
        _kept_length(text, "!").alias("n_exclamations"),
        _kept_length(text, ".?").alias("n_stops"),
        lines.alias("lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    n = F.size("hashes")
    hashes = F.col("hashes")
    window = F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    step = step.select(
        "*", n.alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.array_distinct("hashes")).alias("n_distinct"),
        F.when(n >= WINDOW, window).alias("windows"))
    # Only texts that repeat a window pay for sorting their windows.
    step = step.select(
        "*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda h, i: F.struct(
                        h.alias("h"), i.alias("i"))))).alias("ordered"))
    ordered = F.col("ordered")
    repeated = F.filter(F.transform(ordered, lambda e, i: F.when(
        (e["h"] == F.get(ordered, i - 1)["h"]) | (e["h"] == F.get(ordered, i + 1)["h"]),
        e["i"])), lambda p: p.isNotNull())
    step = step.withColumn("places", F.sort_array(repeated))
    places = F.col("places")
    # Each repeated window covers its words up to the next repeated window.
    covered = F.aggregate(
        F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return step.select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines")],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        *[F.col(c).cast("long").alias(c) for c in (
            "n_capitals", "n_exclamations", "n_stops", "n_lines", "n_distinct")])


def base_failed() -> Column:
    """Too few words, or over 30 % of them in repeated passages."""
    return (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_votes(measures: DataFrame) -> DataFrame:
    """Add one column ``vote_<rule>`` of 1, 0 or -1 for each rule."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    measure = {
        "symbols_per_word": F.col("n_symbols") / words,
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "exclamations_per_word": F.col("n_exclamations") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "repeats_per_distinct_word": words / F.greatest(F.col("n_distinct"), F.lit(1))
        / F.greatest(F.log10(words), F.lit(1.0)),
        "words_per_stop": words / (F.col("n_stops") + 1),
    }
    votes = []
    for rule, (name, bad, good) in RULES.items():
        vote = F.when(measure[name] >= bad, -1)
        if good is not None:
            vote = vote.when(measure[name] <= good, 1)
        votes.append(vote.otherwise(0).alias(f"vote_{rule}"))
    return measures.select("*", *votes)


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]], rules: int,
                   rounds: int = 200, weight: float = 10.0):
    """Shares of the kinds of documents, and how each rule votes on each.

    ``patterns`` holds (votes, number of documents). Kind 0 is good; every
    rule has one more kind, the junk that it is there to find. So a rule is
    not held wrong for passing junk that another rule finds. The votes
    taken for granted above count as ``weight`` documents of each kind, which
    keeps rules that seldom vote, and empty tables, at sensible values.
    Returns (shares, votes[kind][rule]).
    """
    kinds = range(rules + 1)
    prior = [[ON_GOOD if k == 0 else ON_OWN if k == j + 1 else ON_OTHER
              for j in range(rules)] for k in kinds]
    shares, votes = [0.8] + [0.2 / rules] * rules, prior
    for _ in range(rounds):
        mass = [weight * s for s in shares]
        seen = [[[weight * p for p in of] for of in row] for row in prior]
        for pattern, count in patterns:
            for k, p in enumerate(kind_odds(pattern, shares, votes)):
                mass[k] += count * p
                for j, v in enumerate(pattern):
                    seen[k][j][v + 1] += count * p
        before, shares = shares, [m / sum(mass) for m in mass]
        votes = [[[x / sum(of) for x in of] for of in row] for row in seen]
        for j in range(rules):  # each kind stays what it is named for
            votes[j + 1][j] = _bounded(votes[j + 1][j], least=0.5)
            votes[0][j] = _bounded(votes[0][j], *FALSE_ALARMS)
        if max(abs(a - b) for a, b in zip(before, shares)) < 1e-9:
            break
    return shares, votes


def _bounded(of: list[float], least: float = 0.0, most: float = 1.0) -> list[float]:
    """The same shares of votes with that of bad votes moved within bounds."""
    bad = min(most, max(least, of[0]))
    return [bad, *(x * (1 - bad) / (1 - of[0]) for x in of[1:])]


def kind_odds(pattern, shares, votes) -> list[float]:
    """Probability of each kind of document, given the rules' votes."""
    odds = [s * math.prod(of[v + 1] for of, v in zip(row, pattern))
            for s, row in zip(shares, votes)]
    return [x / sum(odds) for x in odds]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least: float = 0.5) -> DataFrame:
    """One row per document: its measures, votes, ``quality`` (posterior
    probability of being good), ``base_failed`` and ``kept``."""
    voted = stored(rule_votes(text_measures(docs, id_col, text_col)), "quality-votes")
    return _judged(voted, *fitted(voted), least)


def fitted(voted: DataFrame):
    """Fit how the rules vote to every row of a table of votes."""
    columns = [f"vote_{r}" for r in RULES]
    counts = voted.groupBy(*columns).count().collect()
    return fit_accuracies(sorted((tuple(r[:-1]), r[-1]) for r in counts), len(columns))


def _judged(voted: DataFrame, shares, votes, least: float) -> DataFrame:
    # The probability for every possible pattern, in order of its votes read as
    # digits, looked up by each document's own.
    table = ",".join(repr(kind_odds(p, shares, votes)[0])
                     for p in itertools.product(VOTES, repeat=len(RULES)))
    place = F.lit(0)
    for rule in RULES:
        place = place * 3 + F.col(f"vote_{rule}") + 1
    return (voted.withColumn("base_failed", base_failed())
            .withColumn("quality", F.get(F.split(F.lit(table), ",").cast("array<double>"), place))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def keep_good(docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    whole = docs.select(row)
    # Written first: a filter over the measures would be computed from the text again
    # for every use of them.
    measured = stored(rule_votes(text_measures(whole, "row", f"row.{text_col}")), "measured-rows")
    return (_judged(measured, *fitted(measured), least).where("kept")
            .select(*[F.col(f"doc_id.`{c}`").alias(c) for c in docs.columns]))
