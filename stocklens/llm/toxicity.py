"""Toxicity from a weighted finite-state grammar over clauses.

Words are read as classes: insult, threat, target, negation, reported speech, other.
One small transducer for each pattern marks the words that its pattern reaches: who is
addressed, what a threat is aimed at, what is negated, what is only reported. Those of one
direction are composed into one transducer; one reads the clause forwards, one backwards,
as "idiot, you are" and "I will kill you" name their target last. An insult or a threat then
counts by the marks it got from both sides. So "they beat the record" threatens nobody,
"not an idiot" is a negated insult, and a word alone is not scored without its clause.

Insulting word stems beyond the short seed list, and the weights of the events,
are learned from a bounded sample of labelled documents (``SAMPLE`` rows, those of
the smallest id hash). Every document is scored over its whole text.

A null or empty text has no events and gets the score of such texts. Rows with
equal ids are scored one by one; of several labels for an id the highest
counts. Without labels the seed words and the starting weights are used. Only
the id and text columns are read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import text_or_empty

SAMPLE = 12_000
STEM = range(4, 9)

INSULTS = """idiot moron stupid dumb loser scum trash clown pathetic worthless disgusting
imbecile vermin idiota imbécile stupide idioten dumm abschaum estúpido basura""".split()
THREATS = """kill hurt destroy beat burn shoot stab töten schlagen verletzen tuer frapper
brûler matar golpear quemar""".split()
# Targets by the part they can play: who acts, who suffers, or either.
ACTORS = "they he she du ihr tu ils elles ellos".split()
TARGETS = "you your youre them him her sie vous toi usted ustedes vosotros".split()
OBJECTS = "dich euch te".split()
NEGATIONS = "not never no isnt arent kein keine aucun ninguno nunca".split()
LATE_NEGATIONS = "nicht nie pas jamais".split()  # also stand after what they negate
REPORTS = """said says called calls quoted wrote sagte nannte schrieb dit appelé écrit dijo
llamó escribió""".split()

WORD = re.compile(r"[^\W_]+|[.!?;\n]")
ENDS = frozenset(".!?;\n")

# Events by the strongest mark, in this order, and their weights before learning.
EVENTS = ("insult", "directed insult", "negated insult", "reported insult",
          "threat", "directed threat", "negated threat", "reported threat")
# The first is for texts without events, the last for those with any.
START = np.array([-3.0, 4.0, 5.0, 1.0, 1.0, 0.2, 5.0, 0.2, 0.5, -2.5])
# How firmly learning holds each weight. The last hardly moves, so that events
# too rare to be learned keep their meaning.
PULL = np.array([0.3] * 9 + [300.0])


CLASSES = ("insult", "threat", "actor", "target", "object", "negation", "late negation", "report",
           "other")


def pattern(words: tuple, mark: str, reach: int | None = None) -> dict:
    """(state, class) -> (state, marks): marks the ``reach`` words after one of the classes
    ``words``, or the rest of the clause."""
    step = {}
    for left in range((reach or 1) + 1):
        for read in CLASSES:
            after = (reach or 1) if read in words else left if reach is None else max(0, left - 1)
            step[left, read] = (after, frozenset([mark] if left else []))
    return step


def compose(first: dict, second: dict) -> dict:
    """The transducer that gives each word the marks of both."""
    return {((s, t), read): ((s2, t2), marks | more)
            for (s, read), (s2, marks) in first.items()
            for (t, same), (t2, more) in second.items() if read == same}


TARGET = ("actor", "target", "object")
FORWARDS = (pattern(TARGET, "addressed"), pattern(("object",), "aimed", 3),
            pattern(("negation", "late negation"), "negated", 3), pattern(("report",), "reported"))
BACKWARDS = (pattern(TARGET, "addressed", 3), pattern(("target", "object"), "aimed", 3),
             pattern(("late negation",), "negated", 3), pattern(("report",), "reported"))


def event(strike: str, marks: frozenset) -> str:
    """The name of an insult or a threat with the marks of its clause."""
    if "reported" in marks:
        return f"reported {strike}"
    if "negated" in marks:
        return f"negated {strike}"
    directed = ("addressed" if strike == "insult" else "aimed") in marks
    return f"directed {strike}" if directed else strike


class Grammar:
    """The composed grammar with its word classes."""

    def __init__(self, stems: list[str]):
        self.classes = {w: c for c, words in (
            ("report", REPORTS), ("negation", NEGATIONS), ("late negation", LATE_NEGATIONS),
            ("actor", ACTORS), ("target", TARGETS), ("object", OBJECTS),
            ("threat", THREATS), ("insult", INSULTS)) for w in words}
        self.stems = frozenset(stems)
        self.forwards, self.backwards = reduce(compose, FORWARDS), reduce(compose, BACKWARDS)
        self.known: dict[str, bool] = {}

    def strikes(self, word: str) -> bool:
        """Whether a word is an insult or a threat."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 100_000:  # bounds the worker's memory only
                self.known.clear()
            found = self.classes.get(word) in ("insult", "threat") or any(
                word[:n] in self.stems for n in STEM)
            self.known[word] = found
        return found

    def events(self, text: str) -> np.ndarray:
        """Number of events of each kind in a text."""
        counts = np.zeros(len(EVENTS))
        words = WORD.findall(text.lower())
        if not any(map(self.strikes, set(words))):
            return counts
        clause: list[str] = []
        for word in [*words, "."]:
            if word not in ENDS:
                clause.append(word)
            elif clause:
                if any(map(self.strikes, clause)):
                    for name in self.clause_events(clause):
                        counts[EVENTS.index(name)] += 1
                clause = []
        return counts

    def clause_events(self, clause: list[str]) -> Iterator[str]:
        """The insults and threats of one clause."""
        read = [self.classes.get(w) or ("insult" if self.strikes(w) else "other") for w in clause]
        before = marks_of(self.forwards, read)
        after = marks_of(self.backwards, read[::-1])[::-1]
        for kind, left, right in zip(read, before, after):
            if kind in ("insult", "threat"):
                yield event(kind, left | right)


def marks_of(step: dict, read: list[str]) -> list[frozenset]:
    """The marks that a transducer gives to the words of a clause."""
    state, out = (((0, 0), 0), 0), []
    for kind in read:
        state, marks = step[state, kind]
        out.append(marks)
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """Whether there is no event, event counts on a log scale, whether there is any."""
    counts = np.atleast_2d(counts)
    some = counts.sum(axis=1, keepdims=True) > 0
    return np.hstack([~some, np.log1p(counts) / math.log(2), some])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(text, toxic) of at most ``sample`` labelled documents.

    Copies count once: their words would else look like evidence. Documents
    whose least hash of three words in a row agrees are taken as copies.
    """
    chosen = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(chosen), "doc_id").withColumn("words", F.split("text", r"\s+"))
    least = F.array_min(F.transform("words", lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2))))
    return rows.groupBy(least.alias("key"), "toxic").agg(
        F.min("text").alias("text")).select("text", "toxic")


def learn_stems(sample: DataFrame) -> list[str]:
    """Word beginnings that come with the toxic label far beyond chance."""
    def count(batches):
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                stems = {w[:n] for w in set(WORD.findall(text.lower())) for n in STEM
                         if len(w) >= n}
                for stem in stems:
                    seen.setdefault(stem, [0, 0])[int(toxic)] += 1
            yield pd.DataFrame([(s, c, t) for s, (c, t) in seen.items()],
                               columns=["stem", "clean", "toxic"])

    base = sample.agg(F.avg("toxic").alias("rate"), F.count("*").alias("n")).first()
    if not base.n or base.rate in (0, 1):
        return []
    t, n = F.col("toxic"), F.col("toxic") + F.col("clean")
    share = (t - 0.5) / n
    # Evidence in nats against the stem being as frequent in clean documents.
    evidence = n * (share * F.log(share / base.rate)
                    + (1 - share) * F.log((1 - share) / (1 - base.rate)))
    found = (sample.mapInPandas(count, "stem string, clean long, toxic long")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((t >= 3) & (share > 0.8) & (evidence > 12)).select("stem"))
    return sorted(r.stem for r in found.collect())


def learn_weights(sample: DataFrame, stems: list[str]) -> np.ndarray:
    """Logistic weights of the events, held near their starting values."""
    def count(batches):
        grammar = Grammar(stems)
        for batch in batches:
            yield pd.DataFrame({"counts": [grammar.events(t).tolist() for t in batch["text"]],
                                "toxic": batch["toxic"]})

    rows = (sample.mapInPandas(count, "counts array<double>, toxic int")
            .groupBy("counts", "toxic").count().collect())
    if not rows:
        return START
    x = features(np.array([r.counts for r in rows]))
    y = np.array([r.toxic for r in rows], float)
    weight = np.array([r["count"] for r in rows], float)
    w = START.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + PULL * (w - START)
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(PULL)
        move = np.linalg.solve(bend, slope)
        w = w - move * min(1.0, 2.0 / max(1e-9, np.abs(move).max()))
        if np.abs(move).max() < 1e-6:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """(stems, weights) from labelled documents."""
    rows = labelled_sample(docs, labels, sample)
    stems = learn_stems(rows)
    return stems, learn_weights(rows, stems)


def scorer(model):
    """A function of a text column: the score of each whole text, 0 to 1."""
    stems, weights = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(stems)
        for texts in batches:
            counts = np.array([grammar.events(t) for t in texts]).reshape(-1, len(EVENTS))
            odds = np.clip(features(counts) @ weights, -30, 30)
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return lambda text: score(text_or_empty(text))


def keep_clean(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
               most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``most``, with their own columns."""
    score = scorer(learn(docs, labels, sample))
    return docs.where(score(docs["text"]) < most)
