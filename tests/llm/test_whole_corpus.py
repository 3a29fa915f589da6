"""Jobs that compare each text with the whole corpus, against plain statements.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from stocklens.llm import repeats, resampling, search, token_files, warc
from stocklens.llm.common import tokenizer_file
from stocklens.session import run_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Copies, shared passages, edited copies, one repeated letter, and odd rows."""
    draw = random.Random(9)
    words = [draw.choice("aeiouÉß") + str(draw.randrange(90)) for _ in range(200)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    passages = [line(80) for _ in range(3)]
    rows = [None, "", " \n ", "É", "a" * 900, "ab" * 300 + "\n" + "ab" * 120, "Word word WORD!"]
    for i in range(70):
        lines = [line(draw.choice([1, 5, 40])) for _ in range(draw.choice([1, 3, 9]))]
        if i % 3 == 0:
            lines.insert(1, draw.choice(passages))
        rows.append("\n".join(lines))
    for text in rows[10:20]:  # near copies
        at = draw.randrange(len(text))
        rows.append(text[:at] + "#" + text[at + 1:])
    return list(enumerate(rows + [rows[9], rows[9]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").selectExpr(
        "*", "'x' as row", "1 as line", "2 as n", "3 as rank", "4 as digest").repartition(5)


def without_repeats(texts, size):
    data = [(d, (t or "").encode()) for d, t in texts]
    seen = Counter(t[i:i + size] for _, t in data for i in range(len(t) - size + 1))
    for doc, t in data:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield doc, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_repeated_strings_are_removed(docs, texts):
    got = repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(without_repeats(texts, repeats.SIZE))


def test_long_texts_are_parsed_in_stretches(monkeypatch):
    data = bytes(random.Random(1).choices(range(256), k=5000))
    first, last, trigger = repeats.phrases(data)
    monkeypatch.setattr(repeats, "STRETCH", 700)
    starts = lambda found: {i: t for a, b, t in zip(*found) for i in range(a, b + 1)}
    assert starts(repeats.phrases(data)) == starts((first, last, trigger))


@pytest.mark.parametrize("group, items_of_a_set", [(1000, 1000), (20, 4)])
def test_search_equals_scoring_all(spark, docs, texts, monkeypatch, group, items_of_a_set):
    monkeypatch.setattr(search, "GROUP_DOCS", group)
    monkeypatch.setattr(search, "BLOCK_DOCS", 4)
    monkeypatch.setattr(search, "SET_ITEMS", items_of_a_set)
    items = [(1, texts[12][1][:90]), (2, None), (3, "word É É"), (4, "nowhere"), (5, texts[30][1])]
    items += [(i, " ".join(terms(texts[i][1])[:6])) for i in range(20, 27)]
    counted = [(d, Counter(terms(t)), len(terms(t))) for d, t in texts if terms(t)]
    many, total = len(counted), sum(n for *_, n in counted)
    df = Counter(w for _, c, _ in counted for w in c)
    expected = set()
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 100 - 75 + 75 * n * many // total
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text) if w in c)
            if score > 0:
                scores.append((-score, doc))
        expected |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:10])}
    queries = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as query")
    got = search.best_documents(docs, queries)
    assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in got.collect()} == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_weights(spark, docs, texts, longest):
    target = [(0, texts[12][1]), (1, None), (2, texts[33][1])]
    runs = lambda t: [" ".join(w[i:i + k]) for w in [terms(t)] for k in range(1, longest + 1)
                      for i in range(len(w) - k + 1)]
    bucket = lambda run: zlib.crc32(run.encode()) % 500
    s = Counter(bucket(r) for _, t in texts for r in runs(t))
    t_ = Counter(bucket(r) for _, t in target for r in runs(t))
    all_s, all_t = sum(s.values()) + 500, sum(t_.values()) + 500
    gain = lambda b: math.floor(1000 * math.log((t_[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    expected = {}
    for doc, text in texts:
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in runs(text))
        expected[doc] = [len(runs(text)), weight, weight + math.floor(
            -1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    allowed = [d for d, t in texts if len(terms(t)) >= 20]
    for i, doc in enumerate(sorted(allowed, key=lambda d: (-expected[d][2], d))[:len(allowed) * 30 // 100]):
        expected[doc][3] = i + 1
    got = resampling.resample(docs, spark.createDataFrame(target, "item_id long, text string"), 30,
                              longest=longest, buckets=500, seed=7).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == expected


def test_empty_tables_give_no_rows(spark, docs):
    none, item = docs.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert search.best_documents(none, item).count() == 0
    assert search.best_documents(docs, item.limit(0)).count() == 0
    assert resampling.resample(none, item, 10).count() == 0


def test_many_blocks_of_a_shard_keep_their_order(spark, monkeypatch):
    """More than 4,096 blocks in each of two files of ids."""
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1)
    monkeypatch.setattr(token_files, "shuffle_partitions", lambda spark: 2)
    docs = spark.range(8600).selectExpr("id as doc_id", "repeat('a ', cast(id % 3 as int)) as text")
    path = run_folder(spark, "test-tokens")

    # The encoder takes 500 texts at a time; one text per batch closes a block each.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    finally:
        spark.conf.set(key, before)
    at = 0
    for r in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id):
        assert (r.start, r.n_tokens) == (at, r.doc_id % 3 + 1)
        at += r.n_tokens


def test_archives_are_whole_when_cores_change_between_reads(spark, monkeypatch):
    pages = spark.range(900).selectExpr(
        "id as page_id", "'u' as url", "concat('page ', id, ' WARC/1.1 ', repeat('x', 3000)) as html")
    path = run_folder(spark, "test-archives")
    warc.write_archives(pages.coalesce(1), path)
    key, reachable = "spark.sql.leafNodeDefaultParallelism", warc.reachable

    def then_more_cores(candidates):
        found = reachable(candidates)
        spark.conf.set(key, "61")
        return found

    monkeypatch.setattr(warc, "reachable", then_more_cores)
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        assert warc.read_archives(spark, path).select("record_id").distinct().count() == 900
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.sql.files.openCostInBytes")
