"""Corpus jobs against plain statements of what they compute.

All texts, pages and labels are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from stocklens.llm import (
    block_labeller,
    byte_pairs,
    fingerprints,
    hosts,
    html_blocks,
    ngram_join,
    packing,
    rules,
    token_files,
    toxicity,
    warc,
)
from stocklens.llm.common import tokenizer_file
from stocklens.llm.tokens import encoder
from stocklens.session import checkpoint_root, run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "one", "a b c", "a  b\nc", "é" * 300, "same line here\nsame line here\nx",
       "x y " * 3000, "İ!! it's ß.$$", "WARC/1.1\r\nContent-Length: 1\r\n\r\na\r\n\r\n"]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [draw.choices(words, k=draw.choice([1, 4, 30, 90])) for _ in range(15)]
    rows = list(enumerate(ODD))
    for i in range(150):
        of = list(draw.choice(base))
        for _ in range(draw.choice([0, 1, 2])):
            of[draw.randrange(len(of))] = draw.choice(words)
        rows.append((100 + i * 7 % 151, " ".join(of)))
    return rows + [rows[20]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").selectExpr(
        "*", "1 as score", "'x' as n_words", "0 as ids")


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in rules.judge_quality(docs).collect()}
    for doc, text in texts:
        w = WORD.findall(text or "")
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        inside = {k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1
                  for k in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w))


def test_votes_outweigh_one_another():
    good, symbols = (1, 1, 1, 0, 1, 1, 1), (-1, 1, 1, 0, 1, 1, 1)
    shares, votes = rules.fit_accuracies([(good, 900), (symbols, 80)], 7)
    assert rules.kind_odds(good, shares, votes)[0] > 0.9
    assert rules.kind_odds(symbols, shares, votes)[0] < 0.5  # a common kind of junk


def test_one_bad_vote_among_good_ones_keeps_a_document():
    good, junk = (1, 1, 1, 0, 1, 1, 1), (1, -1, -1, 0, -1, 1, 1)
    lone = [tuple(-1 if i == j else v for i, v in enumerate(good)) for j in range(7)]
    shares, votes = rules.fit_accuracies([(good, 9000), (junk, 300), *((p, 9) for p in lone)], 7)
    assert all(rules.kind_odds(p, shares, votes)[0] > 0.5 for p in lone)
    assert rules.kind_odds(junk, shares, votes)[0] < 0.5


def test_keep_good_keeps_columns(docs):
    assert rules.keep_good(docs).columns == docs.columns


def test_toxicity_marks_clauses(spark):
    grammar = toxicity.Grammar([])
    event = lambda t: {toxicity.EVENTS[i] for i in np.flatnonzero(grammar.events(t))}
    assert event("You are an idiot.") == {"directed insult"}
    assert event("That is not stupid.") == {"negated insult"}
    assert event("They said moron.") == {"reported insult"}
    assert event("You left. What trash.") == {"insult"}
    assert event("Idiot, you are.") == event("An idiot, he.") == {"directed insult"}
    assert event("'Moron', he said.") == {"reported insult"}
    assert event("I will kill you.") == event("Ich werde dich töten.") == {"directed threat"}
    assert event("They beat the record.") == event("You should burn the logs.") == {"threat"}
    assert event("I would never hurt you.") == {"negated threat"}
    assert event("") == set()


def test_toxicity_learns_held_out_words(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        words = ["w%d" % draw.randrange(900) for _ in range(30)]
        if i % 5 == 0:
            words[3] = "grumbl" + draw.choice(["ing", "er", "ed", "ish", "ath"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.where("doc_id < 400"))
    got = table.where("doc_id >= 400").withColumn("p", toxicity.scorer(model)("text")).collect()
    assert np.mean([(r.p >= 0.5) == r.toxic for r in got]) > 0.95


def _groups(texts, size, percent):
    sets: dict = {}
    for doc, text in texts:
        w = WORD.findall((text or "").lower())
        sets.setdefault(doc, set()).update(
            tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1)) if w)
    root = {d: d for d in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(
                        sets[a] | sets[b]) > 0:
                    root[b], changed = root[a], True
        if not changed:
            return root
    return root


@pytest.mark.parametrize("frequent", [4, 50])
def test_ngram_join_equals_all_pairs(docs, texts, frequent):
    got = {r.doc_id: r.component_id
           for r in ngram_join.near_duplicates(docs, 4, 85, frequent).collect()}
    assert got == _groups(texts, 4, 85)


def test_keep_one_drops_no_other_text_of_an_id(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, "quite another text of the same id"), (1, long), (2, long + " more"),
            (3, "quite another text of the same id"), (3, "and a third one that is new here"),
            (4, ""), (4, "a text beside an empty one of its id"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id")
    got = [(r.doc_id, r.text) for r in ngram_join.keep_one(docs).collect()]
    assert sorted(got, key=str) == sorted([*rows[:2], *rows[5:]], key=str)


def test_keep_one_leaves_no_large_tables_behind(spark, docs):
    """Only small tables of ids and keys, which the result reads, stay on disk."""
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("*"))
    assert ngram_join.keep_one(docs, 4, 85).count() > 0
    left = {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before}
    assert left == {"sets-of-rows", "groups", "kept-sets", "ids-of-several-sets"}


def test_encoder_equals_library(texts):
    code = encoder(tokenizer_file("word_bpe_49k.json"))
    plain = [t or "" for _, t in texts] + ["<|endoftext|> a<|endoftext|>b", "x́$$", "É'LL"]
    assert code.encode(plain) == code._ids(plain)


def test_packing_is_whole_and_tight(docs):
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    taken: dict = {}
    for r in rows:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in taken.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    rooms: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):  # plain best fit
        fits = [x for x in rooms if x >= length]
        room = min(fits) if fits else 64
        if fits:
            rooms.remove(room)
        rooms.append(room - length)
    assert len(taken) == len(rooms)


def test_ids_are_compressed_on_their_way_to_a_sequence(docs):
    rows = packing.pieces(docs, tokenizer_file("word_bpe_49k.json"), 2048, 0, with_ids=True).collect()
    for r in rows:
        ids = zlib.decompress(r.packed)
        assert (len(ids), zlib.crc32(ids)) == (4 * r.length, r.crc)
    assert 2 * sum(len(r.packed) for r in rows) < sum(4 * r.length for r in rows)


def test_token_files_round_trip(spark, docs, texts):
    file, path = tokenizer_file("word_bpe_49k.json"), run_folder(spark, "test-tokens")
    token_files.write_token_files(docs, file, path)
    got = sorted(map(tuple, token_files.read_token_files(spark, path).collect()),
                 key=lambda r: r[1])
    assert [r[0] for r in got] == sorted(d for d, _ in texts)
    ids = {d: x + b"\1\0\0\0" for (d, _), x in zip(texts, encoder(file).encode(
        [t or "" for _, t in texts]))}
    at = 0
    for doc, start, n, crc in got:
        assert (start, n, crc) == (at, len(ids[doc]) // 4, zlib.crc32(ids[doc]))
        at += n


@pytest.mark.parametrize("numbers", [[0], [7], [0, 0, 5], list(range(2000)), [2**40] * 3])
def test_elias_fano_selects(numbers):
    coded = token_files.EliasFano.of(np.array(numbers))
    assert coded.all().tolist() == [coded.select(i) for i in range(len(numbers))] == numbers


def test_pipeline_ends_with_the_tokens_of_whole_documents(docs, spark):
    import corpus_pipeline

    file = tokenizer_file("word_bpe_49k.json")
    ids, starts = {}, {}
    for row in corpus_pipeline.packed_sequences(spark, docs, "").collect():
        assert 0 < len(row.ids) <= 4 * 2048
        assert sum(p.length for p in row.pieces) * 4 == len(row.ids)
        for p in row.pieces:
            starts[p.doc_id, p.start] = row.ids[4 * p.offset:4 * (p.offset + p.length)]
    for (doc, _), part in sorted(starts.items()):
        ids[doc] = ids.get(doc, b"") + part
    for r in docs.collect():
        assert ids[r.doc_id] == encoder(file).encode([r.text or ""])[0] + bytes(4)


def test_byte_pairs_equal_tiktoken(texts):
    import tiktoken

    code = byte_pairs.BytePairs(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    same = tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT.pattern,
                             mergeable_ranks=code.ranks, special_tokens={})
    for text in [t or "" for _, t in texts] + [" 's", "  x", "\na", "a \x00b"]:
        ids = code.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == same.encode_ordinary(text)
        assert code.decode(ids) == text.encode()


def test_byte_pairs_do_not_go_through_known_words_again():
    """A text with one new word costs no pass over the words seen before."""
    class Known(dict):
        def __iter__(self):
            raise AssertionError("went through all known words")

        keys = __iter__

    code = byte_pairs.BytePairs(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    code.chunks = Known()
    first = code.encode("some words here")
    assert code.decode(code.encode("some words there")) == b"some words there"
    assert code.encode("some words here") == first


def test_byte_pairs_keep_words_in_use(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_WORDS", 2)
    code = byte_pairs.BytePairs(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    merged, merge = [], code.merge
    code.merge = lambda data: merged.append(data) or merge(data)
    for i in range(5):
        code.encode(f"qzxqzx  {'wvk' * (i + 1)}")
    assert merged.count(b"qzxqzx") == 1


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.Example.org/es/1?q"), (2, "https://x.org"), (3, None), (4, "no url"),
         (5, "http://bad.net/a#b"), (6, "http://good.net/")], "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("http://bad.net/", 0.0, 60), ("http://good.net/", 60.0, 60)],
        "url string, good double, labelled long")
    got = {r.page_id: r for r in hosts.judge_urls(
        pages, outcomes, [("org", "/", "allow"), ("example.org", "/es/", "block")]).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == (
        "a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2].rule is None and (got[3].host, got[4].path) == ("", "")
    assert (got[5].verdict, got[6].verdict, got[5].path) == ("block", "allow", "/a")


def test_fingerprints_estimate_resemblance(docs, texts):
    rows = fingerprints.with_next(docs).select(
        "doc_id", "text", "next_text", "sketch",
        fingerprints.resemblance("sketch", "next_sketch").alias("near")).collect()
    assert len(rows) == len(texts)
    cut = lambda t: {tuple(w[i:i + 5]) for w in [WORD.findall(t)]
                     for i in range(max(1, len(w) - 4)) if w}
    for r in rows:
        a, b = cut(r.text), cut(r.next_text)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.15


def test_archives_round_trip(spark, docs):
    pages = docs.selectExpr("doc_id as page_id", "'u' as url", "text as html").distinct()
    path = run_folder(spark, "test-archives")
    warc.write_archives(pages, path)
    got = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, path).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for r in rows:
        data = (r.html or "").encode()
        first = min(x.page_id for x in rows if (x.html or "") == (r.html or ""))
        assert got[r.page_id].payload_bytes == len(data)
        assert got[r.page_id].payload_digest == base64.b32encode(
            hashlib.sha1(data).digest()).decode()
        assert got[r.page_id].record_type == ("response" if first == r.page_id else "revisit")


def test_pages_are_packed_on_their_way_to_an_archive(spark):
    texts = spark.createDataFrame([("",), ("<p>\u00e4\U0001f600</p>" * 400,)], "html string")
    got = texts.select("html", warc.packed("html").alias("packed")).select(
        "html", "packed", warc.unpacked("packed").alias("again")).collect()
    assert all(r.again == r.html for r in got) and max(len(r.packed) for r in got) < 200


def test_archives_keep_pages_whose_url_holds_a_magic(spark):
    urls = ["http://a.org/", "http://a.org/WARC/1.1", "http://a.org/?q=WARC/1.0&r=WARC/1.&s", None]
    pages = spark.createDataFrame(
        [(i, urls[i % 4], f"page {i // 2} on WARC/1.1 files" if i % 3 else f"page {i}")
         for i in range(24)], "page_id long, url string, html string").coalesce(1)
    path = run_folder(spark, "test-archives")
    warc.write_archives(pages, path)
    got = {int(r.record_id[10:-1]): r.payload_bytes for r in warc.read_archives(spark, path).collect()}
    assert got == {r.page_id: len(r.html) for r in pages.collect()}


def test_main_text_of_pages():
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href=1>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p>First   part of\nit.<p><b>Second</b> part.</article>"
            "<div class='comments'><p>Nice read!</p></div><footer>&copy; us</footer></body></html>")
    model = block_labeller.trained()
    assert block_labeller.main_text(model, [page, "", "<script>x</script>"]) == [
        "A & B\nFirst part of it.\nSecond part.", "", ""]


@pytest.mark.parametrize("page", [
    "<head><title>t</title><meta name=a><style>p {}</style><body><p>One<p>Two",
    "<html><head><title>t</title><p>One</p><p>Two</p>",
    "<head><title>t</title></head><p>One <svg/></p><p>Two <svg><path d='m'/></svg></p>",
    "<p>One <svg class='a'><path d='m'></p><p>Two</p>",
    "<p>One<svg><!-- <p> --><foreignObject><p>x</p></foreignObject><a>y</a></svg></p><p>Two</p>",
])
def test_hidden_elements_end_where_browsers_end_them(page):
    found = html_blocks.blocks(page)
    assert [b.text for b in found] == ["One", "Two"]
    assert all("head" not in b.path for b in found)


def test_labeller_reads_all_words_of_a_block():
    start = "word " * 100
    one, other = (block_labeller.features(html_blocks.blocks(f"<p>{start}{end}</p>"))
                  for end in ("subscribe to our newsletter", "rivers rise in the mountains"))
    assert (one != other).any()
