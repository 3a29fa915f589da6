"""Corpus queries of (spark, root), where ``root`` holds the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm import (
    block_labeller,
    byte_pairs,
    fingerprints,
    hosts,
    ngram_join,
    packing,
    repeats,
    resampling,
    rules,
    search,
    token_files,
    toxicity,
    warc,
)
from stocklens.llm.common import scan, tokenizer_file
from stocklens.session import run_folder


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the keep decision of every document."""
    return rules.judge_quality(scan(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, told by a checksum, is
    kept out of the labels that the model learns from."""
    docs, labels = scan(spark, root, "documents"), scan(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    score = toxicity.scorer(toxicity.learn(docs, labels.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(scan(spark, root, "documents"),
                        tokenizer_file("word_bpe_49k.json")).withColumnRenamed("crc", "ids_crc32")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token id files and list the documents in them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(scan(spark, root, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level ids of every document, and the bytes that they decode to."""
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = scan(spark, root, "documents").select(
        "doc_id", byte_pairs.round_trip_column(file)("text").alias("coded"))
    return coded.select("doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


# Rules for urls: host, path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"),
             ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by url rules, else by its host's reputation.

    A page counts as labelled if its headline is the first line of labelled
    documents; it is good as far as those are of good quality and not toxic.
    """
    pages = scan(spark, root, "pages")
    outcomes = hosts.outcomes_by_headline(
        pages, scan(spark, root, "documents"), scan(spark, root, "labels"))
    return hosts.judge_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "reputation", "bound")


def fingerprints_of_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, and its text with the second half replaced
    by the start of the next document in descending order of ids."""
    docs = fingerprints.with_next(scan(spark, root, "documents"))
    half = F.floor(F.col("n_chars") / 2)
    edited = docs.withColumn("edited", F.concat(
        F.substr("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
        F.substr("next_text", F.lit(1), half.cast("int"))))
    both = edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketch",
        fingerprints.word_hashes(F.col("edited")).alias("hashes"), "next_sketch").select(
        "*", fingerprints.smallest("hashes").alias("edited_sketch"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text("sketch").alias("fingerprint"),
        fingerprints.as_text("edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance("sketch", "edited_sketch").alias("near_edited"),
        fingerprints.resemblance("sketch", "next_sketch").alias("near_next"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    text = block_labeller.extractor()
    return scan(spark, root, "pages").select("page_id", "url", text("html").alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and list the records read back."""
    path = run_folder(spark, "archives")
    warc.write_archives(scan(spark, root, "pages"), path)
    page = lambda c: F.regexp_extract(c, "(-?[0-9]+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return ngram_join.near_duplicates(scan(spark, root, "documents"), size=4, percent=85)


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by their words."""
    return search.best_documents(scan(spark, root, "documents"), scan(spark, root, "benchmark"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts."""
    return resampling.resample(scan(spark, root, "documents"), scan(spark, root, "benchmark"),
                               percent=10).select(
        "doc_id", "n_features", "weight", "score", "rank")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the runs of 200 bytes that also start elsewhere."""
    return repeats.remove_repeats(scan(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
