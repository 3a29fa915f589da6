"""Web archives (WARC): write pages, read records of archives of any size.

Pages with equal payloads are stored once: that of the smallest page id is the
response, the others are revisits that refer to it. Spark's text writer puts
out the records, so archives may lie in any store that it reaches.

Archives are read in splits. Spark cuts them at every ``WARC/1.``, which may also
stand inside a payload or a header, such as in a url. So each task only emits
candidates: where a record may start, and how long it would be by its header, which
the pieces after a cut complete. Starting from the start of
each file, pointer jumping keeps the candidates that the chain of records
reaches. Stretches in which each candidate leads to the next are one step.

A null page counts as an empty payload, a null url leaves its header out. Rows of
equal id and payload are all responses. An empty table gives no records. Records
that are cut short at the end of a file are left out.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.llm.common import stored, text_or_empty

MAGIC = b"WARC/1."
END = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("record_id string, record_type string, refers_to string, payload_bytes long,"
          " payload_digest string")


def payload_digest(text: Column | str) -> Column:
    """Base32 SHA-1 of a text in UTF-8."""
    @F.pandas_udf("string")
    def digest(payload: pd.Series) -> pd.Series:
        return pd.Series([base64.b32encode(hashlib.sha1(p.encode()).digest()).decode()
                          for p in payload], dtype=object)

    return digest(text)


def packed(text: Column | str) -> Column:
    """A text compressed, for its way to another task."""
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(t.encode()) for t in texts], dtype=object)

    return pack(text)


def unpacked(data: Column | str) -> Column:
    """The text that :func:`packed` was given."""
    @F.pandas_udf("string")
    def unpack(packs: pd.Series) -> pd.Series:
        return pd.Series([zlib.decompress(p).decode() for p in packs], dtype=object)

    return unpack(data)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row of (page_id, url, html) under ``path``."""
    html = text_or_empty("html")
    rows = pages.select("page_id", "url", payload_digest(html).alias("digest"), packed(html).alias("packed"))
    first = stored(pages.select("page_id", payload_digest(text_or_empty("html")).alias("digest"))
                   .groupBy("digest").agg(F.min("page_id").alias("first")), "first-payloads")
    revisit = ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
                          "Content-Length: "), F.octet_length("html").cast("string"),
                    F.lit("\r\n\r\n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")),
                              F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"\r\n{key}: "), value)
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace("url", r"[\r\n]+", " ")
    record = F.concat(
        F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name("page_id")), header("WARC-Date", F.lit(date)),
        F.coalesce(header("WARC-Target-URI", url), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(header("WARC-Refers-To", name("first")),
                                 header("WARC-Profile", F.lit(IDENTICAL)))).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n\r\n"), block)
    rows.join(first, "digest").withColumn("html", unpacked("packed")).select(record.alias("record")).write.option(
        "lineSep", END.decode()).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def header_sizes(data: bytes) -> tuple[int | None, int | None]:
    """Bytes up to the header's end, and of the block after it. Both are null where
    the header goes on behind ``data``; a header without a length has -1."""
    head = data.find(END)
    length = _fields(data[:head] if head >= 0 else data).get("content-length", "")
    block = int(length) if length.isdecimal() else None
    return (None, block) if head < 0 else (head + len(END), -1 if block is None else block)


def parse_record(data: bytes) -> tuple:
    """(record id, type, record referred to, payload bytes, payload digest)."""
    head = data.find(END)
    of = _fields(data[:head])
    block = data[head + 4:head + 4 + int(of["content-length"])]
    kind = of.get("warc-type", "")
    if of.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
    else:
        http, payload = b"", block
    if kind == "revisit":  # its payload lies in another record
        size = int(_fields(http).get("content-length", 0))
        digest = of.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return of.get("warc-record-id"), kind, of.get("warc-refers-to"), size, digest


def _pieces(spark: SparkSession, path: str, schema: str, emit) -> DataFrame:
    """Run ``emit(value)`` on every piece between two magics. A piece is named by
    its file, its split, and the bytes before it in the split."""
    def run(batches):
        split, passed = None, 0
        for batch in batches:
            rows = []
            for file, block, value in zip(batch["file"], batch["block"], batch["value"]):
                if split != (file, block):
                    split, passed = (file, block), 0
                rows.append((file, block, passed, *emit(bytes(value))))
                passed += len(value) + len(MAGIC)
            yield pd.DataFrame(rows, columns=names)

    whole = "file string, block long, passed long, " + schema
    names = [c.split()[0] for c in whole.split(",")]
    return (spark.read.option("lineSep", MAGIC.decode()).text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").cast("binary").alias("value")).mapInPandas(run, whole))


def _candidate(value: bytes) -> tuple:
    data = MAGIC + value
    head, block = header_sizes(data)
    whole = _is_whole(data, head, block)
    return (len(data), head, block, whole, *(parse_record(data) if whole else (None,) * 5))


def _is_whole(data: bytes, head: int | None, block: int | None) -> bool:
    return head is not None and 0 <= block <= len(data) - head


def reachable(candidates: DataFrame) -> DataFrame:
    """Those rows of (file, at, next, ...) that a chain from the file's first
    byte leads to."""
    order = Window.partitionBy("file").orderBy("at")
    runs = candidates.withColumn("new", F.coalesce(
        F.lag("next").over(order) != F.col("at"), F.lit(True)).cast("int")).withColumn(
        "run", F.sum("new").over(order)).drop("new")
    runs = stored(runs, "archive-candidates")
    ends = runs.groupBy("file", "run").agg(F.max("next").alias("at"))
    jumps = stored(ends.join(runs.select("file", "at", F.col("run").alias("to")), ["file", "at"])
                   .select("file", "run", "to", F.col("at").alias("entry")), "archive-jumps")
    reached = runs.where("at = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    known = reached.count()
    while not jumps.isEmpty():
        reached = stored(reached.union(reached.select("file", "run").join(jumps, ["file", "run"])
                                       .select("file", F.col("to").alias("run"), "entry"))
                         .distinct(), "archive-reached")
        if (now := reached.count()) == known:
            break
        known = now
        further = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("far"),
                               F.col("entry").alias("last"))
        jumps = stored(jumps.join(further, ["file", "to"]).select(
            "file", "run", F.col("far").alias("to"), F.col("last").alias("entry")),
            "archive-jumps")
    return runs.join(reached, ["file", "run"]).where("at >= entry").drop("run", "entry")


@contextmanager
def same_splits(spark: SparkSession) -> Iterator[None]:
    """Cut files alike in every read, even if executors join or leave in between."""
    keys = {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
            "spark.sql.files.maxPartitionBytes": spark.conf.get("spark.sql.files.maxPartitionBytes")}
    before = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its id, type, the record it refers to, and size and
    digest of its full payload."""
    with same_splits(spark):
        return _read(spark, path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    pieces = stored(_pieces(spark, path, f"size long, head long, block_size long, whole boolean, {FIELDS}",
                            _candidate), "archive-pieces")
    splits = pieces.groupBy("file", "block").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = splits.select("file", "block", F.coalesce(
        F.sum("size").over(before), F.lit(0)).alias("start"))
    # A piece follows its magic, so its record starts that much earlier.
    placed = pieces.join(starts, ["file", "block"]).withColumn(
        "at", F.col("start") + F.col("passed") - len(MAGIC)).drop("start")
    # A header that is cut by a magic ends in the next piece that has a header's end.
    onwards = Window.partitionBy("file").orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    nearest = lambda value: F.last(value, ignorenulls=True).over(onwards)
    chain = reachable(placed.where("at >= 0").select(
        "*", nearest(F.col("at") + F.col("head")).alias("body"),
        nearest(F.col("block_size")).alias("length")).where("body is not null and length >= 0")
        .withColumn("next", F.col("body") + F.col("length") + len(END)))
    fields = [f.split()[0] for f in FIELDS.split(",")]
    found = chain.where("whole").select(*fields)
    cut = stored(chain.where("not whole").select("file", F.col("at").alias("record"), "next"),
                 "records-in-pieces")
    if cut.isEmpty():
        return found
    # Records that hold a magic are put together from their pieces.
    parts = placed.join(cut, "file").where("at >= record and at < next").select(
        "file", "block", "passed", "at", "record")
    texts = _pieces(spark, path, "value binary", lambda value: (value,))
    joined = texts.join(parts, ["file", "block", "passed"]).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))

    def parse(batches):
        for batch in batches:
            whole = [b"".join(MAGIC + bytes(p["value"]) for p in parts) for parts in batch["parts"]]
            yield pd.DataFrame([parse_record(x) for x in whole
                                if _is_whole(x, *header_sizes(x))], columns=fields)

    # Written here, while the splits are those of the first read.
    return found.union(stored(joined.select("parts").mapInPandas(parse, FIELDS), "cut-records"))
