"""Web archives (WARC 1.1) with revisit records, and a two-level index of their captures.

The index sorts captures by address with the host reversed, so that a site's pages stand together.
Its lower level is compressed blocks of sorted lines; its upper level is a directory with the first
key and the place of each block.  A look-up searches the directory by halves, reads one block, and then
reads just the record's bytes from its archive.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.bloom import with_possible
from quadro.llm.tables import join_by_key, saved

#: Smaller payloads are always stored whole.
LEAST_REVISIT_BYTES = 1000
#: Records in a file, so that a reader can hold one.
FILE_RECORDS = 2000
BLOCK_LINES = 3000
END = b"\r\n\r\n"
#: Stands for a null page_id where it is compared.
NO_ID = -(1 << 63)


def stored_url(url: Column) -> Column:
    """``url`` as a record's header can hold it: without spaces and control characters."""
    return F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"[\x00-\x20]", "%20")


def sort_key(url: Column) -> Column:
    """``http://www.example.org/a?b`` as ``org,example,www)/a?b``; the fragment is dropped."""
    after = F.regexp_replace(F.regexp_replace(stored_url(url), r"\A[^:/?#]*://", ""), r"#(?s:.*)\z", "")
    host = F.lower(F.regexp_extract(after, r"\A[^/?]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(after, F.length(host) + 1, F.length(after)))


def _with_original(rows: DataFrame, copies: DataFrame, total: int) -> DataFrame:
    """``rows`` with the page_id of the response that has their payload, if any, and whether they revisit it."""
    found = join_by_key(rows, copies, "digest", "copies", total, "left").drop("copies")
    return found.withColumn("revisit", F.coalesce(F.col("original") != F.coalesce("page_id", F.lit(NO_ID)), F.lit(False)))


def write_archives(pages: DataFrame, path: str, captured: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to WARC files in ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the largest
    page_id is a response and the others revisit it.  A null html is an empty payload; a null
    page_id comes after all others, and rows that repeat the largest are all responses.  Other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), stored_url(F.col("url")).alias("url"), html.alias("html"))
    rows = rows.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    large = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
    copies = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(copies.select("digest", "original", "copies"), "copies")
    # Pages stay where they are, but for those that a filter takes for copies.  They move to their original's number,
    # and only responses among them take their payload along.
    digest = F.when(F.col("bytes") >= LEAST_REVISIT_BYTES, F.xxhash64("digest"))
    rows = with_possible(rows, digest, copies.select(F.xxhash64("digest").alias("key")), "moves")
    moving, total = rows.where("moves"), pages.count()
    decided = _with_original(moving.drop("html"), copies, total)
    page = F.xxhash64("digest", F.coalesce("page_id", F.lit(NO_ID)))
    whole = with_possible(moving, page, decided.where("not revisit").select(page.alias("key")), "whole")
    moved = _with_original(whole.withColumn("html", F.when(F.col("whole"), F.col("html"))).drop("whole"), copies, total)
    rows = rows.where("not moves").withColumns({"original": F.lit(None).cast("bigint"), "revisit": F.lit(False)}).unionByName(moved)
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")), F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("original")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    # A record ends with two line ends, which is what the text writer puts after each row.
    rows.select(F.concat(header, block)).write.option("lineSep", END.decode()).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """(headers, HTTP headers, payload, end) of the record at byte ``at``."""
    over = data.index(END, at)
    headers = dict(line.split(": ", 1) for line in data[at:over].decode().split("\r\n")[1:])
    end = over + 4 + int(headers["Content-Length"])
    http = data.index(END, over + 4, end)
    return headers, data[over + 4 : http], data[http + 4 : end], end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record in the WARC files of ``path``: what it says and where it is."""
    number = lambda name: None if name in (None, "<urn:page:none>") else int(name.strip("<>").rsplit(":", 1)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data, at, rows = content.as_py(), 0, []
                while at < len(data):
                    headers, http, payload, end = parse_record(data, at)
                    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{file}: the record at byte {at} is damaged")
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, kind, number(headers.get("WARC-Refers-To")), file, at, end - at))
                    at = end
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    text, long = pa.string(), pa.int64()
    kinds = [long, text, long, text, text, long, text, long, long]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "offset", "length"]
    schema = ", ".join(f"{n} {'string' if k == text else 'bigint'}" for n, k in zip(names, kinds, strict=True))
    return _files(spark, path).select("path", "content").mapInArrow(run, schema)


def write_index(captures: DataFrame, path: str) -> None:
    """Index the rows of ``read_archives``: blocks of sorted lines in ``path``/blocks, and in
    ``path``/directory a row for each file of blocks, with their first keys and places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = []
        block = lambda: pa.RecordBatch.from_arrays([pa.array([zlib.compress("\n".join(lines).encode())], pa.binary())], ["block"])
        for batch in batches:
            for key, capture in zip(batch.column("key").to_pylist(), batch.column("capture").to_pylist(), strict=True):
                lines.append(f"{key}\t{capture}")
                if len(lines) == BLOCK_LINES:
                    yield block()
                    lines = []
        if lines:
            yield block()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                keys, starts = [], []
                for start, lines in _blocks(content.as_py()):
                    keys.append(lines[0].split("\t", 1)[0])
                    starts.append(start)
                columns = [pa.array([x]) for x in (file, keys, [*starts, len(content.as_py())])]
                yield pa.RecordBatch.from_arrays(columns, ["file", "keys", "starts"])

    spark = captures.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = captures.select(sort_key(F.col("url")).alias("key"), "page_id", F.to_json(F.struct(*captures.columns)).alias("capture"))
    # The page_id deals out the captures of an address that has many.
    rows = rows.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id").select("key", "capture")
    rows.mapInArrow(run, "block binary").select(F.col("block").cast("string")).write.text(f"{path}/blocks")
    files = _files(spark, f"{path}/blocks").where("length > 0")
    files.select("path", "content").mapInArrow(places, "file string, keys array<string>, starts array<bigint>").write.parquet(f"{path}/directory")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def _blocks(data: bytes) -> Iterator[tuple[int, list[str]]]:
    """(start, lines) of each block; the writer puts a line feed after each."""
    at = 0
    while at < len(data):
        one = zlib.decompressobj()
        lines = one.decompress(data[at:]).decode().split("\n")
        yield at, lines
        at = len(data) - len(one.unused_data) + 1


def read_index(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All captures in the index, in columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for _, lines in _blocks(content.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([line.split("\t", 1)[1] for line in lines])], ["capture"])

    captures = _files(spark, f"{path}/blocks").select("content").mapInArrow(run, "capture string")
    return captures.select(F.from_json("capture", schema).alias("c")).select("c.*")


def read_range(spark: SparkSession, file: str, start: int, length: int) -> bytes:
    """Some bytes of a file in any store that Spark can read."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(start)
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()


def look_up(spark: SparkSession, path: str, url: str) -> Iterator[tuple[dict, bytes]]:
    """(capture, record) of each capture of ``url``, by its page_id.

    The directory's first keys lead to a file, then to the block where the address would start; blocks
    are read from there while they can hold it.
    """
    key = spark.range(1).select(sort_key(F.lit(url))).first()[0]
    directory = spark.read.parquet(f"{path}/directory")
    files = sorted((r.first, r.file) for r in directory.select(F.get("keys", F.lit(0)).alias("first"), "file").toLocalIterator())
    for first, file in files[max(0, bisect_left(files, (key, "")) - 1) :]:
        if first > key:
            return
        blocks = directory.where(F.col("file") == file).first()
        for i in range(max(0, bisect_left(blocks["keys"], key) - 1), len(blocks["keys"])):
            if blocks["keys"][i] > key:
                return
            data = read_range(spark, file, blocks.starts[i], blocks.starts[i + 1] - blocks.starts[i])
            for line in next(_blocks(data))[1]:
                found, capture = line.split("\t", 1)
                if found == key:
                    capture = json.loads(capture)
                    yield capture, read_range(spark, capture["file"], capture["offset"], capture["length"])
