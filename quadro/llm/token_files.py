"""Token ids in compact binary files: patched frame-of-reference blocks with an index.

A file is a row of segments, each followed by a line feed.  All numbers are little-endian.

    segment   "PFOR", documents u32, ids u32, blocks u32,
              doc_id i64 and length u32 of each document, start of each block u32, blocks
    block     least id u32, width u8, exceptions u16,
              (id - least) modulo 2^width of 1,024 ids, packed; place u16 and id u32 of each exception

The width holds nine tenths of a block's ids, and the others are exceptions.  Segments are in
ascending order of doc_id within a file, and files in the order of their names.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.bpe_automaton import byte_letters
from quadro.llm.tables import saved

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 17
#: Segments in a file, so that a reader can hold one.
FILE_SEGMENTS = 64
PERCENTILE = 90
#: Words to remember, and the bytes of the longest: the library takes longer for a new one than for finding a known one.
WORDS, LONGEST = 600_000, 64
#: Bytes of text to encode at once.
PORTION = 4 << 20
#: Stands for a null doc_id in the files.
NO_ID = -(1 << 63)


def pack_block(ids: np.ndarray) -> bytes:
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype(np.uint32)
    width = int(np.partition(rest, k := (len(rest) * PERCENTILE - 1) // 100)[k]).bit_length()
    odd = np.flatnonzero(rest.astype(np.uint64) >> np.uint64(width))
    low = rest.astype("<u2" if width <= 16 else "<u4")
    bits = np.unpackbits(low.view(np.uint8).reshape(len(low), -1), axis=1, bitorder="little")[:, :width]
    head = least.to_bytes(4, "little") + bytes([width]) + len(odd).to_bytes(2, "little")
    return b"".join([head, np.packbits(bits.ravel(), bitorder="little").tobytes(), odd.astype("<u2").tobytes(), ids[odd].astype("<u4").tobytes()])


def unpack_block(data: memoryview, count: int) -> np.ndarray:
    least, width, odd = int.from_bytes(data[:4], "little"), data[4], int.from_bytes(data[5:7], "little")
    end = 7 + (count * width + 7) // 8
    bits = np.zeros((count, 16 if width <= 16 else 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data[7:end], np.uint8), count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u2" if width <= 16 else "<u4").ravel().astype(np.uint32) + np.uint32(least)
    ids[np.frombuffer(data, "<u2", odd, end)] = np.frombuffer(data, "<u4", odd, end + 2 * odd)
    return ids


def pack_segment(doc_ids: list[int], texts: list[bytes]) -> bytes:
    """``texts`` are token ids as unsigned 32-bit integers."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    head = np.array([len(doc_ids), len(ids), len(blocks)], "<u4")
    lengths = np.array([len(t) // 4 for t in texts], "<u4")
    return b"".join([b"PFOR", head.tobytes(), np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), starts.astype("<u4").tobytes(), *blocks])


def unpack_segments(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, lengths, ids) of each segment of a file."""
    view, at = memoryview(data), 0
    while at < len(data):
        if view[at : at + 4] != b"PFOR":
            raise ValueError(f"no segment at byte {at}")
        docs, total, blocks = np.frombuffer(view, "<u4", 3, at + 4).tolist()
        at += 16
        doc_ids = np.frombuffer(view, "<i8", docs, at)
        lengths = np.frombuffer(view, "<u4", docs, at := at + 8 * docs)
        starts = np.frombuffer(view, "<u4", blocks, at := at + 4 * docs).tolist()
        at += 4 * blocks
        ids, end = np.zeros(total, np.uint32), at
        for i, start in enumerate(starts):
            count = min(BLOCK_IDS, total - i * BLOCK_IDS)
            block = view[at + start :]
            ids[i * BLOCK_IDS : i * BLOCK_IDS + count] = unpack_block(block, count)
            end = at + start + 7 + (count * block[4] + 7) // 8 + 6 * int.from_bytes(block[5:7], "little")
        yield doc_ids, lengths, ids
        at = end + 1


#: Kinds of bytes.  Those before APOSTROPHE tell all that a byte-level tokenizer needs to know.
LETTER, DIGIT, MARK, SPACE, BREAK, APOSTROPHE, OTHER, PERHAPS_BLANK = range(8)
#: The first byte of the letters from À to ÿ, and the second one of × and ÷ among them.
ACCENTED, SIGNS = 0xC3, (0x97, 0xB7)
#: The first byte of characters among which there is white space, the bytes after it, and the last ones of white space.
BLANKS = ((0xC2, 1, (0x85, 0xA0)), (0xE1, 2, (0x80,)), (0xE2, 2, (*range(0x80, 0x8B), 0x9F, 0xA8, 0xA9, 0xAF)), (0xE3, 2, (0x80,)))


def _kinds() -> np.ndarray:
    """The kind of each byte; those of characters beyond ÿ are OTHER."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[:128] = MARK
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B), ACCENTED]] = LETTER
    kinds[0x30:0x3A], kinds[0x20], kinds[0x09:0x0E], kinds[0x27] = DIGIT, SPACE, BREAK, APOSTROPHE
    kinds[0x1C:0x20] = PERHAPS_BLANK
    return kinds


def _borders() -> np.ndarray:
    """Whether byte-level tokenizers always split between two bytes, at 8 * kind of the first + kind of the second.

    A space belongs to what follows it, and an apostrophe may belong to the letters after it.
    """
    cut = np.zeros((8, 8), bool)
    cut[np.ix_([LETTER, DIGIT, MARK, APOSTROPHE, OTHER], [SPACE, BREAK])] = True
    for first, second in ((LETTER, [DIGIT, MARK, APOSTROPHE]), (DIGIT, [LETTER, MARK, APOSTROPHE]), (MARK, [LETTER, DIGIT]), (APOSTROPHE, [DIGIT]), (BREAK, [LETTER, DIGIT, MARK, APOSTROPHE])):
        cut[first, second] = True
    return cut.ravel()


KINDS, BORDERS = _kinds(), _borders()


def split_words(text: bytes, ends: np.ndarray, whole: re.Pattern[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts that stand one after another, up to ``ends``, where byte-level tokenizers always do.

    Returns the borders of the parts, and the places of all bytes whose part may have to be split further.  What
    ``whole`` finds is never cut.
    """
    data = np.frombuffer(text, np.uint8)
    kinds = KINDS[data]
    accented = np.flatnonzero(data == ACCENTED)
    kinds[accented + 1] = LETTER
    signs = accented[np.isin(data[accented + 1], SIGNS)]
    kinds[signs] = kinds[signs + 1] = OTHER
    for first, more, lasts in BLANKS:
        at = np.flatnonzero(data == first) + more
        kinds[at[np.isin(data[at], lasts)]] = PERHAPS_BLANK
    for m in whole.finditer(text):
        kinds[m.start() : m.end()] = OTHER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = BORDERS[8 * kinds[:-1] + kinds[1:]]
    # The last of several blanks stands apart from the others if more text follows.
    blank = np.flatnonzero((kinds == SPACE) | (kinds == BREAK))
    last = blank[1:][np.diff(blank) == 1]
    last = last[~np.isin(last + 1, ends)]
    cut[last[np.isin(kinds[last + 1], (LETTER, DIGIT, MARK, APOSTROPHE))]] = True
    cut[0] = cut[ends] = True
    return np.flatnonzero(cut), np.flatnonzero(kinds >= APOSTROPHE)


class WordEncoder:
    """Encodes texts by a byte-level tokenizer of the tokenizers library, and each distinct word once.

    Words go straight to the library's model, which takes a fraction of the time of its whole pipeline; the pipeline
    does the rest.  Words are remembered in two halves: when the newer one is full, it takes the place of the older,
    and words not met since are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = "".join(sorted(letters := byte_letters(), key=letters.__getitem__))
        added = [re.escape(t.content.encode()) for t in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or b"(?!)")
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        rows = list(map(str.encode, texts))
        text, ends = b"".join(rows), np.cumsum(list(map(len, rows)), dtype=np.int64)
        if not text:
            return [b""] * len(texts)
        borders, unsure = split_words(text, ends, self.added)
        parts = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(text)]).dictionary_encode()
        places = parts.indices.to_numpy()
        plain = np.ones(len(parts.dictionary), bool)
        plain[places[np.searchsorted(borders, unsure, "right") - 1]] = False
        ids = self._encode_words(parts.dictionary.to_numpy(zero_copy_only=False).tolist(), plain)
        _, starts, found = pa.array(ids, pa.large_binary()).take(parts.indices).buffers()
        found, starts = found.to_pybytes(), np.frombuffer(starts, np.int64)
        return [found[a:b] for a, b in pairwise(starts[np.searchsorted(borders, [0, *ends])].tolist())]

    def _encode_words(self, words: list[bytes], plain: np.ndarray) -> list[bytes]:
        if len(self.newer) > WORDS // 2:
            self.newer, self.older = {}, self.newer
        ids = list(map(self.newer.get, words))
        missed = [i for i, known in enumerate(ids) if known is None]
        for i in missed:
            ids[i] = self.older.get(words[i])
        new = np.array([i for i in missed if ids[i] is None], np.int64)
        for i in new[plain[new]].tolist():
            ids[i] = array("I", [t.id for t in self.model.tokenize(charmap_decode(words[i], "strict", self.letters)[0])]).tobytes()
        rest = new[~plain[new]].tolist()
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[i].decode() for i in rest], add_special_tokens=False), strict=True):
            ids[i] = array("I", encoded.ids).tobytes()
        self.newer.update((words[i], ids[i]) for i in missed if len(words[i]) <= LONGEST)
        return ids


@lru_cache(maxsize=1)
def _encoder(name: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordEncoder(tokenizer)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, with about ``PORTION`` bytes of text at once."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PORTION)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(batch)]):
            yield batch.slice(a, b - a)


def write_token_files(documents: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the ids to ``path``.

    ``vocabulary`` is the path of a byte-level JSON file of the tokenizers library.  ``end_id``
    follows each document.  A null text counts as empty.  Documents without a doc_id come first;
    repeated rows are all written; other columns are ignored.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name, end = os.path.basename(vocabulary), end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        doc_ids, texts, size = [], [], 0
        segment = lambda: pa.RecordBatch.from_arrays([pa.array([pack_segment(doc_ids, texts)], pa.binary())], ["segment"])
        for part in _portions(batches):
            encoded = encoder.encode([text or "" for text in part.column("text").to_pylist()])
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                doc_ids.append(NO_ID if doc is None else doc)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield segment()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    # The text writer puts strings out byte by byte, to any store that Spark can write to.
    packed = rows.mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
    packed.write.option("maxRecordsPerFile", FILE_SEGMENTS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each document in
    the files, both with the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                before = 0
                for doc_ids, lengths, ids in unpack_segments(data.as_py()):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                    columns = [pa.array([file] * len(ends)), pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(before + ends - lengths),
                               pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "start", "n_tokens", "ids_crc32"])
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    rows = saved(files.mapInArrow(run, "file string, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"), "token_index")
    # One number for each file: few, whatever the files hold.
    sizes, before, starts = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").toLocalIterator(), 0, []
    for row in sizes:
        starts.append((row.file, before))
        before += row.n
    offsets = spark.createDataFrame(starts, "file string, before bigint")
    return rows.join(F.broadcast(offsets), "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
