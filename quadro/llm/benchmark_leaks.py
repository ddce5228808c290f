"""Benchmark items that leaked into documents, found even after a few edits.

An item with an error budget of ``k`` edits is cut into ``k + 1`` pieces.  ``k`` edits can't
touch all of them, so every copy has an exact piece.  One pass of an Aho-Corasick automaton finds
the pieces, and Myers' bit-parallel edit distance decides on the text around each hit.  Case,
punctuation and white space do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Characters of each piece; an item of n characters may have n / PIECE_CHARS - 1 edits.
PIECE_CHARS = 16
#: Items are searched in blocks of about this many characters, each with an automaton of its own.
BLOCK_CHARS = 1_000_000


def plain(text: str) -> str:
    """The words in lower case, each with one space before and after."""
    return f" {' '.join(WORD.findall(text.lower()))} "


def edit_search(pattern: str, text: str) -> tuple[int, int]:
    """(least edit distance of ``pattern`` to any part of ``text``, where the first such part ends)."""
    bits: dict[str, int] = {}
    for i, c in enumerate(pattern):
        bits[c] = bits.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best = distance, 0
    for at, c in enumerate(text, 1):
        same = bits.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(across | more) & full, more & across
        best = min(best, (distance, at))
    return best


class LeakFinder:
    """Finds the items (id, text) in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, places = [], {}
        for item, text in sorted(items):
            text = plain(text)
            if text.isspace():
                continue
            count = max(1, len(text) // PIECE_CHARS)
            borders = [i * len(text) // count for i in range(count + 1)]
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                places.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item, text, count - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        if places:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, least edit distance) of each item that ``text`` has."""
        if not self.items:
            return []
        text, found, tried = plain(text), {}, {}
        for end, where in self.automaton.iter(text):
            for number, after in where:
                item, pattern, budget = self.items[number]
                start = end + 1 - after
                if found.get(number) == 0 or 0 <= start - tried.get(number, start + 1) <= budget:
                    continue
                if text.startswith(pattern, max(start, 0)) and start >= 0:
                    found[number] = 0
                elif budget:
                    # One window serves all hits that put the start up to a budget later.
                    tried[number] = start
                    window = text[max(0, start - budget) : start + len(pattern) + 3 * budget]
                    distance, _ = edit_search(pattern, window)
                    if distance <= budget:
                        found[number] = min(distance, found.get(number, distance))
        return sorted((self.items[n][0], d) for n, d in found.items())


def _finders(benchmark: DataFrame) -> Iterator:
    """A broadcast list of items for each block; together they hold every item."""
    items = benchmark.selectExpr("cast(item_id as bigint) item_id", "cast(text as string) text").where("text is not null")
    chars = items.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        yield benchmark.sparkSession.sparkContext.broadcast([(-1 if r.item_id is None else r.item_id, r.text) for r in rows])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for each item of ``benchmark`` that a document has.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Null, empty and wordless texts match nothing.  An item of fewer than 32 characters must be
    there unchanged, as whole words.  Repeated documents each get their rows; repeated items
    count once; an item without an id is number -1.
    """
    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    out = None
    for items in _finders(benchmark):

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(items.value)
            for batch in batches:
                rows = [
                    (doc, *hit)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    for hit in dict(finder.find(text.as_py() or "")).items()
                ]
                columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        found = texts.mapInArrow(run, "doc_id bigint, item_id bigint, edits bigint")
        out = found if out is None else out.unionByName(found)
    return out


def without_benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text has no item of ``benchmark``, with all columns."""
    documents = documents.withColumn("text", F.col("text").cast("string"))
    for items in _finders(benchmark):

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(items.value)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(t.as_py() or "") for t in batch.column("text")], pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
