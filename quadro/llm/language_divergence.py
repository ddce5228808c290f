"""Quality rules: basic counts, then the distance of each text from its language.

A language's reference is how often its good texts use each kind of character and each of its common
words.  A text is compared with its own language by Jensen-Shannon distance; if it is far from that, or
its language has no reference, the nearest of all references decides.  Short texts have no reliable
histogram, so a minimum length guards each comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.words import SPACE, U, run_hashes, slices, windows, words

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
#: Words are counted in this many hash bins; the fullest bins of a language are its common words.
BINS, COMMON = 8192, 60
#: What a language needs for a reference: texts that pass the basic rules, their words, and the share that
#: its common words have of these.  Random letters have no common words.
LEAST_TEXTS, LEAST_REFERENCE_WORDS, LEAST_COMMON = 10, 5000, 0.15
#: Guards and limits of the two comparisons.
LEAST_CHARS, FARTHEST_CHARS = 200, 0.28
LEAST_COUNTED, FARTHEST_WORDS = 80, 0.45
#: Texts whose common words are counted at a time.
BLOCK_TEXTS = 256
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Kinds of characters by their first byte: white space, small and capital letters, digits, kinds of
#: punctuation, anything else in ASCII, and from 9 on scripts other than Latin, whose letters count as small.
KINDS = 15
KIND = np.full(256, 8, np.uint8)
for _kind, _chars in enumerate((b" \t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&", b"|<>")):
    KIND[list(_chars)] = _kind
KIND[0x80:0xCE] = 1
KIND[0xCE:0xD0] = 9  # Greek
KIND[0xD0:0xD4] = 10  # Cyrillic
KIND[0xD4:0xE0] = 11  # Armenian, Hebrew, Arabic and their neighbours
KIND[0xE0:0xE2] = 12  # scripts of South and South-East Asia, Georgian, Ethiopic
KIND[0xE2] = 4  # typographic punctuation
KIND[0xE3:0xEE] = 13  # Chinese, Japanese, Korean
KIND[0xEE:] = 14  # private characters, emoji and rare scripts


class _Texts:
    """Some texts in a row: their bytes, words and character kinds."""

    def __init__(self, data: np.ndarray, borders: np.ndarray):
        self.data, self.borders, self.count = data, borders, len(borders) - 1
        text = np.repeat(np.arange(self.count), np.diff(borders))
        self.whole = (data & 0xC0) != 0x80
        places = text[self.whole] * KINDS + KIND[data[self.whole]]
        self.kinds = np.bincount(places, minlength=self.count * KINDS).reshape(self.count, KINDS)
        self.hashes, self.starts, self.at = words(data, borders)
        self.sizes, self.bins = np.diff(self.at), (self.hashes >> U(51)).astype(np.int64)
        repeated = [_repeated_words(self.hashes[a:b]) for a, b in zip(self.at[:-1], self.at[1:], strict=True)]
        self.repeated = np.array(repeated, np.int64)
        self.failed = (self.sizes < LEAST_WORDS) | (100 * self.repeated > MOST_REPEATED_PERCENT * self.sizes)

    def basic_counts(self) -> list[np.ndarray]:
        """Words, their characters, symbols, repeated lines and repeated words of each text."""
        sums = lambda x: np.diff(np.append(0, np.cumsum(x))[self.borders])
        lines = [
            _repeated_lines(self.data[i:j], self.starts[a:b] - i)
            for i, j, a, b in zip(self.borders[:-1], self.borders[1:], self.at[:-1], self.at[1:], strict=True)
        ]
        return [self.sizes, sums(self.whole & ~SPACE[self.data]), sums(SYMBOLS[self.data]), np.array(lines, np.int64), self.repeated]


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bin, n) of a partition's good texts: word bins, then character kinds, then texts."""
    sums: dict[str, np.ndarray] = {}

    def flush() -> pa.RecordBatch:
        found = [(lang, *np.nonzero(n), n[n > 0]) for lang, n in sums.items()]
        sums.clear()
        langs = pa.array([lang for lang, at, _ in found for _ in at], pa.string())
        join = lambda i: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)])
        return pa.RecordBatch.from_arrays([langs, pa.array(join(1)), pa.array(join(2))], ["lang", "bin", "n"])

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, data, borders in slices(batch.column("text")):
            texts = _Texts(data, borders)
            for i in np.flatnonzero(~texts.failed):
                total = sums.setdefault(langs[first + i], np.zeros(BINS + KINDS + 1, np.int64))
                np.add.at(total, texts.bins[texts.at[i] : texts.at[i + 1]], 1)
                total[BINS:-1] += texts.kinds[i]
                total[-1] += 1
            if len(sums) > 256:
                yield flush()
    yield flush()


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: shares of character kinds, its common word bins, and their shares and the rest's.

    Counted over all ``documents`` (lang, text) that pass the basic rules.  Rows with a null lang belong to
    no language, and one with few texts or words, or without common words, gets no reference.
    """
    counts = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null")
    counts = counts.mapInArrow(_corpus_counts, "lang string, bin bigint, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    word = F.col("bin") < BINS
    rank = F.row_number().over(Window.partitionBy("lang", word).orderBy(F.desc("n"), "bin"))
    item, common = F.struct("bin", "n"), word & (F.col("rank") <= COMMON)
    packed = counts.withColumn("rank", rank).groupBy("lang").agg(
        F.sum(F.when(word, F.col("n"))).alias("words"), F.sum(F.when(common, F.col("n"))).alias("of_common"),
        F.max(F.when(F.col("bin") == BINS + KINDS, F.col("n"))).alias("texts"),
        F.sort_array(F.collect_list(F.when(common, item))).alias("common"),
        F.collect_list(F.when(~word & (F.col("bin") < BINS + KINDS), item)).alias("kinds"),
    )
    enough = (F.col("texts") >= LEAST_TEXTS) & (F.col("words") >= LEAST_REFERENCE_WORDS)
    references = {}
    for row in packed.where(enough & (F.col("of_common") >= LEAST_COMMON * F.col("words"))).orderBy("lang").toLocalIterator():
        kinds = np.zeros(KINDS)
        for at, count in row.kinds:
            kinds[at - BINS] = count
        bins, n = np.array(row.common, np.int64).T
        references[row.lang] = kinds / kinds.sum(), bins, np.append(n, row.words - n.sum()) / row.words
    return references


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` from ``q``."""
    middle = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0).sum(axis=1)
    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that stand in an 8-word window which the text has twice or more."""
    found = windows(hashes, WINDOW)
    if not len(found):
        return 0
    _, where, times = np.unique(found, return_inverse=True, return_counts=True)
    step = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(times[where] > 1)
    step[starts] += 1
    step[starts + WINDOW] -= 1
    return int((np.cumsum(step) > 0).sum())


def _repeated_lines(data: np.ndarray, word_starts: np.ndarray) -> int:
    """Lines with a word that equal an earlier line."""
    ends = np.flatnonzero(data == 10)
    if not len(ends):
        return 0
    starts = np.append(0, ends + 1)
    starts = starts[starts < len(data)]
    hashes = run_hashes(data, data != 10, starts)
    full = np.diff(np.searchsorted(word_starts, np.append(starts, len(data)))) > 0
    return int(full.sum()) - len(np.unique(hashes[full]))


def _nearest(own: np.ndarray, count: int, limit: float, far: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Each text's distance from its own reference; from the nearest of ``count`` ones where that is over
    ``limit`` or ``own`` is -1.  ``far`` gives the distances of some texts from a reference."""
    best = np.full(len(own), 2.0)
    for reference in np.unique(own[own >= 0]):
        texts = np.flatnonzero(own == reference)
        best[texts] = far(reference, texts)
    others = np.flatnonzero(best > limit)
    for reference in range(count if len(others) else 0):
        best[others] = np.minimum(best[others], far(reference, others))
    return best


def judge_texts(documents: DataFrame) -> DataFrame:
    """The counts, distances and verdict of each row of ``documents`` (doc_id, lang, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    char_distance and word_distance (null under the minimum length, or without any reference) and kept.
    A null text counts as empty and fails.  Other columns are ignored; repeated rows stay.
    """
    references = language_references(documents)
    # Bins that are common in any language get a column each, and all others share the last.
    union = np.unique(np.concatenate([np.zeros(0, np.int64), *(common for _, common, _ in references.values())]))
    packed = [(kinds, np.searchsorted(union, common), shares) for kinds, common, shares in references.values()]
    sent = documents.sparkSession.sparkContext.broadcast(({lang: i for i, lang in enumerate(references)}, packed, union))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, references, union = sent.value
        column = np.full(BINS, len(union))
        column[union] = np.arange(len(union))

        def word_distances(texts: _Texts, own: np.ndarray, first: int) -> np.ndarray:
            size = texts.sizes[first : first + BLOCK_TEXTS]
            text = np.repeat(np.arange(len(size)), size) * (len(union) + 1)
            bins = texts.bins[texts.at[first] : texts.at[first + len(size)]]
            n = np.bincount(text + column[bins], minlength=len(size) * (len(union) + 1)).reshape(len(size), -1)

            def far(reference: int, some: np.ndarray) -> np.ndarray:
                _, common, shares = references[reference]
                found = n[np.ix_(some, common)]
                found = np.column_stack([found, size[some] - found.sum(axis=1)])
                return distance(found / np.maximum(size[some], 1)[:, None], shares)

            return _nearest(own[first : first + len(size)], len(references), FARTHEST_WORDS, far)

        for batch in batches:
            langs = np.array([number.get(lang, -1) for lang in batch.column("lang").to_pylist()], np.int64)
            for first, data, borders in slices(batch.column("text")):
                texts = _Texts(data, borders)
                own, total = langs[first : first + texts.count], texts.kinds.sum(axis=1)
                shares = texts.kinds / np.maximum(total, 1)[:, None]
                chars = _nearest(own, len(references), FARTHEST_CHARS, lambda r, some, shares=shares: distance(shares[some], references[r][0]))
                common = np.concatenate([word_distances(texts, own, i) for i in range(0, texts.count, BLOCK_TEXTS)])
                chars[(total < LEAST_CHARS) | (chars > 1)] = np.nan
                common[(texts.sizes < LEAST_COUNTED) | (common > 1)] = np.nan
                kept = ~texts.failed & ~(chars > FARTHEST_CHARS) & ~(common > FARTHEST_WORDS)
                far = [pa.array(f, mask=np.isnan(f)) for f in (chars, common)]
                columns = [*map(pa.array, texts.basic_counts()), pa.array(texts.failed), *far, pa.array(kept)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, texts.count), *columns], names)

    kinds = ["n_words bigint", "word_chars bigint", "n_symbols bigint", "n_dup_lines bigint", "n_repeat_words bigint",
             "base_failed boolean", "char_distance double", "word_distance double", "kept boolean"]
    names = ["doc_id", *(k.split()[0] for k in kinds)]
    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(lang as string) lang", "cast(text as string) text")
    return texts.mapInArrow(run, ", ".join(["doc_id bigint", *kinds]))
