"""Byte-pair encoding and decoding by a deterministic automaton over tokens.

The automaton reads token sequences and accepts exactly those that the merge list produces.  It
starts with one state for each byte and an arc between any two.  Merges are then applied in
order.  The gadget for the merge of ``a`` and ``b`` into ``c``

* cuts the arc ``b`` out of state ``a``, since that pair no longer stays apart,
* adds the arc ``c`` to each state that had the path ``a``, ``b``,
* gives the new state ``c`` the arcs that state ``b`` has by then.

A state's arcs are kept as the merge that made it and the arcs cut since, and table entries are filled in
as texts first use them: the full table would have billions.

One path at most spells a string, so each place in a word has one state: the last token of the path that
leads there.  A word is thus read once from left to right, and no step is taken back.  numpy does this for
many words at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from pyspark import SparkFiles
from pyspark.sql import DataFrame

from quadro.llm.pieces import PieceCache
from quadro.llm.tables import small_parts

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: More than any rank or pair of tokens.
FAR = 1 << 62
#: Words to read at once, and table entries to keep.
AT_ONCE = 8_000
ENTRIES = 4_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _order(numbers: np.ndarray) -> np.ndarray:
    """A stable sorting order; numpy has a faster way for short integers."""
    return np.argsort(numbers.astype(np.uint16) if numbers.max(initial=0) < 1 << 16 else numbers, kind="stable")


class _Table:
    """A sorted table from whole numbers to whole numbers."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], FAR), np.append(values[order], FAR)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each key is known, its value)."""
        at = np.searchsorted(self.keys, keys)
        return self.keys[at] == keys, self.values[at]


class _Prefixes:
    """All beginnings of some labels, as a tree whose node has one child for each next byte."""

    def __init__(self, labels: dict[bytes, int]):
        # By length, and then by bytes: the children of a node stand together, in order of their last byte.
        nodes = sorted({label[:k] for label in labels for k in range(len(label) + 1)}, key=lambda p: (len(p), p))
        number = {p: i for i, p in enumerate(nodes)}
        self.token = np.array([labels.get(p, -1) for p in nodes])
        self.first = np.zeros(len(nodes), np.int64)
        self.bits = np.zeros((len(nodes), 4), np.uint64)
        for p in reversed(nodes[1:]):
            parent = number[p[:-1]]
            self.first[parent] = number[p]
            self.bits[parent, p[-1] >> 6] |= np.uint64(1 << (p[-1] & 63))
        self.before = np.cumsum(np.bitwise_count(self.bits), axis=1, dtype=np.int64) - np.bitwise_count(self.bits)

    def step(self, nodes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether there is a child, the child) of each node for a byte."""
        word, bit = data >> 6, np.uint64(1) << (data & 63).astype(np.uint64)
        bits = self.bits[nodes, word]
        return (bits & bit) != 0, self.first[nodes] + self.before[nodes, word] + np.bitwise_count(bits & (bit - np.uint64(1)))


class TokenAutomaton:
    """The automaton of a byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        spell = lambda token: bytes(map(letters.__getitem__, token))
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels = {i: spell(t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"], 1):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self._add_merge(rank, vocab[a], vocab[b], vocab[a + b])
        self.prefixes = _Prefixes({spell(t): i for t, i in vocab.items() if i in self.made or len(t) == 1})
        self.size = max(self.labels) + 1
        self.merges = np.zeros((3, self.size), np.int64)
        for token, merge in self.made.items():
            self.merges[:, token] = merge
        pairs = np.array(list(self.cut), np.int64).reshape(-1, 2)
        self.cuts = _Table(pairs[:, 0] * self.size + pairs[:, 1], np.array(list(self.cut.values()), np.int64))
        self.table, self.new = _Table(np.zeros(0, np.int64), np.zeros(0, np.int64)), []
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.cache = PieceCache(self._encode_many)

    def _add_merge(self, rank: int, a: int, b: int, c: int) -> None:
        """Apply the gadget; where no path ``a``, ``b`` is left, it changes nothing."""
        if self._derive(a, b, rank):
            self.cut[a, b] = rank
            self.made.setdefault(c, (rank, a, b))

    def _derive(self, state: int, token: int, now: int) -> bool:
        """Whether the arc stood before merge ``now``: go back to the arc that it was copied from."""
        while True:
            if self.cut.get((state, token), now) < now:
                return False
            of_state, of_token = self.made.get(state, (0, 0, 0)), self.made.get(token, (0, 0, 0))
            if of_state[0] == of_token[0] == 0:
                return True
            if of_token[0] >= of_state[0]:
                # The arc came with the merge that made the token, after its first half's arc.  The
                # cut of that merge itself came first: "a" is never followed by "aa".
                now, token = of_token[0] + (of_token[1] == of_token[2] == state), of_token[1]
            else:
                now, state = of_state[0], of_state[2]

    def _derive_all(self, arcs: np.ndarray) -> np.ndarray:
        """The same for many finished arcs, each state * size + token."""
        found, at = np.ones(len(arcs), np.int64), np.arange(len(arcs))
        state, token, now = arcs // self.size, arcs % self.size, np.full(len(arcs), FAR)
        rank, left, right = self.merges
        while len(at):
            known, cut = self.cuts.find(state * self.size + token)
            gone = known & (cut < now)
            found[at[gone]] = 0
            more = ~gone & ((rank[state] > 0) | (rank[token] > 0))
            at, state, token = at[more], state[more], token[more]
            by_token = rank[token] >= rank[state]
            same = (left[token] == right[token]) & (left[token] == state)
            now = np.where(by_token, rank[token] + same, rank[state])
            state, token = np.where(by_token, state, right[state]), np.where(by_token, left[token], token)
        return found

    def arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each state has an arc for the token."""
        keys = states * self.size + tokens
        known, there = self.table.find(keys)
        if not known.all():
            new, at = np.unique(keys[~known], return_inverse=True)
            found = self._derive_all(new)
            there[~known] = found[at]
            self.new.append((new, found))
        return there == 1

    def _keep_new(self) -> None:
        """Move the arcs found of late to the table."""
        old = [(self.table.keys[:-1], self.table.values[:-1])] if len(self.table.keys) < ENTRIES else []
        keys, values = (np.concatenate(x) for x in zip(*old, *self.new, strict=True))
        keys, first = np.unique(keys, return_index=True)
        self.table, self.new = _Table(keys, values[first]), []

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens on the paths that spell the words, one word after another, and how many each has."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        lengths = np.array(list(map(len, words)), np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        # A word of n bytes has n + 1 places, so that words share none.
        start = np.append(0, np.cumsum(lengths + 1))
        left = np.append(0, np.cumsum(lengths))[word + 1] - np.arange(len(data))

        # All tokens that the words could have, by the place where they end.
        at, node, size, found = np.arange(len(data)), np.zeros(len(data), np.int64), 0, []
        while len(at):
            there, node = self.prefixes.step(node, data[at + size])
            at, node, size = at[there], node[there], size + 1
            token = self.prefixes.token[node]
            ends = at[token >= 0]
            found.append(np.stack([ends, np.full(len(ends), size), token[token >= 0]]))
            more = left[at] > size
            at, node = at[more], node[more]
        at, size, token = np.concatenate(found, axis=1)
        begin = at + word[at]
        depth = begin + size - start[word[at]]
        order = _order(depth)
        begin, end, token = begin[order], (begin + size)[order], token[order]

        # The state at each place is the last token of the one path to it.
        state, came = np.full(start[-1], -1), np.zeros(start[-1], np.int64)
        state[start[:-1]] = self.size
        borders = np.append(0, np.cumsum(np.bincount(depth)[1:])).tolist()
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            before, by = state[begin[a:b]], token[a:b]
            fits = before == self.size
            inside = np.flatnonzero(~fits)
            fits[inside] = self.arcs(before[inside], by[inside])
            to = end[a:b][fits]
            state[to], came[to] = by[fits], begin[a:b][fits]
        if self.new:
            self._keep_new()

        place, row, path = start[1:] - 1, np.arange(len(words)), []
        while len(row):
            path.append((row, state[place]))
            place = came[place]
            more = state[place] != self.size
            place, row = place[more], row[more]
        row, ids = (np.concatenate(x) for x in zip(*path[::-1], strict=True))
        return ids[_order(row)].astype("<u4"), np.bincount(row, minlength=len(words))

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Encode texts without special tokens."""
        found = []
        for i in range(0, len(texts), AT_ONCE):
            rows = list(map(WORD.findall, texts[i : i + AT_ONCE]))
            words = list(map(str.encode, chain.from_iterable(rows)))
            ids, counts = self.encode_words(words) if words else (np.zeros(0, "<u4"), np.zeros(0, np.int64))
            borders = np.append(0, 4 * np.cumsum(counts))[np.append(0, np.cumsum(list(map(len, rows))))].tolist()
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)]
        return found

    def _encode_many(self, texts: list[str]) -> list[bytes]:
        joined = "\n".join(texts)
        if not any(t in joined for t in self.special):
            return self._encode_plain(texts)
        # With a group in the pattern, every other part is a special token.
        rows = list(map(self.split_special.split, texts))
        ids = iter(self._encode_plain([part for row in rows for part in row[::2]]))
        special = {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        return [b"".join([special[part] if i % 2 else next(ids) for i, part in enumerate(row)]) for row in rows]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        return self.cache.encode(texts)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs, joined; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _automaton(name: str) -> TokenAutomaton:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return TokenAutomaton(f.read())


def _shipped(documents: DataFrame, vocabulary: str) -> str:
    """Send the vocabulary file to all executors; returns its name there."""
    documents.sparkSession.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text of ``documents`` (doc_id, text).

    ``vocabulary`` is the path of a byte-level BPE JSON file.  Returns for each row doc_id,
    n_tokens, token_ids (little-endian unsigned 32-bit integers) and decoded.  A null text counts
    as empty: no tokens and the empty string.  The strings of special tokens are encoded as
    those tokens.  Other columns are ignored; equal texts get equal results.
    """
    name = _shipped(documents, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(name)
        for part in small_parts(batches, 512):
            ids = automaton.encode([t.as_py() or "" for t in part.column("text")])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(list(map(automaton.decode, ids)), pa.string())],
                ["doc_id", "n_tokens", "token_ids", "decoded"],
            )
        # The worker lives on, and its next task may be of another kind.
        automaton.cache.clear()

    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return texts.mapInArrow(run, "doc_id bigint, n_tokens bigint, token_ids binary, decoded string")
