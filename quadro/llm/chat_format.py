"""Chat formatting: each conversation as one training text, with the spans that the loss covers.

A turn becomes ``<s>role``, a line feed, its text and ``</s>``.  Control strings inside roles and texts
get a backslash after their first character, so that no reader takes them for a turn's marks, and lose
it again when the text is read back.

Texts are assembled by column: numpy works out how long each segment is, where it starts, and where
each of its bytes goes, and marks, roles and texts are copied to their places in one Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import HOT_SHARE
from quadro.llm.words import SLICE_BYTES, slices

#: A conversation with more turns than this may be spread over tasks, and a row holds the turns that begin
#: in so many bytes.
LONG_TURNS = 10_000
ROW_BYTES = 16 << 20
#: Characters of a text that may decide which task gets a turn of a long conversation.
PREFIX = 64


@dataclass(frozen=True)
class Template:
    """A turn's marks, other control strings that texts may hold, and the role whose texts are learned.

    Control strings have two characters or more, and none begins inside another.
    """

    start: str = "<s>"
    end: str = "</s>"
    others: tuple[str, ...] = ("[INST]", "[/INST]")
    learned: str = "assistant"

    def _controls(self) -> Iterator[tuple[str, str]]:
        """(first character, pattern of the rest) of the control strings."""
        controls = (self.start, self.end, *self.others)
        for first in sorted({c[0] for c in controls}):
            yield re.escape(first), "|".join(re.escape(c[1:]) for c in controls if c[0] == first)

    def escape(self, texts: pa.Array) -> pa.Array:
        for first, rest in self._controls():
            texts = pc.replace_substring_regex(texts, rf"({first})(\\*)({rest})", r"\1\\\2\3")
        return texts

    def unescape(self, text: str) -> str:
        for first, rest in self._controls():
            text = re.sub(rf"({first})\\(\\*)({rest})", r"\1\2\3", text)
        return text

    def escape_role(self, roles: pa.Array) -> pa.Array:
        """A role ends at the first line feed, so its own ones are spelled out."""
        return self.escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))

    def turns(self, text: str) -> Iterator[tuple[str, str]]:
        """The role and text of each turn of a formatted text."""
        for turn in text.split(self.end)[:-1]:
            role, said = turn.removeprefix(self.start).split("\n", 1)
            yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role)), self.unescape(said)


def _copy(out: np.ndarray, places: np.ndarray, texts: pa.Array) -> None:
    """Copy the bytes of each text to its place in ``out``."""
    for first, data, at in slices(texts):
        to = places[first : first + len(at) - 1]
        if len(to) == 1:
            out[to[0] : to[0] + len(data)] = data
        else:
            out[np.arange(len(data)) + np.repeat(to - at[:-1], np.diff(at))] = data


def _before(lengths: np.ndarray) -> np.ndarray:
    """Where each segment starts, and where the last one ends."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def assemble(roles: pa.Array, texts: pa.Array, starts: np.ndarray, template: Template) -> tuple[pa.Array, pa.Array]:
    """(formatted text, learned spans in characters) of each run of turns; runs begin at ``starts``."""
    learned = pc.equal(roles, template.learned).to_numpy(zero_copy_only=False)
    roles, texts = template.escape_role(roles), template.escape(texts)
    marks = (template.start, "\n", template.end)

    def lengths(measure: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Of the five segments of each turn: mark, role, line feed, text, mark."""
        turns = np.empty((len(roles), 5), np.int64)
        turns[:, ::2] = measure(pa.array(marks)).to_numpy()
        turns[:, 1], turns[:, 3] = measure(roles).to_numpy(), measure(texts).to_numpy()
        return turns

    at = _before(lengths(pc.binary_length).ravel())
    segments = at[:-1].reshape(-1, 5)
    buffer = pa.allocate_buffer(int(at[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for i, mark in enumerate(marks):
        data = np.frombuffer(mark.encode(), np.uint8)
        out[segments[:, 2 * i, None] + np.arange(len(data))] = data
    _copy(out, segments[:, 1], roles)
    _copy(out, segments[:, 3], texts)
    rows = np.append(segments[starts, 0], at[-1]).astype(np.int32)
    formatted = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(rows), buffer])

    chars = lengths(pc.utf8_length)
    places = _before(chars.ravel())[:-1].reshape(-1, 5)
    run = np.searchsorted(starts, np.arange(len(roles)), "right") - 1
    begin = (places[:, 3] - places[starts, 0][run])[learned]
    spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(begin + chars[learned, 3])], ["start", "end"])
    counts = _before(np.bincount(run[learned], minlength=len(starts))).astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(counts), spans)


def format_conversations(conversations: DataFrame, template: Template = Template(), row_bytes: int = ROW_BYTES) -> DataFrame:
    """One row for each conversation of ``conversations`` (conv_id, turn, role, text), whatever its length.

    Returns conv_id, place, whole, n_turns, text and loss: the spans of learned texts, in characters of ``text``.
    Turns stand in order of turn, role and text, nulls first.  A null role or text counts as empty, and the
    rows without a conv_id are one conversation; repeated rows are repeated turns.  Other columns are ignored.

    A conversation of more than ``row_bytes`` or ``LONG_TURNS`` may take several rows, cut between turns:
    ``whole`` is false for them, and they stand in order of ``place``.
    """
    rows = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    # At most HOT_SHARE conversations are longer than this.
    limit = max(LONG_TURNS, rows.count() // HOT_SHARE)
    long = rows.groupBy(F.col("conv_id").alias("id")).agg(F.count("*").alias("turns")).where(F.col("turns") > limit)
    rows = rows.join(F.broadcast(long), F.col("conv_id").eqNullSafe(F.col("id")), "left").withColumn("long", F.col("turns").isNotNull())
    spread = [F.when(F.col("long"), c) for c in (F.col("turn"), F.col("role"), F.left("text", F.lit(PREFIX)))]
    rows = rows.repartitionByRange("conv_id", *spread).sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, goes_on = TaskContext.get().partitionId() << 32, None, False
        for batch in chain(batches, [None]):
            turns = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
            if not turns:
                continue
            ids, none = turns.column("conv_id").fill_null(0).to_numpy(), turns.column("conv_id").is_null().to_numpy(zero_copy_only=False)
            new = np.append(True, (ids[1:] != ids[:-1]) | (none[1:] != none[:-1]))
            size = _before(pc.binary_length(turns.column("text")).to_numpy())
            filled = (size[:-1] - size[np.flatnonzero(new)][np.cumsum(new) - 1]) // row_bytes
            starts = np.flatnonzero(new | np.append(True, filled[1:] != filled[:-1]))
            ends = np.append(starts[1:], len(turns))
            begins = new[starts]
            begins[0] = not goes_on
            whole = begins & np.append(new[starts[1:]], True) & ~turns.column("long").to_numpy(zero_copy_only=False)[starts]
            # The last row may go on in the next batch.
            done = len(starts) - (batch is not None)
            a = 0
            while a < done:
                b = max(a + 1, int(np.searchsorted(size[ends[:done]], size[starts[a]] + SLICE_BYTES, "right")))
                part = turns.slice(starts[a], ends[b - 1] - starts[a])
                text, loss = assemble(part.column("role"), part.column("text"), starts[a:b] - starts[a], template)
                yield pa.RecordBatch.from_arrays(
                    [turns.column("conv_id").take(pa.array(starts[a:b])), pa.array(np.arange(place + a, place + b)), pa.array(whole[a:b]),
                     pa.array(ends[a:b] - starts[a:b]), text, loss],
                    ["conv_id", "place", "whole", "n_turns", "text", "loss"],
                )
                a = b
            place += done
            if batch is not None:
                held, goes_on = turns.slice(starts[-1]), not begins[-1]

    return rows.mapInArrow(run, "conv_id bigint, place bigint, whole boolean, n_turns bigint, text string, loss array<struct<start bigint, end bigint>>")


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What the rows of ``format_conversations`` say, read back: one row for each conversation.

    n_turns; turns_sha256 of each turn's role and text, with a line feed after each; loss_chars and
    loss_sha256 of the text under the loss spans; formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        last, found = None, []
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                if last is None or last[0] != row["conv_id"]:
                    if last:
                        found.append(last)
                    last = [row["conv_id"], 0, sha256(), 0, sha256(), 0]
                text = row["text"]
                for role, said in template.turns(text):
                    last[1] += 1
                    last[2].update(f"{role}\n{said}\n".encode())
                for span in row["loss"]:
                    learned = template.unescape(text[span["start"] : span["end"]])
                    last[3] += len(learned)
                    last[4].update(learned.encode())
                last[5] += len(text)
            if found:
                yield _digest_rows(found, names)
                found = []
        if last:
            yield _digest_rows([last], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    rows = formatted.select("conv_id", "place", "text", "loss")
    # Only conversations that take several rows move.
    parted = rows.where(~formatted["whole"]).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.where(formatted["whole"]).mapInArrow(run, schema).unionByName(parted.mapInArrow(run, schema))


def _digest_rows(rows: list[list], names: list[str]) -> pa.RecordBatch:
    columns = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*rows, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if "sha256" in n else pa.int64()) for n, c in zip(names, columns, strict=True)], names)
