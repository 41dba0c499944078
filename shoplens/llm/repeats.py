"""Finding passages that occur more than once in a corpus, without comparing all of it.

A passage is a window of a fixed number of units, bytes or words. Most of a
corpus occurs once, so windows are not listed. Instead each window names an
anchor: the run of units inside it with the smallest hash. Neighbouring
windows mostly share their anchor, and equal windows always have the same
one at the same place. Only windows whose anchor occurs again can be
repeated; their texts are sent to the first document that holds the anchor,
its head, and compared there. What equals no text of the head is few, and is
settled by hashes of whole windows.

Both kinds of removal here use these steps and differ in how texts are
compared with their head.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import (
    prefix_hashes,
    run_hashes,
    sequence_hashes,
    text_bytes,
    text_slices,
    window_anchors,
    word_hashes,
)
from shoplens.llm.tables import stored

# Documents with one anchor that a single group compares. Groups of more are
# split; each part gets the head's text.
GROUP_DOCUMENTS = 1024

# Parts that the places of one frequent window are dealt to; one bit of a long each.
WINDOW_PARTS = 64

# Bytes of text a task compares at once.
SHARD_BYTES = 2 << 20

PIECE = pa.schema(
    [("head", pa.int64()), ("parts", pa.int32()), ("part", pa.int32()), ("id", pa.int64()), ("first", pa.int64()), ("text", pa.binary())]
)
FOUND_SCHEMA = "id long, first long, last long, window_hash long, anchor_hash long"


@dataclass(frozen=True)
class Passage:
    """What counts as a repeated passage: ``window`` words or bytes, anchored by runs of ``gram``."""

    window: int
    gram: int
    words: bool


class Reading:
    """Some texts end to end as units, with their anchors.

    ``at`` has the first unit of each text. Anchor ``k`` is at unit
    ``anchor[k]`` of text ``text[k]`` and serves the windows that start at
    ``first[k]`` to ``last[k]``.
    """

    def __init__(self, texts: pa.Array, passage: Passage):
        self.raw, self.byte_at = text_bytes(texts)
        if passage.words:
            self.units, self.start, self.end, self.at = word_hashes(texts)
            self.grams = sequence_hashes(self.units, passage.gram)
        else:
            self.prefix = prefix_hashes(self.raw)
            self.start, self.at = np.arange(len(self.raw)), self.byte_at
            self.end = self.start + 1
            self.grams = run_hashes(self.prefix, passage.gram)
        count = max(0, len(self.start) - passage.window + 1)
        # Windows that would run over the end of a text do not exist.
        over = np.zeros(count + 1, np.int64)
        np.add.at(over, np.clip(self.at[1:-1] - passage.window + 1, 0, count), 1)
        np.add.at(over, np.clip(self.at[1:-1], 0, count), -1)
        starts = np.flatnonzero(np.cumsum(over[:-1]) == 0)
        anchors = window_anchors(self.grams, passage.window - passage.gram + 1)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(starts) > 1) | (np.diff(anchors) != 0)
        begin = np.flatnonzero(new)
        self.anchor = anchors[begin]
        self.first = starts[begin]
        self.last = starts[np.append(begin[1:], len(starts))[: len(begin)] - 1]
        self.text = np.searchsorted(self.at, self.first, "right") - 1
        self.hash = self.grams[self.anchor]


def merged_ranges(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of the same id that overlap or touch."""
    order = np.lexsort((first, ids))
    ids, first, last = ids[order], first[order], last[order]
    if not len(ids):
        return ids, first, last
    step = int(last.max()) + 2
    nth = np.concatenate([[0], np.cumsum(np.diff(ids) != 0)])
    reach = np.maximum.accumulate(last + nth * step)
    new = np.ones(len(ids), bool)
    new[1:] = first[1:] + nth[1:] * step > reach[:-1] + 1
    new[1:] |= np.diff(nth) > 0
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(ids)) - 1
    return ids[begin], first[begin], reach[end] - nth[end] * step


def _anchor_rows(passage: Passage) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = Reading(batch["text"][part], passage)
                if not len(found.anchor):
                    continue
                ids = batch["id"][part].to_numpy()[found.text]
                base = np.searchsorted(found.text, found.text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array((np.arange(len(ids)) - base).astype(np.int32)), pa.array(found.hash.view(np.int64))],
                    ["id", "nth", "hash"],
                )

    return rows


def _segments(passage: Passage) -> Callable:
    """Cut the texts around repeated anchors and address each piece to its head's group."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = Reading(batch["text"][part], passage)
                ids = batch["id"][part].to_numpy()
                marks = batch["marks"][part]
                counts = marks.value_lengths().to_numpy()
                nth, head, parts = (marks.flatten().field(i).to_numpy() for i in range(3))
                at = np.searchsorted(found.text, np.repeat(np.arange(len(ids)), counts)) + nth
                order = np.argsort(at, kind="stable")
                at, head, parts = at[order], head[order], parts[order]
                new = np.ones(len(at), bool)
                new[1:] = (
                    (np.diff(at) > 1) | (np.diff(head) != 0) | (np.diff(parts) != 0) | (np.diff(found.text[at]) != 0)
                )
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(at))[: len(begin)] - 1
                first, past = found.first[at[begin]], found.last[at[end]] + passage.window
                text = found.text[at[begin]]
                raw = found.raw.tobytes()
                rows: list[tuple] = []
                for h, n, i, s, a, b in zip(
                    head[begin].tolist(),
                    parts[begin].tolist(),
                    ids[text].tolist(),
                    (first - found.at[text]).tolist(),
                    found.start[first].tolist(),
                    found.end[past - 1].tolist(),
                    strict=True,
                ):
                    rows.extend((h, n, k, i, s, raw[a:b]) for k in (range(n) if h == i else (i % n,)))
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE.types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, schema=PIECE)

    return cut


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows ``((head, parts, part), id, first, text)`` of whole groups, about ``SHARD_BYTES`` at a time.

    A larger group comes in several lists, each of which begins with the
    head's own rows.
    """
    rows = (
        ((row[0], row[1], row[2]), *row[3:])
        for batch in batches
        for row in zip(*(batch[c].to_pylist() for c in ("head", "parts", "part", "id", "first", "text")), strict=True)
    )
    held: list[tuple] = []
    size = 0
    for key, group in itertools.groupby(rows, key=lambda r: r[0]):
        own: list[tuple] = []
        for row in group:
            if size > SHARD_BYTES and row[1] != key[0]:
                yield held
                held, size = list(own), sum(len(r[3]) for r in own)
            if row[1] == key[0]:
                own.append(row)
            held.append(row)
            size += len(row[3])
    if held:
        yield held


def repeated_windows(
    docs: DataFrame,
    passage: Passage,
    compare: Callable[[list[tuple]], Iterator[pa.RecordBatch]],
    across_only: bool,
) -> DataFrame:
    """Starts of the windows that ``compare`` or the whole-window hashes find repeated.

    ``docs`` has ``id`` and ``text``. With ``across_only`` a window counts
    only where a document with a smaller id has it too; otherwise wherever
    it starts a second time. Returns ranges of starts: ``id``, ``first``,
    ``last``; ranges of a document may overlap.
    """
    docs = docs.where("id IS NOT NULL")
    anchors = docs.mapInArrow(_anchor_rows(passage), "id long, nth int, hash long")
    heads = anchors.groupBy("hash").agg(F.min("id").alias("head"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    heads = heads.where("last > head" if across_only else "n > 1").select(
        "hash", "head", F.ceil(F.col("n") / GROUP_DOCUMENTS).cast("int").alias("parts")
    )
    marks = stored(
        anchors.join(stored(heads, "repeat-heads"), "hash")
        .groupBy("id")
        .agg(F.collect_list(F.struct("nth", "head", "parts")).alias("marks")),
        "repeat-marks",
    )
    pieces = (
        docs.join(marks.hint("merge"), "id")
        .select("id", "text", "marks")
        .mapInArrow(_segments(passage), "head long, parts int, part int, id long, first long, text binary")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            yield from compare(shard)

    key = ["head", "parts", "part"]
    found = stored(
        pieces.repartition(*key)
        .sortWithinPartitions(*key, F.col("id") != F.col("head"), "id", "first")
        .mapInArrow(compared, FOUND_SCHEMA),
        "repeat-found",
    )
    rest = found.where("window_hash IS NOT NULL").withColumn(
        "part", F.pmod(F.xxhash64("id", "first"), F.lit(WINDOW_PARTS)).cast("int")
    )
    window = ["window_hash", "anchor_hash"]
    # A head is compared in several parts, so one place can be listed more than once: places count, not rows.
    again = rest.groupBy(*window).agg(
        F.min("id").alias("smallest"), F.max("id").alias("largest"), F.min("first").alias("low"), F.max("first").alias("high"),
        F.expr("bit_or(shiftleft(1L, part))").alias("parts"),
    )
    again = again.where("largest > smallest" if across_only else "largest > smallest OR high > low")
    # One row for each part that a window has, so that no task joins all places of a frequent one.
    used = F.filter(F.sequence(F.lit(0), F.lit(WINDOW_PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
    again = again.select(*window, "smallest", F.explode(used).alias("part"))
    late = rest.join(again, [*window, "part"])
    if across_only:
        late = late.where("id > smallest")
    return found.where("window_hash IS NULL").select("id", "first", "last").unionByName(late.select("id", "first", "last"))


def found_batch(
    ids: np.ndarray, first: np.ndarray, last: np.ndarray, rest: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Rows of ``FOUND_SCHEMA``: repeated ranges, and windows still to be settled (id, start, two hashes)."""
    names = ["id", "first", "last", "window_hash", "anchor_hash"]
    ids, first, last = merged_ranges(ids, first, last)
    none = pa.nulls(len(ids), pa.int64())
    if len(ids):
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(first), pa.array(last), none, none], names)
    if len(rest[0]):
        id_, start, window, anchor = rest
        yield pa.RecordBatch.from_arrays(
            [pa.array(id_), pa.array(start), pa.array(start), pa.array(window.view(np.int64)), pa.array(anchor.view(np.int64))],
            names,
        )


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each document's ``id`` and ``text`` with its list of ranges (NULL if it has none)."""
    listed = ranges.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return docs.join(listed.hint("merge"), "id", "left").select("id", "text", "ranges")


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents as ``id`` and ``text``."""
    text: Column = F.col(text_col).alias("text")
    return docs.select(F.col(id_col).cast("long").alias("id"), text)
