"""Near duplicates: documents whose sets of word n-grams overlap almost entirely."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.hashing import BASE, mixed, sequence_hashes, text_slices, word_hashes
from shoplens.llm.tables import DOCUMENTS, ROW_ID, stored, with_row_ids
from shoplens.operators.graph import connected_components
from shoplens.sources.tables import read_table

# Most documents on either side of one matrix product, and columns multiplied at once.
BLOCK_ROWS = 1024
BLOCK_COLUMNS = 4096
# A document meets similar ones under several heads, each of which needs a
# copy of its shingles. The heads are dealt out in this many turns, so the
# disks hold only a part of the copies at a time.
TURNS = 4

SKETCH_SCHEMA = "id long, n_shingles long, set_key binary, signatures array<long>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted hashes.

    Case of A-Z is ignored. A text of fewer words has one shingle, its whole
    word sequence; one without words has none.
    """
    for rows in text_slices(texts):
        words, _, _, at = word_hashes(texts[rows], lower=True)
        runs = sequence_hashes(words, size)
        for first, past in zip(at[:-1], at[1:], strict=True):
            if past - first >= size:
                yield np.unique(runs[first : past - size + 1])
            elif past > first:
                # The length keeps a short text apart from longer texts' shingles.
                yield mixed(sequence_hashes(words[first:past], past - first) + np.uint64(past - first))
            else:
                yield np.zeros(0, np.uint64)


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each class, so that similar sets lie in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array([*starts, starts[-1] * 100 // percent + 1])


def part_counts(percent: int, classes: np.ndarray) -> list[tuple[int, int]]:
    """For each size class, the number of parts to sign and how many of them may be empty.

    Similar sets of at most ``n`` members differ in at most
    ``d = 2n (100 - percent) / (100 + percent)`` of them. Dealt by hash into
    ``d + 1 + e`` parts, they agree entirely in ``e + 1`` parts, so in one
    that has members if one of the sets leaves at most ``e`` parts empty.
    ``e`` is twice what the smallest sets that sign for the class leave empty on average.
    """
    out = []
    for level in range(len(classes) - 1):
        differ = 2 * (int(classes[level + 1]) - 1) * (100 - percent) // (100 + percent)
        least, empty = int(classes[max(0, level - 1)]), 0
        for _ in range(4 if differ else 0):
            parts = differ + 1 + empty
            empty = math.ceil(2 * parts * math.exp(-least / parts))
        out.append((differ + 1 + empty, empty))
    return out


def signatures(shingles: np.ndarray, classes: np.ndarray, parts_of: list[tuple[int, int]]) -> np.ndarray:
    """Hashes of a set's parts, of which any two similar sets share one (see ``part_counts``).

    Each set is signed for its own size class and the next larger one. Empty
    parts, in which unlike sets agree as well, are signed only by a set that
    has more of them than its class allows for.
    """
    out = []
    own = int(np.searchsorted(classes, len(shingles), "right")) - 1
    spread = mixed(shingles)
    for level in (own, own + 1):
        parts, allowed = parts_of[level]
        part = ((shingles >> np.uint64(24)) % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, spread)
        signed = mixed(sums + mixed(np.arange(parts, dtype=np.uint64) + np.uint64(level << 40)))
        full = np.bincount(part, minlength=parts) > 0
        out.append(signed if parts - full.sum() > allowed else signed[full])
    return np.concatenate(out).view(np.int64)


def _sketches(docs: DataFrame, size: int, percent: int, signed: bool) -> DataFrame:
    """Each document's set size and set hash, with the set's signatures if ``signed``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            classes = size_classes(percent, max(map(len, sets), default=1) * 2)
            parts_of = part_counts(percent, classes)
            keys = [np.array([len(s), mixed(s).sum(), mixed(s + BASE).sum()], np.uint64).tobytes() for s in sets]
            none = np.zeros(0, np.int64)
            found = [signatures(s, classes, parts_of) if signed and len(s) else none for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(offsets, np.concatenate([none, *found])),
                ],
                ["id", "n_shingles", "set_key", "signatures"],
            )

    return docs.mapInArrow(sketch, SKETCH_SCHEMA)


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of each pair of sets: the product of two incidence matrices.

    Columns are shingles that occur on both sides. They are multiplied in
    blocks, so memory depends on the number of sets only.
    """
    total = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    row_a = np.repeat(np.arange(len(left)), [len(s) for s in left])
    row_b = np.repeat(np.arange(len(right)), [len(s) for s in right])
    columns = np.intersect1d(a, b)
    column_a, column_b = np.searchsorted(columns, a), np.searchsorted(columns, b)
    for rows, column, values in ((row_a, column_a, a), (row_b, column_b, b)):
        column[column == len(columns)] = 0
        if len(columns):
            column[columns[column] != values] = -1
        order = np.argsort(column, kind="stable")
        rows[:], column[:] = rows[order], column[order]
    for first in range(0, len(columns), BLOCK_COLUMNS):
        width = min(BLOCK_COLUMNS, len(columns) - first)
        blocks = []
        for rows, column, count in ((row_a, column_a, len(left)), (row_b, column_b, len(right))):
            lo, hi = np.searchsorted(column, [first, first + width])
            block = np.zeros((count, width), np.float32)
            block[rows[lo:hi], column[lo:hi] - first] = 1
            blocks.append(block)
        total += blocks[0] @ blocks[1].T
    return total


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect what a symmetric link matrix connects, one per row at most."""
    open_rows = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not open_rows[root]:
            continue
        open_rows[root] = False
        queue = [root]
        while queue:
            found = np.flatnonzero(linked[queue.pop()] & open_rows)
            open_rows[found] = False
            queue.extend(found.tolist())
            yield from ((root, int(i)) for i in found)


def _links(percent: int):
    """Link each group's documents whose similarity reaches ``percent``; groups arrive row after row."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[c].to_pylist() for c in ("head", "one", "two", "block", "id", "shingles")), strict=True)
        )
        src, dst = [], []
        for (_, one, two), members in itertools.groupby(rows, key=lambda r: r[:3]):
            found = [(r[4], np.frombuffer(r[5], np.uint64), r[3]) for r in members]
            if len(found) < 2:
                continue
            ids, sets = [f[0] for f in found], [f[1] for f in found]
            sizes = np.array([len(s) for s in sets])
            block = np.array([f[2] for f in found])
            # Similar sizes are next to each other; sets too small for a row's
            # size bound are never multiplied with it.
            linked = np.zeros((len(ids), len(ids)), bool)
            a, b = np.flatnonzero(block == one), np.flatnonzero(block == two)
            a = a[np.argsort(sizes[a], kind="stable")]
            b = b[np.argsort(sizes[b], kind="stable")]
            for first in range(0, len(a), 128):
                some = a[first : first + 128]
                near = b[
                    (100 * sizes[b] >= percent * sizes[some[0]]) & (percent * sizes[b] <= 100 * sizes[some[-1]])
                ]
                if not len(near):
                    continue
                shared = overlap_counts([sets[i] for i in some], [sets[i] for i in near]).astype(np.int64)
                union = sizes[some][:, None] + sizes[near][None, :] - shared
                linked[np.ix_(some, near)] |= 100 * shared >= percent * union
            linked |= linked.T
            for i, j in _forest(linked):
                src.append(ids[i])
                dst.append(ids[j])
            if len(src) > 10_000:
                yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})
                src, dst = [], []
        if src:
            yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})

    return link


def _in_turn(turn: Column):
    return lambda place: F.pmod(F.xxhash64(place["head"]), F.lit(TURNS)) == turn


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents connected by links of at least ``percent`` Jaccard similarity.

    1. Documents with the same shingle set become one row.
    2. Signatures bring similar documents together (see ``signatures``; none
       is missed). All documents that share a signature are listed with the
       smallest id among them, the head, so no pairs are written out.
    3. The shingle sets listed with a head are multiplied as sparse matrices
       in blocks of ``BLOCK_ROWS`` documents, which counts every overlap.
       Pairs outside the size bound are skipped, the others compared exactly.
       A task returns only edges that connect what it found linked.
    4. Connected components of those edges are the groups.

    The cost of step 3 grows with the square of the number of *different*
    texts that are similar to each other, as in any exact join; copies do not
    count. A NULL text, and one without words, has an empty set and is linked
    with nothing. Rows with the same id must have the same text. Other columns are ignored.
    Returns ``<id_col>``, ``n_shingles`` and ``component_id``, the smallest id
    of the document's group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Reading the texts twice is cheaper than keeping every copy's signatures.
    sketches = stored(_sketches(texts, shingle_words, percent, signed=False).drop("signatures"), "ngram-sets")
    classes = stored(
        _sketches(texts, shingle_words, percent, signed=True)
        .where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("id").alias("first_id"), F.any_value("signatures").alias("signatures")),
        "ngram-classes",
    )
    # One exchange by signature serves both the grouping and the way back.
    signed = classes.select(F.col("first_id").alias("id"), F.explode("signatures").alias("signature")).repartition("signature")
    heads = signed.groupBy("signature").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("last > head")
    listed = stored(signed.join(heads.drop("last"), "signature").select("head", "id").distinct(), "ngram-candidates")

    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    dealt = (
        listed.join(listed.groupBy("head").agg(F.count(F.lit(1)).alias("members")), "head")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("head", "block", "blocks")).alias("places"))
    )

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"], shingle_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["places"], sets], ["id", "places", "shingles"])

    # The lists grow with the documents, so they are never broadcast to them.
    place = "array<struct<head:long,block:long,blocks:long>>"
    sets = texts.join(dealt.hint("merge"), "id").select("id", "places", "text").mapInArrow(with_sets, f"id long, places {place}, shingles binary")
    sets = stored(sets, "ngram-members")
    key = ["head", "one", "two"]
    links = []
    for turn in map(F.lit, range(TURNS)):
        places = F.filter("places", _in_turn(turn))
        members = (
            sets.select("id", F.explode(places).alias("place"), "shingles")
            .select("id", "place.*", "shingles", F.explode(F.sequence(F.lit(0).cast("long"), F.col("place.blocks") - 1)).alias("other"))
            .select("head", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "shingles")
        )
        found = members.repartition(*key).sortWithinPartitions(*key).mapInArrow(_links(percent), "src long, dst long")
        links.append(stored(found, "ngram-links"))
    edges = reduce(DataFrame.union, links)
    groups = connected_components(edges)
    named = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("label", "first_id").alias("component_id")
    )
    return sketches.join(named, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def dissimilar_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    rows = with_row_ids(docs)
    kept = near_duplicates(rows, ROW_ID).where(F.col(ROW_ID) == F.col("component_id")).select(ROW_ID)
    return rows.join(kept, ROW_ID, "left_semi").drop(ROW_ID)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90% similarity of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, DOCUMENTS), shingle_words=3, percent=90)
