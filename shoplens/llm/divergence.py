"""How far the sources of a corpus differ in their words, and which words set each source apart."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import DOCUMENTS, stored
from shoplens.sources.tables import read_table

# Letters and every character beyond ASCII, as UTF-8 bytes with A-Z lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")

# Entries a task counts before it hands them on.
HELD_ENTRIES = 400_000
# Terms of one column range of the count matrix, which one task traverses.
BLOCK_TERMS = 16_384
# Quadrants of this level (64 x 64 cells) are traversed together, this many at once.
SEED_LEVEL = 6
SEEDS_AT_ONCE = 8

GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each (lang, source) group, and the number of its documents there.

    A row with an empty term stands for the group itself, so a group without terms has one too.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                found = Counter(map(itemgetter(0), TERM.finditer(text.as_py().lower())))
                occurrences, documents = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter({b"": 0})))
                held -= len(documents)
                occurrences.update(found)
                documents.update(found.keys())
                held += len(documents)
                if held > HELD_ENTRIES:
                    yield from rows(groups)
                    groups, held = {}, 0
        yield from rows(groups)

    def rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in groups.items():
            size = len(documents)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [lang] * size,
                    "source": [source] * size,
                    "term": pa.array(documents.keys(), pa.binary()).cast(pa.string()),
                    "n": pa.array([occurrences[term] for term in documents], pa.int64()),
                    "docs": pa.array(documents.values(), pa.int64()),
                }
            )

    texts = docs.select(
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    )
    counted = texts.mapInArrow(tally, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def scaled_share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, in steps that stay within 64 bits."""
    whole = total + 2 * terms
    share, rest = np.divmod(count + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


class CountTree:
    """A quadtree (K-squared tree) over the non-zero cells of a matrix of groups by terms.

    At level ``k`` a quadrant covers ``2**k`` groups and as many terms. Only
    quadrants with a non-zero cell are listed, so one that is missing is all zero.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]):
        self.shape = shape
        self.height = max(SEED_LEVEL, *(int(n).bit_length() for n in shape))
        self.levels = [np.unique(self.code(rows >> k, columns >> k)) for k in range(self.height + 1)]

    @staticmethod
    def code(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return (row.astype(np.int64) << 32) | column

    def find(self, level: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each quadrant in its level's list, and whether it is there."""
        listed, code = self.levels[level], self.code(row, column)
        at = np.minimum(np.searchsorted(listed, code), max(0, len(listed) - 1))
        return at, listed[at] == code if len(listed) else np.zeros(len(code), bool)

    def split(self, level: int, pairs: np.ndarray) -> np.ndarray:
        """Quadrant pairs one level below ``pairs``, whose rows are (first group, second group, term)."""
        halves = np.stack(np.meshgrid([0, 1], [0, 1], [0, 1], indexing="ij"), axis=-1).reshape(-1, 3)
        below = (pairs[:, None, :] * 2 + halves).reshape(-1, 3)
        first, second, term = (below << (level - 1)).T
        return below[(below[:, 0] <= below[:, 1]) & (second < self.shape[0]) & (first < self.shape[0]) & (term < self.shape[1])]


def pair_differences(tree: CountTree, shares: np.ndarray, zero_shares: np.ndarray) -> np.ndarray:
    """Sum of ``difference`` over all terms for every two groups, the first before the second.

    ``shares`` belongs to the tree's cells in order, ``zero_shares`` to a
    count of zero in each group. Both groups' quadrants are followed down
    together. Where both are all zero, every term costs the same, so only
    their width is noted. Single cells are compared one by one.
    """
    groups, terms = tree.shape
    total = np.zeros((groups, groups), np.int64)
    both_zero = np.zeros((groups, groups), np.int64)

    def follow(level: int, pairs: np.ndarray) -> np.ndarray:
        """Note the all-zero pairs of a level and return the others."""
        first, second, term = pairs.T
        empty = ~(tree.find(level, first, term)[1] | tree.find(level, second, term)[1])
        widths = np.minimum(terms, (term[empty] + 1) << level) - (term[empty] << level)
        side = -(-groups >> level) if level else groups
        noted = np.zeros((side, side), np.int64)
        np.add.at(noted, (first[empty], second[empty]), widths)
        place = np.arange(groups) >> level
        both_zero[:] += noted[np.ix_(place, place)]
        return pairs[~empty]

    pairs = np.zeros((1, 3), np.int64)
    for level in range(tree.height, SEED_LEVEL, -1):
        pairs = tree.split(level, follow(level, pairs))
    for first in range(0, len(pairs), SEEDS_AT_ONCE):
        near = pairs[first : first + SEEDS_AT_ONCE]
        for level in range(SEED_LEVEL, 0, -1):
            near = tree.split(level, follow(level, near))
        one, two, term = follow(0, near).T
        if len(one):
            sides = []
            for group in (one, two):
                at, there = tree.find(0, group, term)
                sides.append(np.where(there, shares[at], zero_shares[group]))
            np.add.at(total, (one, two), difference(*sides))
    return total + both_zero * difference(zero_shares[:, None], zero_shares[None, :])


def _compare_block(top: int):
    """Partial sums of all group pairs of one language over one range of terms, and each group's ``top`` terms there."""

    def compare(rows: pa.Table) -> pa.Table:
        heads = rows.filter(rows["term"].is_null()).sort_by("source")
        cells = rows.filter(rows["term"].is_valid())
        sources, lang = heads["source"].to_pylist(), heads["lang"][0].as_py()
        totals, terms = heads["n"].to_numpy(), heads["terms"][0].as_py()
        out = {"source": [], "part": [], "item": [], "value": []}

        def add(source: list, part: str, item: list, value: np.ndarray) -> None:
            out["source"] += source
            out["part"] += [part] * len(source)
            out["item"] += item
            out["value"] += value.tolist()

        names, column = np.unique(np.array([t.encode() for t in cells["term"].to_pylist()], object), return_inverse=True)
        row = np.searchsorted(np.array(sources, object), np.array(cells["source"].to_pylist(), object))
        n = cells["n"].to_numpy()
        sums = np.zeros((len(sources), len(sources)), np.int64)
        if len(names):
            # Terms of the same groups next to each other leave large empty quadrants.
            present = np.zeros((len(names), len(sources)), bool)
            present[column, row] = True
            place = np.empty(len(names), np.int64)
            place[np.lexsort(np.packbits(present, axis=1).T[::-1])] = np.arange(len(names))
            share = scaled_share(n, totals[row], terms)
            order = np.argsort(CountTree.code(row, place[column]))
            tree = CountTree(row, place[column], (len(sources), len(names)))
            sums = pair_differences(tree, share[order], scaled_share(np.zeros_like(totals), totals, terms))

            whole = np.zeros(len(names), np.int64)
            np.add.at(whole, column, n)
            usual = scaled_share(whole, np.full(len(names), totals.sum()), terms)[column]
            above = np.flatnonzero(share > usual)
            value = difference(share[above], usual[above])
            ranked = np.lexsort((column[above], -value, row[above]))
            above, value = above[ranked], value[ranked]
            first = np.searchsorted(row[above], row[above])
            kept = np.arange(len(above)) - first < top
            add([sources[i] for i in row[above[kept]]], "term", [names[i].decode() for i in column[above[kept]]], value[kept])
        one, two = np.triu_indices(len(sources), 1)
        for left, right in ((one, two), (two, one)):
            add([sources[i] for i in left], "pair", [sources[i] for i in right], sums[one, two])
        return pa.table({"lang": pa.array([lang] * len(out["value"]), pa.string()), **out}, schema=RESULT)

    return compare


RESULT = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the term shares of all sources of each language with each other, and with the language as a whole.

    Only terms in at least ``least_documents`` documents of the language
    count. A term's share in a group is its count plus two, in billionths of
    the group's sum; two shares differ by ``(p - q)**2 / (p + q)``. All
    numbers are exact.

    1. Terms are counted in each task before they are shuffled.
    2. The matrix of groups by terms is cut into ranges of terms. Each task
       builds a quadtree over its range and follows every two groups down it
       together (see ``pair_differences``).
    3. The ranges' partial sums are added up.

    A NULL text, language or source counts as empty; repeated rows count each
    time; other columns are ignored. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``. Part ``pair`` has every other source of
    the language, also where it has no terms (value 0). Part ``term`` has the
    ``top`` terms that the source uses more than the language as a whole does.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = (
        counts.where("term <> ''")
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
        .where(F.col("docs") >= least_documents)
    )
    kept = stored(kept.drop("docs"), "kept-terms")
    cells = kept.select("lang", "term", F.inline("cells"))
    totals = cells.groupBy(*GROUP).agg(F.sum("n").alias("n"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    blocks = -(-kept.count() // BLOCK_TERMS) or 1
    heads = (
        counts.where("term = ''")
        .select(*GROUP)
        .join(totals, GROUP, "left")
        .join(terms, "lang", "left")
        .select(
            *GROUP,
            F.lit(None).cast("string").alias("term"),
            F.coalesce("n", F.lit(0)).alias("n"),
            F.coalesce("terms", F.lit(0)).alias("terms"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        )
    )
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    parts = (
        cells.select(*GROUP, "term", "n", F.lit(0).cast("long").alias("terms"), block.alias("block"))
        .unionByName(heads)
        .groupBy("lang", "block")
        .applyInArrow(_compare_block(top), "lang string, source string, part string, item string, value long")
    )
    order = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    return (
        parts.groupBy(*GROUP, "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in wording between the sources of the documents."""
    return source_divergence(read_table(spark, data_dir, DOCUMENTS))
