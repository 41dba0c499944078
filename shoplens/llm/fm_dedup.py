"""Removing word passages that an earlier document has too, found with compressed text indexes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.hashing import mixed, sequence_hashes, text_slices, word_hashes
from shoplens.llm.repeats import Passage, Reading, found_batch, numbered, repeated_windows, with_ranges
from shoplens.llm.tables import DOCUMENTS
from shoplens.sources.tables import read_table

WINDOW_WORDS = 13
GRAM_WORDS = 7

# Longer stretches are searched as several, side by side.
STRETCH_WINDOWS = 256


class BitVector:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array of a sequence of numbers, by doubling the sorted prefix length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    size = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - size)] = rank[size:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        size *= 2
        if rank[order[-1]] == n - 1:
            return order


class FMIndex:
    """Backward search over the Burrows-Wheeler transform of some texts, held as a wavelet tree.

    Texts are arrays of word hashes. The tree is stored level by level: one
    packed bit vector for each bit of a word's number.
    """

    def __init__(self, texts: list[np.ndarray]):
        self.words = np.unique(np.concatenate(texts))
        # 1 separates texts and 0 ends them all; no search contains either.
        pieces: list[np.ndarray] = []
        for text in texts:
            pieces += [np.searchsorted(self.words, text) + 2, np.ones(1, np.int64)]
        sequence = np.concatenate([*pieces, np.zeros(1, np.int64)])
        self.size = len(sequence)
        counts = np.bincount(sequence, minlength=len(self.words) + 2)
        transform = sequence[suffix_order(sequence) - 1]
        self.levels: list[tuple[int, BitVector, int]] = []
        for bit in reversed(range(int(len(self.words) + 1).bit_length())):
            ones = (transform >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), len(ones) - int(ones.sum())))
            transform = np.concatenate([transform[~ones], transform[ones]])
        symbols = np.arange(len(counts))
        # Where a symbol's suffixes start, less where the tree's last level puts it.
        self.shift = np.cumsum(counts) - counts - self._descend(symbols, np.zeros(len(counts), np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, vector, zeros in self.levels:
            ones = vector.ones(place)
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The index's numbers of words, -1 for words it does not have."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 2, -1)

    def prepend(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of strings after one more word is put in front."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([lo, hi])) + np.tile(self.shift[symbol], 2)
        return both[: len(lo)], both[len(lo) :]


def matching_starts(index: FMIndex, words: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """Which windows of ``words`` the index's texts hold, for starts ``first`` to ``last`` of each stretch.

    All stretches are read at once from right to left. A match grows by one
    word at a time for as long as the texts hold it (its matching
    statistic), and every window inside it counts. Where it ends, the
    search goes on with the next window that can still match.
    """
    found = np.zeros(len(words), bool)
    symbol = index.symbols(words)
    cut = (last - first) // STRETCH_WINDOWS + 1
    owner = np.repeat(np.arange(len(first)), cut)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(cut) - cut, cut)
    least = first[owner] + nth * STRETCH_WINDOWS
    end = np.minimum(last[owner], least + STRETCH_WINDOWS - 1) + window
    at = end - 1
    lo, hi = np.zeros(len(end), np.int64), np.full(len(end), index.size)
    while len(at):
        word = symbol[at]
        new_lo, new_hi = index.prepend(np.maximum(word, 0), lo, hi)
        grown = (word >= 0) & (new_lo < new_hi)
        found[at[grown & (end - at >= window)]] = True
        # A word the index lacks rules out every window over it; otherwise the
        # window that starts here is next, or the one before the last tried.
        tail = np.where(word < 0, at, np.where(end - at > window, at + window, end - 1))
        lo, hi = np.where(grown, new_lo, 0), np.where(grown, new_hi, index.size)
        end = np.where(grown, end, tail)
        at = np.where(grown, at, tail) - 1
        going = np.where(grown, at >= least, end - window >= least)
        at, end, lo, hi, least = at[going], end[going], lo[going], hi[going], least[going]
    return found


def match_passages(window: int, passage: Passage):
    """Search a shard's documents in an index of their heads' texts."""

    def compare(shard: list[tuple]) -> Iterator[pa.RecordBatch]:
        heads = [row for row in shard if row[0][0] == row[1]]
        others = [row for row in shard if row[0][0] != row[1]]
        if not others:
            return
        hashes, _, _, at = word_hashes(pa.array([row[3] for row in heads], pa.large_binary()))
        index = FMIndex([hashes[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
        ids, offset = np.array([row[1] for row in others]), np.array([row[2] for row in others])
        read = Reading(pa.array([row[3] for row in others], pa.large_binary()), passage)
        found = matching_starts(index, read.units, read.at[:-1], read.at[1:] - window, window)

        count = read.last - read.first + 1
        anchor = np.repeat(np.arange(len(count)), count)
        start = np.repeat(read.first - np.cumsum(count) + count, count) + np.arange(count.sum())
        text = read.text[anchor]
        place = start - read.at[text] + offset[text]
        hit, miss = found[start], ~found[start]
        whole = sequence_hashes(read.units, window)[start[miss]]
        inside = (read.anchor[anchor] - start)[miss].astype(np.uint64)
        yield from found_batch(
            ids[text[hit]],
            place[hit],
            place[hit],
            (ids[text[miss]], place[miss], whole, mixed(read.hash[anchor[miss]] + inside)),
        )

    return compare


def keep_words(texts: pa.Array, ranges: pa.Array, window: int) -> Iterator[tuple[int, int, bytes]]:
    """Each text's words, removed words, and the words that stay, joined by one space."""
    _, start, end, at = word_hashes(texts)
    raw = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")]).to_pylist()
    total = 0
    for k, text in enumerate(raw):
        first, past = int(at[k]), int(at[k + 1])
        words = past - first
        gone = np.zeros(words + 1, np.int64)
        spans = ranges[k].as_py()
        if spans:
            np.add.at(gone, [s["first"] for s in spans], 1)
            np.add.at(gone, [s["last"] + window for s in spans], -1)
        stays = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
        # One white-space byte after each word but the last becomes its space.
        data = np.frombuffer(text, np.uint8).copy()
        mask = np.zeros(len(data) + 2, np.int8)
        a, b = start[first:past][stays] - total, end[first:past][stays] - total
        data[b[:-1]] = 0x20
        b[:-1] += 1
        np.add.at(mask, a, 1)
        np.add.at(mask, b, -1)
        yield words, words - len(stays), data[np.cumsum(mask[: len(data)]) > 0].tobytes()
        total += len(text)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, gram: int = GRAM_WORDS
) -> DataFrame:
    """Remove every word of a passage of ``window`` words that a document with a smaller id has too.

    Words are compared as written. Passages are judged on the texts as given
    and never run from one document into the next. See ``repeats`` for how
    documents that may share a passage meet; there, the earlier texts are
    indexed shard by shard and the others searched in the index.

    A NULL text has no words; one of fewer than ``window`` words keeps them
    all. Ids must be unique; a document without an id is compared with
    nothing. Returns ``<id_col>``, ``n_words``, ``n_removed``, ``kept`` (the
    remaining words, joined by one space) and ``kept_sha256``.
    """
    texts = numbered(docs, id_col, text_col)
    passage = Passage(window, gram, words=True)
    ranges = repeated_windows(texts, passage, match_passages(window, passage), across_only=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                kept = list(keep_words(batch["text"][rows], batch["ranges"][rows], window))
                if kept:
                    words, removed, rest = zip(*kept, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["id"][rows],
                            pa.array(words, pa.int64()),
                            pa.array(removed, pa.int64()),
                            pa.array(rest, pa.binary()).cast(pa.string()),
                            pa.array([hashlib.sha256(r).hexdigest() for r in rest]),
                        ],
                        ["id", "n_words", "n_removed", "kept", "kept_sha256"],
                    )

    return (
        with_ranges(texts, ranges)
        .mapInArrow(remove, "id long, n_words long, n_removed long, kept string, kept_sha256 string")
        .withColumnRenamed("id", id_col)
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one has in the same passage, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, DOCUMENTS)).drop("kept")
