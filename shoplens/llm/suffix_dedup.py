"""Removing long byte strings that occur more than once, found by sorting suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.hashing import BASE_INVERSE, mixed, powers, run_hashes, text_slices
from shoplens.llm.repeats import Passage, Reading, found_batch, merged_ranges, numbered, repeated_windows, with_ranges
from shoplens.llm.tables import DOCUMENTS
from shoplens.sources.tables import read_table

WINDOW_BYTES = 400


class Suffixes:
    """Suffixes of some bytes, compared through prefix hashes.

    Two suffixes' common extension is found by binary search: a length is
    reached exactly when both stretches have the same hash. Comparing two
    suffixes so takes a number of steps logarithmic in ``depth``, the most
    that is compared. Each suffix ends at its own ``stop``.
    """

    def __init__(self, prefix: np.ndarray, raw: np.ndarray, at: np.ndarray, begin: np.ndarray, stop: np.ndarray, depth: int):
        self.prefix, self.raw, self.at, self.begin, self.stop, self.depth = prefix, raw, at, begin, stop, depth
        self.scale = powers(BASE_INVERSE, len(prefix))

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        p, s = self.prefix, self.scale
        return (p[a + size] - p[a]) * s[a] == (p[b + size] - p[b]) * s[b]

    def extension(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """Length of the common extension of suffixes ``i`` and ``j``, or of what stands before them."""
        a, b = self.at[i], self.at[j]
        room = np.minimum(a - self.begin[i], b - self.begin[j]) if back else np.minimum(self.stop[i] - a, self.stop[j] - b)
        room = np.minimum(room, self.depth)
        length = np.zeros(len(a), np.int64)
        step = 1 << max(0, int(self.depth).bit_length() - 1)
        while step:
            longer = length + step
            fits = np.flatnonzero(longer <= room)
            size = longer[fits]
            left, right = (a[fits] - size, b[fits] - size) if back else (a[fits], b[fits])
            good = fits[self._same(left, right, size)]
            length[good] += step
            step >>= 1
        return length

    def less(self, i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``i`` comes before ``j``; equal ones count where ``or_equal`` says so."""
        length = self.extension(i, j)
        a, b = self.at[i] + length, self.at[j] + length
        ended = length >= self.depth
        a_end, b_end = ended | (a >= self.stop[i]), ended | (b >= self.stop[j])
        last = len(self.raw) - 1
        smaller = self.raw[np.minimum(a, last)] < self.raw[np.minimum(b, last)]
        return np.where(a_end & b_end, or_equal, np.where(a_end, True, np.where(b_end, False, smaller)))

    def merge_sorted(self, group: np.ndarray) -> np.ndarray:
        """Suffix order inside each group (groups are contiguous): a merge sort of all groups at once.

        Runs double in length; a suffix's place in the merged run is its place
        in its own run plus its rank in the other, found by binary search.
        """
        order = np.arange(len(group))
        start = np.searchsorted(group, group)
        stop = np.searchsorted(group, group, "right")
        width, widest = 1, int((stop - start).max(initial=0))
        while width < widest:
            place = np.flatnonzero(stop - start > width)
            run = (place - start[place]) // width
            left = run % 2 == 0
            other = start[place] + (run ^ 1) * width
            lo = np.minimum(other, stop[place])
            first, hi = lo.copy(), np.minimum(other + width, stop[place])
            while len(busy := np.flatnonzero(lo < hi)):
                mid = (lo[busy] + hi[busy]) // 2
                before = self.less(order[mid], order[place[busy]], ~left[busy])
                lo[busy] = np.where(before, mid + 1, lo[busy])
                hi[busy] = np.where(before, hi[busy], mid)
            # A left run keeps its start; a right run's suffixes begin one run earlier.
            target = place - np.where(left, 0, width) + (lo - first)
            merged = order.copy()
            merged[target] = order[place]
            order = merged
            width *= 2
        return order


def _smallest_between(lcp: np.ndarray, group: np.ndarray, origin: np.ndarray, depth: int) -> np.ndarray:
    """Common extension of each sorted suffix with its group's marked one: the least along the way."""
    n = len(group)
    out = np.full(n, depth, np.int64)
    nth = np.concatenate([[0], np.cumsum(np.diff(group) != 0)]) if n else group
    marked = np.flatnonzero(origin)[nth] if n else group
    for forward in (True, False):
        # Values of a later stretch are shifted below all earlier ones, so the running minimum starts afresh.
        side = np.arange(n) > marked if forward else np.arange(n) < marked
        value = np.where(side, lcp if forward else np.append(lcp[1:], 0), depth)
        shift = (nth if forward else nth[::-1].max(initial=0) - nth) * (2 * depth + 2)
        stretch = value - shift - np.where(side, depth + 1, 0)
        run = np.minimum.accumulate(stretch if forward else stretch[::-1])
        run = run if forward else run[::-1]
        out = np.where(side, run + shift + depth + 1, out)
    return out


def match_suffixes(window: int, passage: Passage):
    """Compare the texts of a shard with their heads by sorting the suffixes that start at anchors."""

    def compare(shard: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys = {key: n for n, key in enumerate(dict.fromkeys(row[0] for row in shard))}
        part = np.array([keys[row[0]] for row in shard])
        ids = np.array([row[1] for row in shard])
        own = np.array([row[0][0] == row[1] for row in shard])
        offset = np.array([row[2] for row in shard])
        read = Reading(pa.array([row[3] for row in shard], pa.large_binary()), passage)
        text = read.text
        order = np.lexsort((read.anchor, offset[text], ids[text], ~own[text], read.hash, part[text]))
        text, anchor, first, last = text[order], read.anchor[order], read.first[order], read.last[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(part[text]) != 0) | (read.hash[order][1:] != read.hash[order][:-1])
        group = np.cumsum(new) - 1
        suffixes = Suffixes(read.prefix, read.raw, anchor, read.at[text], read.at[text + 1], window)

        ranked = suffixes.merge_sorted(group)
        lcp = np.zeros(len(ranked), np.int64)
        same = np.flatnonzero(np.diff(group) == 0) + 1
        lcp[same] = suffixes.extension(ranked[same - 1], ranked[same])
        right = np.zeros(len(ranked), np.int64)
        right[ranked] = _smallest_between(lcp, group, new[ranked], window)
        head = np.flatnonzero(new)[group]
        left = suffixes.extension(np.arange(len(head)), head, back=True)

        # Windows around the anchor that lie inside the common stretch.
        lo, hi = np.maximum(first, anchor - left), np.minimum(last, anchor + right - window)
        matched = (hi >= lo) & ~new
        raw, shift = read.raw.tobytes(), anchor[head] - anchor
        for k in np.flatnonzero(matched):
            a, b, s = int(lo[k]), int(hi[k]) + window, int(shift[k])
            if raw[a:b] != raw[a + s : b + s]:
                matched[k] = False
        lo, hi = np.where(matched, lo, last + 1), np.where(matched, hi, last)

        def start(place: np.ndarray, of: np.ndarray) -> np.ndarray:
            return place - read.at[of] + offset[of]

        m = np.flatnonzero(matched)
        found_text = np.concatenate([text[m], text[head[m]]])
        found_first = np.concatenate([lo[m], lo[m] + shift[m]])
        found_last = np.concatenate([hi[m], hi[m] + shift[m]])

        # Other windows of these anchors: those before and after the common stretch.
        others = np.flatnonzero(~new)
        begin = np.concatenate([first[others], hi[others] + 1])
        count = np.maximum(0, np.concatenate([lo[others] - first[others], last[others] - hi[others]]))
        owner = np.repeat(np.concatenate([others, others]), count)
        place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        whole = run_hashes(read.prefix, window)[place]
        yield from found_batch(
            ids[found_text],
            start(found_first, found_text),
            start(found_last, found_text),
            (ids[text[owner]], start(place, text[owner]), whole, mixed(read.hash[order][owner] + (anchor[owner] - place).astype(np.uint64))),
        )

    return compare


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that starts anywhere else too.

    Strings are judged on the texts as given, in UTF-8; they never run from
    one document into the next, and two places in one document count. See
    ``repeats`` for how candidates are found; they are compared by sorting
    suffixes with hashed prefixes, and matches are checked byte by byte.

    A NULL text is empty. Ids must be unique; a document without an id is
    compared with nothing. Removal can cut through a character, so what
    remains is bytes. Returns ``<id_col>``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept`` (the remaining bytes) and
    ``kept_sha256``.
    """
    texts = numbered(docs, id_col, text_col)
    passage = Passage(window, window * 3 // 4, words=False)
    ranges = repeated_windows(texts, passage, match_suffixes(window, passage), across_only=False)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                out = []
                for ident, text, spans in zip(*(batch[c][rows].to_pylist() for c in ("id", "text", "ranges")), strict=True):
                    raw = (text or "").encode()
                    kept, done, runs, removed = [], 0, 0, 0
                    if spans:
                        first = np.array([s["first"] for s in spans])
                        past = np.array([s["last"] for s in spans]) + window
                        _, first, past = merged_ranges(np.zeros(len(first), np.int64), first, past - 1)
                        for a, b in zip(first.tolist(), (past + 1).tolist(), strict=True):
                            kept.append(raw[done:a])
                            runs, removed, done = runs + 1, removed + b - a, b
                    kept.append(raw[done:])
                    rest = b"".join(kept)
                    out.append((ident, len(raw), removed, runs, rest, hashlib.sha256(rest).hexdigest()))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*out, strict=True)],
                        ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
                    )

    return (
        with_ranges(texts, ranges)
        .mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
        .withColumnRenamed("id", id_col)
    )


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated byte strings, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir, DOCUMENTS)).drop("kept")
