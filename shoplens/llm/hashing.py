"""64-bit hashes of the bytes and words of many texts at once.

A text's prefix hashes are polynomials over its bytes modulo 2**64, so the
hash of any stretch follows from two of them without reading it again. Each
byte value stands for a random 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=np.uint64)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


# Texts are hashed in slices of about this size: the arrays made of a slice
# take some 50 bytes for each of its bytes.
SLICE_BYTES = 2 << 20


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Row ranges whose texts together have about ``SLICE_BYTES`` bytes, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for first, past in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True):
        yield slice(first, past)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (NULL counts as empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the first ``i`` bytes at place ``i``."""
    out = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw))[: len(raw)], out=out[1:])
    return out


def run_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive bytes."""
    count = max(0, len(prefix) - size)
    return mixed((prefix[size:] - prefix[:count]) * powers(BASE_INVERSE, count)[:count])


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and past-the-end byte of every word, and the number of words before each text.

    Words are runs without ASCII white space; ``lower`` folds A-Z to a-z.
    """
    raw, at = text_bytes(texts)
    if lower:
        raw = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~WHITE[raw]
    # A text's end also ends its last word.
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = at[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(raw))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    prefix = prefix_hashes(raw)
    hashes = mixed((prefix[end] - prefix[start]) * powers(BASE_INVERSE, len(raw) + 1)[start])
    return hashes, start, end, np.searchsorted(start, at)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * BASE + words[k : k + count]
    return mixed(out)


def window_anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` consecutive hashes, the place of its smallest, leftmost on ties.

    Equal runs have their anchor at the same relative place, so two texts
    that share a run also share its anchor. Blockwise running minima from
    both sides make the cost independent of ``width``.
    """
    count = len(grams) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    # High bits: hash; low bits: place. Ties of the cut hash go to the left alike in equal runs.
    bits = np.uint64(max(1, len(grams).bit_length()))
    keys = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    return (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
