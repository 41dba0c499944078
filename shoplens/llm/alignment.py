"""Aligning the tokens of two vocabularies over the same texts, and counting which tokens go together."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.hashing import text_slices
from shoplens.llm.tables import DOCUMENTS, ROW_ID, stored, with_row_ids
from shoplens.llm.vocabularies import byte_vocabulary, piece_vocabulary, vocabulary_file
from shoplens.sources.tables import read_table

# Longer documents are spread over tasks in ranges of about this many characters.
RANGE_CHARS = 1 << 16
# How far a range reaches beyond the last place where both vocabularies surely start a token.
OVERHANG = 100
# A single space between visible characters starts a token in both vocabularies.
SURE_START = re.compile(r"(?<=\S) (?=\S)")
# Fragments composed by one call.
FAN_IN = 32

# Ranges of long documents that a task receives at once.
RANGES_AT_ONCE = 128
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Tokens whose links a task counts together.
BLOCK_TOKENS = 500_000
# Bits for a token id; a link is the two ids side by side.
ID_BITS = 20

TOKENS = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
FRAGMENTS = f"id long, part int, valid boolean, {TOKENS}"
JOINTS = "array<struct<part:int,a:array<int>,b:array<int>>>"
FRAGMENT = f"id long, part int, valid boolean, cut int, a array<int>, b array<int>, a_rest array<int>, b_rest array<int>, joints {JOINTS}"


def text_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text, which starts with a space, into ranges of bytes.

    Each comes as a stretch of text whose tokens are those of the whole text,
    and the bytes of that stretch between which the range lies. Ranges begin and end
    anywhere, also within a token; a token belongs to the range of its last byte.
    """
    start = low = 0
    while low < len(text):
        near = SURE_START.search(text, low + size)
        high = min(near.start() + OVERHANG, len(text)) if near else len(text)
        after = SURE_START.search(text, high)
        stretch = text[start : after.start() if after else len(text)]
        yield stretch, len(text[start:low].encode()), len(text[start:high].encode())
        if near:
            start = near.start()
        low = high


def _fragments(byte_file: bytes, piece_file: bytes, whole: bool):
    """Align each stretch's tokens.

    Bytes where tokens of both vocabularies end close a group. What follows
    the last such byte is one more group, still open, and the first group may
    be the end of one that begins in the range before. A ``whole`` text has closed groups only.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_vocabulary(byte_file), piece_vocabulary(piece_file)
        sizes_of = [np.array([len(token) for token in v.token_bytes]) for v in vocabularies]
        for batch in batches:
            for rows in text_slices(batch["text"]):
                some = batch.slice(rows.start, rows.stop - rows.start)
                yield from align_slice(some, vocabularies, sizes_of)

    def align_slice(batch: pa.RecordBatch, vocabularies, sizes_of) -> Iterator[pa.RecordBatch]:
        if not len(batch):
            return
        none = np.zeros(0, np.int32)
        found, valid, lengths = ([], []), [], []
        for text in batch["text"].to_pylist():
            raw = text.encode()
            ids = [vocabularies[0].encode(text), vocabularies[1].encode(text[1:])]
            same = all(b"".join(map(v.token_bytes.__getitem__, i.tolist())) == raw for v, i in zip(vocabularies, ids, strict=True))
            for side, some in zip(found, ids, strict=True):
                side.append(some if same else none)
            valid.append(same)
            lengths.append(len(raw) if same else 0)
        starts = np.cumsum([0, *lengths])
        low = starts[:-1] + batch["low"].to_numpy()
        high = starts[:-1] + batch["high"].to_numpy()
        tokens, texts, ends = [], [], []
        for side, sizes in zip(found, sizes_of, strict=True):
            ids = np.concatenate(side)
            end, text = np.cumsum(sizes[ids]), np.repeat(np.arange(len(side)), [len(s) for s in side])
            inside = (end > low[text]) & (end <= high[text])
            tokens.append(ids[inside])
            texts.append(text[inside])
            ends.append(end[inside])
        closed = np.intersect1d(*ends, assume_unique=True)
        left_open = 0 if whole else 1
        firsts = np.searchsorted(closed, starts, "right") + np.arange(len(starts)) * left_open
        columns = {}
        for name, ids, text, end in zip("ab", tokens, texts, ends, strict=True):
            group = np.searchsorted(closed, end) + text * left_open
            counts = np.bincount(group, minlength=firsts[-1]).astype(np.int32)
            columns[name] = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(starts))).astype(np.int32), ids)
            columns[f"{name}_sizes"] = pa.ListArray.from_arrays(firsts.astype(np.int32), counts)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["part"], pa.array(valid), *(columns[c] for c in ("a", "b", "a_sizes", "b_sizes"))],
            ["id", "part", "valid", "a", "b", "a_sizes", "b_sizes"],
        )

    return align


def compose(left: dict, right: dict) -> dict:
    """Join the fragments of two neighbouring ranges. The operation is associative.

    A fragment without a byte that closes a group (``cut`` is NULL) is all
    open and in ``a`` and ``b``. Otherwise these are the tokens up to the
    first such byte, which lies in range ``cut``, and ``a_rest`` and
    ``b_rest`` those after the last one. Groups closed by joining are ``joints``.
    """
    out = {"id": left["id"], "part": left["part"], "valid": left["valid"] and right["valid"]}
    if left["cut"] is None:
        whole = {"cut": right["cut"], "a": left["a"] + right["a"], "b": left["b"] + right["b"]}
        return {**out, **whole, "a_rest": right["a_rest"], "b_rest": right["b_rest"], "joints": right["joints"]}
    a, b = left["a_rest"] + right["a"], left["b_rest"] + right["b"]
    start = {"cut": left["cut"], "a": left["a"], "b": left["b"]}
    if right["cut"] is None:
        return {**out, **start, "a_rest": a, "b_rest": b, "joints": left["joints"]}
    joints = [*left["joints"], {"part": right["cut"], "a": a, "b": b}, *right["joints"]]
    return {**out, **start, "a_rest": right["a_rest"], "b_rest": right["b_rest"], "joints": joints}


def _compose_run(rows: pa.Table) -> pa.Table:
    return pa.Table.from_pylist([reduce(compose, rows.sort_by("part").to_pylist())], schema=rows.schema)


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """Closed groups of long documents: groups that cross ranges are put together by a tree of compositions."""
    open_first = F.col("a_sizes")[0], F.col("b_sizes")[0]
    open_last = F.element_at("a_sizes", -1), F.element_at("b_sizes", -1)
    cut = F.size("a_sizes") > 1
    empty = F.array().cast("array<int>")
    tails = [F.when(cut, F.slice(c, F.size(c) - n + 1, n)).otherwise(empty) for c, n in zip("ab", open_last, strict=True)]
    fragments = ranges.select(
        "id",
        "part",
        "valid",
        F.when(cut, F.col("part")).alias("cut"),
        *(F.slice(c, 1, n).alias(c) for c, n in zip("ab", open_first, strict=True)),
        tails[0].alias("a_rest"),
        tails[1].alias("b_rest"),
        F.array().cast(JOINTS).alias("joints"),
    )
    parts = ranges.agg(F.max("part")).first()[0]
    run = F.floor(F.col("part") / FAN_IN).cast("int")
    while parts:
        composed = fragments.groupBy("id", run.alias("run")).applyInArrow(_compose_run, FRAGMENT)
        fragments = stored(composed.withColumn("part", run), "fragments")
        parts //= FAN_IN
    first = F.struct(F.col("cut").alias("part"), "a", "b")
    joints = fragments.where("valid").select("id", F.inline(F.concat("joints", F.array(first))))
    joints = joints.select("id", "part", F.col("a").alias("a_joint"), F.col("b").alias("b_joint"))

    columns = []
    for c, first_size, last_size in zip("ab", open_first, open_last, strict=True):
        joint = F.col(f"{c}_joint")
        none = F.lit(0)
        inner = F.slice(c, first_size + 1, F.greatest(none, F.size(c) - first_size - last_size))
        sizes = F.slice(f"{c}_sizes", 2, F.greatest(none, F.size(f"{c}_sizes") - 2))
        columns.append(
            [
                F.when(joint.isNull(), empty).otherwise(F.concat(joint, inner)).alias(c),
                F.when(joint.isNull(), empty).otherwise(F.concat(F.array(F.size(joint)), sizes)).alias(f"{c}_sizes"),
            ]
        )
    (a, a_sizes), (b, b_sizes) = columns
    return ranges.join(joints, ["id", "part"], "left").select("id", "part", a, b, a_sizes, b_sizes)


def _texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Short and long texts, each with a space in front."""
    texts = docs.select("id", F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("").alias("text"))
    long = F.length("text") > RANGE_CHARS
    ends = F.lit(0).cast("long").alias("low"), F.octet_length("text").cast("long").alias("high")
    return texts.where(~long).select("id", F.lit(0).alias("part"), "text", *ends), texts.where(long)


def _long_tokens(texts: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """Closed groups of long texts, whose ranges are dealt to all tasks."""
    size = RANGE_CHARS

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in zip(batch["id"], batch["text"], strict=True):
                for part, (stretch, low, high) in enumerate(text_ranges(text.as_py(), size)):
                    row = {"id": i.as_py(), "part": part, "text": stretch, "low": low, "high": high}
                    yield pa.RecordBatch.from_pylist([row], schema=RANGES)

    ranges = texts.mapInArrow(split, "id long, part int, text string, low long, high long").repartition("id", "part")
    align = _fragments(byte_file, piece_file, whole=False)
    return stored(_joined_ranges(stored(ranges.mapInArrow(align, FRAGMENTS), "token-ranges")), "long-tokens")


RANGES = pa.schema([("id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("low", pa.int64()), ("high", pa.int64())])


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Send tasks small batches while rows are large."""
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, RANGES_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def aligned_tokens(docs: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """Tokens of both vocabularies for a space and each text, cut into groups where tokens of both end.

    ``docs`` has a unique ``id`` and ``text``. Each row has the token ids
    ``a`` and ``b`` and how many of them each group has (``a_sizes``,
    ``b_sizes``). A document longer than ``RANGE_CHARS`` has several rows, in
    the order of ``part``. A text that is NULL or empty, or that one of the
    vocabularies cannot spell, has no tokens.
    """
    short, long = _texts(docs)
    with few_rows_at_once(docs.sparkSession):
        joined = _long_tokens(long, byte_file, piece_file)
    whole = short.mapInArrow(_fragments(byte_file, piece_file, whole=True), FRAGMENTS)
    return whole.drop("valid").unionByName(joined)


def written_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    out, at = [], [0, 0]
    a, b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    for m, n in zip(a_sizes.tolist(), b_sizes.tolist(), strict=True):
        out.append(",".join(a[at[0] : at[0] + m]) + "|" + ",".join(b[at[1] : at[1] + n]))
        at = [at[0] + m, at[1] + n]
    return ";".join(out)


def _values(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column's numbers end to end, and how many each row has."""
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


def row_links(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, link and number of occurrences for every different link of every row.

    All tokens ``a`` of a group are linked with all its tokens ``b``. Equal
    tokens of a group are counted first, so a group costs as much as it has different links.
    """
    row = np.repeat(np.arange(len(rows)), _values(rows["a_sizes"])[1])
    sides = []
    for name in "ab":
        sizes = _values(rows[f"{name}_sizes"])[0]
        keys = (np.repeat(np.arange(len(sizes)), sizes) << ID_BITS) | _values(rows[name])[0]
        keys, counts = np.unique(keys, return_counts=True)
        sides.append((keys >> ID_BITS, keys & ((1 << ID_BITS) - 1), counts))
    (group, a, a_count), (b_group, b, b_count) = sides
    partners = np.bincount(b_group, minlength=len(row))[group] if len(group) else group
    left = np.repeat(np.arange(len(a)), partners)
    right = np.searchsorted(b_group, group)[left] + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    keys, counts = (row[group[left]] << 2 * ID_BITS) | (a[left] << ID_BITS) | b[right], a_count[left] * b_count[right]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.add.reduceat(counts[order], firsts) if len(firsts) else counts
    keys = keys[firsts]
    return keys >> 2 * ID_BITS, keys & ((1 << 2 * ID_BITS) - 1), counts


LINKED_SCHEMA = (
    "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "places binary, counts binary, held array<struct<link:long,docs:long>>, own array<long>"
)


def _count_links(block_tokens: int, whole: bool):
    """Each row's links as places in its block's list of links, which the block's first row holds.

    ``docs`` counts the block's ``whole`` texts with the link. Ranges of long texts list their links in ``own`` instead.
    """

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        row, link, count = row_links(rows)
        links, place = np.unique(link, return_inverse=True)
        docs = np.bincount(place, minlength=len(links)) * whole
        edges = np.searchsorted(row, np.arange(len(rows) + 1))
        spans = list(zip(edges[:-1], edges[1:], strict=True))
        tokens = [np.split(v, np.cumsum(n)[:-1]) for v, n in (_values(rows[c]) for c in ("a", "b", "a_sizes", "b_sizes"))]
        texts = [written_groups(*four) for four in zip(*tokens, strict=True)] if whole else [""] * len(rows)
        listed = [{"link": x, "docs": n} for x, n in zip(links.tolist(), docs.tolist(), strict=True)]
        place, count = place.astype(np.int32), count.astype(np.int64)
        return pa.RecordBatch.from_pydict(
            {
                "block": [uuid.uuid4().int >> 65] * len(rows),
                "id": rows["id"],
                "n_a": [len(t) for t in tokens[0]],
                "n_b": [len(t) for t in tokens[1]],
                "n_groups": [len(t) for t in tokens[2]],
                "n_links": [int(count[i:j].sum()) for i, j in spans],
                "groups_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts],
                "places": [place[i:j].tobytes() for i, j in spans],
                "counts": [count[i:j].tobytes() for i, j in spans],
                "held": [listed] + [[]] * (len(rows) - 1),
                "own": [[] if whole else link[i:j].tolist() for i, j in spans],
            },
            schema=LINKED,
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch["a"].flatten())
            if size >= block_tokens:
                yield block(held)
                held, size = [], 0
        if held:
            yield block(held)

    return count


LINKED = pa.schema(
    [(n, pa.int64()) for n in ("block", "id")]
    + [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("places", pa.binary()), ("counts", pa.binary())]
    + [("held", pa.list_(pa.struct([("link", pa.int64()), ("docs", pa.int64())]))), ("own", pa.list_(pa.int64()))]
)


def _score(rows: pa.Table, links: pa.Table) -> pa.Table:
    """Add up what a block's links are worth for each of its rows."""
    links = links.sort_by("link")
    docs, best = links["docs"].to_numpy(), links["best"].to_numpy(zero_copy_only=False)
    n_best, count_sum = [], []
    for places, counts in zip(rows["places"].to_pylist(), rows["counts"].to_pylist(), strict=True):
        place, count = np.frombuffer(places, np.int32), np.frombuffer(counts, np.int64)
        n_best.append(int(count[best[place]].sum()))
        count_sum.append(int((count * docs[place]).sum()))
    kept = rows.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    kept = kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
    return kept.append_column("groups_sha256", rows["groups_sha256"])


def _long_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the groups of each document whose rows arrive one after the other."""
    current, digest, empty = None, hashlib.sha256(), True

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": pa.array([current], pa.int64()), "groups_sha256": ["" if empty else digest.hexdigest()]})

    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            if row["id"][0].as_py() != current:
                if current is not None:
                    yield result()
                current, digest, empty = row["id"][0].as_py(), hashlib.sha256(), True
            text = written_groups(*(_values(row[c])[0] for c in ("a", "b", "a_sizes", "b_sizes")))
            if text:
                digest.update(text.encode() if empty else b";" + text.encode())
                empty = False
    if current is not None:
        yield result()


def linked_tokens(docs: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """How well the tokens of two vocabularies correspond in each document, judged by all documents.

    1. Texts are encoded and their tokens grouped, as ``aligned_tokens`` does.
    2. Each task counts its links, pairs of tokens that share a group, for
       some ``BLOCK_TOKENS`` tokens at once. Only these sums are shuffled.
    3. The number of documents with each link comes back to the blocks that hold it.

    A text without tokens has zeros and an empty digest. Rows that repeat an
    id, or have none, are documents of their own; other columns are ignored. Returns
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links no other link of their first token beats), ``count_sum`` and ``groups_sha256``.
    """
    rows = with_row_ids(docs)
    short, long = _texts(rows.select(F.col(ROW_ID).alias("id"), "text"))
    align, count = _fragments(byte_file, piece_file, whole=True), _count_links(BLOCK_TOKENS, whole=True)
    linked = stored(short.mapInArrow(lambda texts: count(align(texts)), LINKED_SCHEMA), "token-links")
    with few_rows_at_once(docs.sparkSession):
        joined = _long_tokens(long, byte_file, piece_file)
        linked = linked.union(stored(joined.mapInArrow(_count_links(BLOCK_TOKENS, whole=False), LINKED_SCHEMA), "long-links"))
        ordered = joined.repartition("id").sortWithinPartitions("id", "part").drop("part")
        digests = stored(ordered.mapInArrow(_long_digests, "id long, groups_sha256 string"), "long-digests")
    held = linked.select("block", F.inline("held"))
    spread = linked.select("id", F.explode("own").alias("link")).distinct()
    totals = held.select("link", "docs").union(spread.select("link", F.lit(1).cast("long"))).groupBy("link").agg(F.sum("docs").alias("docs"))
    # A token has at most as many links as the other vocabulary has tokens.
    of_token = Window.partitionBy(F.shiftright("link", ID_BITS))
    totals = totals.withColumn("best", F.col("docs") == F.max("docs").over(of_token))
    answers = held.select(F.col("block").alias("of_block"), "link").join(totals, "link")
    schema = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    scored = linked.drop("held", "own").groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_score, schema)

    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    whole = (
        scored.unionByName(digests, allowMissingColumns=True)
        .groupBy("id")
        .agg(*(F.sum(c).alias(c) for c in sums), F.max("groups_sha256").alias("groups_sha256"))
    )
    names = rows.select(F.col(ROW_ID).alias("id"), F.col("doc_id").cast("long").alias("doc_id"))
    return names.join(whole, "id").select("doc_id", *sums, "groups_sha256")


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correspondence of the default byte-level and SentencePiece vocabularies in every document."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return linked_tokens(docs, vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
