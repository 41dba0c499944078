"""Packing tokenised documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.hashing import text_slices
from shoplens.llm.tables import DOCUMENTS, stored
from shoplens.llm.vocabularies import byte_vocabulary, vocabulary_file
from shoplens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2

# Average number of pieces that one island packs.
ISLAND_PIECES = 16_384
# Times that islands evolve; before each but the first, every island gets its neighbour's best packing.
EPOCHS = 2
POPULATION = 4
GENERATIONS = 12

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, tokens binary"
ELITE_SCHEMA = "island long, bins array<array<int>>"


def token_pieces(docs: DataFrame, vocabulary: bytes, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``size`` tokens of which the first may be shorter.

    ``tokens`` has the ids as little-endian 32-bit numbers, ``start`` counts
    the document's ids before the piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_vocabulary(vocabulary, special=True).encode
        end = np.int32(end_id).tobytes()
        for batch in batches:
            for rows in text_slices(batch["text"]):
                out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "tokens")}
                for doc_id, text in zip(batch["doc_id"][rows].to_pylist(), batch["text"][rows], strict=True):
                    ids = encode(text.as_py()).tobytes() + end
                    count = len(ids) // 4
                    edges = [0, *range((count - 1) % size + 1, count + 1, size)]
                    for piece, (start, past) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        tokens = ids[4 * start : 4 * past]
                        for name, value in zip(out, (doc_id, piece, start, past - start, zlib.crc32(tokens), tokens), strict=True):
                            out[name].append(value)
                yield pa.RecordBatch.from_pydict(out, schema=PIECES)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("tokens", pa.binary())]
)


class Packing:
    """Bins of items, and the room left in each."""

    def __init__(self, sizes: list[int], capacity: int, bins: list[list[int]] = ()):
        self.sizes, self.capacity = sizes, capacity
        self.bins = [list(b) for b in bins]
        self.rooms = [capacity - sum(map(sizes.__getitem__, b)) for b in self.bins]

    def best_fit(self, items: list[int]) -> Packing:
        """Put each item, largest first, into the bin that it fills best; open a bin where none has room."""
        by_room = defaultdict(list)
        rooms = 0  # bit n is set if a bin has room for exactly n
        for b, room in enumerate(self.rooms):
            if room:
                by_room[room].append(b)
                rooms |= 1 << room
        for item in sorted(items, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[item]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.bins[b].append(item)
            else:
                room, b = self.capacity, len(self.bins)
                self.bins.append([item])
                self.rooms.append(0)
            left = self.rooms[b] = room - size
            if left:
                by_room[left].append(b)
                rooms |= 1 << left
        return self

    def rank(self) -> tuple[int, int]:
        """Smaller is better: few bins, then the free room gathered in few of them."""
        return len(self.bins), -sum(r * r for r in self.rooms)


def crossover(first: Packing, second: Packing, draw: random.Random) -> Packing:
    """Inject well-filled bins of ``second`` whole into ``first``.

    Bins of ``first`` that hold an injected item are dissolved, and so are its
    emptiest ones. Their other items are displaced and find new places by best fit.
    """
    order = sorted(range(len(second.bins)), key=lambda b: (second.rooms[b], draw.random()))
    injected = [second.bins[b] for b in order[: draw.randrange(1, len(order) // 2 + 2)]]
    taken = {item for b in injected for item in b}
    kept, displaced = [], []
    loose = sorted(first.rooms)[-(len(first.rooms) // 20 + 1)]
    for members, room in zip(first.bins, first.rooms, strict=True):
        if room < loose and taken.isdisjoint(members):
            kept.append(members)
        else:
            displaced += [item for item in members if item not in taken]
    return Packing(first.sizes, first.capacity, injected + kept).best_fit(displaced)


def settle(sizes: list[int], capacity: int, patterns: list[list[int]]) -> Packing:
    """A packing of own items after another one's bins, given as sizes, as far as the own sizes allow."""
    free = defaultdict(list)
    for item, size in enumerate(sizes):
        free[size].append(item)
    bins = []
    for pattern in patterns:
        members = [free[size].pop() for size in pattern if free.get(size)]
        if len(members) == len(pattern):
            bins.append(members)
        else:
            for item in members:
                free[sizes[item]].append(item)
    return Packing(sizes, capacity, bins).best_fit([item for items in free.values() for item in items])


def evolve(sizes: list[int], capacity: int, elites: list[list[list[int]]], seed: int) -> Packing:
    """The best packing found from ``elites`` and new ones. Ends early where no packing can have fewer bins."""
    draw = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    people = [settle(sizes, capacity, bins) for bins in elites] or [Packing(sizes, capacity).best_fit(list(range(len(sizes))))]
    best = min(people, key=Packing.rank)
    if len(best.bins) > fewest:
        while len(people) < POPULATION:
            # Half of the items first, so that packings differ.
            some = draw.sample(range(len(sizes)), len(sizes) // 2)
            rest = set(range(len(sizes))).difference(some)
            people.append(Packing(sizes, capacity).best_fit(some).best_fit(list(rest)))
        for _ in range(GENERATIONS):
            people.append(crossover(*draw.sample(people, 2), draw))
            people.sort(key=Packing.rank)
            people.pop()
            if len(people[0].bins) == fewest:
                break
        best = people[0]
    return best


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each row of a saved table a place in a sequence, by its ``length`` of 1 to ``capacity``.

    A grouping genetic algorithm packs islands of some ``ISLAND_PIECES`` rows
    each, dealt at random. An island's best packing moves on to the next
    island as a list of bins, each a list of lengths. There it takes part with
    that island's own rows of these lengths. Memory and time of a task depend
    on the size of an island only. Each island may leave one sequence part-filled.

    Adds ``sequence_id`` and ``offset``; all other columns are kept.
    """
    spark = pieces.sparkSession
    islands = -(-pieces.count() // ISLAND_PIECES) or 1
    dealt = pieces.withColumn("island", F.floor(F.rand(7) * islands))

    def bins_of(rows: pa.Table, elites: pa.Table) -> tuple[int, list[int], Packing]:
        island, sizes = rows["island"][0].as_py(), rows["length"].to_pylist()
        return island, sizes, evolve(sizes, capacity, elites["bins"].to_pylist(), island)

    def best(rows: pa.Table, elites: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({"island": [], "bins": []}, schema=ELITES)
        island, sizes, packing = bins_of(rows, elites)
        return pa.table({"island": [island], "bins": [[[sizes[i] for i in b] for b in packing.bins]]}, schema=ELITES)

    def places(rows: pa.Table, elites: pa.Table) -> pa.Table:
        sequence, offset = np.zeros((2, len(rows)), np.int64)
        if len(rows):
            island, sizes, packing = bins_of(rows, elites)
            for b, members in enumerate(packing.bins):
                at = 0
                for item in members:
                    sequence[item], offset[item] = (island << 32) + b, at
                    at += sizes[item]
        return rows.drop_columns("island").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    lengths = stored(dealt.select("island", "length"), "piece-lengths")
    elites = spark.createDataFrame([], ELITE_SCHEMA)
    for _ in range(EPOCHS - 1):
        bests = stored(lengths.groupBy("island").cogroup(elites.groupBy("island")).applyInArrow(best, ELITE_SCHEMA), "elites")
        elites = bests.union(bests.select(F.pmod(F.col("island") + 1, F.lit(islands)), "bins")).distinct()
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("island").cogroup(elites.groupBy("island")).applyInArrow(places, schema)


ELITES = pa.schema([("island", pa.int64()), ("bins", pa.list_(pa.list_(pa.int32())))])


def packed_sequences(docs: DataFrame, vocabulary: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences of at most ``size`` tokens: ``sequence_id`` and ``tokens``, little-endian 32-bit ids."""
    pieces = stored(token_pieces(docs, vocabulary, size), "token-pieces")
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda tokens, part: F.concat(tokens, part["tokens"]))
    return pack_pieces(pieces, size).groupBy("sequence_id").agg(joined.alias("tokens"))


def packed_pieces(docs: DataFrame, vocabulary: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the training sequences, without its tokens.

    A NULL text counts as empty and still has its end id. Repeated rows and
    rows without an id are packed each for itself; other columns are ignored.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.
    """
    return pack_pieces(stored(token_pieces(docs, vocabulary, size), "token-pieces").drop("tokens"), size)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the default byte-level vocabulary."""
    return packed_pieces(read_table(spark, data_dir, DOCUMENTS), vocabulary_file("byte_bpe_50k.json"))
