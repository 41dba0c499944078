"""Mixing a corpus from its sources by target weights, in blocks of equal word counts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.tables import DOCUMENTS, ROW_ID, stored, with_row_ids, word_array
from shoplens.sources.tables import read_table

# Relative weights, dealt to the sources in order of their names, NULL last.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = Fraction(3, 2)
MAX_EPOCHS = 2
BLOCK_WORDS = 256

# Rows are cut into this many pieces per source for running sums, so that no
# task has to order a whole source.
PIECES = 4096
SLOTS_PER_PIECE = 65536


def source_targets(
    sizes: Sequence[tuple[str | None, int]],
    weights: Sequence[int] = WEIGHTS,
    total_share: Fraction = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> list[tuple[str | None, int, Fraction]]:
    """Words to take from each source: ``(source, size, target)`` in weight order.

    The sources share ``total_share`` times all words by weight. A source
    gives at most ``max_epochs`` times its own words; what is above that is
    shared again by weight among the others until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {i: weights[i % len(weights)] for i in range(len(ordered))}
    left = total_share * sum(size for _, size in ordered)
    target: dict[int, Fraction] = {}
    while weight:
        unit = left / sum(weight.values())
        full = [i for i, w in weight.items() if w * unit > max_epochs * ordered[i][1]]
        if not full:
            target |= {i: w * unit for i, w in weight.items()}
            break
        for i in full:
            target[i] = Fraction(max_epochs * ordered[i][1])
            left -= target[i]
            del weight[i]
    return [(source, size, target[i]) for i, (source, size) in enumerate(ordered)]


def _slots(spark: SparkSession, plan: list[tuple[int, int, int]], block_words: int) -> DataFrame:
    """The schedule: which block of which source comes at each place of the mix.

    ``plan`` has (source number, size, words to take). Place ``t`` gets the
    van der Corput point of ``t``; the source whose share of the number line
    holds that point owns the place. With a power of two of places, each
    source gets exactly the blocks it needs, evenly spread. The places of a
    source are ranked, and rank ``r`` takes its ``r``-th block, starting
    over after the last one.
    """
    ranges, end = [], 0
    for source, size, take in plan:
        per_epoch = -(-size // block_words)
        whole, rest = divmod(take, size) if size else (0, 0)
        count = whole * per_epoch + -(-rest // block_words)
        ranges.append((source, size, take, per_epoch, end, end + count))
        end += count
    bits = max(1, (max(end, 1) - 1).bit_length())
    sources = spark.createDataFrame(
        ranges, "source_no int, size long, take long, per_epoch long, first long, past long"
    )
    # Every point of a source's range is one place: the place whose bits, read backwards, give it.
    places = sources.where("past > first").select(
        "*", F.explode(F.sequence(F.floor(F.col("first") / SLOTS_PER_PIECE), F.floor((F.col("past") - 1) / SLOTS_PER_PIECE))).alias("part")
    )
    # These few rows become many places, so Spark must not deal them all to one task for their size.
    parts = end // SLOTS_PER_PIECE + len(ranges) + 1
    places = places.repartition(min(parts, PIECES), "part", "source_no").select(
        "*",
        F.explode(
            F.sequence(
                F.greatest("first", F.col("part") * SLOTS_PER_PIECE),
                F.least(F.col("past"), (F.col("part") + 1) * SLOTS_PER_PIECE) - 1,
            )
        ).alias("point"),
    )
    places = places.withColumn("place", F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long"))
    places = places.withColumn("piece", F.floor(F.col("place") / SLOTS_PER_PIECE))
    before = (
        places.groupBy("source_no", "piece")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "source_no",
            "piece",
            (F.sum("n").over(Window.partitionBy("source_no").orderBy("piece")) - F.col("n")).alias("earlier"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("source_no", "piece").orderBy("place")) - 1
    epoch = F.floor(F.col("rank") / F.col("per_epoch"))
    start = F.col("block") * block_words
    # Spark takes generated rows for a small table; the hint keeps it from broadcasting them.
    return (
        places.join(before.hint("merge"), ["source_no", "piece"])
        .withColumn("rank", rank + F.col("earlier"))
        .withColumn("epoch", epoch)
        .withColumn("block", F.col("rank") % F.col("per_epoch"))
        .select(
            "place",
            "source_no",
            "epoch",
            "block",
            # The last block of an epoch and of the mix may be shorter.
            F.least(F.lit(block_words), F.col("take") - F.col("epoch") * F.col("size") - start).alias("block_take"),
        )
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = WEIGHTS,
    total_share: Fraction = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Schedule a mix of the sources and say which words of which document it takes.

    Each source's documents are shuffled by a hash of their id, laid end to
    end and cut into blocks of ``block_words`` words. A low-discrepancy
    sequence of places assigns the blocks (see ``source_targets`` for how
    many words each source gives), so every stretch of the mix has the same
    proportions. No document is taken more than ``max_epochs`` times.

    Only the table of sources is brought to the driver: one row per source,
    as in the weights a user writes down. Running sums are taken per piece
    of a source, so a source may hold any share of the rows.

    A NULL text has no words and is never taken; NULL is a source of its own.
    Rows equal in id, source and word count are one document. Returns two
    tables: the documents (``<id_col>``, ``source_no``, ``size``,
    ``source_size``, ``target``), and the mix in pieces (``place``, ``epoch``,
    ``<id_col>``, ``source_no``, ``size``, ``from_word``, ``words``).
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.size(word_array(F.col(text_col))).cast("long").alias("size"),
        ).distinct(),
        "mix-sizes",
    )
    totals = [(r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    targets = source_targets(totals, weights, total_share, max_epochs)
    names = spark.createDataFrame(
        [(i, source, size, float(target)) for i, (source, size, target) in enumerate(targets)],
        "source_no int, name string, source_size long, target double",
    )
    numbered = sized.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "source_no", "size", "source_size", "target"
    )

    # Where each document starts in its shuffled source.
    shuffled = numbered.where("size > 0").withColumn("order", F.xxhash64("id", "size"))
    shuffled = shuffled.withColumn("piece", F.pmod(F.shiftright("order", 40), F.lit(PIECES)))
    before = (
        shuffled.groupBy("source_no", "piece")
        .agg(F.sum("size").alias("n"))
        .select(
            "source_no",
            "piece",
            (F.sum("n").over(Window.partitionBy("source_no").orderBy("piece")) - F.col("n")).alias("earlier"),
        )
    )
    upto = F.sum("size").over(
        Window.partitionBy("source_no", "piece").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        shuffled.withColumn("upto", upto)
        .join(before, ["source_no", "piece"])
        .withColumn("start", F.col("earlier") + F.col("upto") - F.col("size"))
    )
    end = F.col("start") + F.col("size")
    parts = placed.select(
        "id",
        "source_no",
        "size",
        "start",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    past = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("block_take"))
    plan = [(i, size, int(target)) for i, (_, size, target) in enumerate(targets)]
    mix = (
        parts.join(_slots(spark, plan, block_words).hint("merge"), ["source_no", "block"])
        .select(
            "place",
            "epoch",
            F.col("id").alias(id_col),
            "source_no",
            "size",
            (first - F.col("start")).alias("from_word"),
            (past - first).alias("words"),
        )
        .where("words > 0")
    )
    return numbered.withColumnRenamed("id", id_col), mix


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes."""
    docs, mix = mix_sources(read_table(spark, data_dir, DOCUMENTS))
    taken = mix.groupBy(F.col("doc_id").alias("id"), F.col("source_no").alias("no"), F.col("size").alias("n")).agg(
        F.sum("words").alias("taken")
    )
    same = (F.col("doc_id").eqNullSafe(F.col("id"))) & (F.col("source_no") == F.col("no")) & (F.col("size") == F.col("n"))
    return docs.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole: one row for each time the mix reaches a document's first word."""
    rows = with_row_ids(docs)
    _, mix = mix_sources(rows, ROW_ID)
    copies = mix.where("from_word = 0").groupBy(F.col(ROW_ID).alias("mix_id")).agg(F.count(F.lit(1)).alias("mix_copies"))
    return (
        rows.join(copies, F.col(ROW_ID) == F.col("mix_id"))
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
        .select(*[rows[c] for c in docs.columns])
    )
