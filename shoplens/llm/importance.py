"""Quality classifier: importance resampling of documents towards labelled good text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.hashing import text_bytes, text_slices
from shoplens.llm.tables import DOCUMENTS, LABELS, stored
from shoplens.sources.tables import read_table

GRAM_BYTES = 4
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# The target model is fitted on at most this many labelled good documents.
TARGET_ROWS = 20_000

# Share of held-out good text that may fall below the allowance for unseen text.
SPARED_SHARE = 0.01


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash bucket of the n-gram at each byte, and where each text's n-grams start and end."""
    raw, at = text_bytes(texts)
    count = max(0, len(raw) - GRAM_BYTES + 1)
    code = np.zeros(count, np.uint32)
    for k in range(GRAM_BYTES):
        code = (code << np.uint32(8)) | raw[k : k + count]
    end = np.maximum(at[:-1], at[1:] - GRAM_BYTES + 1)
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), np.minimum(at[:-1], count), np.minimum(end, count)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of one partition: in all texts and in those marked as target."""
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for rows in text_slices(batch["text"]):
            grams, start, end = _grams(batch["text"][rows])
            # +1 where a text begins and -1 where it ends gives 1 exactly at its n-grams.
            for row, use in enumerate((slice(None), batch["target"][rows].to_numpy(zero_copy_only=False))):
                inside = np.zeros(len(grams) + 1, np.int32)
                np.add.at(inside, start[use], 1)
                np.add.at(inside, end[use], -1)
                total[row] += np.bincount(grams[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS)
    seen = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], ["bucket", "raw", "target"]
    )


def fit_log_ratio(texts: DataFrame) -> np.ndarray:
    """Log of target over raw probability for each n-gram bucket.

    ``texts`` has ``text`` and a boolean ``target``. Both models are smoothed
    by one count per bucket. The driver gets one row per bucket.
    """
    counts = (
        texts.mapInArrow(_count_grams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    model = np.ones((2, BUCKETS))
    model[:, counts["bucket"]] += counts[["raw", "target"]].to_numpy().T
    raw, target = np.log(model / model.sum(axis=1, keepdims=True))
    return target - raw


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """Log importance weight of a text: the sum of its n-grams' log ratios (0 when it has none)."""

    def weigh(texts: pa.Array) -> pa.Array:
        weights = [np.zeros(0)]
        for rows in text_slices(texts):
            grams, start, end = _grams(texts[rows])
            total = np.concatenate([[0.0], np.cumsum(ratio[grams])])
            weights.append(total[end] - total[start])
        return pa.array(np.concatenate(weights))

    return F.arrow_udf(weigh, "double")(text)


def gumbel(ident: Column) -> Column:
    """Standard Gumbel noise that depends only on the row's id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(ident, F.lit("gumbel")), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of a column, found by counting ever finer bins.

    Each round reads the column once and brings at most ``bins`` counts to
    the driver, so no task sorts the column.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        nth = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        rows = (
            df.where(F.col(column).between(low, high))
            .groupBy(nth.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("bin"))
            .collect()
        )
        for row in rows:
            if k <= row["n"]:
                break
            k -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low


def drift(held_out: DataFrame) -> float:
    """How much less per n-gram good documents can weigh that the model has not seen.

    A model fitted on a sample takes the words and languages it saw rarely
    for bad. The allowance is the loss that all but ``SPARED_SHARE`` of the
    held-out good text stays within; it shrinks as the sample grows.
    ``held_out`` has ``weight`` and ``grams`` of at most ``TARGET_ROWS`` rows.
    """
    rows = held_out.where("grams > 0").toPandas()
    if rows.empty:
        return 0.0
    loss = -(rows["weight"] / rows["grams"]).to_numpy()
    order = np.argsort(-loss)
    share = np.cumsum(rows["grams"].to_numpy()[order]) / rows["grams"].sum()
    return max(0.0, float(loss[order][np.searchsorted(share, SPARED_SHARE)]))


def resample(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_rows: int = TARGET_ROWS,
) -> tuple[Column, float]:
    """Sampling key of a document and the smallest key that is kept.

    Two hashed n-gram models are fitted: one on labelled good documents (at
    most ``target_rows`` of them, chosen by a hash of the id; a quarter is
    held out, see ``drift``), one on all documents. A document's importance
    weight is the ratio of its probabilities under the two. Log weight plus
    Gumbel noise, cut at the k-th largest, draws k documents without
    replacement in proportion to their weights; k is the number of documents
    that are more likely good than not.

    A NULL or empty text weighs 1, the same under both models. Equal texts
    differ only by noise. Documents tied at the cut are all kept. Without
    documents or good labels everything is kept.
    """
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not share:
        return F.lit(0.0), 0.0
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    sample = good.orderBy(F.xxhash64("good_id"), "good_id").limit(target_rows)
    sample = F.broadcast(sample.withColumn("held_out", F.pmod(F.xxhash64("good_id", F.lit(1)), F.lit(4)) == 0))
    same = F.col(id_col) == F.col("good_id")
    text = F.col(text_col)
    marked = docs.join(sample, same, "left").select(text.alias("text"), F.coalesce(~F.col("held_out"), F.lit(False)).alias("target"))
    ratio = fit_log_ratio(marked)
    grams = F.greatest(F.coalesce(F.octet_length(text), F.lit(0)) - GRAM_BYTES + 1, F.lit(0))
    unseen = docs.join(sample.where("held_out"), same).select(log_weight(text, ratio).alias("weight"), grams.alias("grams"))
    weight = log_weight(text, ratio) + drift(unseen) * grams
    scores = stored(
        docs.select(F.col(id_col).alias("id"), weight.alias("weight")).select("weight", (F.col("weight") + gumbel(F.col("id"))).alias("key")),
        "importance",
    )
    # P(good | text) = share * weight, so half is passed at weight = 1 / (2 share).
    k = scores.where(F.col("weight") >= -np.log(2 * share)).count()
    cut = kth_largest(scores, "key", k) if k else float("inf")
    return weight + gumbel(F.col(id_col)), cut


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its sampling key and whether the resampling keeps it."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    key, cut = resample(docs, read_table(spark, data_dir, LABELS))
    return docs.select("doc_id", key.alias("sampling_key")).withColumn("kept", F.col("sampling_key") >= cut)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the resampling keeps, with all their columns."""
    key, cut = resample(docs, labels)
    return docs.where(key >= cut)
