"""Rule-based quality filter for documents: cheap, telling rules are tried first."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import DOCUMENTS, WHITE_SPACE, stored, word_array
from shoplens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A document is rejected when any of these holds. The rules read the text (never
# NULL here) and the measures of `measured`.
RULES: Mapping[str, str] = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "n_dup_lines > 0.4 * size(split(text, '\n'))",
    "exclamations": "length(regexp_replace(text, '[^!]+', '')) > 0.2 * n_words",
    "capitals": "length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 0.5 * word_chars",
}

DEFAULT_SAMPLE_ROWS = 2000


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, text and counts of words, symbols and repetitions.

    Words in a repeated three-word window are found by sorting the windows'
    64-bit hashes within the document, so the cost of a very long text grows
    almost in proportion to its length.
    """
    # Arrays that a lambda reads again and again are bound to a variable of an
    # outer lambda. A caller's filter may move these expressions into its own
    # condition; an array would then be built anew for each of its elements.
    hashed = (
        "transform(array(words), v -> sort_array(transform(slice(v, 1, greatest(size(v) - 2, 0)),"
        " (w, i) -> struct(xxhash64(w, v[i + 1], v[i + 2]) AS h, i AS i))))[0]"
    )
    # Positions whose window hash equals that of a neighbour in hash order.
    starts = (
        f"transform(array({hashed}), v -> sort_array(transform(filter(v, (w, k) -> "
        "(k > 0 AND v[k - 1].h = w.h) OR get(v, k + 1).h <=> w.h), w -> w.i)))[0]"
    )
    return (
        docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("words", word_array(F.col("text")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            id_col,
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.regexp_replace("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            # Each start covers three words, less those the start before it covers.
            F.expr(
                f"aggregate({starts}, named_struct('n', 0L, 'last', -3),"
                " (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i), a -> a.n)"
            ).alias("n_repeat_words"),
        )
    )


def rule_order(measures: DataFrame, rules: Mapping[str, str] = RULES) -> list[str]:
    """Rule names by rejections per second on a sample of measured documents, best first."""
    rows = stored(measures, "quality-rule-sample")
    gain = {}
    for name, rule in rules.items():
        begun = time.perf_counter()
        rejected = rows.where(rule).count()
        gain[name] = rejected / (time.perf_counter() - begun)
    return sorted(rules, key=lambda name: -gain[name])


def apply_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Mapping[str, str] = RULES,
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
) -> DataFrame:
    """Decide for each document whether it passes the quality rules.

    Documents with fewer than ``MIN_WORDS`` words, or with more than
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated three-word
    windows, fail at once. The others go through ``rules`` until one rejects
    them. A sample of about ``sample_rows`` rows is timed to order the
    rules by rejections per cost; the order changes the speed, never the
    verdict.

    A NULL or empty text has no words and fails. Repeated rows are judged
    alike. Returns ``<id_col>``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``.
    """
    rows = measured(docs, id_col, text_col)
    # Only the sample's ids are looked up first, so that no other text is measured or moved for it.
    some = [r[0] for r in docs.select(id_col).where(F.col(id_col).isNotNull()).limit(sample_rows).collect()]
    order = rule_order(measured(docs.where(F.col(id_col).isin(some)), id_col, text_col), rules)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    # CASE stops at the first branch that holds.
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), False)
    return (
        rows.withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True)).drop("text")
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return apply_rules(read_table(spark, data_dir, DOCUMENTS))
