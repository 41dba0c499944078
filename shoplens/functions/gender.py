"""Free-text gender answers mapped to a small set of labels.

Rules are data: an ordered list of ``(pattern, label)`` pairs tried on the
lower-cased, untrimmed text. The first pattern found anywhere in the text
wins; text that no rule matches, and NULL, gets the default label.

``gender_label`` turns a rule list into one chained ``CASE WHEN`` of
``rlike`` tests, which Spark evaluates in generated code. ``make_classifier``
builds a plain Python function applying the same rules one value at a time,
for callers that want to run their own function as a UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions._cols import as_col

Rules = Sequence[tuple[str, str]]

# Corrected rules: feminine answers give Female, masculine ones Male.
GENDER_RULES: Rules = (
    ("^f$|f.m|w.m", "Female"),
    ("^m$|ma|m.l", "Male"),
)

# The rule set of the original survey reports: the labels are swapped and the
# second pattern ends in a space ("m.l "), so "msle" is not matched.
LEGACY_GENDER_RULES: Rules = (
    ("^f$|f.m|w.m", "Male"),
    ("^m$|ma|m.l ", "Female"),
)

UNKNOWN = "Unknown"


def gender_label(col: Column | str, rules: Rules = GENDER_RULES, default: str = UNKNOWN) -> Column:
    """Label a text column by ordered regex rules, natively in Spark."""
    text = F.lower(as_col(col))
    expr = None
    for pattern, label in rules:
        # "." is any character and "$" only the end of the text, line breaks included.
        cond = text.rlike("(?s)" + pattern.replace("$", r"\z"))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)


def make_classifier(rules: Rules = LEGACY_GENDER_RULES, default: str = UNKNOWN):
    """A plain Python function that labels one answer by ``rules``; NULL gives ``default``.

    The function is a closure over its rules and uses only the standard
    library, so Spark ships it to Python workers by value: they need not
    have this package installed.
    """
    frozen = tuple((pattern.replace("$", r"\Z"), label) for pattern, label in rules)

    def classify(text):
        if text is None:
            return default
        lowered = text.lower()
        for pattern, label in frozen:
            if re.search(pattern, lowered, re.DOTALL):
                return label
        return default

    return classify


# The original survey classifier, as a one-argument function for a UDF.
legacy_gender = make_classifier(LEGACY_GENDER_RULES, UNKNOWN)
