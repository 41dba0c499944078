from __future__ import annotations

import numpy as np
import pytest
from oracle import assert_matches_sql, bag

from shoplens.functions.gender import GENDER_RULES, LEGACY_GENDER_RULES, gender_label, make_classifier
from shoplens.plans import survey

CASES = [
    (survey.survey_country_counts, survey.SURVEY_COUNTRY_COUNTS_SQL),
    (survey.gender_normalize, survey.GENDER_NORMALIZE_SQL),
    (survey.gender_normalize_legacy, survey.GENDER_NORMALIZE_LEGACY_SQL),
    (survey.gender_unknown_audit, survey.GENDER_UNKNOWN_AUDIT_SQL),
    (survey.gender_udf_column, survey.GENDER_NORMALIZE_LEGACY_SQL),
    (survey.gender_sql_function, survey.GENDER_NORMALIZE_LEGACY_SQL),
    (survey.survey_distinct_country_state, survey.SURVEY_DISTINCT_COUNTRY_STATE_SQL),
    (survey.survey_answer_counts, survey.SURVEY_ANSWER_COUNTS_SQL),
    (survey.survey_dedup, survey.SURVEY_DEDUP_SQL),
    (survey.treatment_rate_by_gender, survey.TREATMENT_RATE_BY_GENDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


CORRECTED = {
    "Female": "Female", "F": "Female", "Woman": "Female", "Trans-female": "Female",
    "Male": "Male", "M": "Male", "Mail": "Male", "msle": "Male", "Man": "Male", "Male ": "Male",
    "non-binary": "Unknown", "": "Unknown", " M": "Unknown", "A little about you": "Unknown", None: "Unknown",
}
LEGACY = {
    "Female": "Male", "F": "Male", "Woman": "Male", "Male": "Female", "M": "Female", "Mail": "Female",
    "msle": "Unknown", "cis male": "Female", "non-binary": "Unknown", "": "Unknown", " M": "Unknown", None: "Unknown",
}


@pytest.mark.parametrize("rules,expected", [(GENDER_RULES, CORRECTED), (LEGACY_GENDER_RULES, LEGACY)])
def test_rule_examples_native_and_python_agree(spark, rules, expected):
    texts = list(expected)
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    native = [r[0] for r in df.select(gender_label("g", rules)).collect()]
    assert native == [expected[t] for t in texts]
    fn = make_classifier(rules)
    assert [fn(t) for t in texts] == native


def test_udf_forms_equal_native(spark, mid_dir):
    native = bag(survey.gender_normalize_legacy(spark, mid_dir).collect())
    assert bag(survey.gender_udf_column(spark, mid_dir).collect()) == native
    assert bag(survey.gender_sql_function(spark, mid_dir).collect()) == native


def test_survey_csv_ingest_keeps_text_and_checks_the_count(spark, scratch_dir):
    import datetime as dt

    from shoplens.sources.files import write_csv
    from shoplens.sources.tables import SURVEY_QUESTIONS, SURVEY_SCHEMA

    # Made-up answer sheets for the test, with awkward text.
    base = [dt.datetime(2014, 8, 27, 11, 29, 31), 37, "Female", "United States", "IL"]
    answers = ["NA"] * len(SURVEY_QUESTIONS)
    sheets = [
        base + answers + ['He said "no", then left'],
        [dt.datetime(2014, 8, 27, 11, 30, 0), None, "", "Canada", "NA"] + answers + ["line one\nline two"],
        [dt.datetime(2014, 8, 28, 9, 0, 0), 99999999999, None, " Zoë ", "NA"] + answers + [None],
    ]
    df = spark.createDataFrame(sheets, SURVEY_SCHEMA)
    csv_path, table_path = f"{scratch_dir}/export.csv", f"{scratch_dir}/table"
    write_csv(df, csv_path, single_file=True)
    stored = survey.ingest_survey_csv(spark, csv_path, table_path, expected_rows=3)
    assert bag(stored.collect()) == bag(df.collect())
    with pytest.raises(ValueError):
        survey.ingest_survey_csv(spark, csv_path, f"{scratch_dir}/other", expected_rows=4)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_treatment_by_region_matches_duckdb(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches_sql(survey.survey_treatment_by_region(spark, data_dir), survey.SURVEY_TREATMENT_BY_REGION_SQL, data_dir)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_treatment_drivers_are_the_optimum(spark, request, which):
    """At the optimum every weight's gradient is zero, the intercept's included."""
    sheets = survey.read_survey(spark, request.getfixturevalue(which))
    rows = [r.asDict() for r in sheets.distinct().where("treatment IN ('Yes', 'No')").collect()]
    found = survey.treatment_drivers_of(sheets).collect()
    given = np.array([[r[f.question] == f.answer for f in found] for r in rows], float)
    treated = np.array([r["treatment"] == "Yes" for r in rows], float)
    assert given.sum(axis=0).tolist() == [f.sheets for f in found] and given.any(axis=0).all()
    weights = np.log([f.odds_ratio for f in found])
    intercept = 0.0
    for _ in range(100):  # Newton's method in one dimension
        chance = 1 / (1 + np.exp(-(given @ weights + intercept)))
        intercept += (treated - chance).sum() / (chance * (1 - chance)).sum()
    gradient = given.T @ (chance - treated) / len(rows) + 2 * survey.WEIGHT_COST * weights
    # The cost's curvature turns this into an error of at most 0.05% in each odds ratio.
    assert np.linalg.norm(gradient) <= 2 * survey.WEIGHT_COST * 5e-4
    asked = {(q, r[q]) for r in rows for q in survey.SURVEY_QUESTIONS if q != "treatment" and r[q] is not None}
    assert {(f.question, f.answer) for f in found} == asked
