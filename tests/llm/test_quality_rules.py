"""Tests for text quality metrics, rejection reasons and rule ordering."""

from pyspark.sql import functions as F

from starprep.llm import queries
from starprep.llm.quality_rules import (
    RULES,
    RuleCascade,
    Rule,
    order_by_rejection_per_cost,
)
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, get_query_plan, rows_of

# Synthetic test data. Each invalid text is keyed by the rule that must reject it.
VALID_TEXT = random_text(1, 50)
INVALID_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": f"{random_text(2, 26)} {random_text(3, 51)} {random_text(2, 26)}",
    "symbols": f"{VALID_TEXT} # * $ % & |",
    "repeated_lines": VALID_TEXT
    + "".join(f"\nmenu\nhome\n{random_text(n, 5)}" for n in range(4, 12)),
    "odd_word_length": random_text(4, 400)
    .replace("s ", "s")
    .replace("t ", "t")
    .replace("u ", "u"),
    "capitals": VALID_TEXT.upper(),
    "digits": " ".join(str(1_000 + n) for n in range(60)),
    "exclamations": VALID_TEXT.replace(" ", "! "),
}


def test_metrics_match_reference_implementation(spark):
    rows = [
        (n, random_text(n, n, vocabulary=2 + n % 7).replace("s ", "s\n"))
        for n in range(120)
    ]
    rows += [
        *enumerate(INVALID_TEXTS.values(), 200),
        (300, "a\r\na\n \n \na\r\n"),
        *make_edge_case_rows(),
    ]
    report_df = RuleCascade(RULES).report(frame(spark, rows))
    expected = [(doc_id, *plain.quality_measures(text)) for doc_id, text in rows]
    assert_same_rows(rows_of(report_df.drop("kept")), expected)
    assert report_df.filter("kept AND base_failed").isEmpty()


def test_rules_reject_invalid_texts_in_any_order(spark):
    half_repeated = f"{random_text(2, 25)} {random_text(3, 50)} {random_text(2, 25)}"
    docs_df = frame(
        spark,
        list(enumerate([VALID_TEXT, half_repeated, None, *INVALID_TEXTS.values()])),
    )
    reasons_df = docs_df.select("doc_id", RuleCascade(RULES).rejected_by())
    assert rows_of(reasons_df) == list(
        enumerate([None, None, "too_short", *INVALID_TEXTS])
    )
    for cascade in (RuleCascade(RULES[::-1]), RuleCascade.tuned(docs_df)):
        assert rows_of(cascade.keep(docs_df)) == rows_of(docs_df.filter("doc_id < 2"))
        assert rows_of(cascade.report(docs_df).filter("kept").select("doc_id")) == [
            (0,),
            (1,),
        ]


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap", lambda text: F.raise_error(text.content).cast("boolean")
    )
    assert (
        RuleCascade([RULES[0], raising_rule])
        .keep(frame(spark, [(1, "too short")]))
        .isEmpty()
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = [([True, True, False, False], 50), ([False, False, True, False], 10)]
    assert order_by_rejection_per_cost(outcomes, [2, 1, 4, 0.5]) == [1, 2, 3, 0]
    assert order_by_rejection_per_cost([], [2, 1]) == [1, 0]


def test_empty_corpus_returns_empty_report(spark):
    docs_df = frame(spark, [])
    assert RuleCascade.tuned(docs_df).report(docs_df).isEmpty()


def test_quality_rules_job_runs_without_python_udfs_or_shuffle(
    spark, medium_data, realistic
):
    report_df = queries.quality_rules(spark, medium_data)
    assert not any(
        node in get_query_plan(report_df) for node in ("Python", "Arrow", "Exchange")
    )
    expected = [(doc_id, *plain.quality_measures(text)) for doc_id, text in realistic]
    assert_same_rows(rows_of(report_df.drop("kept")), expected)
    labelled_df = report_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.filter("kept <> (quality = 1)").count()
        <= 0.01 * labelled_df.count()
    )
