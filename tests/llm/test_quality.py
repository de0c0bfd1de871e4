"""Test text metrics, quality rules, filter policies and the positive-unlabelled (PU) classifier."""

from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from filinglake.llm import queries
from filinglake.llm.corpus import read_corpus
from filinglake.llm.measurements import TEXT_METRICS, with_text_metrics
from filinglake.llm.quality_model import fit_quality_model, minimise_risk
from filinglake.llm.quality_rules import (
    RULES,
    STRICT_POLICY,
    WEB_POLICY,
    FilterPolicy,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    rules_to_bitmask,
    write_rule_results,
)
from filinglake.llm.tasks import store
from tests.comparing import get_physical_plan, rows_of
from tests.llm import brute_force as plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, prose


@pytest.fixture
def examples(spark, chance):
    clean_text = prose(chance, 72)
    texts = [
        clean_text,
        None,
        clean_text.replace(" ", " | "),
        clean_text + "\nHome\nHome\nHome\nHome",
        "\n".join(str(number) for number in range(1_000, 1_060)),
        " ".join(["again"] * 50),
    ]
    return documents(spark, texts)


def test_text_metrics_match_brute_force(spark, chance):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(chance, 500_000),
        *(junk(chance, 40) for _ in range(10)),
    ]
    texts += [
        "".join(chance.choices("aé1B|! \n\r", k=chance.randrange(80)))
        for _ in range(500)
    ]
    metric_rows = rows_of(
        with_text_metrics(documents(spark, texts)).select("doc_id", *TEXT_METRICS)
    )
    actual = [dict(zip(TEXT_METRICS, row[1:])) for row in metric_rows]
    assert actual == list(map(plain.measurements, texts))


def test_rule_results_are_reusable_across_policies(examples, tmp_path):
    rule_results_df = write_rule_results(examples, str(tmp_path / "ledger"))
    assert "text" not in rule_results_df.columns
    assert rows_of(
        apply_policy(rule_results_df).select("doc_id", "kept", "failed_rules")
    ) == [
        (0, True, ""),
        (1, False, "too_short"),
        (2, False, "symbols"),
        (3, True, "repeated_lines"),
        (4, False, "mostly_digits,short_lines"),
        (5, False, "repeated_phrases,stuttering"),
    ]
    strict_df = (
        apply_policy(rule_results_df, STRICT_POLICY)
        .filter("kept")
        .select("doc_id", "policy")
    )
    assert rows_of(strict_df) == [(0, "strict-1")]
    assert "Python" not in get_physical_plan(strict_df)


def test_ablation_matches_removing_rule_from_policy(examples):
    rule_results_df = write_rule_results(examples)
    report = {
        row["rule"]: row for row in compute_rule_ablations(rule_results_df).collect()
    }

    def count_kept_without(rule: str):
        fatal, minor = (
            tuple(set(rules) - {rule}) for rules in (WEB_POLICY.fatal, WEB_POLICY.minor)
        )
        ablated_policy = FilterPolicy("trial", fatal, minor, WEB_POLICY.tolerance)
        return count_if(ablated_policy.keeps(rule_results_df.failures))

    expected = rule_results_df.agg(*map(count_kept_without, RULES)).first()
    assert [
        report[rule]["n_kept"] + report[rule]["n_rescued"] for rule in RULES
    ] == list(expected)
    assert report["short_lines"]["words_rescued"] == 60
    assert report["stuttering"]["always_with"] == rules_to_bitmask(
        ["stuttering", "repeated_phrases"]
    )


def test_filter_computes_metrics_once_without_shuffle(examples):
    filtered_df = filter_by_policy(examples)
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert rows_of(filtered_df) == rows_of(examples.filter("doc_id IN (0, 3)"))


def test_rules_reject_junk_and_keep_clean_documents_of_sufficient_length(
    spark, given_data
):
    labelled_df = queries.rule_verdicts(spark, given_data).join(
        read_corpus(spark, given_data, "labels"), "doc_id"
    )
    for row in labelled_df.collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_model_learns_classes_and_prior_without_negative_labels(
    spark, chance, good_share
):
    n_good = int(2_000 * good_share)
    generators = [prose] * n_good + [junk] * (2_000 - n_good)
    texts = [generate(chance, chance.randint(30, 90)) for generate in generators]
    metrics_df = store(with_text_metrics(documents(spark, texts)), "measured")
    model = fit_quality_model(metrics_df, metrics_df.filter("doc_id < 400"))
    unlabelled_scores = rows_of(
        model.score(metrics_df).filter("doc_id >= 400").select("doc_id", "score")
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)
    assert (
        mean((score >= 0.5) == (doc_id < n_good) for doc_id, score in unlabelled_scores)
        >= 0.98
    )


def test_negative_class_risk_is_not_driven_below_zero():
    positive = np.array([9, 1, 0])
    unlabelled = np.array([3, 3, 4])
    prior = 0.6
    margins = minimise_risk(np.eye(3), positive, unlabelled, prior)
    assert (unlabelled - prior * positive) / 10 @ np.logaddexp(0, margins) > -0.1


def test_scores_default_to_one_half_without_positive_examples(examples):
    metrics_df = with_text_metrics(examples)
    scored_df = fit_quality_model(metrics_df, metrics_df.limit(0)).score(metrics_df)
    assert {score for (score,) in rows_of(scored_df.select("score"))} == {0.5}


def test_predicts_quality_for_held_out_documents(spark, given_data):
    scored_df = queries.quality_scores(spark, given_data).filter("held_out")
    labelled_df = scored_df.join(read_corpus(spark, given_data, "labels"), "doc_id")
    pairs = rows_of(labelled_df.select("quality", "predicted"))
    for label in (0, 1):
        assert (
            mean(predicted == label for quality, predicted in pairs if quality == label)
            >= 0.95
        )
