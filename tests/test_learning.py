"""Evaluate the ML models on held-out data and check for target leakage."""

import re
from collections import Counter
from datetime import date
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, mode, posexplode, when

from filinglake.learning import anomalies, losses, peers, sectors
from filinglake.learning.tag_mapping import map_custom_tags
from filinglake.plans import predictions
from filinglake.queries import learning
from filinglake.queries.learning_sql import (
    COMPANY_PROFILES,
    LATER_REPORTS,
    SECTOR_SUBSETS,
)
from filinglake.sources import tables
from filinglake.sources.dataset import read_typed
from tests.builders import table
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    run_reference_sql,
)

CUTOFF = date(2023, 1, 1)


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_loss_model_meets_auc_threshold_on_reports_after_cutoff(
    spark, warehouse, larger_data
):
    num, sub = read_typed(spark, larger_data, "num", "sub")
    scored = rows_of(predictions.rebuild_loss_predictions(warehouse, num, sub, CUTOFF))
    auc = area_under_curve(
        [probability for *_, is_loss, probability in scored if is_loss],
        [probability for *_, is_loss, probability in scored if not is_loss],
    )
    assert auc >= 0.75
    report = warehouse.read(tables.LOSS_MODEL_REPORT).first()
    assert (report["n_reports"], report["roc_auc"]) == (
        len(scored),
        pytest.approx(auc, abs=1e-12),
    )


def test_every_report_after_cutoff_gets_a_probability(spark, dataset):
    scored = rows_of(learning.loss_prediction(spark, dataset))
    assert_same_rows(
        [row[:3] for row in scored], run_reference_sql(LATER_REPORTS, dataset)
    )
    assert all(0 <= probability <= 1 for *_, probability in scored)


def test_loss_features_exclude_data_filed_on_or_after_filing_date(spark, hostile_data):
    num, sub = read_typed(spark, hostile_data, "num", "sub")
    examples_df = losses.build_loss_examples(num, sub)
    busiest_day = examples_df.agg(mode("filed", deterministic=True)).first()[0]
    filings_to_perturb = [
        adsh
        for (adsh,) in rows_of(sub.where(col("filed") >= busiest_day).select("adsh"))
    ]
    perturbed_value = when(
        col("adsh").isin(filings_to_perturb), -3 * col("value")
    ).otherwise(col("value"))
    baseline_df, perturbed_df = (
        df.where(col("filed") <= busiest_day).select("adsh", posexplode("features"))
        for df in (
            examples_df,
            losses.build_loss_examples(num.withColumn("value", perturbed_value), sub),
        )
    )
    assert_same_rows(perturbed_df, baseline_df)


def test_loss_probability_defaults_to_half_without_training_data(spark, hostile_data):
    scored_df = learning.loss_prediction(spark, hostile_data, cutoff=date(1990, 1, 1))
    assert rows_of(scored_df.select("loss_probability").distinct()) == [(0.5,)]


def test_sector_model_beats_majority_class_baseline(spark, warehouse, larger_data):
    num, sub = read_typed(spark, larger_data, "num", "sub")
    predicted = rows_of(predictions.rebuild_sector_predictions(warehouse, num, sub))
    holdout = [
        (label, prediction)
        for _, subset, label, prediction in predicted
        if subset == "holdout"
    ]
    companies = rows_of(run_reference_sql(SECTOR_SUBSETS, larger_data))
    class_counts = Counter(
        label for _, subset, label in companies if subset == "training"
    )
    ((majority_class, _),) = class_counts.most_common(1)
    accuracy = mean(label == prediction for label, prediction in holdout)
    assert len(holdout) >= 50
    assert accuracy >= mean(label == majority_class for label, _ in holdout) + 0.2
    assert_same_rows(
        warehouse.read(tables.SECTOR_MODEL_REPORT), [(len(holdout), accuracy)]
    )


def test_holdout_labels_do_not_leak_into_sector_model(spark, dataset):
    predicted = rows_of(learning.sector_imputation(spark, dataset))
    companies = rows_of(run_reference_sql(SECTOR_SUBSETS, dataset))
    assert [row[:3] for row in predicted] == [
        row for row in companies if row[1] != "training"
    ]
    assert {row[3] for row in predicted} <= {
        row[2] for row in companies if row[1] == "training"
    }

    num, sub = read_typed(spark, dataset, "num", "sub")
    is_holdout = col("cik") % sectors.HOLDOUT_MODULUS == 0
    masked_sub = sub.withColumn("sic", when(is_holdout, 99_000).otherwise(col("sic")))
    rerun_df = sectors.impute_sectors(num, masked_sub).select("cik", "predicted_sector")
    assert rows_of(rerun_df) == [(cik, prediction) for cik, *_, prediction in predicted]


def test_sector_with_no_shared_tags_can_still_be_predicted(spark):
    majority_ciks = [cik for cik in range(11, 130) if cik % sectors.HOLDOUT_MODULUS]
    sic_by_cik = {1: 1_000, 2: 1_000, 3: None} | dict.fromkeys(majority_ciks, 2_000)
    company_tags = [(1, "Rare"), (2, "Rare"), (3, "Rare"), (11, "Other"), (12, "Other")]
    filings = [(str(cik), cik, sic) for cik, sic in sic_by_cik.items()]
    predicted_df = sectors.impute_sectors(
        table(
            spark,
            "base_num",
            "adsh tag",
            *((str(cik), tag) for cik, tag in company_tags),
        ),
        table(spark, "base_sub", "adsh cik sic", *filings),
    )
    assert rows_of(predicted_df) == [(3, "unknown", None, 2)]


def test_clusters_are_compact_and_converged(spark, larger_data):
    clustered = rows_of(learning.peer_clusters(spark, larger_data))
    profiles = rows_of(run_reference_sql(COMPANY_PROFILES, larger_data))
    assert [row[:2] for row in clustered] == [row[:2] for row in profiles]

    points = np.array([point for *_, point in profiles])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([label for *_, label in clustered])
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum() <= (points**2).sum() / 2
    )


@pytest.mark.parametrize("sizes", [[10], [10, 10], [10, 10, 1000]])
def test_clustering_handles_fewer_profiles_than_clusters(spark, sizes):
    durations = {"Assets": 0, "Liabilities": 0, "Revenues": 4, "NetIncome": 4}
    figures = [
        (str(cik), tag, CUTOFF, qtrs, "USD", size)
        for cik, size in enumerate(sizes)
        for tag, qtrs in durations.items()
    ]
    filings = [(str(cik), cik, "10-K", CUTOFF) for cik in range(len(sizes))]
    clustered_df = peers.peer_clusters(
        table(spark, "base_num", "adsh tag ddate qtrs uom value", *figures),
        table(spark, "base_sub", "adsh cik form period", *filings),
    )
    labels = [label for *_, label in rows_of(clustered_df)]
    assert (
        len(set(zip(sizes, labels, strict=True))) == len(set(sizes)) == len(set(labels))
    )


def test_renamed_standard_tags_map_back_to_originals(spark, given_data):
    pre, tag = read_typed(spark, given_data, "pre", "tag")
    standard_df = tag.where("custom = '0' AND version = 'gaap/2023'")
    renamed_df = standard_df.withColumns(
        {
            "custom": lit("1"),
            "version": col("tag"),
            "tag": concat(lit("Zorblat"), "tag", lit("Segment")),
            "tlabel": lit(None).cast("string"),
            "doc": lit("Worded by the filer."),
        }
    )
    mapping_df = map_custom_tags(pre, standard_df.union(renamed_df))
    mapped = rows_of(mapping_df.select("version", "standard_tag"))
    assert len(mapped) > 100
    assert mean(expected == actual for expected, actual in mapped) >= 0.95


def test_reworded_tags_are_mapped_and_unrelated_tags_score_low(spark, given_data):
    pre, tag = read_typed(spark, given_data, "pre", "tag")
    reworded = {
        "CurrentAssetsTotal": "AssetsCurrent",
        "IncomeNet": "NetIncome",
        "RevenueCost": "CostOfRevenue",
        "CashFlowFromOperating": "OperatingCashFlow",
    }
    unrelated = ["CashSurrenderBonusForZookeepers", "MoonBaseOxygenAssetsLottery"]
    rows = [(name, "own", "1") for name in (*reworded, *unrelated)]
    custom_df = table(spark, "base_tag", "tag version custom", *rows)
    mapping_df = map_custom_tags(pre, tag.where("custom = '0'").union(custom_df))
    mapped = {row.tag: row for row in mapping_df.collect()}
    assert {name: mapped[name].standard_tag for name in reworded} == reworded
    assert min(mapped[name].similarity for name in reworded) > 0.5
    # With three or more out-of-vocabulary tokens, one known token is under half the vector's norm.
    assert all(0 < mapped[name].similarity < 0.5 for name in unrelated)


def test_similarity_is_cosine_over_all_tokens(spark):
    rows = [("Cash", "gaap", "0"), ("CashChange", "gaap", "0"), ("ZooCash", "A", "1")]
    tag = table(spark, "base_tag", "tag version custom", *rows)
    cash_idf, rare_idf = np.log(3 / 2), np.log(3)
    cosine = cash_idf / np.hypot(cash_idf, rare_idf)
    assert_same_rows(
        map_custom_tags(table(spark, "base_pre", "adsh"), tag),
        [
            (
                "ZooCash",
                "A",
                None,
                "Cash",
                round(cosine, 9),
                "CashChange",
                round(cosine**2, 9),
            )
        ],
    )


def test_every_custom_tag_has_a_row_with_ranked_candidates(spark, dataset):
    (tag,) = read_typed(spark, dataset, "tag")
    mapped = learning.custom_tag_mapping(spark, dataset).collect()
    custom_only_df = (
        tag.groupBy("tag", "version").agg(F.min("custom")).where("`min(custom)` = '1'")
    )
    assert {row[:2] for row in rows_of(custom_only_df)} <= {row[:2] for row in mapped}
    with_runner_up = [row for row in mapped if row.runner_up]
    assert with_runner_up
    assert all(
        0 < row.runner_up_similarity <= row.similarity <= 1 for row in with_runner_up
    )


def test_tag_mapping_requires_compatible_period_type(spark):
    tag = table(
        spark,
        "base_tag",
        "tag version custom iord",
        ("LeaseCost", "gaap/2023", "0", "D"),
        ("Cash", "gaap/2023", "0", "I"),
        ("OurLeaseCost", "A", "1", "D"),
        ("OurLeaseCost", "B", "1", "I"),
        ("OurLeaseCost", "C", "1", None),
        ("Unheard", "A", "1", "D"),
    )
    mapping_df = map_custom_tags(table(spark, "base_pre", "adsh"), tag)
    assert [row[3] for row in rows_of(mapping_df)] == [
        "LeaseCost",
        None,
        "LeaseCost",
        None,
    ]


@pytest.fixture
def related_tags(spark):
    """Synthetic tags that all share a token. Each custom tag has three tied standard matches."""
    words = ["Lease", "Loan", "Rent", "Tax"]
    rows = [
        (f"{a}{b}Cost", "gaap", "0") for a, b in product(words, ["Net", "Gross", "Due"])
    ]
    rows += [(f"Our{word}Cost", filing, "1") for word, filing in product(words, "ABC")]
    return table(spark, "base_pre", "adsh"), table(
        spark, "base_tag", "tag version custom", *rows
    )


def test_candidate_tag_pairs_are_not_shuffled(related_tags, as_if_large):
    shuffles = re.findall(
        r"hashpartitioning\(.*", get_physical_plan(map_custom_tags(*related_tags))
    )
    assert shuffles and not any("standard_tag" in keys for keys in shuffles)


def test_tiling_preserves_matches_and_ties_break_alphabetically(related_tags):
    tiled_rows = rows_of(map_custom_tags(*related_tags, tile_side=3))
    assert len(tiled_rows) == 12
    for (
        name,
        _,
        _,
        best_match,
        similarity,
        runner_up,
        runner_up_similarity,
    ) in tiled_rows:
        word = name.removeprefix("Our").removesuffix("Cost")
        assert (best_match, runner_up) == (f"{word}DueCost", f"{word}GrossCost")
        assert similarity == runner_up_similarity
    assert tiled_rows == rows_of(map_custom_tags(*related_tags))


def test_filings_with_scale_errors_get_high_anomaly_scores(spark, given_data):
    num, pre, sub = read_typed(spark, given_data, "num", "pre", "sub")
    baseline_scores = dict(
        rows_of(anomalies.anomaly_scores(num, pre, sub).select("adsh", "anomaly_score"))
    )
    scaled_filings = sorted(baseline_scores, key=baseline_scores.get)[
        : len(baseline_scores) // 2 : 25
    ]
    scaled_value = when(
        col("adsh").isin(scaled_filings), col("value") * 1000
    ).otherwise(col("value"))
    rescored_df = anomalies.anomaly_scores(
        num.withColumn("value", scaled_value), pre, sub
    )
    scores = rows_of(rescored_df.select("adsh", "anomaly_score", "main_reason"))
    auc = area_under_curve(
        [score for adsh, score, _ in scores if adsh in scaled_filings],
        [score for adsh, score, _ in scores if adsh not in scaled_filings],
    )
    assert auc >= 0.9
    assert all(
        reason.startswith("size")
        for adsh, _, reason in scores
        if adsh in scaled_filings
    )


def test_every_filing_is_ranked_by_anomaly_score_within_its_quarter(spark, dataset):
    scored_pdf = learning.filing_anomaly_scores(spark, dataset).toArrow().to_pandas()
    (sub,) = read_typed(spark, dataset, "sub")
    assert sorted(scored_pdf["adsh"]) == [
        adsh for (adsh,) in rows_of(sub.select("adsh").distinct())
    ]
    assert np.isfinite(scored_pdf["anomaly_score"]).all()
    for _, quarter_pdf in scored_pdf.sort_values("review_rank").groupby(
        "dataset_quarter"
    ):
        assert list(quarter_pdf["review_rank"]) == list(range(1, len(quarter_pdf) + 1))
        assert quarter_pdf["anomaly_score"].is_monotonic_decreasing
