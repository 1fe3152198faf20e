"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from assaylens.models import clusters, interference, miss_risk, target_uncertainty
from assaylens.plans import eqa
from assaylens.queries import learning
from assaylens.queries.bias_sql import NUMERIC_RESULTS, SERIES_RESULTS
from tests.support import (
    timestamp_at_day,
    make_results_with_bias,
    run_sql,
    make_df,
    to_sorted_tuples,
)


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_uncertainty_model_beats_median_ratio_baseline(spark, data_dir):
    positive_targets = run_sql(data_dir, f"{NUMERIC_RESULTS} AND target > 0")
    actuals = positive_targets.to_pandas().set_index("result_id")
    is_labeled = actuals.stated > 0
    is_recent = actuals.tested_at >= target_uncertainty.HOLDOUT_FROM
    predicted = (
        learning.target_uncertainty_model(spark, data_dir)
        .toPandas()
        .set_index("result_id")
    )
    for row_set, mask in (
        ("missing", actuals.stated.isna()),
        ("holdout", is_labeled & is_recent),
    ):
        assert set(predicted.index[predicted.row_set == row_set]) == set(
            actuals.index[mask]
        )

    holdout = actuals[is_labeled & is_recent]
    baseline = (
        holdout.target
        * (actuals.stated / actuals.target)[is_labeled & ~is_recent].median()
    )
    model_error, baseline_error = (
        np.abs(np.log(estimate / holdout.stated)).mean()
        for estimate in (predicted.predicted_unc[holdout.index], baseline)
    )
    assert model_error <= 0.5 * baseline_error


def test_uncertainty_model_ignores_holdout_labels_and_handles_unseen_categories(spark):
    def predict(holdout_uncertainty, training_rows):
        rows = [
            {
                "std_uncertainty": holdout_uncertainty,
                "tested_at": timestamp_at_day(365),
            },
            {"std_uncertainty": math.nan, "target_raw": "200"},
            {"scheme": None, "eqa_analyte": "unseen"},
            {"target_raw": "5e-324"},
            {"target_raw": "0"},
            {"std_uncertainty": 0.0},
            {"std_uncertainty": math.inf},
            *training_rows,
        ]
        results = make_df(
            spark, "eqa_results", [{"result_raw": "1", **row} for row in rows]
        )
        predicted = target_uncertainty.predict_target_uncertainty(results)
        return [
            value
            for _, value in to_sorted_tuples(predicted, "result_id", "predicted_unc")
        ]

    training_rows = [
        {"std_uncertainty": 3.0},
        {"std_uncertainty": 3.0, "tested_at": None},
    ]
    predictions = predict(1.0, training_rows)
    assert predictions == pytest.approx([3, 6, 3, 0], rel=1e-5)
    assert predict(50.0, training_rows) == predictions
    assert all(0 < value < math.inf for value in predictions + predict(1.0, []))


def test_miss_risk_meets_auc_threshold_and_beats_baseline_brier_score(spark, data_dir):
    dated_results = run_sql(
        data_dir, f"{SERIES_RESULTS} AND tested_at IS NOT NULL"
    ).to_pandas()
    is_holdout = dated_results.tested_at >= miss_risk.PREDICT_FROM
    training = dated_results[
        ~is_holdout & (dated_results.received_at < miss_risk.PREDICT_FROM)
    ]
    scored = learning.eqa_miss_risk_model(spark, data_dir).toPandas()
    assert sorted(scored.result_id) == sorted(dated_results.result_id[is_holdout])

    n_missed = scored.missed.sum()
    mann_whitney_u = (
        scored.risk.rank()[scored.missed].sum() - n_missed * (n_missed + 1) / 2
    )
    assert mann_whitney_u / (n_missed * (len(scored) - n_missed)) >= 0.8
    base_rate = (training.bias_pct.abs() >= 20).mean()
    assert ((scored.risk - scored.missed) ** 2).mean() < 0.9 * (
        (base_rate - scored.missed) ** 2
    ).mean()


def test_miss_risk_does_not_leak_future_data(spark):
    def predict_risks(outcome, history):
        analytes = "steady", "wild", "unseen"
        holdout_rows = [
            {
                "eqa_analyte": n,
                "result_raw": outcome,
                "tested_at": timestamp_at_day(365),
            }
            for n in analytes
        ]
        late_row = {
            "eqa_analyte": "steady",
            "result_raw": outcome,
            "received_at": timestamp_at_day(365),
        }
        clean_df = eqa.clean_results(
            make_df(spark, "eqa_results", [*holdout_rows, late_row, *history])
        )
        return [
            risk
            for _, risk in to_sorted_tuples(
                miss_risk.predict_miss_risk(clean_df), "result_id", "risk"
            )
        ]

    history = make_results_with_bias([1, -1] * 20, eqa_analyte="steady")
    history += make_results_with_bias([35, 18] * 20, eqa_analyte="wild")
    steady_risk, volatile_risk, unseen_risk = predict_risks("100", history)
    assert 0 <= steady_risk < unseen_risk < volatile_risk <= 1
    assert predict_risks("180", history) == [steady_risk, volatile_risk, unseen_risk]
    assert all(0 <= risk <= 1 for risk in predict_risks("100", []))


def test_clusters_are_compact_and_deterministic(spark, data_dir):
    result = learning.measurand_clusters(spark, data_dir)
    rows = result.toPandas()
    points = rows[clusters.PROFILE_FEATURES].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = points.groupby(rows.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert rows.groupby("cluster_no").size().is_monotonic_decreasing
    assert np.allclose(rows.distance, distances[rows.index, rows.cluster_no - 1])
    assert (distances.argmin(axis=1) + 1 == rows.cluster_no).mean() >= 0.97
    assert (rows.distance**2).sum() <= 0.5 * (points**2).sum().sum()
    assert to_sorted_tuples(
        learning.measurand_clusters(spark, data_dir)
    ) == to_sorted_tuples(result)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    cvs = [1.0, 1.0, 1.0, 2.0, 2.0, 1e9, math.inf, None]
    rows = [("A", f"m{i}", cv, 0.1, 0.3) for i, cv in enumerate(cvs)]
    schema = "assay string, measurand string, cv_pct double, bias_mean double, bias_sd double"
    features_df = spark.createDataFrame(rows, schema)
    mappings = make_df(spark, "mappings", [{"measurand": row[1]} for row in rows])
    actual = clusters.cluster_measurands(
        features_df.drop("bias_mean", "bias_sd"), features_df.drop("cv_pct"), mappings
    )
    zero = pytest.approx(0, abs=1e-9)
    expected = [
        (cv, cluster_no, zero) for cv, cluster_no in zip(cvs, [1, 1, 1, 2, 2, 3])
    ]
    assert to_sorted_tuples(actual, "cv_pct", "cluster_no", "distance") == expected


def test_extreme_outlier_gets_its_own_cluster(spark):
    rows = [
        ("A", f"m{i}", cv, float(i), 1.0) for i, cv in enumerate([1.0, 2.0, 3.0, 1e200])
    ]
    features_df = spark.createDataFrame(
        rows, ["assay", "measurand", *clusters.PROFILE_FEATURES]
    )
    mappings = make_df(spark, "mappings", [{"measurand": row[1]} for row in rows])
    actual = clusters.cluster_measurands(
        features_df.drop("bias_mean", "bias_sd"),
        features_df.drop("cv_pct"),
        mappings,
        n_clusters=2,
    )
    assert to_sorted_tuples(actual, "measurand", "cluster_no") == [
        ("m0", 1),
        ("m1", 1),
        ("m2", 1),
        ("m3", 2),
    ]


def test_classifies_anomalous_specimens_by_cause(spark, tiny_chunks):
    biases = [(-2, 0, 1, 3)[i % 4] for i in range(100)]
    anomalies = {10: 60, 11: 45, 12: 130, 30: 910, 40: -90, 50: -40}
    anomalies |= dict.fromkeys(range(80, 90), 30)
    rows = make_results_with_bias(
        [anomalies.get(i, bias) for i, bias in enumerate(biases)]
    )
    corrected_rows = [
        {"specimen": f"006{i}", "result_raw": "170", "received_at": timestamp_at_day(0)}
        for i in "01"
    ]
    edge_case_rows = [
        {"specimen": None, "result_raw": "170"},
        {"specimen": "z", "target_raw": "0"},
        rows[50],
    ]
    actual = interference.discover_interference(
        make_df(spark, "eqa_results", rows + corrected_rows + edge_case_rows),
        make_df(spark, "eqa_exclusions", [{"specimen": "0010"}] * 2),
    )
    assert to_sorted_tuples(actual, "specimen", "cause", "proposed") == [
        ("0010", "interference", False),
        ("0011", "interference", True),
        ("0012", "interference", True),
        ("0030", "transcription_slip", False),
        ("0040", "transcription_slip", False),
        ("0050", "scatter", False),
        *((f"00{i}", "level_shift", False) for i in range(80, 90)),
    ]


def test_detects_interference_and_transcription_errors_in_short_series(spark):
    series = {
        "streak": [60, 70, 65, 1, -2, 0, 2, -1],
        "four": [1, -1, 900, 0],
        "one": [900],
    }
    rows = [
        row
        for name in series
        for row in make_results_with_bias(series[name], scheme=name)
    ]
    results = make_df(spark, "eqa_results", rows)
    exclusions = make_df(spark, "eqa_exclusions")
    actual = interference.discover_interference(results, exclusions)
    assert to_sorted_tuples(actual, "scheme", "specimen", "cause", "proposed") == [
        ("four", "0002", "transcription_slip", False),
        ("one", "0000", "transcription_slip", False),
        *(("streak", f"000{n}", "interference", True) for n in range(3)),
    ]


def test_interference_recall_and_precision_against_manual_exclusions(spark, data_dir):
    excluded = run_sql(
        data_dir,
        f"""SELECT DISTINCT scheme, eqa_analyte, specimen FROM ({NUMERIC_RESULTS})
        SEMI JOIN eqa_exclusions USING (scheme, eqa_analyte, specimen)""",
    )
    anomalies_df = learning.eqa_interference_discovery(spark, data_dir)
    interference_df = anomalies_df.where(col("cause") == "interference")
    excluded_flags = [
        is_excluded
        for (is_excluded,) in to_sorted_tuples(interference_df, "already_excluded")
    ]
    assert sum(excluded_flags) >= 0.7 * len(excluded)
    assert sum(excluded_flags) >= 0.4 * len(excluded_flags)
