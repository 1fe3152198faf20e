"""Tests for nearest joins, zeta scores, peer comparison and specimen effects on synthetic data."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from assaylens.models.specimen_effects import estimate_specimen_effects
from assaylens.operators.nearest import nearest_join
from assaylens.queries import bias, grading, learning
from assaylens.queries.bias_sql import EQA_CLEAN
from tests.support import assert_rows_equal, run_sql, to_sorted_tuples, write_tables
from tests.task_figures import collect_task_metrics


def test_nearest_join_matches_brute_force(spark, tiny_chunks):
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["cold", None]
    levels = [*range(0, 300, 20), 0.3, 0.1 + 0.2]
    candidates = [
        (rng.choice(keys), float(rng.choice(levels)), rank) for rank in range(60)
    ]
    positions = [*range(-20, 320, 5), -1e30, 1e17, 1e30]
    rows = [
        (rng.choice([*keys, "alone"]), float(rng.choice(positions)), n)
        for n in range(900)
    ]

    def find_nearest(key, pos):
        scored = [
            (-abs(level - pos), rank, level)
            for k, level, rank in candidates
            if k == key
        ]
        return max(scored if key else [], default=(None,) * 3)[:0:-1]

    joined = nearest_join(
        spark.createDataFrame(rows, "key string, at double, id int"),
        spark.createDataFrame(candidates, "key string, level double, rank int"),
        ["key"],
        ("at", "level"),
        preference=["rank"],
        identity=["id"],
    )
    assert to_sorted_tuples(joined, "id", "level", "rank") == [
        (n, *find_nearest(key, pos)) for key, pos, n in rows
    ]


def test_zeta_score_verdicts_at_thresholds(spark, tmp_path):
    lots = [(90, 30, 4.5), (110, 20, 1), (100, 9, 1), (100, 50, 0)]
    qc_rows = [
        {"mean": m, "n": n, "uom": u, "period_end": date(2023, 6, 30)}
        for m, n, u in lots
    ]
    results = [{"target_raw": target} for target in ("89.98", "89.9", "85.02", "113")]
    results += [{"target_raw": "113", "std_uncertainty": 12}, {"tested_at": None}]
    data_dir = write_tables(
        tmp_path,
        mappings=[{"measurand": "m", "qc_name": "C", "scheme": "S", "eqa_analyte": "X"}]
        * 2,
        qc_report=[*qc_rows, {"mean": 100, "period_end": date(2022, 12, 31)}],
        eqa_results=[{"result_raw": "100", **row} for row in results],
    )
    scores = bias.eqa_zeta_scores(spark, data_dir)
    expected = [
        (1, 90, 2.004, "satisfactory"),
        (2, 90, 2.02, "questionable"),
        (3, 90, 2.996, "unsatisfactory"),
        (4, 90, -2.6, "questionable"),
        (5, 90, -1, "satisfactory"),
        (6, None, None, "not_scored"),
    ]
    assert_rows_equal(
        scores.select("result_id", "lot_mean", "zeta", "verdict"), expected
    )


def test_assay_is_excluded_from_its_own_peer_group(spark, tmp_path):
    cvs = [
        ("A", "m", 1),
        ("B", "m", 2),
        ("C", "m", 2),
        ("D", "m", 4),
        ("E", "m", 9),
        ("A", "M", 3),
    ]
    data_dir = write_tables(
        tmp_path,
        mappings=[{"assay": a, "measurand": m, "qc_name": a + m} for a, m, _ in cvs],
        qc_report=[{"qc_name": a + m, "uom": cv} for a, m, cv in cvs],
    )
    expected = [
        ("A", "M", "cv", 3, 0, 0, None, None),
        ("A", "m", "cv", 1, 4, 0, 3, 1 / 3),
        ("B", "m", "cv", 2, 4, 1, 3, 2 / 3),
        ("C", "m", "cv", 2, 4, 1, 3, 2 / 3),
        ("D", "m", "cv", 4, 4, 3, 2, 2),
        ("E", "m", "cv", 9, 4, 4, 2, 4.5),
    ]
    assert_rows_equal(grading.assay_peer_comparison(spark, data_dir), expected)


def assert_matches_least_squares(actual_df, results):
    """Assert `actual_df` matches a dense least-squares fit of (scheme, analyte, specimen, bias) rows."""
    rows_by_specimen = defaultdict(list)
    rows_by_scheme = defaultdict(list)
    for scheme, analyte, specimen, value in results:
        if None not in (scheme, analyte, specimen):
            rows_by_specimen[scheme, specimen].append((analyte, specimen, value))
    expected = {}
    for key, rows in rows_by_specimen.items():
        expected[key] = [len(rows), len({analyte for analyte, *_ in rows}), None, None]
        if expected[key][1] > 1:
            rows_by_scheme[key[0]] += rows

    for scheme, rows in rows_by_scheme.items():
        analytes, names, values = map(np.array, zip(*rows))
        analyte_onehot, specimen_onehot = (
            1.0 * (c[:, None] == np.unique(c)) for c in (analytes, names)
        )
        augmented = np.column_stack([values, specimen_onehot])
        centred = (
            augmented - analyte_onehot @ np.linalg.lstsq(analyte_onehot, augmented)[0]
        )
        normal_equations = centred[:, 1:].T @ centred
        pseudoinverse = np.linalg.pinv(normal_equations[:, 1:].round(11), 1e-9)
        effects = pseudoinverse @ normal_equations[:, 0]
        squared_residuals = (centred[:, 0] - centred[:, 1:] @ effects) ** 2
        for name, effect in zip(np.unique(names), effects):
            expected[scheme, name][2:] = (
                effect,
                squared_residuals[names == name].mean() ** 0.5,
            )

    actual = {row[:2]: list(row[2:]) for row in to_sorted_tuples(actual_df)}
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(stats, abs=1e-6) for key, stats in expected.items()
    )


def make_clean_results_df(spark, results):
    schema = "scheme string, eqa_analyte string, specimen string, bias_pct double"
    return spark.createDataFrame(results, schema)


def test_specimen_effects_on_sample_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    results = to_sorted_tuples(
        run_sql(data_dir, EQA_CLEAN), "scheme", "eqa_analyte", "specimen", "bias_pct"
    )
    assert_matches_least_squares(
        learning.eqa_specimen_effects(spark, data_dir), results
    )


def test_specimen_effects_on_sparsely_connected_scheme(spark):
    rng = random.Random(1)
    cells = [("chain", str(n + step), str(n)) for n in range(300) for step in (0, 1)]
    results = [(*cell, rng.randrange(-500, 500) / 10) for cell in cells]
    assert_matches_least_squares(
        estimate_specimen_effects(make_clean_results_df(spark, results)), results
    )


def test_distributed_solver_for_large_schemes_matches_least_squares(spark):
    rng = random.Random(2)
    panels = {
        "1": "abc",
        "2": "abc",
        "3": "aab",
        "4": "bc",
        "5": "xy",
        "6": "xy",
        "7": "aa",
    }
    cells = [
        ("in parts", analyte, name)
        for name, panel in panels.items()
        for analyte in panel
    ]
    cells += [("complete", analyte, name) for name in "12" for analyte in "abc"]
    cells += [
        ("small", analyte, name) for name in ("1", None) for analyte in ("a", "b", None)
    ]
    results = [(*cell, rng.randrange(-500, 500) / 10) for cell in cells]
    results += [("exact", analyte, name, 0.0) for name in "12" for analyte in "abc"]
    assert_matches_least_squares(
        estimate_specimen_effects(make_clean_results_df(spark, results), max_cells=5),
        results,
    )


def test_small_scheme_results_are_shuffled_once(spark):
    rng = random.Random(3)
    cells = [
        (f"S{s}", analyte, str(n))
        for s in range(5)
        for analyte in "abc"
        for n in range(100)
    ]
    clean = make_clean_results_df(
        spark, [(*cell, rng.randrange(-500, 500) / 10) for cell in cells]
    )
    metrics = collect_task_metrics(
        spark, lambda: estimate_specimen_effects(clean).collect()
    )
    assert metrics.shuffled_rows < 1.1 * len(cells)
