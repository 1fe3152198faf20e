"""Test iterative, sampled and approximate statistics against brute force on synthetic series."""

import random
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct

from assaylens.plans import audits, bias_distribution, bias_points, bias_series, eqa
from assaylens.queries import data_quality
from assaylens.queries import bias as queries
from assaylens.sources.tables import LabTables
from tests.support import (
    assert_rows_equal,
    timestamp_at_day,
    make_results_with_bias,
    make_df,
    to_sorted_tuples,
    write_tables,
)

_draw = random.Random(0)
BIAS_CASES = {
    "single": [4.0],
    "constant": [0.3] * 25,
    "mostly constant": [1.0] * 30 + [50.0, -20.0],
    "exactly three SDs off": [0.0] * 17 + [-0.3, 0.3],
    "peels slowly": [0.1, -0.1] * 20 + [1.0, 5.0, 25.0, 99.9],
    "even": [1.0, 2.0, 4.0, 8.0, 16.0, 90.0],
    "skewed": [round(min(_draw.expovariate(0.1), 99), 1) for _ in range(40)],
    "hot": [
        round(_draw.gauss(3, _draw.choice([2] * 30 + [20])), 1) for _ in range(6000)
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        row
        for name, b in BIAS_CASES.items()
        for row in make_results_with_bias(b, eqa_analyte=name)
    ]
    edge_cases = make_results_with_bias(
        [5.0] * 30, scheme=None
    ) + make_results_with_bias([100.0], eqa_analyte="hot")
    results = [*rows, *edge_cases, {"result_raw": "ND"}]
    return write_tables(tmp_path_factory.mktemp("series"), eqa_results=results)


def test_robust_bias(spark, data_dir):
    def algorithm_a(values):
        mean = statistics.median(values)
        sd = 1.483 * statistics.median(abs(value - mean) for value in values)
        for _ in range(50 if sd else 0):
            clipped = np.clip(values, mean - 1.5 * sd, mean + 1.5 * sd)
            previous, mean, sd = (mean, sd), clipped.mean(), 1.134 * clipped.std(ddof=1)
            if np.allclose(previous, (mean, sd), rtol=0, atol=1e-6):
                break
        return mean, sd

    expected = [
        ("S", name, len(b), *algorithm_a(b))
        for name, b in BIAS_CASES.items()
        if len(b) >= 5
    ]
    assert_rows_equal(queries.eqa_robust_bias(spark, data_dir), expected)


def test_iterative_outlier_removal(spark, data_dir):
    def compute_sigma_clipped_stats(biases):
        retained, n_passes = [Fraction(str(bias)) for bias in biases], 0
        while len(retained) > 1:
            mean, variance = statistics.mean(retained), statistics.variance(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, n_passes = inliers, n_passes + 1
        sd = statistics.stdev(retained) if len(retained) > 1 else None
        return (
            len(retained),
            len(biases) - len(retained),
            n_passes,
            float(statistics.mean(retained)),
            sd,
        )

    assert compute_sigma_clipped_stats(BIAS_CASES["exactly three SDs off"])[1] == 0
    assert compute_sigma_clipped_stats(BIAS_CASES["peels slowly"])[2] == 4
    expected = [
        ("S", name, *compute_sigma_clipped_stats(biases))
        for name, biases in BIAS_CASES.items()
    ]
    assert_rows_equal(queries.eqa_outlier_peeling(spark, data_dir), expected)


def test_bootstrap_intervals(spark, data_dir):
    intervals = to_sorted_tuples(queries.bias_bootstrap_interval(spark, data_dir))
    assert {row[1] for row in intervals} == {
        name for name, b in BIAS_CASES.items() if len(b) >= 20
    }
    rng = np.random.default_rng(0)
    for _, name, n, mean, low, high in intervals:
        biases = np.array(BIAS_CASES[name])
        means = [rng.choice(biases, n).mean() for _ in range(5000)]
        standard_error = biases.std(ddof=1) / n**0.5
        assert (n, mean) == (len(biases), pytest.approx(biases.mean()))
        expected_bounds = np.quantile(means, [0.025, 0.975])
        assert [low, high] == pytest.approx(
            expected_bounds, rel=1e-9, abs=standard_error / 2
        )
        assert biases.min() <= low <= high <= biases.max()
    repartitioned = queries.eqa_clean(spark, data_dir).repartition(5)
    assert (
        to_sorted_tuples(bias_distribution.bootstrap_intervals(repartitioned))
        == intervals
    )


def test_samples_are_uniform_weighted_and_deterministic(spark, tmp_path):
    rows = [
        {"eqa_analyte": str(n // 200), "result_raw": str(100 + n % 200 / 10)}
        for n in range(40_030)
    ]
    data_dir = write_tables(
        tmp_path, eqa_results=[*rows, {"scheme": None, "result_raw": "100"}]
    )
    sample = queries.bias_points_sample(spark, data_dir)
    by_series = sample.groupBy("eqa_analyte", "n_results")
    sizes = by_series.agg(count_distinct("result_id"), F.sum("point_weight")).drop(
        "eqa_analyte"
    )
    assert set(to_sorted_tuples(sizes)) == {(200, 50, 200), (30, 30, 30)}
    lower_half_fraction = sample.agg(avg((col("bias_pct") < 10).cast("int"))).first()[0]
    assert lower_half_fraction == pytest.approx(0.5, abs=0.02)
    repartitioned = queries.eqa_clean(spark, data_dir).repartition(5)
    assert_rows_equal(bias_points.sample_bias_points(repartitioned), sample)


def test_approx_specimen_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [
        {
            "scheme": f"S{i % 3}",
            "specimen": str(i // 3),
            "tested_at": timestamp_at_day(365 * (i % 2)),
        }
        for i in range(30_000)
    ]
    # ('S', '01') and ('S0', '1') are distinct specimens, but their keys collide if concatenated.
    collision_rows = [
        {"eqa_analyte": "Y", "scheme": s, "specimen": n}
        for s, n in (("S", "01"), ("S0", "1"))
    ]
    rows_with_nulls = [{"specimen": None}, {"specimen": "1", "tested_at": None}]
    data_dir = write_tables(
        tmp_path, eqa_results=rows + collision_rows + rows_with_nulls
    )
    counts = data_quality.specimen_counts_approx(spark, data_dir)
    assert to_sorted_tuples(counts) == [
        (None, None, 30_002, pytest.approx(30_001, rel=0.05), 4),
        ("X", None, 30_000, pytest.approx(30_000, rel=0.05), 3),
        ("X", 2023, 15_000, pytest.approx(15_000, rel=0.05), 3),
        ("X", 2024, 15_000, pytest.approx(15_000, rel=0.05), 3),
        ("Y", None, 2, 2, 2),
        ("Y", 2023, 2, 2, 2),
    ]
    results = LabTables(spark, data_dir).eqa_results
    for variant_df in (results.union(results).repartition(5), results.coalesce(1)):
        assert_rows_equal(
            audits.estimate_specimen_counts(variant_df).drop("n_rows"),
            counts.drop("n_rows"),
        )


def test_bias_shift_ties_resolve_to_earliest_month(spark):
    def make_series(name, levels):
        return [
            {
                "eqa_analyte": name,
                "result_raw": str(100 + level),
                "tested_at": timestamp_at_day(31 * month),
            }
            for month, level in enumerate(levels)
            for _ in range(8)
        ]

    rows = (
        make_series("bump", [0.1, 0.7, 0.1])
        + make_series("flat", [1, 1, 1])
        + make_series("step", [0, 0, 5])
    )
    shifts = bias_series.detect_bias_shifts(
        eqa.clean_results(make_df(spark, "eqa_results", rows))
    )
    february = timestamp_at_day(31).date()
    march = timestamp_at_day(59).date()
    expected = [("bump", february, 0.25), ("flat", february, None), ("step", march, 1)]
    assert_rows_equal(
        shifts.select("eqa_analyte", "shift_month", "explained"), expected
    )
