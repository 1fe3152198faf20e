"""Tests for the core review queries and their parameters, using hand-calculated expected values."""

import math
from unittest import mock

import pytest
from pyspark.sql.functions import col

from assaylens.plans import dependencies, eqa, lot_analysis, lot_sheets, qc
from assaylens.queries import bias, grading, imprecision, inputs
from assaylens.sources.tables import LabTables
from tests import example
from tests.support import assert_rows_equal, make_df, to_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **example.TABLES)


def test_imprecision(spark, data_dir):
    expected = [
        ("CSF", "Phe", 32, 3.5, 5.5, 11),
        ("Plasma", "Phe", 30, 26.5, 4, 8),
        ("Plasma", "Tyr", 15, 6, 3, 6),
        ("Plasma", "Phe/Tyr", None, None, 5, 10),
        ("Plasma", "Met", None, None, None, None),
        ("Spot", "C0", None, None, None, None),
        ("Urine", "Phe", 12, 4, 8, 16),
    ]
    assert_rows_equal(
        imprecision.qc_summary(spark, data_dir).drop("sort_order"), expected
    )


def test_bias(spark, data_dir):
    expected = [
        ("CSF", "Phe", 0, *[None] * 7),
        ("Plasma", "Phe", 3, 50, 200, 6, 4, 3, 5, 10),
        # The value is doubled before rounding, giving 2.83 rather than 2.82.
        ("Plasma", "Tyr", 2, 100, 100, -4, 1.41, 0, 1.41, 2.83),
        ("Plasma", "Phe/Tyr", 0, None, None, 10.42, None, None, 5.2, 10.39),
        ("Plasma", "Met", 1, 30, 30, 80, None, 1, None, None),
        ("Spot", "C0", 1, 20, 20, 5, None, 0, None, None),
        ("Urine", "Phe", 0, *[None] * 7),
    ]
    assert_rows_equal(bias.eqa_summary(spark, data_dir).drop("sort_order"), expected)


def test_grades(spark, data_dir):
    assert_rows_equal(
        grading.performance_table(spark, data_dir).drop("sort_order"),
        example.EXPECTED_PERFORMANCE,
    )


def test_outlier_review(spark, data_dir):
    outliers = to_sorted_tuples(
        bias.eqa_outlier_review(spark, data_dir), "bias_pct", "verdict", "zero_target"
    )
    assert outliers == [
        (80, "kept", False),
        (100, "dropped", False),
        (math.inf, "dropped", True),
    ]


@pytest.mark.parametrize(
    "query",
    [
        imprecision.qc_lot_summary,
        imprecision.qc_summary,
        bias.eqa_summary,
        grading.performance_table,
    ],
)
def test_assay_filter_matches_subset_of_full_result(spark, data_dir, query):
    all_rows = to_sorted_tuples(query(spark, data_dir))
    for assay in ("Plasma", "CSF"):
        assert_rows_equal(
            query(spark, data_dir, assay=assay),
            [row for row in all_rows if row[0] == assay],
        )


def test_lower_min_count_includes_small_lots(spark, data_dir):
    graded = grading.performance_table(spark, data_dir, min_count=9)
    assert to_sorted_tuples(graded.filter(col("measurand") == "Tyr"), "cv_pct") == [
        (6.5,)
    ]


def test_specimen_history_includes_excluded_specimens(spark, data_dir):
    history = bias.eqa_specimen_history(spark, data_dir, "AA", "Methionine")
    assert to_sorted_tuples(history, "seq_no", "specimen") == [
        (1, "2020.01"),
        (2, "2020.04"),
    ]


def test_outlier_limit_and_exclusions_are_optional(spark, data_dir):
    clean = eqa.clean_results(LabTables(spark, data_dir).eqa_results, limit=60)
    assert to_sorted_tuples(
        clean.filter(col("eqa_analyte") == "Methionine"), "bias_pct"
    ) == [(50,)]


def test_tagging_rules_are_configurable(spark):
    report = make_df(
        spark, "qc_report", [{"lot": "U7", "instrument": "B"}, {"lot": "AAU1"}]
    )
    tagged = qc.tag_controls(
        report, qc.control_names(urine_lot_prefix="U", csf_instrument="B")
    )
    assert to_sorted_tuples(tagged, "qc_name") == [("C",), ("C (Urine)",), ("C(CSF)",)]


def test_lot_sheet_pivots_single_assay(spark, data_dir):
    tables = LabTables(spark, data_dir)
    sheet = lot_sheets.lot_sheet(inputs.lots(tables), tables.mappings, "Plasma")
    assert sheet.columns[1::4] == ["AAA+__L1__n", "MS1__L1__n", "MS1__L2__n", "all_n"]
    nulls = [None] * 4
    assert [list(row) for row in sheet.collect()] == [
        ["Phe", 20, 100, 3, 3, *nulls, 10, 1000, 50, 5, 30, 26.5, 4, 8],
        ["Tyr", *nulls, 15, 200, 6, 3, *nulls, 15, 6, 3, 6],
        ["Phe/Tyr", *nulls * 3, None, None, 5, 10],
        ["Met", *nulls * 4],
    ]


def test_lot_sheet_raises_on_duplicate_lot(spark):
    mappings = make_df(spark, "mappings", [{"measurand": "m", "qc_name": "C"}])
    lots = qc.prepare_qc(
        make_df(spark, "qc_report", [{"uom": 5}, {"uom": 6}]), mappings
    )
    with pytest.raises(ValueError, match="2 times"):
        lot_sheets.lot_sheet(lots, mappings, "A")


def make_ratio_measurand(name, numerator, denominator):
    operands = {"ratio_numerator": numerator, "ratio_denominator": denominator}
    return {"measurand": name, "is_ratio": True, **operands}


def test_ratio_chains_resolve_at_any_depth(spark):
    definitions = [
        {"measurand": "r0", "qc_name": "C"},
        {"measurand": "unmeasured"},
        *(
            make_ratio_measurand(f"r{depth}", f"r{depth - 1}", "r0")
            for depth in range(1, 101)
        ),
        make_ratio_measurand("twice", "r3", "r3"),
        make_ratio_measurand("empty", "r1", "unmeasured"),
        make_ratio_measurand("broken", "r1", "nobody"),
        make_ratio_measurand("above broken", "broken", "r0"),
        make_ratio_measurand("itself", "itself", None),
        make_ratio_measurand("above itself", "broken", "itself"),
    ]
    mappings = make_df(spark, "mappings", definitions)
    lots = qc.prepare_qc(make_df(spark, "qc_report", [{}]), mappings)
    expected = [
        *(
            (f"r{depth}", "ok", depth, 5 * math.sqrt(depth + 1))
            for depth in range(1, 101)
        ),
        ("twice", "ok", 4, 5 * math.sqrt(8)),
        ("empty", "ok", 2, None),
        *((name, "unknown_operand", None, None) for name in ("broken", "above broken")),
        *((name, "cycle", None, None) for name in ("itself", "above itself")),
    ]
    assert_rows_equal(
        dependencies.ratio_chain_cv(lots, mappings).drop("assay"), expected
    )


@pytest.mark.parametrize("back", [2, 7])
def test_ratios_of_nested_ratios_resolve_in_few_iterations(spark, back):
    definitions = [{"measurand": "r0", "qc_name": "C"}]
    squared_cvs = [25]
    for depth in range(1, 81):
        denominator_depth = max(depth - back, 0)
        definitions.append(
            make_ratio_measurand(f"r{depth}", f"r{depth - 1}", f"r{denominator_depth}")
        )
        squared_cvs.append(squared_cvs[depth - 1] + squared_cvs[denominator_depth])
    cycle = [
        make_ratio_measurand(f"c{n}", f"c{(n + 1) % 40}", f"c{(n + back) % 40}")
        for n in range(40)
    ]
    mappings = make_df(spark, "mappings", definitions + cycle)
    lots = qc.prepare_qc(make_df(spark, "qc_report", [{}]), mappings)
    with mock.patch.object(
        dependencies, "_substitute", wraps=dependencies._substitute
    ) as substitute_spy:
        chains = dependencies.ratio_chain_cv(lots, mappings)
    expected = [
        (f"r{depth}", "ok", depth, math.sqrt(squared_cvs[depth]))
        for depth in range(1, 81)
    ]
    expected_cycle = [(f"c{n}", "cycle", None, None) for n in range(40)]
    assert_rows_equal(chains.drop("assay"), expected + expected_cycle)
    assert substitute_spy.call_count <= 15


def test_compare_instruments_returns_each_pair_once(spark):
    mappings = make_df(spark, "mappings", [{"measurand": "m", "qc_name": "C"}])
    report = make_df(spark, "qc_report", [{"instrument": f"I{i}"} for i in range(150)])
    pairs = lot_analysis.compare_instruments(qc.prepare_qc(report, mappings))
    assert to_sorted_tuples(pairs.groupBy("n_lots").count()) == [(1, 150 * 149 // 2)]
