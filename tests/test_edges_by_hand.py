"""Edge-case tests that run queries on small synthetic inputs and check hand-computed results."""

import math
import statistics
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import numpy as np
import pytest

from assaylens.queries import (
    bias,
    data_quality,
    grading,
    imprecision,
    learning,
    publishing,
)
from assaylens.schemas import LIMIT_COLUMNS, REQUEST_FIELDS
from tests import example
from tests.support import (
    assert_rows_equal,
    timestamp_at_day,
    make_results_with_bias,
    run_queries_concurrently,
    write_tables,
)

LINKED_MAPPING = {"measurand": "m", "qc_name": "C", "scheme": "S", "eqa_analyte": "X"}
SECOND_MAPPING = {"measurand": "k", "qc_name": "D", "scheme": "S", "eqa_analyte": "Y"}
RATIO_MAPPING = {
    "measurand": "r",
    "is_ratio": True,
    "ratio_numerator": "m",
    "ratio_denominator": "k",
}
VALID_LIMITS = dict(zip(LIMIT_COLUMNS, [1, 2, 3] * 3), measurand="m")
VALID_REQUEST = dict.fromkeys(REQUEST_FIELDS, "31/12/2022") | {"assay_name": "A"}


@dataclass(eq=False)
class QueryCase:
    """A query, its input tables and the expected values of `columns` in rows matching `where`."""

    query: Callable
    tables: dict
    columns: str
    expected: list
    where: str = "true"


def rows(columns, *values, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in values]


def year_end(year):
    return date(year, 12, 31)


TARGET_VERSIONS = rows(
    "issued_on cv_optimal cv_minimal",
    (date(2021, 1, 1), 3.96, 9),
    (date(2022, 1, 1), 4.04, 9),
    (date(2023, 1, 1), 7, 9),
    (date(2023, 1, 1), 2.25, math.nan),
    measurand="m",
)
# The second page (distribution 2) is missing a row, which shifts the third page's specimen letters.
SCRAPE_ROWS = [
    *rows(
        "distribution stat_value",
        ("1", 1),
        ("1", 2),
        ("1", math.nan),
        ("2", 4),
        ("2", 5),
    ),
    {"distribution": "2", "stat_name": "standard uncertainty"},
    {"distribution": "3", "stat_value": 6},
    {
        "distribution": "1",
        "stat_value": 7,
        "source_file": "again",
        "received_at": timestamp_at_day(1),
    },
]

GRADING_CASES = [
    QueryCase(
        grading.targets_current,
        {"targets": TARGET_VERSIONS},
        "issued_on cv_optimal cv_minimal",
        [(date(2023, 1, 1), 2.2, None)],
    ),
    QueryCase(
        grading.targets_history,
        {"targets": TARGET_VERSIONS},
        "version_no valid_from valid_to cv_optimal",
        [(1, date(2021, 1, 1), date(2023, 1, 1), 4), (2, date(2023, 1, 1), None, 2.2)],
    ),
    QueryCase(
        grading.grade_changes,
        {
            "qc_report": rows(
                "period_end uom n",
                (year_end(2021), 4, 20),
                (year_end(2022), 1, 9),
                (year_end(2023), 2, 20),
                (year_end(2024), 1.5, 20),
            ),
            "targets": [VALID_LIMITS],
        },
        "metric review_year previous_year old_grade new_grade old_value new_value tiers_worse",
        [("cv", 2023, 2021, "Not met", "Desirable", 4, 2, -2)],
    ),
    QueryCase(
        grading.grade_scorecard,
        example.TABLES,
        "metric n_optimal n_desirable n_minimal n_not_met n_not_evaluated share_met",
        [
            ("cv", 1, 1, 0, 0, 6, 1),
            ("bias", 0, 0, 1, 1, 6, 0.5),
            ("te", 1, 0, 0, 1, 6, 0.5),
        ],
        where="assay IS NULL",
    ),
    QueryCase(
        grading.worst_measurands,
        example.TABLES,
        "rank_no measurand error_ratio main_cause",
        [(1, "Phe", 12.6 / 12, "imprecision"), (2, "Tyr", 8.9 / 15, "imprecision")],
    ),
    QueryCase(
        grading.assay_coverage,
        example.TABLES,
        "assay n_measurands has_qc has_eqa_analyte n_with_cv n_with_bias n_with_targets n_graded",
        [
            ("CSF", 1, True, False, 1, 0, 0, 0),
            ("Plasma", 4, True, True, 3, 4, 3, 2),
            ("Spot", 1, False, True, 0, 1, 0, 0),
            ("Urine", 1, True, False, 1, 0, 0, 0),
        ],
    ),
    QueryCase(
        grading.uncertainty_budget,
        {"qc_report": [{"uom": 3}], "eqa_results": make_results_with_bias([4, 8, 12])},
        "cv_pct bias_combined combined_pct expanded_pct imprecision_share bias_significant",
        [(3, 4, 5, 10, 0.36, False)],
    ),
    QueryCase(
        grading.sigma_metrics,
        example.TABLES,
        "measurand sigma control_level",
        [
            ("Phe", 1.5, "inadequate"),
            ("Tyr", 3.67, "strictest"),
            ("Met", None, None),
            ("Phe/Tyr", None, None),
        ],
        where="assay = 'Plasma'",
    ),
]

IMPRECISION_CASES = [
    QueryCase(
        imprecision.qc_report_sorted,
        {
            "qc_report": rows(
                "qc_name mean", ("a", 50), (None, 1), ("B", math.nan), ("B", 0)
            )
        },
        "line_no qc_name mean cv_pct",
        [
            (1, "B", 0, math.inf),
            (2, "B", None, None),
            (3, "a", 50, 10),
            (4, None, 1, 500),
        ],
    ),
    QueryCase(
        imprecision.qc_conditional_mean,
        {"qc_report": rows("mean uom", (50, 2), (100, 3.9), (75, None))},
        "n_lots mean_spread mean_level uom_spread uom_level",
        [(3, 2, None, 1.95, 2.95)],
    ),
    QueryCase(
        imprecision.qc_pooled_cv,
        {
            "qc_report": rows(
                "n uom mean", (11, 1), (11, 2), (21, 3), (61, 10), (9, 7), (20, 1, 0)
            )
        },
        "n_lots degrees_freedom mean_cv pooled_cv median_cv",
        [(4, 100, 4, math.sqrt((10 + 40 + 180 + 6000) / 100), 2.5)],
    ),
    QueryCase(
        imprecision.qc_instrument_comparison,
        {
            "qc_report": rows(
                "instrument lot mean uom",
                ("a", "1", 110, 11),
                ("B", "1", 80, 4),
                ("B", "1", 100, 3),
                ("a", "2", 50, 1),
                ("B", "2", 50, 1),
                ("B", "3", 50, 40),
            )
        },
        "instrument_a instrument_b n_lots diff_mean diff_sd cv_a cv_b",
        [("B", "a", 2, 10, math.sqrt(200), 3, 6)],
    ),
    QueryCase(
        imprecision.qc_lot_conflicts,
        {
            "qc_report": rows(
                "lot uom n", (None, 5), ("", 6), ("", 6), *[("L", 1)] * 2, ("L", 2, 9)
            )
        },
        "lot n_rows n_controls n_periods n_versions cv_min cv_max",
        [("", 2, 1, 1, 2, 5, 6)],
    ),
    QueryCase(
        imprecision.qc_threshold_sensitivity,
        {
            "qc_report": rows("n uom", (4, 8), (10, 3), (20, 1), (None, 9)),
            "targets": [VALID_LIMITS],
        },
        "min_count n_lots cv_pct cv_grade",
        [
            (1, 3, 4, "Not met"),
            (5, 2, 2, "Desirable"),
            (10, 2, 2, "Desirable"),
            (20, 1, 1, "Optimal"),
            (50, 0, None, "Not evaluated"),
        ],
    ),
]

BIAS_CASES = [
    QueryCase(
        bias.eqa_prepare,
        {
            "mappings": [
                LINKED_MAPPING,
                LINKED_MAPPING,
                SECOND_MAPPING,
                {"measurand": "unlinked", "scheme": "S"},
            ],
            "eqa_results": rows(
                "result_raw eqa_analyte", ("101",), ("200", "Y"), ("99", None)
            ),
        },
        "mapping_id result_id eqa_analyte bias_pct",
        [
            (1, 1, "X", 1),
            (2, 1, "X", 1),
            (3, None, "Y", None),
            (4, None, None, None),
            (None, 3, None, -1),
        ],
    ),
    QueryCase(
        bias.eqa_limit_sensitivity,
        {
            "eqa_results": make_results_with_bias([-25, 50, 80]),
            "targets": [VALID_LIMITS],
        },
        "bias_limit n_specimens bias_mean bias_expanded bias_grade",
        [
            (25, 0, None, None, "Not evaluated"),
            (50, 1, -25, None, "Not met"),
            (75, 2, 12.5, 106.07, "Not met"),
            (100, 3, 35, 108.17, "Not met"),
        ],
    ),
    QueryCase(
        bias.std_uncertainty_extract,
        {"analyte_scrape": SCRAPE_ROWS},
        "row_no specimen std_uncertainty in_step",
        [
            (3, "1C", None, True),
            (5, "2B", 5, True),
            (7, "3C", 6, False),
            (8, "1A", 7, True),
        ],
        where="row_no NOT IN (1, 2, 4)",
    ),
    QueryCase(
        bias.eqa_uncertainty_backfill,
        {
            "analyte_scrape": SCRAPE_ROWS,
            "eqa_results": rows(
                "specimen std_uncertainty",
                ("1A", math.nan),
                ("1B", 0),
                ("1C",),
                ("3C",),
                result_raw="50",
                target_raw="50",
            ),
        },
        "specimen origin target_unc_pct",
        [
            ("1A", "scraped", 14),
            ("1B", "reported", 0),
            ("1C", "default", 0),
            ("3C", "default", 0),
        ],
    ),
    QueryCase(
        bias.eqa_rolling_bias,
        {
            "eqa_results": [
                *reversed(make_results_with_bias(range(13))),
                {"result_raw": "ND"},
            ]
        },
        "seq_no n_window rolling_mean rolling_sd",
        [(1, 1, 0, None), (12, 12, 5.5, math.sqrt(13)), (13, 12, 6.5, math.sqrt(13))],
        where="seq_no IN (1, 12, 13, 14)",
    ),
    QueryCase(
        bias.bias_by_concentration,
        {
            "eqa_results": rows(
                "result_raw target_raw", ("11", "10"), ("13", "10"), ("95", "100")
            )
        },
        "band n_results target_min target_max bias_mean bias_sd",
        [(1, 2, 10, 10, 20, math.sqrt(200)), (3, 1, 100, 100, -5, None)],
    ),
    QueryCase(
        bias.ratio_bias_observed,
        {
            "mappings": [LINKED_MAPPING, SECOND_MAPPING, RATIO_MAPPING],
            "eqa_results": [
                *make_results_with_bias([30]),
                *make_results_with_bias([20, 0, 10]),
                *make_results_with_bias([-20, 0], eqa_analyte="Y"),
            ],
        },
        "n_pairs observed_mean observed_sd derived_bias",
        [(2, 25, statistics.stdev([50, 0]), 27.78)],
    ),
    QueryCase(
        bias.bias_quantiles_approx,
        {
            "eqa_results": [
                {"scheme": str(n % 3), "result_raw": str(100 + n)} for n in range(80)
            ]
        },
        "n_results bias_p025 bias_p500 bias_p975",
        [(80, 1, 39, 77)],
    ),
    QueryCase(
        bias.uncertainty_backtest,
        {
            "eqa_results": [
                *make_results_with_bias([0, 0.1, 0.2]),
                *make_results_with_bias([50], received_at=timestamp_at_day(365)),
                *make_results_with_bias(
                    [0.3, -0.1, 0.4, -0.2], tested_at=timestamp_at_day(365)
                ),
                *make_results_with_bias([9], tested_at=None),
            ]
        },
        "test_year n_results n_prior prior_bias prior_expanded n_inside coverage",
        [(2023, 4, 0, None, None, None, None), (2024, 4, 3, 0.1, 0.2, 2, 0.5)],
    ),
]

DATA_QUALITY_CASES = [
    QueryCase(
        data_quality.mappings_validate,
        {
            "mappings": [
                LINKED_MAPPING | {"sort_order": 1},
                LINKED_MAPPING
                | {"sort_order": 1, "range_lower": math.nan, "scheme": None},
                RATIO_MAPPING | {"sort_order": 2, "ratio_numerator": "r"},
                {
                    "measurand": "tied",
                    "sort_order": 2,
                    "is_ratio": None,
                    "range_upper": -1,
                },
                {"measurand": "unordered"},
                {"is_ratio": None},
            ]
        },
        "mapping_id fault",
        [
            *((2, fault) for fault in ("repeated_key", "bad_range", "half_eqa_link")),
            *(
                (3, fault)
                for fault in ("tied_order", "unknown_operand", "nested_ratio")
            ),
            (4, "tied_order"),
            (4, "missing_flag"),
            (5, "missing_order"),
            (6, "missing_key"),
        ],
    ),
    QueryCase(
        data_quality.targets_validate,
        {
            "targets": [
                VALID_LIMITS,
                VALID_LIMITS | {"cv_desirable": 3},
                VALID_LIMITS
                | {"measurand": "M", "te_optimal": 3.01, "te_desirable": math.nan},
                VALID_LIMITS | {"assay": None, "bias_optimal": 0},
            ]
        },
        "target_id fault",
        [
            (1, "repeated_in_edition"),
            *(
                (3, fault)
                for fault in ("unknown_measurand", "te_missing", "te_misordered")
            ),
            (4, "missing_key"),
            (4, "bias_not_positive"),
        ],
    ),
    QueryCase(
        data_quality.report_requests_validate,
        {
            "report_requests": [
                VALID_REQUEST | {"mu_doc_name": "sound"},
                VALID_REQUEST
                | {"qc_start_date": "01/01/2023", "measurand": " Multiple"},
                VALID_REQUEST | {"qc_end_date": "29/02/2023", "assay_name": "a"},
                VALID_REQUEST | {"mu_doc_name": ""},
            ]
        },
        "request_id fault",
        [
            *(
                (2, fault)
                for fault in ("name_clash", "reversed_dates", "near_multiple")
            ),
            *((3, fault) for fault in ("name_clash", "bad_date", "unknown_assay")),
            (4, "missing_field"),
        ],
    ),
    QueryCase(
        data_quality.eqa_file_preview,
        {
            "eqa_results": [{"result_id": n} for n in range(9, 2, -1)]
            + [{"source_file": "short"}]
        },
        "source_file seq_no n_file_rows result_id",
        [*(("file", n, 7, n + 2) for n in range(1, 6)), ("short", 1, 1, 8)],
    ),
    QueryCase(
        data_quality.eqa_amendments,
        {
            "eqa_results": rows(
                "received_at result_raw target_raw",
                (timestamp_at_day(5), "ND", "50"),
                (timestamp_at_day(0), "105", "100"),
                (timestamp_at_day(1, hours=23), " 1.05e2", "100.0"),
                (timestamp_at_day(5), "55", "50"),
                specimen="1",
            )
        },
        "result_id previous_id change old_bias_pct new_bias_pct days_later",
        [
            (3, 2, "repeat", 5, 5, 1),
            (1, 3, "both", 5, None, 3),
            (4, 1, "result", None, 10, 0),
        ],
    ),
    QueryCase(
        data_quality.eqa_exclusion_audit,
        {
            "eqa_exclusions": [{"specimen": name} for name in ("a", "a", "b", None)],
            "eqa_results": rows(
                "specimen result_raw",
                ("a", "110"),
                ("a", "ND"),
                ("b", "200"),
                (None, "101"),
            ),
        },
        "specimen n_entries n_results n_removed removed_bias_mean status",
        [
            ("a", 2, 2, 1, 10, "effective"),
            ("b", 1, 1, 0, None, "redundant"),
            (None, 1, 0, 0, None, "unmatched"),
        ],
    ),
    QueryCase(
        data_quality.linked_assay_groups,
        {
            "mappings": rows(
                "assay qc_name scheme eqa_analyte",
                ("a", "C (Urine)"),
                ("B", "C(CSF)", "S", "X"),
                ("c", "D", "S", "X"),
                ("d", "c", "S"),
                ("e", None, "S"),
                measurand="m",
            )
        },
        "assay group_name group_size group_measurands",
        [
            ("B", "B", 3, 3),
            ("a", "B", 3, 3),
            ("c", "B", 3, 3),
            ("d", "d", 1, 1),
            ("e", "e", 1, 1),
        ],
    ),
    QueryCase(
        data_quality.review_lineage,
        {
            "mappings": [
                LINKED_MAPPING,
                LINKED_MAPPING | {"qc_name": "C(CSF)"},
                RATIO_MAPPING | {"qc_name": "own"},
            ],
            "qc_report": [
                *rows(
                    "received_at",
                    [timestamp_at_day(0)],
                    [timestamp_at_day(2)],
                    instrument="AAA+",
                ),
                *rows(
                    "qc_name n uom",
                    ("C", 9, 1),
                    ("C", 10, None),
                    ("own",),
                    source_file="idle",
                ),
            ],
            "eqa_results": make_results_with_bias([1, 100], source_file="results"),
        },
        "measurand metric source_file n_rows last_received",
        [
            (measurand, *source)
            for measurand in "mr"
            for source in (
                ("cv", "file", 2, timestamp_at_day(2)),
                ("bias", "results", 1, timestamp_at_day(1)),
            )
        ],
    ),
    QueryCase(
        data_quality.targets_biological_check,
        {
            "targets": rows(
                "biol_cvi biol_cvg cv_desirable bias_desirable te_desirable",
                (3, 4, 1.6, 1.2, 0),
                (3, math.inf, math.nan),
                (0, 4, 1),
            )
        },
        "target_id limit_name derived_limit status",
        [
            (1, "cv_desirable", 1.5, "looser"),
            (1, "bias_desirable", 1.25, "agrees"),
            (1, "te_desirable", 3.725, "stricter"),
            (2, "cv_desirable", 1.5, "missing"),
        ],
        where="limit_name LIKE '%desirable'",
    ),
]

PUBLISHING_CASES = [
    QueryCase(
        publishing.eqa_summary_export,
        example.TABLES,
        "line_no measurand n_specimens bias_mean bias_sd bias_expanded",
        [
            (1, "Phe", 3, 6, 4, 10),
            (2, "Tyr", 2, -4, 1.41, 2.83),
            (3, "Phe/Tyr", 0, 10.42, None, 10.39),
            (4, "Met", 1, 80, None, None),
        ],
        where="assay = 'Plasma'",
    ),
    QueryCase(
        publishing.scheme_bias_points_export,
        example.TABLES,
        "result_id panel_no x_min x_max y_min y_max",
        [(1, 2, 50, 200, -5, 80), (11, 1, 30, 30, -5, 80), (13, 1, 10, 10, 0, 0)],
        where="result_id IN (1, 5, 10, 11, 13)",
    ),
    QueryCase(
        publishing.report_measurand_table,
        {
            "qc_report": rows(
                "period_end uom", (year_end(2022), 2), (date(2023, 1, 1), 6)
            ),
            "report_requests": [
                VALID_REQUEST | {"qc_end_date": end_date}
                for end_date in ("31/12/2022", "01/01/2023", "1/1/2023")
            ],
        },
        "request_id period_ok n cv_pct expanded_uncertainty",
        [(1, True, 20, 2, 4), (2, True, 40, 4, 8), (3, False, None, None, None)],
    ),
]


def make_bias_trend_case():
    targets = np.arange(10, 130, 10)
    biases = np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 13, 15, 8])
    (slope, intercept), covariance = np.polyfit(targets, biases, 1, cov=True)
    raw_values = zip(map(str, targets), map(str, targets * (100 + biases) / 100))
    r_squared = np.corrcoef(targets, biases)[0, 1] ** 2
    return QueryCase(
        learning.bias_trend_fit,
        {"eqa_results": rows("target_raw result_raw", *raw_values)},
        "n_results intercept slope slope_se r_squared bias_varies",
        [(12, intercept, slope, covariance[0, 0] ** 0.5, r_squared, True)],
    )


def make_precision_profile_case():
    """Build a case where the second measurand's CV rises with level, clamping its SD floor to 0."""
    n = np.array([10, 20, 30, 40])
    means = np.array([5.0, 10, 50, 200])
    falling_cv_sds = np.array([1.1, 1.1, 2.9, 9.8])
    rising_cv_sds = means * [0.01, 0.02, 0.03, 0.04]
    slope, intercept = np.polyfit(
        means**-2, (falling_cv_sds / means) ** 2, 1, w=np.sqrt(n - 1)
    )
    mean_squared_cv = np.average((rising_cv_sds / means) ** 2, weights=n - 1)
    qc_rows = [
        *rows("n mean uom", *zip(n, means, falling_cv_sds)),
        *rows("n mean uom", *zip(n, means, rising_cv_sds), qc_name="D"),
    ]
    return QueryCase(
        learning.precision_profile_fit,
        {"mappings": [LINKED_MAPPING, SECOND_MAPPING], "qc_report": qc_rows},
        "measurand sd_floor cv_plateau level_cv20",
        [
            (
                "m",
                slope**0.5,
                100 * intercept**0.5,
                (slope / (0.04 - intercept)) ** 0.5,
            ),
            ("k", 0, 100 * mean_squared_cv**0.5, 0),
        ],
    )


FIT_CASES = [make_bias_trend_case(), make_precision_profile_case()]
CASES = [
    *GRADING_CASES,
    *IMPRECISION_CASES,
    *BIAS_CASES,
    *DATA_QUALITY_CASES,
    *PUBLISHING_CASES,
    *FIT_CASES,
]


@pytest.fixture(scope="module")
def edge_results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edges")

    def run_case(case):
        (data_dir := root / case.query.__name__).mkdir()
        result_df = case.query(
            spark,
            write_tables(data_dir, **{"mappings": [LINKED_MAPPING]} | case.tables),
        )
        return result_df.filter(case.where).select(*case.columns.split()).toArrow()

    return run_queries_concurrently(request, run_case)


@pytest.mark.parametrize("query", CASES, ids=lambda case: case.query.__name__)
def test_query_matches_hand_computed_results(edge_results, query):
    assert_rows_equal(edge_results[query].result(), query.expected)
