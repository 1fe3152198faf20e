"""Small input tables full of edge cases. All names and values are synthetic.

Keys are sampled from small pools, which produces duplicates, ties and collisions. The data is
also skewed: one control, one series and one file each hold a large share of the rows.
"""

import math
import random
from datetime import date

from assaylens.schemas import LIMIT_COLUMNS
from tests.support import timestamp_at_day

ASSAYS = [
    "A",
    "a",
    "A ",
    'q"uote, 50%/x:y',
    "line\r\nbreak",
    "",
    "ß\U0001d538",
    "ß\ufffd",
    None,
]
MEASURANDS = ["m1", "m2", "m3", "M1", "m,4", "", "µ", "r1", "r2", None]
CONTROLS = ["C", "C", "C", "D", "c", "C(CSF)", "Control with a long name", "", None]
SCHEMES = ["S", "S", "S", "S", "T", "", None]
ANALYTES = ["X", "X", "X", "X", "Y", "x", "Élément", "", None]
SPECIMENS = [
    *(f"{n}{letter}" for n in range(97, 103) for letter in "ABC"),
    "2023.10",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "1e999",
    "1e-3",
    ".5",
    "5.",
    " +1E2 ",
    "-100",
    "199.96",
    "200",
    "175",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "<5",
    "12,5",
    "NaN",
    "inf",
    "5d",
    "1_000",
    "\t5",
    "5\n",
    "１２",
    ".",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, 0.0, -2.5]
DATES = [
    "01/01/2022",
    "31/12/2022",
    "31/12/2023",
    "29/02/2023",
    "1/1/2022",
    "01/01/0000",
    "",
    None,
]


def generate_edge_case_tables(seed):
    """Generate rows for every table but the inbox and templates, as kwargs for `write_tables`."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(default, edge_cases, probability=0.1):
        return choice(edge_cases) if rng.random() < probability else default

    def generate_rows(n, make_row):
        rows = [make_row() for _ in range(n)]
        return rows + rng.choices(rows, k=n // 10) + [rows[0]] * (n // 20)

    def make_mapping():
        control = choice(CONTROLS[1:])
        return {
            "assay": choice(ASSAYS),
            "measurand": choice(MEASURANDS),
            "sort_order": choice([None, -1, 1, 2, 3]),
            "is_ratio": choice([False, False, True, None]),
            "ratio_numerator": choice(MEASURANDS),
            "ratio_denominator": choice(MEASURANDS[:4]),
            "qc_name": control and control + choice(["", "", " (Urine)", "(CSF)"]),
            "scheme": choice(SCHEMES),
            "eqa_analyte": choice(ANALYTES),
            "range_lower": maybe_replace(0.0, [*EDGE_CASE_DOUBLES, 40.0], 0.3),
            "range_upper": maybe_replace(9999999.0, [*EDGE_CASE_DOUBLES, 40.0], 0.3),
        }

    def make_qc_row():
        return {
            "qc_name": maybe_replace(
                choice(CONTROLS), [" control with long name", "Cx", "unheard of"]
            ),
            "instrument": choice(["AAA+", "AAA+", "aaa+", "I,1", "", None]),
            "lot": choice(["AAU1", "aau1", "L.1", "L2", "L3", "", None]),
            "n": choice([None, 0, 4, 9, 10, 10, 25, 60, 61]),
            "mean": maybe_replace(
                choice([8.0, 20.0, 40.0, 123.456]), [None, math.nan, 0.0, -2.5], 0.04
            ),
            "uom": maybe_replace(
                rng.randrange(100, 4000, 5) / 1000, [None, math.nan, 0.0, -2.5]
            ),
            "period_end": choice(
                [date(2021, 12, 31), date(2022, 1, 1), date(2022, 12, 31)]
            ),
            "source_file": choice(["a.xlsx", "b.xlsx"]),
            "received_at": timestamp_at_day(
                choice([-1, 0, 400]), hours=choice([0, 23])
            ),
        }

    def make_eqa_result():
        tested_at = timestamp_at_day(
            choice([0, 31, 59, 365, 600]), microseconds=choice([-1, 0])
        )
        delay = timestamp_at_day(
            choice([0, 60, 180]), microseconds=choice([0, 1])
        ) - timestamp_at_day(0)
        target = choice([10, 40, 100, 100])
        measured = f"{target * rng.gauss(1.1, 0.06):.2f}"
        return {
            "scheme": choice(SCHEMES),
            "eqa_analyte": maybe_replace(choice(ANALYTES), ["élement", "Z"], 0.03),
            "specimen": choice(SPECIMENS),
            "result_raw": maybe_replace(
                measured, EDGE_CASE_NUMBERS + INVALID_NUMBERS, 0.2
            ),
            "target_raw": maybe_replace(
                str(target), EDGE_CASE_NUMBERS + INVALID_NUMBERS
            ),
            "std_uncertainty": maybe_replace(
                choice([None, 0.25, 1.5, 2.0]), EDGE_CASE_DOUBLES, 0.02
            ),
            "tested_at": maybe_replace(tested_at, [None]),
            "source_file": choice(["a.csv", "a.csv", "b.csv", ""]),
            "received_at": tested_at + delay,
        }

    def make_exclusion():
        return {
            "scheme": choice(SCHEMES),
            "eqa_analyte": choice(ANALYTES),
            "specimen": choice(SPECIMENS),
        }

    def make_scrape_row():
        return {
            "source_file": choice(["a.csv", "a.csv", "b.csv"]),
            "stat_name": maybe_replace(
                "Standard Uncertainty", ["SD", "standard uncertainty", None], 0.3
            ),
            "stat_value": maybe_replace(rng.randrange(1, 50) / 10, EDGE_CASE_DOUBLES),
            "scheme": choice(SCHEMES),
            "eqa_analyte": choice(ANALYTES),
            "distribution": choice(["99", "100", "100", None]),
            "received_at": timestamp_at_day(choice([0, 1])),
        }

    def make_target():
        base_limit = choice([2.25, 3.96, 12.0])
        return {
            "assay": choice([*ASSAYS, "only in targets"]),
            "measurand": choice(MEASURANDS),
            "issued_on": choice(
                [date(2021, 1, 1), date(2022, 12, 31), date(2023, 1, 1)]
            ),
            **{
                name: maybe_replace(base_limit * (i + 1), EDGE_CASE_DOUBLES, 0.05)
                for i, name in enumerate(LIMIT_COLUMNS)
            },
        }

    def make_biological_variation(n):
        values = [9.0, 15.84, *EDGE_CASE_DOUBLES]
        return {"biol_cvi": values[n % 7], "biol_cvg": values[n // 7 % 7]}

    def make_request():
        return {
            "mu_doc_no": maybe_replace("007", ["", None]),
            "mu_doc_name": choice(
                [f"Report {rng.randrange(30)}", "../up", "<&>\x01\n", None]
            ),
            "assay_name": choice([*ASSAYS, "unknown"]),
            "assay_sop_doc_no": "P1",
            "assay_sop_name": "Procédure",
            "measurand": choice(
                ["multiple", " Multiple ", "multiples", "amount of m1", None]
            ),
            "qc_start_date": maybe_replace(DATES[0], DATES, 0.5),
            "qc_end_date": maybe_replace(DATES[1], DATES, 0.5),
        }

    # Two fixed assays: one with a valid ratio and a sparse lot sheet, and one whose only lot is
    # below the minimum count.
    ratio_fields = {
        "is_ratio": True,
        "ratio_numerator": "m1",
        "ratio_denominator": "m2",
    }
    fixed_mappings = [
        {
            "assay": "quiet",
            "measurand": "m1",
            "qc_name": "Q1",
            "scheme": "S",
            "eqa_analyte": "X",
        },
        {
            "assay": "quiet",
            "measurand": "m2",
            "qc_name": "Q2",
            "scheme": "S",
            "eqa_analyte": "Y",
        },
        {"assay": "quiet", "measurand": "m2", "scheme": "S", "eqa_analyte": "x"},
        {"assay": "quiet", "measurand": "m3", **ratio_fields},
        {"assay": "short", "measurand": "m1", "qc_name": "Q3"},
    ]
    fixed_qc_rows = [
        {"qc_name": "Q1", "lot": None},
        {"qc_name": "Q1", "lot": "L3", "mean": 0.0},
        {"qc_name": "Q2", "lot": "L2"},
        {"qc_name": "Q3", "n": 9},
    ]
    return {
        "mappings": generate_rows(80, make_mapping) + fixed_mappings,
        "qc_report": generate_rows(200, make_qc_row) + fixed_qc_rows,
        "eqa_results": generate_rows(900, make_eqa_result),
        "eqa_exclusions": generate_rows(20, make_exclusion),
        "analyte_scrape": generate_rows(300, make_scrape_row),
        "targets": [
            row | make_biological_variation(n)
            for n, row in enumerate(generate_rows(140, make_target))
        ],
        "report_requests": generate_rows(40, make_request),
    }
