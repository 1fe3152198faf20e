"""A synthetic laboratory dataset small enough to verify by hand."""

from assaylens.schemas import LIMIT_COLUMNS


def _make_rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


TABLES = {
    "mappings": [
        *_make_rows(
            "assay measurand sort_order qc_name scheme eqa_analyte range_lower range_upper",
            ("Plasma", "Phe", 1, "PHE", "AA", "Phenylalanine", 10, 1000),
            ("Plasma", "Tyr", 2, "TYR", "AA", "Tyrosine"),
            ("Plasma", "Met", 4, "MET", "AA", "Methionine"),
            ("Urine", "Phe", 1, "PHE (Urine)"),
            ("CSF", "Phe", 1, "PHE(CSF)", None, None, 50, 150),
            ("Spot", "C0", 1, "C0", "AC", "Carnitine"),
        ),
        *_make_rows(
            "assay measurand sort_order is_ratio ratio_numerator ratio_denominator",
            ("Plasma", "Phe/Tyr", 3, True, "Phe", "Tyr"),
        ),
    ],
    "qc_report": _make_rows(
        "qc_name instrument lot n mean uom",
        ("PHE", "AAA+", "L1", 20, 100, 3),
        ("PHE", "AAA+", "L1", 20, 100, 3),
        ("PHE", "MS1", "L2", 10, 1000, 50),
        ("PHE", "MS1", "L3", 30, 5, 1),
        ("PHE", "AAA+", "AAU1", 12, 50, 4),
        ("TYR", "MS1", "L1", 15, 200, 6),
        ("TYR", "MS1", "L2", 9, 80, 8),
    ),
    "eqa_results": _make_rows(
        "scheme eqa_analyte specimen result_raw target_raw std_uncertainty",
        ("AA", "Phenylalanine", "2020.01", "102", "100", 3),
        ("AA", "Phenylalanine", "2020.02", "212", "200", 6),
        ("AA", "Phenylalanine", "2020.10", "55", "50", 1.5),
        ("AA", "Phenylalanine", "2020.04", "<5", "4"),
        ("AA", "Phenylalanine", "2020.05", "200", "100"),
        ("AA", "Tyrosine", "2020.01", "95", "100"),
        ("AA", "Tyrosine", "2020.02", "97", "100"),
        ("AA", "Tyrosine", "2020.03", "4", "0"),
        ("AA", "Tyrosine", "2020.04", "0", "0"),
        ("AA", "Methionine", "2020.01", "45", "30"),
        ("AA", "Methionine", "2020.04", "54", "30", 0.3),
        ("AC", "Carnitine", "101A", "21", "20"),
        ("ZZ", "Unmapped", "1", "10", "10"),
    ),
    "eqa_exclusions": _make_rows(
        "scheme eqa_analyte specimen", ("AA", "Methionine", "2020.01")
    ),
    "targets": _make_rows(
        " ".join(["assay", "measurand", *LIMIT_COLUMNS]),
        ("Plasma", "Phe", 2, 3.96, 6, 3, 5, 7, 6, 10, 12),
        ("Plasma", "Tyr", 3, 5, 7, 1, 2, None, 9, 12, 15),
        ("Plasma", "Met", 2, 4, 6, 3, 5, 7, 6, 10, 12),
        ("Plasma", "Gly", 2, 4, 6, 3, 5, 7, 6, 10, 12),
    ),
}

_NOT_EVALUATED = "Not evaluated"

EXPECTED_PERFORMANCE = [
    ("CSF", "Phe", 5.5, _NOT_EVALUATED, None, _NOT_EVALUATED, None, _NOT_EVALUATED),
    # The 3.96 limit is rounded to 4.0 and is inclusive.
    ("Plasma", "Phe", 4, "Desirable", 6, "Minimal", 12.6, "Not met"),
    # 4 + 1.65 * 3 is just below 8.95 in floating point. The bias has no minimal limit to exceed.
    ("Plasma", "Tyr", 3, "Optimal", -4, _NOT_EVALUATED, 8.9, "Optimal"),
    (
        "Plasma",
        "Phe/Tyr",
        5,
        _NOT_EVALUATED,
        10.42,
        _NOT_EVALUATED,
        18.7,
        _NOT_EVALUATED,
    ),
    ("Plasma", "Met", None, _NOT_EVALUATED, 80, "Not met", None, _NOT_EVALUATED),
    ("Plasma", "Gly", None, _NOT_EVALUATED, None, _NOT_EVALUATED, None, _NOT_EVALUATED),
    ("Spot", "C0", None, _NOT_EVALUATED, 5, _NOT_EVALUATED, None, _NOT_EVALUATED),
    ("Urine", "Phe", 8, _NOT_EVALUATED, None, _NOT_EVALUATED, None, _NOT_EVALUATED),
]
