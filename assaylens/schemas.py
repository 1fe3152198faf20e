"""Keys and declared schemas of the input tables."""

# Measurand names are only unique within an assay.
MEASURAND_KEY = ["assay", "measurand"]
# A series is all external quality assessment (EQA) results for one analyte of one scheme.
SERIES_KEY = ["scheme", "eqa_analyte"]
SPECIMEN_KEY = [*SERIES_KEY, "specimen"]

METRICS = ["cv", "bias", "te"]
TIERS = ["optimal", "desirable", "minimal"]
LIMIT_COLUMNS = [f"{metric}_{tier}" for metric in METRICS for tier in TIERS]

MAPPING_FIELDS = [
    "sort_order",
    "is_ratio",
    "ratio_numerator",
    "ratio_denominator",
    "qc_name",
    "scheme",
    "eqa_analyte",
    "range_lower",
    "range_upper",
]
REQUEST_FIELDS = [
    "mu_doc_no",
    "mu_doc_name",
    "assay_name",
    "assay_sop_doc_no",
    "assay_sop_name",
    "measurand",
    "qc_start_date",
    "qc_end_date",
]

TABLE_SCHEMAS = {
    "mappings": """
        mapping_id bigint, assay string, measurand string, sort_order int, is_ratio boolean,
        ratio_numerator string, ratio_denominator string, qc_name string, scheme string,
        eqa_analyte string, range_lower double, range_upper double""",
    "qc_report": """
        qc_name string, instrument string, lot string, n bigint, mean double, intra double,
        inter double, uom double, expanded_uom double, period_end date, source_file string,
        received_at timestamp""",
    "eqa_results": """
        result_id bigint, scheme string, eqa_analyte string, specimen string, result_raw string,
        target_raw string, std_uncertainty double, tested_at timestamp, source_file string,
        received_at timestamp""",
    "eqa_exclusions": "scheme string, eqa_analyte string, specimen string, reason string",
    "analyte_scrape": """
        source_file string, row_no bigint, stat_name string, stat_value double, scheme string,
        eqa_analyte string, distribution string, received_at timestamp""",
    "targets": f"""
        target_id bigint, assay string, measurand string, biol_cvi double, biol_cvg double,
        {", ".join(f"{limit} double" for limit in LIMIT_COLUMNS)}, target_source string, issued_on date""",
    "report_requests": f"""
        request_id bigint, {", ".join(f"{field} string" for field in REQUEST_FIELDS)}""",
    "report_templates": "template_id bigint, assay_name string, content binary",
    "inbox_files": "file_path string, received_at timestamp, content binary",
}
