"""DuckDB SQL for the queries in `publishing`: the expected contents of their output files."""

from assaylens.queries.bias_sql import (
    EQA_OUTLIER_REVIEW,
    EQA_PREPARE,
    EQA_SUMMARY,
    SERIES_RESULTS,
)
from assaylens.queries.grading_sql import PERFORMANCE_TABLE
from assaylens.queries.imprecision_sql import (
    LARGE_LOTS,
    QC_LOT_CONFLICTS,
    QC_LOT_SUMMARY_WITH_TOTALS,
    QC_PREPARE,
    QC_SUMMARY,
    qc_summary_by_scenario_sql,
)
from assaylens.queries.inputs_sql import (
    MEASURAND_CATALOG,
    NAMED_MAPPINGS,
    parse_dmy_date,
)

_HAS_QC = f"assay IN (SELECT assay FROM ({QC_PREPARE}))"

QC_SUMMARY_EXPORT = f"""
SELECT * EXCLUDE (sort_order) FROM ({QC_LOT_SUMMARY_WITH_TOTALS}) WHERE {_HAS_QC}"""

QC_LOT_PIVOT = f"""
WITH lines AS (
    SELECT * REPLACE (coalesce(instrument, '') AS instrument, coalesce(lot, '') AS lot)
    FROM ({QC_SUMMARY_EXPORT}) WHERE assay NOT IN (SELECT assay FROM ({QC_LOT_CONFLICTS}))
), sheets AS (
    SELECT assay, measurand,
        flatten(list([prefix || 'n', prefix || 'mean', prefix || 'uom', prefix || 'cv_pct']
            ORDER BY instrument, lot)) AS lot_headers,
        flatten(list([n, mean, uom, cv_pct] ORDER BY instrument, lot)) AS lot_cells
    FROM ({MEASURAND_CATALOG})
    JOIN (
        SELECT DISTINCT assay, instrument, lot, instrument || '__' || lot || '__' AS prefix
        FROM lines WHERE n IS NOT NULL
    ) USING (assay)
    LEFT JOIN lines USING (assay, measurand, instrument, lot) GROUP BY ALL
)
SELECT assay, measurand, seq_no,
    list_concat(lot_headers, ['all_n', 'all_uom', 'all_cv_pct', 'all_expanded_uncertainty'])
        AS headers,
    list_concat(lot_cells, [n, uom, cv_pct, expanded_uncertainty]) AS cells
FROM ({MEASURAND_CATALOG}) JOIN ({QC_SUMMARY}) USING (assay, measurand)
LEFT JOIN sheets USING (assay, measurand) WHERE assay IN (SELECT assay FROM lines)"""

EQA_SUMMARY_EXPORT = f"""
SELECT assay, measurand,
    row_number() OVER (PARTITION BY assay ORDER BY sort_order, measurand)::INT AS line_no,
    * EXCLUDE (assay, measurand, sort_order)
FROM ({EQA_SUMMARY})"""

PERFORMANCE_EXPORT_COMBINED = f"""
SELECT assay, measurand, row_number() OVER (ORDER BY assay, sort_order, measurand) AS line_no,
    * EXCLUDE (assay, measurand, sort_order)
FROM ({PERFORMANCE_TABLE}) WHERE {_HAS_QC}"""

PERFORMANCE_EXPORT_BY_ASSAY = f"""
SELECT assay, count(*) AS n_rows, arg_min(measurand, line_no) AS first_measurand,
    arg_max(measurand, line_no) AS last_measurand,
    3 * count(*) - count(cv_pct) - count(bias_pct) - count(total_error) AS n_blank_cells,
    count(*) FILTER ('Not met' IN (cv_grade, bias_grade, te_grade)) AS n_not_met,
    max(total_error) AS max_total_error
FROM ({PERFORMANCE_EXPORT_COMBINED}) GROUP BY assay"""

ASSAY_BIAS_POINTS = f"""
SELECT assay, measurand, mapping_id, result_id,
    dense_rank() OVER (PARTITION BY assay ORDER BY seq_no)::INT AS panel_no, target, bias_pct
FROM ({EQA_PREPARE}) JOIN ({MEASURAND_CATALOG}) USING (assay, measurand)
WHERE result_id IS NOT NULL"""

SCHEME_BIAS_POINTS = f"""
SELECT result_id, scheme, eqa_analyte,
    dense_rank() OVER (plot ORDER BY eqa_analyte)::INT AS panel_no, target, bias_pct,
    min(target) OVER panel AS x_min, max(target) OVER panel AS x_max,
    min(bias_pct) OVER plot AS y_min, max(bias_pct) OVER plot AS y_max
FROM ({SERIES_RESULTS})
WINDOW plot AS (PARTITION BY scheme), panel AS (PARTITION BY scheme, eqa_analyte)"""

REPORT_FIELDS = """
SELECT * EXCLUDE (measurand),
    if(measurand = 'multiple',
        'The measurands for the procedure are described in the following table:',
        'The measurand is the ' || measurand) AS measurand_sentence,
    mu_doc_name || '.docx' AS document_file
FROM report_requests"""

_REQUEST_PERIODS = f"""
SELECT request_id AS scenario, mu_doc_no, assay_name AS assay,
    {parse_dmy_date("qc_start_date")} AS first_day, {parse_dmy_date("qc_end_date")} AS last_day
FROM report_requests"""

REPORT_MEASURAND_TABLE = f"""
SELECT scenario AS request_id, mu_doc_no, assay, measurand, seq_no,
    coalesce(first_day <= last_day, false) AS period_ok, n, cv_pct, expanded_uncertainty
FROM ({qc_summary_by_scenario_sql(_REQUEST_PERIODS, "n >= 10 AND period_end BETWEEN first_day AND last_day")})
JOIN ({_REQUEST_PERIODS}) USING (scenario, assay)"""

ASSAY_REVIEW_SHEETS = f"""
WITH lots AS (
    SELECT * REPLACE (coalesce(instrument, '') AS instrument, coalesce(lot, '') AS lot)
    FROM ({LARGE_LOTS}) WHERE assay NOT IN (SELECT assay FROM ({QC_LOT_CONFLICTS}))
), cells AS (
    SELECT assay, measurand, 4 * (lot_no - 1) + unnest([1, 2, 3, 4]) AS item_no,
        instrument || '__' || lot || '__' || unnest(['n', 'mean', 'uom', 'cv_pct']) AS item,
        unnest([n, mean, uom, cv_pct]) AS value
    FROM (
        FROM lots SELECT *, dense_rank() OVER (PARTITION BY assay ORDER BY instrument, lot) lot_no
    )
), outliers AS MATERIALIZED (
    {EQA_OUTLIER_REVIEW}
), graded AS (
    WITH eqa_results AS (FROM eqa_results ANTI JOIN outliers USING (result_id)) {PERFORMANCE_TABLE}
)
SELECT assay, 'lots' AS sheet, measurand, item_no, item, value, NULL AS grade
FROM cells WHERE value IS NOT NULL
UNION ALL
SELECT DISTINCT assay, 'dropped', measurand, result_id, specimen, bias_pct, NULL
FROM outliers JOIN ({NAMED_MAPPINGS}) USING (scheme, eqa_analyte)
UNION ALL
SELECT assay, 'grades', measurand, unnest([1, 2, 3]), unnest(['cv', 'bias', 'te']),
    unnest([cv_pct, bias_pct, total_error]), unnest([cv_grade, bias_grade, te_grade])
FROM graded WHERE assay IN (SELECT assay FROM ({NAMED_MAPPINGS}))"""
