"""DuckDB SQL for the queries in `grading`."""

from assaylens.queries.bias_sql import (
    CLEAN_RESULTS,
    EQA_SUMMARY,
    eqa_summary_by_scenario,
)
from assaylens.queries.imprecision_sql import (
    QC_PREPARE,
    QC_SUMMARY,
    qc_summary_by_scenario_sql,
)
from assaylens.queries.inputs_sql import (
    MEASURAND_CATALOG,
    NAMED_MAPPINGS,
    TARGETS_CURRENT,
    TARGETS_HISTORY,
    grade,
    round_half_even,
    to_utc,
)

# Use printf for total error because it rounds the exact binary floating-point value.
_GRADED_COLUMNS = f"""
    cv_pct, {grade("cv_pct", "cv")} AS cv_grade,
    bias_mean AS bias_pct, {grade("bias_mean", "bias")} AS bias_grade,
    printf('%.1f', abs(bias_mean) + 1.65e0 * cv_pct)::DOUBLE AS total_error,
    {grade("total_error", "te")} AS te_grade"""

PERFORMANCE_TABLE = f"""
SELECT assay, measurand, {_GRADED_COLUMNS}, q.sort_order
FROM ({QC_SUMMARY}) AS q JOIN ({EQA_SUMMARY}) USING (assay, measurand)
FULL JOIN ({TARGETS_CURRENT}) USING (assay, measurand)"""

_REVIEW_YEARS = f"""
SELECT assay, year(period_end) AS scenario FROM ({QC_PREPARE})
UNION
SELECT assay, year({to_utc("tested_at")}) FROM ({NAMED_MAPPINGS})
JOIN ({CLEAN_RESULTS}) USING (scheme, eqa_analyte) WHERE tested_at IS NOT NULL"""

PERFORMANCE_BY_YEAR = f"""
SELECT q.assay, q.measurand, scenario::INT AS review_year, {_GRADED_COLUMNS}
FROM ({qc_summary_by_scenario_sql(_REVIEW_YEARS, "n >= 10 AND year(period_end) = scenario")}) AS q
JOIN ({eqa_summary_by_scenario(_REVIEW_YEARS, f"year({to_utc('tested_at')}) = scenario")})
    USING (assay, measurand, scenario)
ASOF LEFT JOIN ({TARGETS_HISTORY}) AS t ON t.assay = q.assay AND t.measurand = q.measurand
    AND make_date(scenario, 12, 31) >= t.valid_from"""

PERFORMANCE_REFRESH = f"""
WITH earlier AS (
    WITH qc_report AS (
        SELECT * FROM qc_report WHERE {to_utc("received_at")} < '2025-03-01'
    ), eqa_results AS (
        SELECT * FROM eqa_results WHERE {to_utc("received_at")} < '2025-03-01'
    ) {PERFORMANCE_TABLE}
)
SELECT later.* EXCLUDE (sort_order), earlier.total_error AS old_total_error,
    earlier.te_grade AS old_te_grade, later IS DISTINCT FROM earlier AS changed
FROM ({PERFORMANCE_TABLE}) AS later JOIN earlier USING (assay, measurand)"""

_UNPIVOT_METRICS = """
    unnest(['cv', 'bias', 'te']) AS metric, unnest([cv_pct, bias_pct, total_error]) AS figure,
    unnest([cv_grade, bias_grade, te_grade]) AS grade"""
_TIERS = "['Optimal', 'Desirable', 'Minimal', 'Not met']"

GRADE_CHANGES = f"""
SELECT assay, measurand, metric, review_year, lag(review_year) OVER in_time AS previous_year,
    lag(grade) OVER in_time AS old_grade, grade AS new_grade,
    lag(figure) OVER in_time AS old_value, figure AS new_value,
    list_position({_TIERS}, new_grade) - list_position({_TIERS}, old_grade) AS tiers_worse
FROM (SELECT *, {_UNPIVOT_METRICS} FROM ({PERFORMANCE_BY_YEAR})) WHERE grade <> 'Not evaluated'
WINDOW in_time AS (PARTITION BY assay, measurand, metric ORDER BY review_year)
QUALIFY old_grade <> new_grade"""

GRADE_SCORECARD = f"""
SELECT assay, metric, count(*) FILTER (grade = 'Optimal') AS n_optimal,
    count(*) FILTER (grade = 'Desirable') AS n_desirable,
    count(*) FILTER (grade = 'Minimal') AS n_minimal,
    count(*) FILTER (grade = 'Not met') AS n_not_met,
    count(*) FILTER (grade = 'Not evaluated') AS n_not_evaluated,
    (n_optimal + n_desirable + n_minimal) / nullif(count(*) - n_not_evaluated, 0) AS share_met
FROM (SELECT *, {_UNPIVOT_METRICS} FROM ({PERFORMANCE_TABLE})) GROUP BY metric, ROLLUP (assay)"""

WORST_MEASURANDS = f"""
SELECT assay,
    row_number() OVER (
        PARTITION BY assay ORDER BY total_error / te_minimal DESC, measurand
    )::INT AS rank_no,
    measurand, total_error, te_minimal, total_error / te_minimal AS error_ratio,
    if(abs(bias_pct) > 1.65e0 * cv_pct, 'bias', 'imprecision') AS main_cause
FROM ({PERFORMANCE_TABLE}) JOIN ({TARGETS_CURRENT}) USING (assay, measurand)
WHERE isfinite(total_error) AND te_minimal > 0 QUALIFY rank_no <= 3"""

ASSAY_COVERAGE = f"""
SELECT assay, count(*) AS n_measurands, assay IN (SELECT assay FROM ({QC_PREPARE})) AS has_qc,
    assay IN (SELECT assay FROM ({NAMED_MAPPINGS}) WHERE eqa_analyte IS NOT NULL)
        AS has_eqa_analyte,
    count(cv_pct) AS n_with_cv, count(bias_pct) AS n_with_bias, count(issued_on) AS n_with_targets,
    count(*) FILTER (te_grade <> 'Not evaluated') AS n_graded
FROM ({MEASURAND_CATALOG}) JOIN ({PERFORMANCE_TABLE}) USING (assay, measurand)
LEFT JOIN ({TARGETS_CURRENT}) USING (assay, measurand) GROUP BY assay"""

UNCERTAINTY_BUDGET = f"""
SELECT assay, measurand, cv_pct, bias_combined,
    sqrt(cv_pct * cv_pct + bias_combined * bias_combined) AS combined_pct,
    2 * combined_pct AS expanded_pct,
    if(isfinite(combined_pct) AND combined_pct > 0, cv_pct ** 2 / combined_pct ** 2, NULL)
        AS imprecision_share,
    abs(bias_mean) > bias_expanded AS bias_significant
FROM ({QC_SUMMARY}) JOIN ({EQA_SUMMARY}) USING (assay, measurand)"""

SIGMA_METRICS = f"""
SELECT assay, measurand, cv_pct, bias_pct, te_minimal,
    if(isfinite(cv_pct + bias_pct + te_minimal) AND cv_pct > 0 AND te_minimal > 0,
        {round_half_even("(te_minimal - abs(bias_pct)) / cv_pct", 2)}, NULL) AS sigma,
    CASE WHEN sigma >= 6 THEN 'relaxed' WHEN sigma >= 5 THEN 'standard'
        WHEN sigma >= 4 THEN 'strict' WHEN sigma >= 3 THEN 'strictest'
        WHEN sigma < 3 THEN 'inadequate' END AS control_level
FROM ({MEASURAND_CATALOG}) JOIN ({PERFORMANCE_TABLE}) USING (assay, measurand)
LEFT JOIN ({TARGETS_CURRENT}) USING (assay, measurand)"""

_PEER_METRIC_VALUES = f"""
SELECT assay, measurand, metric, abs(figure) AS value
FROM (
    SELECT assay, measurand, unnest(['cv', 'bias', 'te']) AS metric,
        unnest([cv_pct, bias_pct, total_error]) AS figure
    FROM ({PERFORMANCE_TABLE}) JOIN ({MEASURAND_CATALOG}) USING (assay, measurand)
    WHERE NOT is_ratio
)
WHERE isfinite(figure)"""

ASSAY_PEER_COMPARISON = f"""
WITH figures AS MATERIALIZED ({_PEER_METRIC_VALUES})
SELECT own.assay, own.measurand, own.metric, own.value, count(peer.value) AS n_peers,
    count(*) FILTER (peer.value < own.value) AS n_better, median(peer.value) AS peer_median,
    own.value / nullif(peer_median, 0) AS peer_ratio
FROM figures AS own LEFT JOIN figures AS peer
    ON peer.measurand = own.measurand AND peer.metric = own.metric AND peer.assay <> own.assay
GROUP BY own.assay, own.measurand, own.metric, own.value"""
