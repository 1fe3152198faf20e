"""DuckDB SQL for the queries in `imprecision`."""

from assaylens.queries.inputs_sql import (
    MEASURAND_CATALOG,
    NAMED_MAPPINGS,
    TARGETS_CURRENT,
    exact_mean,
    grade,
    not_nan,
    round_half_even,
)

_LOT_CV = round_half_even(not_nan("uom / mean * 100"), 2)

REPORT_LINES = f"""
SELECT * REPLACE ({not_nan("mean")} AS mean, {not_nan("uom")} AS uom),
    if(starts_with(lot, 'AAU'), qc_name || ' (Urine)', qc_name) AS own_name,
    if(instrument = 'AAA+', qc_name || '(CSF)', NULL) AS csf_name
FROM qc_report"""

QC_PREPARE = f"""
SELECT assay, measurand, qc_name, instrument, lot, period_end, n, mean, uom, {_LOT_CV} AS cv_pct
FROM (
    SELECT DISTINCT m.* EXCLUDE (mapping_id), instrument, lot, period_end, n, mean, uom
    FROM (SELECT *, unnest([own_name, csf_name]) AS tagged FROM ({REPORT_LINES})) AS line
    JOIN ({NAMED_MAPPINGS}) AS m ON m.qc_name = line.tagged
    WHERE mean BETWEEN {not_nan("range_lower")} AND {not_nan("range_upper")}
)"""

LARGE_LOTS = f"SELECT * FROM ({QC_PREPARE}) WHERE n >= 10"

QC_LOT_SUMMARY = f"""
SELECT assay, measurand, instrument, lot, period_end, n, mean, uom, cv_pct, sort_order
FROM ({MEASURAND_CATALOG}) LEFT JOIN ({LARGE_LOTS}) USING (assay, measurand)"""


def qc_summary_by_scenario_sql(scenarios: str, lot_filter: str) -> str:
    """Build SQL summarizing lots matching `lot_filter` per (assay, scenario) in `scenarios`."""
    return f"""
    WITH measured AS (
        SELECT s.scenario, c.*, count(l.assay) AS n_lots, sum(l.n)::BIGINT AS n,
            {exact_mean("l.uom", 8)} AS uom, {exact_mean("l.cv_pct", 2)} AS cv
        FROM ({MEASURAND_CATALOG}) AS c
        JOIN ({scenarios}) AS s ON s.assay = c.assay
        LEFT JOIN ({QC_PREPARE}) AS l
            ON l.assay = c.assay AND l.measurand = c.measurand AND {lot_filter}
        GROUP BY ALL
    ), derived AS (
        SELECT own.* REPLACE (if(own.is_ratio, sqrt(a.cv * a.cv + b.cv * b.cv), own.cv) AS cv)
        FROM measured AS own
        LEFT JOIN measured AS a ON a.scenario = own.scenario AND a.assay = own.assay
            AND a.measurand = own.ratio_numerator
        LEFT JOIN measured AS b ON b.scenario = own.scenario AND b.assay = own.assay
            AND b.measurand = own.ratio_denominator
    )
    SELECT * REPLACE ({round_half_even("uom", 2)} AS uom), {round_half_even("cv", 2)} AS cv_pct,
        {round_half_even("cv * 2", 2)} AS expanded_uncertainty
    FROM derived"""


_QC_SUMMARY_BY_THRESHOLD = qc_summary_by_scenario_sql(
    "SELECT DISTINCT assay, unnest([1, 5, 10, 20, 50]) AS scenario FROM mappings",
    "l.n >= s.scenario",
)

QC_SUMMARY = f"""
SELECT assay, measurand, n, uom, cv_pct, expanded_uncertainty, sort_order
FROM ({_QC_SUMMARY_BY_THRESHOLD}) WHERE scenario = 10"""

QC_THRESHOLD_SENSITIVITY = f"""
SELECT assay, measurand, scenario AS min_count, n_lots, cv_pct, {grade("cv_pct", "cv")} AS cv_grade
FROM ({_QC_SUMMARY_BY_THRESHOLD}) LEFT JOIN ({TARGETS_CURRENT}) USING (assay, measurand)"""

QC_LOT_SUMMARY_WITH_TOTALS = f"""
SELECT assay, measurand, instrument, lot, period_end, l.n, {round_half_even("mean", 2)} AS mean,
    {round_half_even("l.uom", 2)} AS uom, l.cv_pct, s.n AS all_n, s.uom AS all_uom, s.cv_pct AS all_cv_pct,
    expanded_uncertainty AS all_expanded_uncertainty, s.sort_order
FROM ({QC_LOT_SUMMARY}) AS l JOIN ({QC_SUMMARY}) AS s USING (assay, measurand)"""

QC_REPORT_SORTED = f"""
SELECT row_number() OVER (ORDER BY qc_name, mean, instrument, lot, period_end, n, uom) AS line_no,
    qc_name, mean, instrument, lot, period_end, n, uom, {_LOT_CV} AS cv_pct
FROM ({REPORT_LINES})"""

QC_CONDITIONAL_MEAN = f"""
SELECT assay, measurand, count(*) AS n_lots,
    {not_nan("max(mean) / nullif(min(mean), 0)")} AS mean_spread,
    if(mean_spread < 2, avg(mean), NULL) AS mean_level,
    {not_nan("max(uom) / nullif(min(uom), 0)")} AS uom_spread,
    if(uom_spread < 2, avg(uom), NULL) AS uom_level
FROM ({LARGE_LOTS}) GROUP BY assay, measurand"""

QC_POOLED_CV = f"""
SELECT assay, measurand, count(*) AS n_lots, sum(n - 1)::BIGINT AS degrees_freedom,
    avg(cv_pct) AS mean_cv, sqrt(sum((n - 1) * cv_pct * cv_pct) / sum(n - 1)) AS pooled_cv,
    median(cv_pct) AS median_cv
FROM ({LARGE_LOTS}) WHERE isfinite(cv_pct) GROUP BY ALL"""

QC_INSTRUMENT_COMPARISON = f"""
WITH readings AS (
    SELECT assay, measurand, instrument, lot, period_end, avg(mean) AS mean, avg(cv_pct) AS cv
    FROM ({LARGE_LOTS}) WHERE mean > 0 AND isfinite(cv_pct) GROUP BY ALL
)
SELECT assay, measurand, a.instrument AS instrument_a, b.instrument AS instrument_b,
    count(*) AS n_lots, avg(200 * (b.mean - a.mean) / (a.mean + b.mean)) AS diff_mean,
    stddev_samp(200 * (b.mean - a.mean) / (a.mean + b.mean)) AS diff_sd,
    avg(a.cv) AS cv_a, avg(b.cv) AS cv_b
FROM readings AS a JOIN readings AS b USING (assay, measurand, lot, period_end)
WHERE a.instrument < b.instrument GROUP BY ALL"""

QC_LOT_CONFLICTS = f"""
SELECT assay, measurand, coalesce(instrument, '') AS instrument, coalesce(lot, '') AS lot,
    count(*) AS n_rows, count(DISTINCT qc_name) AS n_controls,
    count(DISTINCT period_end) AS n_periods, count(DISTINCT (n, mean, uom)) AS n_versions,
    min(cv_pct) AS cv_min, max(cv_pct) AS cv_max
FROM ({LARGE_LOTS}) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

RATIO_CHAIN_CV = f"""
WITH RECURSIVE known AS (SELECT * FROM ({_QC_SUMMARY_BY_THRESHOLD}) WHERE scenario = 10),
paths AS (
    SELECT assay, measurand, measurand AS reached, []::VARCHAR[] AS passed FROM known WHERE is_ratio
    UNION ALL
    SELECT p.assay, p.measurand, unnest([ratio_numerator, ratio_denominator]),
        list_append(passed, reached)
    FROM paths AS p JOIN known AS k ON k.assay = p.assay AND k.measurand = p.reached
    WHERE is_ratio AND NOT list_contains(passed, reached)
)
SELECT p.assay, p.measurand,
    CASE WHEN bool_or(list_contains(passed, reached)) THEN 'cycle'
        WHEN bool_or(k.measurand IS NULL) THEN 'unknown_operand' ELSE 'ok' END AS status,
    if(status = 'ok', max(len(passed)), NULL)::INT AS chain_depth,
    if(status = 'ok' AND bool_and(is_ratio OR cv IS NOT NULL),
        sqrt(sum(cv * cv) FILTER (NOT is_ratio)), NULL) AS cv_pct
FROM paths AS p LEFT JOIN known AS k ON k.assay = p.assay AND k.measurand = p.reached
GROUP BY p.assay, p.measurand"""
