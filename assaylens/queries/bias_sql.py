"""DuckDB SQL for the queries in `bias`."""

from assaylens.queries.imprecision_sql import QC_PREPARE
from assaylens.queries.inputs_sql import (
    MEASURAND_CATALOG,
    NAMED_MAPPINGS,
    TARGETS_CURRENT,
    exact_mean,
    grade,
    not_nan,
    parse_number,
    round_half_even,
    to_utc,
)

_RESULT_COLUMNS = (
    "result_id, scheme, eqa_analyte, specimen, result, target, bias_pct, target_unc_pct"
)
BIAS_MEAN = exact_mean("bias_pct", 1)


def _percent_of_target(value: str) -> str:
    return round_half_even(not_nan(f"100 * ({value}) / (target + 0e0)"), 1)


NUMERIC_RESULTS = f"""
SELECT *, {_percent_of_target("result - target")} AS bias_pct,
    {_percent_of_target("coalesce(stated, 0)")} AS target_unc_pct
FROM (
    SELECT *, {parse_number("result_raw")} AS result, {parse_number("target_raw")} AS target,
        {not_nan("std_uncertainty")} AS stated
    FROM eqa_results
)
WHERE result IS NOT NULL AND target IS NOT NULL"""

_NOT_EXCLUDED = f"""
SELECT * FROM ({NUMERIC_RESULTS}) ANTI JOIN eqa_exclusions USING (scheme, eqa_analyte, specimen)"""

CLEAN_RESULTS = f"SELECT * FROM ({_NOT_EXCLUDED}) WHERE abs(bias_pct) < 100"

SERIES_RESULTS = f"{CLEAN_RESULTS} AND scheme IS NOT NULL AND eqa_analyte IS NOT NULL"

EQA_BIAS = f"SELECT {_RESULT_COLUMNS} FROM ({NUMERIC_RESULTS})"

EQA_CLEAN = f"SELECT {_RESULT_COLUMNS} FROM ({CLEAN_RESULTS})"

EQA_PREPARE = f"""
SELECT mapping_id, assay, measurand, {_RESULT_COLUMNS}
FROM ({NAMED_MAPPINGS}) FULL JOIN ({EQA_CLEAN}) USING (scheme, eqa_analyte)"""


def eqa_summary_by_scenario(scenarios: str, result_filter: str) -> str:
    """Build the EQA summary SQL for each (`assay`, `scenario`) row of the `scenarios` query.

    Only results matching the `result_filter` predicate are aggregated.
    """
    stat_columns = (
        "target_min",
        "target_max",
        "bias_mean",
        "bias_sd",
        "target_unc_mean",
        "bias_combined",
    )
    return f"""
    WITH measured AS (
        SELECT *, sqrt(bias_sd * bias_sd + target_unc_mean * target_unc_mean) AS bias_combined
        FROM (
            SELECT s.scenario, c.*, count(specimen) AS n_specimens, min(target) AS target_min,
                max(target) AS target_max, {BIAS_MEAN} AS bias_mean,
                stddev_samp(bias_pct) AS bias_sd,
                {exact_mean("target_unc_pct", 1)} AS target_unc_mean
            FROM ({MEASURAND_CATALOG}) AS c
            JOIN ({scenarios}) AS s ON s.assay = c.assay
            LEFT JOIN (
                SELECT * FROM mappings JOIN ({CLEAN_RESULTS}) USING (scheme, eqa_analyte)
            ) AS r ON r.assay = c.assay AND r.measurand = c.measurand AND {result_filter}
            GROUP BY ALL
        )
    ), derived AS (
        SELECT own.* REPLACE (
            if(own.is_ratio, ((100 + a.bias_mean) / (100 + b.bias_mean) - 1) * 100, own.bias_mean)
                AS bias_mean,
            if(own.is_ratio, sqrt(a.bias_combined ** 2 + b.bias_combined ** 2), own.bias_combined)
                AS bias_combined)
        FROM measured AS own
        LEFT JOIN measured AS a ON a.scenario = own.scenario AND a.assay = own.assay
            AND a.measurand = own.ratio_numerator
        LEFT JOIN measured AS b ON b.scenario = own.scenario AND b.assay = own.assay
            AND b.measurand = own.ratio_denominator
    )
    SELECT scenario, assay, measurand, n_specimens,
        {", ".join(f"{round_half_even(column, 2)} AS {column}" for column in stat_columns)},
        {round_half_even("derived.bias_combined * 2", 2)} AS bias_expanded, sort_order
    FROM derived"""


_BY_LIMIT = eqa_summary_by_scenario(
    "SELECT DISTINCT assay, unnest([25, 50, 75, 100]) AS scenario FROM mappings",
    "abs(r.bias_pct) < s.scenario",
)

EQA_SUMMARY = f"SELECT * EXCLUDE (scenario) FROM ({_BY_LIMIT}) WHERE scenario = 100"

EQA_LIMIT_SENSITIVITY = f"""
SELECT assay, measurand, scenario AS bias_limit, n_specimens, bias_mean, bias_expanded,
    {grade("bias_mean", "bias")} AS bias_grade
FROM ({_BY_LIMIT}) LEFT JOIN ({TARGETS_CURRENT}) USING (assay, measurand)"""

EQA_OUTLIER_REVIEW = f"""
SELECT result_id, scheme, eqa_analyte, specimen, result, target, bias_pct,
    if(abs(bias_pct) >= 100, 'dropped', 'kept') AS verdict, target = 0 AS zero_target
FROM ({_NOT_EXCLUDED}) WHERE abs(bias_pct) >= 75"""

EQA_SPECIMEN_HISTORY = f"""
SELECT result_id, scheme, eqa_analyte,
    row_number() OVER (PARTITION BY scheme, eqa_analyte ORDER BY specimen, result_id) AS seq_no,
    specimen, result, target, bias_pct
FROM ({NUMERIC_RESULTS}) WHERE scheme IS NOT NULL AND eqa_analyte IS NOT NULL"""

_LABELLED_SPECIMENS = f"""
SELECT source_file, row_no, scheme, eqa_analyte, distribution || 'ABC'[turn + 1] AS specimen,
    {not_nan("stat_value")} AS std_uncertainty, turn = turn_on_page AS in_step, received_at
FROM (
    SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1) % 3 AS turn,
        (row_number() OVER (
            PARTITION BY source_file, scheme, eqa_analyte, distribution ORDER BY row_no
        ) - 1) % 3 AS turn_on_page
    FROM analyte_scrape WHERE stat_name = 'Standard Uncertainty'
)"""

STD_UNCERTAINTY_EXTRACT = f"SELECT * EXCLUDE (received_at) FROM ({_LABELLED_SPECIMENS})"

EQA_UNCERTAINTY_BACKFILL = f"""
SELECT result_id, scheme, eqa_analyte, specimen, coalesce(stated, scraped, 0) AS std_uncertainty,
    CASE WHEN stated IS NOT NULL THEN 'reported' WHEN scraped IS NOT NULL THEN 'scraped'
        ELSE 'default' END AS origin,
    {_percent_of_target("coalesce(stated, scraped, 0)")} AS target_unc_pct
FROM ({NUMERIC_RESULTS}) LEFT JOIN (
    SELECT scheme, eqa_analyte, specimen,
        last(std_uncertainty ORDER BY received_at, source_file, row_no) AS scraped
    FROM ({_LABELLED_SPECIMENS}) WHERE in_step AND std_uncertainty IS NOT NULL GROUP BY ALL
) USING (scheme, eqa_analyte, specimen)"""

EQA_ROLLING_BIAS = f"""
SELECT result_id, scheme, eqa_analyte, row_number() OVER latest AS seq_no, bias_pct,
    (count(*) OVER latest)::INT AS n_window,
    sum(round(bias_pct * 10)) OVER latest / (n_window * 10) AS rolling_mean,
    stddev_samp(bias_pct) OVER latest AS rolling_sd
FROM ({SERIES_RESULTS}) WHERE tested_at IS NOT NULL
WINDOW latest AS (
    PARTITION BY scheme, eqa_analyte ORDER BY tested_at, result_id ROWS 11 PRECEDING
)"""

BIAS_BY_CONCENTRATION = f"""
SELECT scheme, eqa_analyte, (1 + 3 * n_below // n_all)::INT AS band, count(*) AS n_results,
    min(target) AS target_min, max(target) AS target_max, {BIAS_MEAN} AS bias_mean,
    stddev_samp(bias_pct) AS bias_sd
FROM (
    SELECT *, rank() OVER (PARTITION BY scheme, eqa_analyte ORDER BY target) - 1 AS n_below,
        count(*) OVER (PARTITION BY scheme, eqa_analyte) AS n_all
    FROM ({SERIES_RESULTS})
) GROUP BY ALL"""

BIAS_SHIFT_DETECTION = f"""
WITH results AS (
    SELECT scheme, eqa_analyte, bias_pct, date_trunc('month', {to_utc("tested_at")})::DATE AS month
    FROM ({SERIES_RESULTS}) WHERE tested_at IS NOT NULL
), splits AS (
    SELECT scheme, eqa_analyte, shift_month,
        count(*) FILTER (month < shift_month) AS n_before,
        count(*) FILTER (month >= shift_month) AS n_after,
        avg(bias_pct) FILTER (month < shift_month) AS mean_before,
        avg(bias_pct) FILTER (month >= shift_month) AS mean_after,
        n_before * var_pop(bias_pct) FILTER (month < shift_month)
            + n_after * var_pop(bias_pct) FILTER (month >= shift_month) AS remaining,
        1 - remaining / nullif(count(*) * var_pop(bias_pct), 0) AS explained
    FROM results
    JOIN (SELECT DISTINCT scheme, eqa_analyte, month AS shift_month FROM results)
        USING (scheme, eqa_analyte)
    GROUP BY scheme, eqa_analyte, shift_month
)
SELECT * EXCLUDE (remaining) FROM splits WHERE n_before >= 8 AND n_after >= 8
QUALIFY row_number() OVER (
    PARTITION BY scheme, eqa_analyte ORDER BY round(remaining, 7), shift_month
) = 1"""

RATIO_BIAS_OBSERVED = f"""
WITH latest AS (
    SELECT assay, measurand, scheme, specimen, arg_max(bias_pct, result_id) AS bias
    FROM ({EQA_PREPARE}) GROUP BY ALL
), pairs AS (
    SELECT c.assay, c.measurand, ((100 + a.bias) / (100 + b.bias) - 1) * 100 AS bias
    FROM ({MEASURAND_CATALOG}) AS c
    JOIN latest AS a ON a.assay = c.assay AND a.measurand = c.ratio_numerator
    JOIN latest AS b ON b.assay = c.assay AND b.measurand = c.ratio_denominator
        AND b.scheme = a.scheme AND b.specimen = a.specimen
)
SELECT assay, measurand, count(*) AS n_pairs, avg(bias) AS observed_mean,
    stddev_samp(bias) AS observed_sd, bias_mean AS derived_bias
FROM pairs JOIN ({EQA_SUMMARY}) USING (assay, measurand) GROUP BY ALL"""

BIAS_QUANTILES = f"""
SELECT eqa_analyte, len(biases) AS n_results, biases[(n_results * 25 + 999) // 1000] AS bias_p025,
    biases[(n_results * 500 + 999) // 1000] AS bias_p500,
    biases[(n_results * 975 + 999) // 1000] AS bias_p975
FROM (
    SELECT eqa_analyte, list(bias_pct ORDER BY bias_pct) AS biases
    FROM ({CLEAN_RESULTS}) WHERE eqa_analyte IS NOT NULL GROUP BY ALL
)"""

_RESULTS_BY_TEST_YEAR = f"""
SELECT assay, measurand, year({to_utc("tested_at")}) AS scenario, bias_pct
FROM ({NAMED_MAPPINGS}) JOIN ({CLEAN_RESULTS}) USING (scheme, eqa_analyte)
WHERE tested_at IS NOT NULL"""
_KNOWN_BEFORE = f"year({to_utc('tested_at')}) < scenario AND year({to_utc('received_at')}) < scenario"
_PRIOR_ESTIMATES = eqa_summary_by_scenario(
    f"SELECT DISTINCT assay, scenario FROM ({_RESULTS_BY_TEST_YEAR})", _KNOWN_BEFORE
)

UNCERTAINTY_BACKTEST = f"""
WITH years AS (
    SELECT assay, measurand, scenario, count(*) AS n_results, bias_mean, bias_expanded,
        sum((round(abs(bias_pct - bias_mean) * 100) <= round(bias_expanded * 100))::INT) AS n_inside
    FROM ({_RESULTS_BY_TEST_YEAR}) JOIN ({_PRIOR_ESTIMATES}) USING (assay, measurand, scenario)
    SEMI JOIN (FROM ({MEASURAND_CATALOG}) WHERE NOT is_ratio) USING (assay, measurand)
    GROUP BY ALL
)
SELECT assay, measurand, scenario::INT AS test_year, n_results,
    count(*) FILTER ({_KNOWN_BEFORE}) AS n_prior, bias_mean AS prior_bias,
    bias_expanded AS prior_expanded, n_inside::BIGINT AS n_inside, n_inside / n_results AS coverage
FROM years JOIN mappings USING (assay, measurand) JOIN ({CLEAN_RESULTS}) USING (scheme, eqa_analyte)
GROUP BY ALL"""

ZETA_SCORES = f"""
WITH results AS MATERIALIZED (
    SELECT DISTINCT assay, measurand, result_id, result, target, coalesce(stated, 0) AS u,
        year({to_utc("tested_at")}) AS test_year
    FROM ({CLEAN_RESULTS}) JOIN ({NAMED_MAPPINGS}) USING (scheme, eqa_analyte)
    SEMI JOIN (FROM ({MEASURAND_CATALOG}) WHERE NOT is_ratio) USING (assay, measurand)
), candidates AS MATERIALIZED (
    SELECT assay, measurand, year(period_end) AS test_year, n, mean, cv_pct FROM ({QC_PREPARE})
    WHERE n >= 10 AND isfinite(mean) AND isfinite(cv_pct) AND mean > 0 AND cv_pct > 0
), nearest AS (
    SELECT *, sqrt((result * cv_pct / 100) * (result * cv_pct / 100) + u * u) AS divisor
    FROM results LEFT JOIN candidates USING (assay, measurand, test_year)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY assay, measurand, result_id
        ORDER BY abs(mean - result), n DESC, mean, cv_pct DESC
    )
)
SELECT assay, measurand, result_id, result, target, mean AS lot_mean, cv_pct AS lot_cv_pct,
    if(isfinite(divisor) AND divisor > 0, (result - target) / divisor, NULL) AS zeta,
    CASE WHEN zeta IS NULL THEN 'not_scored'
        WHEN {round_half_even("abs(zeta)", 2)} <= 2 THEN 'satisfactory'
        WHEN {round_half_even("abs(zeta)", 2)} < 3 THEN 'questionable'
        ELSE 'unsatisfactory' END AS verdict
FROM nearest"""
