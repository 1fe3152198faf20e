"""DuckDB SQL for the queries in `monitoring`: the expected result of each streaming query."""

from assaylens.queries.bias_sql import (
    BIAS_MEAN,
    CLEAN_RESULTS,
    EQA_OUTLIER_REVIEW,
    SERIES_RESULTS,
)
from assaylens.queries.grading_sql import PERFORMANCE_TABLE
from assaylens.queries.imprecision_sql import LARGE_LOTS
from assaylens.queries.inputs_sql import (
    NAMED_MAPPINGS,
    TARGETS_HISTORY,
    exact_mean,
    to_utc,
)

LATEST_BIAS_STATS = f"""
SELECT scheme, eqa_analyte, count(*) AS n_results, {BIAS_MEAN} AS bias_mean,
    stddev_samp(bias_pct) AS bias_sd, {exact_mean("target_unc_pct", 1)} AS target_unc_mean
FROM ({SERIES_RESULTS})
WHERE result_id IN (
    SELECT last(result_id ORDER BY received_at, result_id) FROM eqa_results
    WHERE specimen IS NOT NULL GROUP BY scheme, eqa_analyte, specimen
) GROUP BY ALL"""

MONTHLY_BIAS = f"""
SELECT scheme, month_start, count(bias_pct) AS n_on_time, count(*) - count(bias_pct) AS n_late,
    {BIAS_MEAN} AS bias_mean, max(abs(bias_pct)) AS max_abs_bias
FROM (
    SELECT scheme, date_trunc('month', {to_utc("tested_at")})::DATE AS month_start,
        if({to_utc("received_at")} > {to_utc("tested_at")} + INTERVAL 60 DAY, NULL, bias_pct) AS bias_pct
    FROM ({CLEAN_RESULTS}) WHERE scheme IS NOT NULL AND tested_at IS NOT NULL
) GROUP BY ALL"""

OUTLIER_ALERTS = f"""
SELECT scheme, eqa_analyte, specimen, result, target, bias_pct, verdict,
    count(DISTINCT assay) AS n_assays
FROM ({EQA_OUTLIER_REVIEW}) LEFT JOIN ({NAMED_MAPPINGS}) USING (scheme, eqa_analyte) GROUP BY ALL"""

LOT_ALERTS = f"""
SELECT DISTINCT l.assay, l.measurand, instrument, lot, period_end, cv_pct, cv_minimal
FROM ({LARGE_LOTS}) AS l ASOF JOIN ({TARGETS_HISTORY}) AS t
    ON t.assay = l.assay AND t.measurand = l.measurand AND period_end >= valid_from
WHERE abs(cv_pct) > cv_minimal"""

BIAS_RUNS = f"""
SELECT scheme, eqa_analyte, arg_min(result_id, place) AS first_id,
    arg_max(result_id, place) AS last_id, if(side > 0, 'high', 'low') AS direction,
    count(*) AS n_results, {BIAS_MEAN} AS bias_mean, bool_or(place = n_all) AS is_open
FROM (
    SELECT *, sign(bias_pct) AS side, count(*) OVER series AS n_all,
        row_number() OVER (series ORDER BY received_at, result_id) AS place,
        row_number() OVER (
            PARTITION BY scheme, eqa_analyte, sign(bias_pct) ORDER BY received_at, result_id
        ) AS place_on_side
    FROM ({SERIES_RESULTS}) WINDOW series AS (PARTITION BY scheme, eqa_analyte)
)
WHERE side <> 0 GROUP BY scheme, eqa_analyte, side, place - place_on_side HAVING count(*) >= 10"""

SCHEME_GAPS = """
SELECT scheme, gap_start, gap_end, silence // 86400000000 AS gap_days
FROM (
    SELECT scheme, received_at AS gap_start,
        lead(received_at) OVER (PARTITION BY scheme ORDER BY received_at) AS gap_end,
        epoch_us(coalesce(gap_end, max(received_at) OVER ())) - epoch_us(received_at) AS silence
    FROM (SELECT DISTINCT scheme, received_at FROM eqa_results)
)
WHERE scheme IS NOT NULL AND silence > 120 * 86400000000"""

LIVE_GRADES = f"""
SELECT * EXCLUDE (sort_order) FROM ({PERFORMANCE_TABLE})
WHERE cv_pct IS NOT NULL OR bias_pct IS NOT NULL"""
