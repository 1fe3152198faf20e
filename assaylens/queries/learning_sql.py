"""DuckDB SQL for the queries in `learning` that have a unique solution."""

from assaylens.queries.bias_sql import EQA_PREPARE
from assaylens.queries.imprecision_sql import LARGE_LOTS

BIAS_TREND_FIT = f"""
SELECT assay, measurand, n_results, intercept, slope, sqrt(rss / (n_results - 2) / sxx) AS slope_se,
    1 - rss / nullif(syy, 0) AS r_squared, abs(slope) > 2 * slope_se AS bias_varies
FROM (
    SELECT assay, measurand, count(result_id) AS n_results,
        regr_intercept(bias_pct, target) AS intercept, regr_slope(bias_pct, target) AS slope,
        regr_sxx(bias_pct, target) AS sxx, regr_syy(bias_pct, target) AS syy,
        greatest(syy - slope * slope * sxx, 0) AS rss
    FROM ({EQA_PREPARE}) WHERE assay IS NOT NULL GROUP BY assay, measurand
    HAVING n_results >= 10 AND count(DISTINCT target) > 1
)"""

# Non-negative least squares: choose the feasible fit with the lowest loss among the
# unconstrained fit and the two fits with one parameter fixed at zero.
PRECISION_PROFILE_FIT = f"""
WITH points AS (
    SELECT assay, measurand, mean, n - 1 AS w, 1 / mean ** 2 AS x, (uom / mean) ** 2 AS y
    FROM ({LARGE_LOTS}) WHERE isfinite(mean) AND isfinite(uom) AND mean > 0 AND uom > 0
), totals AS (
    SELECT assay, measurand, sum(w)::DOUBLE AS sw, sum(w * x) AS sx, sum(w * y) AS sy,
        sum(w * x * x) AS sxx, sum(w * x * y) AS sxy
    FROM points GROUP BY ALL HAVING count(*) >= 4 AND max(mean) >= 1.5 * min(mean)
), fits AS (
    SELECT assay, measurand,
        unnest([(sw * sxy - sx * sy) / (sw * sxx - sx * sx), 0, sxy / sxx]) AS a,
        unnest([(sxx * sy - sx * sxy) / (sw * sxx - sx * sx), sy / sw, 0]) AS b
    FROM totals
)
SELECT assay, measurand, count(*) AS n_lots, sqrt(a) AS sd_floor, 100 * sqrt(b) AS cv_plateau,
    CASE WHEN b < 0.04 THEN sqrt(a / (0.04 - b)) END AS level_cv20
FROM fits JOIN points USING (assay, measurand) WHERE a >= 0 AND b >= 0
GROUP BY assay, measurand, a, b
QUALIFY row_number() OVER (
    PARTITION BY assay, measurand ORDER BY sum(w * (y - a * x - b) ** 2)
) = 1"""
