"""Zeta scores (ISO 13528): a result's deviation from its target over their combined uncertainty."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, try_divide, when, year, zeroifnull

from assaylens.functions.dates import utc_year
from assaylens.functions.metrics import combined_uncertainty
from assaylens.functions.numbers import is_finite, nan_to_null, round_scaled
from assaylens.operators.joins import keep_matching, skew_join
from assaylens.operators.nearest import nearest_join
from assaylens.operators.rows import first_matching_reason
from assaylens.plans import qc
from assaylens.plans.catalog import get_distinct_measurands, build_series_links
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY

# A score is satisfactory if |zeta| <= WARNING_LIMIT and unsatisfactory if |zeta| >= ACTION_LIMIT.
WARNING_LIMIT, ACTION_LIMIT = 2, 3


def zeta_scores(
    clean_results: DataFrame,
    lots: DataFrame,
    mappings: DataFrame,
    min_count: int = qc.MIN_COUNT,
) -> DataFrame:
    """Compute `zeta` and `verdict` for each result and each non-ratio measurand it maps to.

    Imprecision depends on concentration, so each result uses the CV of the same-year lot with the
    nearest mean. Ties are broken by most points, then lowest mean, then highest CV. Results with
    no matching lot, or with no uncertainty at all, are not scored.
    """
    direct_measurands = get_distinct_measurands(mappings).filter(~col("is_ratio"))
    links = keep_matching(
        build_series_links(mappings).drop("mapping_id").distinct(),
        direct_measurands,
        MEASURAND_KEY,
    )
    results = skew_join(clean_results, links, SERIES_KEY).select(
        *MEASURAND_KEY,
        "result_id",
        "result",
        "target",
        zeroifnull(nan_to_null("std_uncertainty")).alias("std_uncertainty"),
        utc_year("tested_at").alias("year"),
    )
    mean, cv = col("lot_mean"), col("lot_cv_pct")
    candidates = (
        qc.filter_large_lots(lots, min_count)
        .withColumnsRenamed({"mean": "lot_mean", "cv_pct": "lot_cv_pct"})
        .filter(is_finite(mean) & is_finite(cv) & (mean > 0) & (cv > 0))
        .select(*MEASURAND_KEY, year("period_end").alias("year"), "n", mean, cv)
    )
    matched = nearest_join(
        results,
        candidates,
        [*MEASURAND_KEY, "year"],
        on=("result", "lot_mean"),
        preference=["n", -mean, cv],
        identity=["result_id"],
    )

    result = col("result")
    abs_zeta = round_scaled(F.abs("zeta"), 2)
    uncertainty = combined_uncertainty(result * cv / 100, col("std_uncertainty"))
    zeta = when(is_finite(uncertainty), try_divide(result - col("target"), uncertainty))
    verdict_conditions = {
        "not_scored": isnull("zeta"),
        "satisfactory": abs_zeta <= WARNING_LIMIT,
        "questionable": abs_zeta < ACTION_LIMIT,
        "unsatisfactory": abs_zeta >= ACTION_LIMIT,
    }
    scored = matched.select(
        *MEASURAND_KEY, "result_id", result, "target", mean, cv, zeta.alias("zeta")
    )
    return scored.withColumn("verdict", first_matching_reason(verdict_conditions))
