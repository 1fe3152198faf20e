"""Queries on external quality assessment (EQA) results."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.plans import (
    backtest,
    bias_distribution,
    bias_points,
    bias_series,
    eqa,
    scrape,
    sensitivity,
    zeta,
)
from assaylens.plans.eqa import BIAS_LIMIT
from assaylens.plans.qc import MIN_COUNT
from assaylens.queries import inputs
from assaylens.sources.tables import LabTables


def eqa_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and target uncertainty, in percent, of each numeric result."""
    return eqa.eqa_bias(LabTables(spark, data_dir).eqa_results).select(
        *eqa.RESULT_COLUMNS
    )


def eqa_clean(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Return numeric results with manual exclusions and gross outliers removed."""
    return inputs.clean(LabTables(spark, data_dir), limit).select(*eqa.RESULT_COLUMNS)


def eqa_prepare(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Join clean results to their measurands, keeping unmapped results and unused mappings."""
    tables = LabTables(spark, data_dir)
    return eqa.prepare_eqa(inputs.clean(tables, limit), tables.mappings)


def eqa_summary(
    spark: SparkSession,
    data_dir: str,
    assay: str | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Compute the mean bias and its uncertainty for each measurand, including ratios."""
    tables = LabTables(spark, data_dir)
    return eqa.eqa_summary(inputs.clean(tables, limit), tables.mappings, assay)


def eqa_outlier_review(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """List results with an absolute bias of at least 75 percent, marked as dropped or kept."""
    tables = LabTables(spark, data_dir)
    return eqa.outlier_review(tables.eqa_results, tables.eqa_exclusions, limit=limit)


def eqa_specimen_history(
    spark: SparkSession,
    data_dir: str,
    scheme: str | None = None,
    analyte: str | None = None,
) -> DataFrame:
    """Return the numeric results of each series, numbered in specimen order."""
    return eqa.specimen_history(LabTables(spark, data_dir).eqa_results, scheme, analyte)


def eqa_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurand's bias and grade under four outlier limits."""
    tables = LabTables(spark, data_dir)
    return sensitivity.eqa_limit_sensitivity(
        inputs.clean(tables), tables.mappings, tables.targets
    )


def std_uncertainty_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each specimen's scraped target uncertainty and flag if its letter is reliable."""
    scraped_rows = LabTables(spark, data_dir).analyte_scrape
    return scrape.extract_std_uncertainty(scraped_rows).drop("received_at")


def eqa_uncertainty_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the target uncertainty of each numeric result and record its origin."""
    tables = LabTables(spark, data_dir)
    return scrape.backfill_uncertainty(tables.eqa_results, tables.analyte_scrape)


def eqa_rolling_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and SD of each series' bias over a 12-result window."""
    return bias_series.rolling_bias(inputs.clean(LabTables(spark, data_dir)))


def bias_by_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' bias at low, middle and high target concentrations."""
    return bias_series.bias_by_concentration(eqa_clean(spark, data_dir))


def bias_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of the strongest change point in each series' mean bias."""
    return bias_series.detect_bias_shifts(inputs.clean(LabTables(spark, data_dir)))


def ratio_bias_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ratio's bias observed per specimen with the bias derived from operand means."""
    tables = LabTables(spark, data_dir)
    return bias_series.observed_ratio_bias(inputs.clean(tables), tables.mappings)


def eqa_robust_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the robust mean and SD of each series' bias using ISO 13528 Algorithm A."""
    return bias_distribution.estimate_robust_bias(eqa_clean(spark, data_dir))


def eqa_outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' bias after iterative sigma clipping at three standard deviations."""
    return bias_distribution.sigma_clip_outliers(eqa_clean(spark, data_dir))


def bias_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95 percent bootstrap confidence interval for each series' mean bias."""
    return bias_distribution.bootstrap_intervals(eqa_clean(spark, data_dir))


def bias_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and central 95 percent range of each analyte's network-wide bias."""
    return bias_distribution.peer_quantiles(eqa_clean(spark, data_dir))


def bias_points_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 weighted points per series to keep plots readable."""
    return bias_points.sample_bias_points(eqa_clean(spark, data_dir))


def uncertainty_backtest(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Count each year's results that fall within the prior bias and uncertainty estimates."""
    tables = LabTables(spark, data_dir)
    return backtest.backtest_uncertainty(inputs.clean(tables, limit), tables.mappings)


def eqa_zeta_scores(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Score each result's deviation from target against its imprecision and target uncertainty."""
    tables = LabTables(spark, data_dir)
    return zeta.zeta_scores(
        inputs.clean(tables), inputs.lots(tables), tables.mappings, min_count
    )
