"""Regression, prediction and clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.models import (
    clusters,
    interference,
    miss_risk,
    regression,
    specimen_effects,
    target_uncertainty,
)
from assaylens.queries import bias, imprecision, inputs
from assaylens.sources.tables import LabTables


def bias_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each measurand's bias on concentration and flag significant slopes."""
    tables = LabTables(spark, data_dir)
    return regression.fit_bias_trend(inputs.clean(tables), tables.mappings)


def precision_profile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each measurand's imprecision against concentration and derive its quantitation limit."""
    return regression.fit_precision_profile(inputs.lots(LabTables(spark, data_dir)))


def target_uncertainty_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict target uncertainty where it is missing and for a holdout set."""
    return target_uncertainty.predict_target_uncertainty(
        LabTables(spark, data_dir).eqa_results
    )


def eqa_miss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a result is off target by 20% or more, using earlier years."""
    return miss_risk.predict_miss_risk(inputs.clean(LabTables(spark, data_dir)))


def measurand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group measurands into five clusters by CV, bias and dispersion."""
    return clusters.cluster_measurands(
        imprecision.qc_summary(spark, data_dir),
        bias.eqa_summary(spark, data_dir),
        LabTables(spark, data_dir).mappings,
    )


def eqa_interference_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous specimens, report their likely cause and suggest new exclusions."""
    tables = LabTables(spark, data_dir)
    return interference.discover_interference(tables.eqa_results, tables.eqa_exclusions)


def eqa_specimen_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bias shared by all analytes of each specimen, adjusted for analyte effects."""
    return specimen_effects.estimate_specimen_effects(
        inputs.clean(LabTables(spark, data_dir))
    )
