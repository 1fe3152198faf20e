"""Build the content of the uncertainty report filed for each assay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from assaylens.functions import aggregates
from assaylens.functions.dates import parse_day_first
from assaylens.operators.joins import look_up, skew_join
from assaylens.operators.rows import repartition_across_cores
from assaylens.plans import qc
from assaylens.plans.catalog import measurand_catalog
from assaylens.schemas import MEASURAND_KEY

# A request holds either a measurand name or this sentinel, which selects the opening sentence.
MULTIPLE_MEASURANDS = "multiple"
SINGLE_MEASURAND_SENTENCE = "The measurand is the "
MULTIPLE_MEASURANDS_SENTENCE = (
    "The measurands for the procedure are described in the following table:"
)
DOCUMENT_EXTENSION = ".docx"


def measurand_sentence(measurand: Column) -> Column:
    """Return the sentence describing what the procedure measures."""
    return when(
        measurand == MULTIPLE_MEASURANDS, MULTIPLE_MEASURANDS_SENTENCE
    ).otherwise(concat(lit(SINGLE_MEASURAND_SENTENCE), measurand))


def build_report_fields(requests: DataFrame) -> DataFrame:
    """Return the merge fields and file name of each requested document. Text is not normalized."""
    return requests.withColumns(
        {
            "measurand_sentence": measurand_sentence(col("measurand")),
            "document_file": concat("mu_doc_name", lit(DOCUMENT_EXTENSION)),
        }
    ).drop("measurand")


def with_templates(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the `template_id` and `content` of the assay's latest template, or the default template.

    Requests are repartitioned across all cores before the content is joined, to avoid shuffling
    a copy of the template for every request.
    """
    latest_ids = templates.groupBy("assay_name").agg(
        F.max("template_id").alias("template_id")
    )
    default_id = latest_ids.filter(isnull("assay_name")).select("template_id").scalar()
    with_assay_template = skew_join(requests, latest_ids, ["assay_name"], "left")
    resolved = with_assay_template.withColumn(
        "template_id", coalesce("template_id", default_id)
    )
    # Keyed on the ID alone, Spark would reuse an earlier join's partitions and coalesce them.
    repartitioned = repartition_across_cores(resolved, "request_id", "template_id")
    return look_up(repartitioned, templates.drop("assay_name"), ["template_id"], "left")


def report_measurand_table(
    requests: DataFrame,
    lots: DataFrame,
    mappings: DataFrame,
    min_count: int = qc.MIN_COUNT,
) -> DataFrame:
    """Return each request's measurands with their imprecision over the requested period.

    Lots are pre-aggregated by `period_end` before the join to each assay's distinct periods.
    """
    period_columns = ["first_day", "last_day"]
    parsed_requests = requests.select(
        "request_id",
        "mu_doc_no",
        col("assay_name").alias("assay"),
        parse_day_first(col("qc_start_date")).alias("first_day"),
        parse_day_first(col("qc_end_date")).alias("last_day"),
    )
    totals = (
        qc.filter_large_lots(lots, min_count)
        .groupBy(*MEASURAND_KEY, "period_end")
        .agg(F.sum("n").alias("n"), *aggregates.cv_totals(col("cv_pct")))
        .transform(
            skew_join,
            parsed_requests.select("assay", *period_columns).distinct(),
            ["assay"],
        )
        .filter(col("period_end").between(col("first_day"), col("last_day")))
        .groupBy(*MEASURAND_KEY, *period_columns)
        .agg(*aggregates.sum_columns("n", *aggregates.CV_TOTALS))
    )
    period_ok = coalesce(col("first_day") <= col("last_day"), lit(False))
    request_measurands = skew_join(
        parsed_requests, measurand_catalog(mappings), ["assay"]
    )
    return qc.estimate_imprecision(request_measurands, totals, period_columns).select(
        "request_id",
        "mu_doc_no",
        *MEASURAND_KEY,
        "seq_no",
        period_ok.alias("period_ok"),
        "n",
        "cv_pct",
        "expanded_uncertainty",
    )
