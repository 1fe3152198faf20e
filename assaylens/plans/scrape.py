"""Extract target value uncertainties from name/value statistics scraped from scheme pages.

A page identifies its distribution but not the specimen. Each distribution has three specimens, so
letters are assigned round-robin to a file's uncertainty rows. A missing row therefore shifts all
subsequent letters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, substring

from assaylens.functions import metrics
from assaylens.functions.numbers import nan_to_null
from assaylens.operators.joins import look_up
from assaylens.operators.ordered import with_row_number
from assaylens.operators.rows import first_matching_reason, last_per_key, union_by_name
from assaylens.plans.eqa import eqa_bias
from assaylens.schemas import SERIES_KEY, SPECIMEN_KEY
from assaylens.storage import materialize

UNCERTAINTY_STATISTIC = "Standard Uncertainty"
SPECIMEN_LETTERS = "ABC"


def _specimen_letter(row_number_column: str) -> Column:
    letter_index = ((col(row_number_column) - 1) % len(SPECIMEN_LETTERS)).cast("int")
    return substring(lit(SPECIMEN_LETTERS), letter_index + 1, 1)


def label_specimens(scrape: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Return each file's uncertainty rows with `specimen` and `std_uncertainty` added."""
    uncertainty_rows = scrape.filter(col("stat_name") == UNCERTAINTY_STATISTIC)
    return with_row_number(
        uncertainty_rows, [file_column], ["row_no"], "turn"
    ).withColumns(
        {
            "specimen": concat("distribution", _specimen_letter("turn")),
            "std_uncertainty": nan_to_null("stat_value"),
        }
    )


def extract_std_uncertainty(scrape: DataFrame) -> DataFrame:
    """Return the scraped uncertainties, labelled by specimen.

    `in_step` is true when numbering rows per file and per distribution gives the same letter.
    """
    page_key = ["source_file", *SERIES_KEY, "distribution"]
    labelled = materialize(label_specimens(scrape).drop("stat_name", "stat_value"))
    return with_row_number(labelled, page_key, ["row_no"], "turn_on_page").select(
        "source_file",
        "row_no",
        *SPECIMEN_KEY,
        "std_uncertainty",
        (_specimen_letter("turn") == _specimen_letter("turn_on_page")).alias("in_step"),
        "received_at",
    )


def backfill_uncertainty(eqa_results: DataFrame, scrape: DataFrame) -> DataFrame:
    """Backfill the target uncertainty of each numeric result.

    Uses the reported value, falling back to the latest scraped value and then to zero. Only
    results without a reported value are joined to the scraped data.
    """
    valid_scraped = (
        extract_std_uncertainty(scrape)
        .filter("in_step")
        .dropna(subset=[*SPECIMEN_KEY, "std_uncertainty"])
        .withColumnRenamed("std_uncertainty", "scraped")
    )
    latest = last_per_key(
        valid_scraped, SPECIMEN_KEY, ["received_at", "source_file", "row_no"]
    )
    origins = {
        "reported": nan_to_null("std_uncertainty"),
        "scraped": col("scraped"),
        "default": lit(0.0),
    }
    uncertainty = coalesce(*origins.values())
    origin = first_matching_reason(
        {name: value.isNotNull() for name, value in origins.items()}
    )
    is_reported = origins["reported"].isNotNull()
    scraped_lookup = materialize(latest.select(*SPECIMEN_KEY, "scraped"))
    backfilled = look_up(
        eqa_results.filter(~is_reported), scraped_lookup, SPECIMEN_KEY, "left"
    )
    return eqa_bias(
        union_by_name([backfilled, eqa_results.filter(is_reported)])
    ).select(
        "result_id",
        *SPECIMEN_KEY,
        uncertainty.alias("std_uncertainty"),
        origin.alias("origin"),
        metrics.target_unc_pct(uncertainty, col("target")).alias("target_unc_pct"),
    )
