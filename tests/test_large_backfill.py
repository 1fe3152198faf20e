"""Tests for backfilling uncertainties from a scraped table that is too large to broadcast."""

from assaylens.plans.scrape import backfill_uncertainty
from assaylens.storage import materialize
from tests.support import settings, make_df, to_sorted_tuples
from tests.task_figures import NO_BROADCASTS, collect_task_metrics


def test_results_with_reported_uncertainty_are_not_shuffled(spark):
    uncertainties = {"1A": None, "1B": float("nan"), "1C": 0.0} | {
        f"{n}A": 0.5 for n in range(2, 2_000)
    }
    rows = [
        {"specimen": name, "result_raw": "1", "std_uncertainty": u}
        for name, u in uncertainties.items()
    ]
    results = materialize(make_df(spark, "eqa_results", rows))
    counts = []
    scrape = make_df(
        spark, "analyte_scrape", [{"distribution": "1", "stat_value": 2.0}]
    )

    def run_backfill():
        counts.extend(
            to_sorted_tuples(
                backfill_uncertainty(results, scrape).groupBy("origin").count()
            )
        )

    with settings(spark, NO_BROADCASTS):
        assert collect_task_metrics(spark, run_backfill).shuffled_rows < len(rows) / 10
    assert counts == [("default", 1), ("reported", 1_999), ("scraped", 1)]
