"""Tests that a review of delivered files reuses intermediate results. All data is synthetic."""

from assaylens.jobs import review
from assaylens.plans import eqa, performance, qc
from assaylens.storage import materialize
from tests import example
from tests.support import assert_rows_equal, make_df, to_sorted_tuples


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_exports_reuse_cached_catalog_and_series_totals(spark, capsys):
    table_names = "qc_report", "eqa_results", "eqa_exclusions", "mappings", "targets"
    prepared = performance.prepare_review_inputs(
        *(make_df(spark, n, example.TABLES[n]) for n in table_names)
    )
    review_inputs = performance.ReviewInputs(*map(materialize, prepared))

    def count_cache_scans():
        exports = [
            qc.qc_summary(review_inputs.lots, review_inputs.mappings),
            eqa.eqa_summary(review_inputs.clean, review_inputs.mappings),
            performance.performance_table(review_inputs),
        ]
        return [get_query_plan(df, capsys).count("InMemoryTableScan") for df in exports]

    with review.sharing_summaries(review_inputs):
        assert count_cache_scans() == [1, 2, 2]
        cached_rows = to_sorted_tuples(
            eqa.eqa_summary(review_inputs.clean, review_inputs.mappings)
        )
    assert count_cache_scans() == [0, 0, 0]
    assert_rows_equal(
        eqa.eqa_summary(review_inputs.clean, review_inputs.mappings), cached_rows
    )
