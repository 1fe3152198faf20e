"""Tests for micro-batch read counts and edge-case rows in streaming grades. All rows are synthetic."""

import math

from pyspark.sql.functions import col, lit, nullif

from assaylens.sinks.store import Store
from assaylens.storage import materialize
from assaylens.streaming import grades
from tests.support import make_results_with_bias, settings, make_df, to_sorted_tuples
from tests.task_figures import NO_BROADCASTS, collect_task_metrics
from tests.test_streaming import InputStream


def test_batch_with_edge_case_rows_is_read_once(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    qc_input, eqa_input = (
        InputStream(spark, tmp_path, name) for name in ("qc_report", "eqa_results")
    )
    mappings = [
        {"measurand": "M", "qc_name": "C", "scheme": "S", "eqa_analyte": "X"},
        {"measurand": "N", "qc_name": "D"},
        {
            "measurand": "M/N",
            "is_ratio": True,
            "ratio_numerator": "M",
            "ratio_denominator": "N",
        },
    ]
    # An exclusion with all-null keys must not match the lot lines, which have no specimen either.
    exclusions = [{"specimen": "excluded"}, {"scheme": None, "eqa_analyte": None}]
    static_tables = {"eqa_exclusions": exclusions, "mappings": mappings, "targets": []}

    def process_batch(new_lines, new_results):
        qc_input.deliver(new_lines)
        eqa_input.deliver(new_results)
        tables = (make_df(spark, name, rows) for name, rows in static_tables.items())
        query = grades.start_performance_grades(
            qc_input.stream, eqa_input.stream, *tables, store
        )
        query.awaitTermination()
        n_read = sum(progress.numInputRows for progress in query.recentProgress)
        assert n_read == len(new_lines) + len(new_results)
        return to_sorted_tuples(
            grades.read_performance_grades(store), "measurand", "cv_pct", "bias_pct"
        )

    null_lot_line = {"lot": None, "period_end": None, "uom": 2}
    edge_case_lines = [
        null_lot_line,
        null_lot_line,
        {"qc_name": None},
        {"n": None},
        {"uom": math.nan},
    ]
    edge_case_results = [
        *make_results_with_bias([2, 2], specimen=None),
        *make_results_with_bias([50], specimen="excluded"),
        *make_results_with_bias([50], scheme=None, eqa_analyte=None),
        {"result_raw": None},
    ]
    first_metrics = process_batch(
        [*edge_case_lines, {"qc_name": "D", "uom": 4}], edge_case_results
    )
    assert first_metrics == [("M", 2, 2), ("M/N", 4.47, None), ("N", 4, None)]
    second_metrics = process_batch(
        [*edge_case_lines, {"uom": 4}],
        [*edge_case_results, *make_results_with_bias([7])],
    )
    assert second_metrics == [("M", 3, 3), ("M/N", 5, None), ("N", 4, None)]
    assert to_sorted_tuples(store.snapshot().read_written("totals"), "measurand") == [
        ("M",),
        ("M",),
        ("N",),
    ]


def test_large_batch_is_deduplicated_against_history_in_one_join(spark, tmp_path):
    def make_batch(start):
        ids = spark.range(start, start + 1000, numPartitions=2)
        return materialize(ids.withColumn("kind", nullif(col("id") % 2, lit(0))))

    def append_batch(batch):
        revision.append_unseen("seen", batch, ["id", "kind"], "kind", ready=True)

    with settings(spark, NO_BROADCASTS), Store(
        spark, str(tmp_path)
    ).revise() as revision:
        append_batch(make_batch(0))
        batch = make_batch(500)
        assert (
            collect_task_metrics(spark, lambda: append_batch(batch)).shuffled_rows
            < 2600
        )
        append_batch(batch.limit(0))
    assert to_sorted_tuples(revision.read("seen"), "id") == [(n,) for n in range(1500)]
