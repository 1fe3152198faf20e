"""Tests for streaming jobs across micro-batches, failures and restarts."""

import math
import os
import random
import statistics
from datetime import timedelta

import pytest

from assaylens.plans.targets import build_limit_history
from assaylens.schemas import TABLE_SCHEMAS
from assaylens.sinks.store import Revision, Snapshot, Store
from assaylens.streaming import (
    alerts,
    bias_runs,
    bias_stats,
    grades,
    monthly_bias,
    scheme_gaps,
)
from tests import example
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    timestamp_at_day,
    make_results_with_bias,
    settings,
    stopping,
    make_df,
    to_sorted_tuples,
)
from tests.task_figures import NO_BROADCASTS


class InputStream:
    """A Parquet streaming source for one input table that tests can append rows to."""

    def __init__(self, spark, tmp_path, name, **options):
        self._spark = spark
        self._name = name
        self._folder = tmp_path / name
        self._folder.mkdir()
        self._n_rows = 0
        reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
        self.stream = reader.parquet(str(self._folder))

    def deliver(self, rows):
        rows = [{"result_id": i, **row} for i, row in enumerate(rows, self._n_rows + 1)]
        self._n_rows += len(rows)
        df = make_df(self._spark, self._name, rows)
        df.coalesce(1).write.mode("append").parquet(str(self._folder))


@pytest.fixture
def results(spark, tmp_path):
    return InputStream(spark, tmp_path, "eqa_results")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "job"))


@pytest.fixture
def exclusions(spark):
    return make_df(spark, "eqa_exclusions", [{"specimen": "excluded"}])


def run_with_restarts(start_query):
    """Crash the query before a batch is published, again just after, then run it to completion."""
    with stopping(Revision, "publish"):
        start_query().awaitTermination()

    original_publish = Revision.publish

    def publish_and_crash(revision):
        original_publish(revision)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Revision, "publish", publish_and_crash)
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_amendments_replace_and_retract_earlier_versions(results, exclusions, store):
    def start_query():
        return bias_stats.start_bias_stats(results.stream, exclusions, store)

    first_row, *other_rows = make_results_with_bias([1, 2, 3]) + make_results_with_bias(
        [9], eqa_analyte="Y"
    )
    results.deliver([first_row | {"std_uncertainty": math.inf}, *other_rows])
    start_query().awaitTermination()
    results.deliver(
        [
            {
                "specimen": "0000",
                "result_raw": "105",
                "received_at": timestamp_at_day(9),
            },
            {
                "specimen": "0001",
                "result_raw": "ND",
                "received_at": timestamp_at_day(9),
            },
            {
                "specimen": "0002",
                "result_raw": "150",
                "received_at": timestamp_at_day(-1),
            },
            {
                "specimen": "0000",
                "result_raw": "900",
                "received_at": timestamp_at_day(9),
                "eqa_analyte": "Y",
            },
            {"specimen": "excluded", "result_raw": "150"},
        ]
    )
    run_with_restarts(start_query)
    assert_rows_equal(bias_stats.read_bias_stats(store), [("S", "X", 2, 4, 2**0.5, 0)])


def test_huge_uncertainty_stays_finite_and_retracts_without_precision_loss(
    results, exclusions, store
):
    def deliver_and_get_mean(*rows):
        results.deliver([{"result_raw": "100", **row} for row in rows])
        bias_stats.start_bias_stats(
            results.stream, exclusions, store
        ).awaitTermination()
        return bias_stats.read_bias_stats(store).first().target_unc_mean

    assert deliver_and_get_mean(
        {"specimen": "a", "std_uncertainty": 1e27}
    ) == pytest.approx(1e27)
    assert deliver_and_get_mean(
        {"specimen": "b", "std_uncertainty": 0.3}
    ) == pytest.approx(5e26)
    assert deliver_and_get_mean({"specimen": "a", "std_uncertainty": 0.1}) == 0.2


def test_rows_read_per_batch_over_all_schemes_stay_constant_as_history_grows(
    results, exclusions, store, monkeypatch
):
    def counting_read(snapshot, name, matching=None):
        rows_read[-1] += original_read(snapshot, name).count()
        return original_read(snapshot, name, matching)

    original_read = Snapshot.read
    rows_read = []
    schemes = [f"S{n}" for n in range(100)]
    monkeypatch.setattr(Snapshot, "read", counting_read)
    for specimen in "abcd":
        results.deliver(
            [{"scheme": s, "specimen": specimen, "result_raw": "101"} for s in schemes]
        )
        rows_read.append(0)
        query = bias_stats.start_bias_stats(results.stream, exclusions, store)
        query.awaitTermination()
        rows_read[-1] += sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read[1:] == [4 * len(schemes)] * 3
    assert set(to_sorted_tuples(bias_stats.read_bias_stats(store), "n_results")) == {
        (4,)
    }


@pytest.mark.parametrize("every", [None, "100 milliseconds"])
def test_versions_are_counted_once_regardless_of_confirmation_delay(
    spark, exclusions, tmp_path, every
):
    results = InputStream(spark, tmp_path, "eqa_results", maxFilesPerTrigger=1)
    store = Store(spark, str(tmp_path / "the job"))
    rng = random.Random(1)
    latest_by_specimen = {}
    for n_batches in (3, 1):
        for _ in range(n_batches):
            batch = [
                (rng.choice("abcdefgh"), rng.randrange(9), rng.randrange(50))
                for _ in range(9)
            ]
            results.deliver(
                {
                    "specimen": specimen,
                    "received_at": timestamp_at_day(day),
                    "result_raw": str(100 + bias),
                }
                for specimen, day, bias in batch
            )
            for specimen, day, bias in batch:
                if day >= latest_by_specimen.get(specimen, (0, 0))[0]:
                    latest_by_specimen[specimen] = day, bias
        query = bias_stats.start_bias_stats(results.stream, exclusions, store, every)
        try:
            query.processAllAvailable() if every else query.awaitTermination()
        finally:
            query.stop()
        biases = [bias for _, bias in latest_by_specimen.values()]
        expected = (
            "S",
            "X",
            len(biases),
            statistics.mean(biases),
            statistics.stdev(biases),
            0,
        )
        assert_rows_equal(bias_stats.read_bias_stats(store), [expected])
    assert (
        "unconfirmed" not in store.snapshot() and store.read("versions").count() == 36
    )


def test_large_batches_use_no_streaming_state(spark, results, exclusions, store):
    late_rows = [
        {"specimen": "0000", "result_raw": "150", "received_at": timestamp_at_day(8)},
        {"specimen": "0000", "result_raw": "105", "received_at": timestamp_at_day(9)},
        {"specimen": "0001", "result_raw": "ND", "received_at": timestamp_at_day(9)},
        {"specimen": "0002", "result_raw": "150", "received_at": timestamp_at_day(-1)},
        {"specimen": "excluded", "result_raw": "150"},
        {"specimen": "new", "result_raw": "107"},
    ]
    with settings(spark, NO_BROADCASTS):
        for rows in (make_results_with_bias([1, 2, 3]), late_rows):
            results.deliver(rows)
            query = bias_stats.start_bias_stats(results.stream, exclusions, store)
            query.awaitTermination()
            assert not query.lastProgress.stateOperators
        assert_rows_equal(bias_stats.read_bias_stats(store), [("S", "X", 3, 5, 2, 0)])


def test_bias_runs_continue_across_batches(results, exclusions, store, tiny_chunks):
    def start_query():
        return bias_runs.start_bias_runs(results.stream, exclusions, store)

    rows = make_results_with_bias([*[1] * 5, -500, *[3] * 5, 0, *[2] * 9, *[-1] * 60])
    results.deliver(rows[:8])
    start_query().awaitTermination()
    assert bias_runs.read_bias_runs(store).isEmpty()
    results.deliver(rows[8:25])
    run_with_restarts(start_query)
    results.deliver(rows[25:])
    start_query().awaitTermination()
    expected = [
        ("S", "X", 1, 11, "high", 10, 2, False),
        ("S", "X", 22, 81, "low", 60, -1, True),
    ]
    assert_rows_equal(bias_runs.read_bias_runs(store), expected)


def test_late_results_are_counted_and_stored_separately(results, exclusions, store):
    def start_query():
        return monthly_bias.start_monthly_bias(results.stream, exclusions, store)

    results.deliver([{"result_raw": "98", "received_at": timestamp_at_day(60)}])
    start_query().awaitTermination()
    results.deliver(
        [{"result_raw": "150", "received_at": timestamp_at_day(60, microseconds=1)}]
    )
    run_with_restarts(start_query)
    assert to_sorted_tuples(monthly_bias.read_monthly_bias(store)) == [
        ("S", timestamp_at_day(0).date(), 1, 1, -2, 2)
    ]
    assert to_sorted_tuples(monthly_bias.read_late_results(store), "result_id") == [
        (2,)
    ]


def test_scheme_gap_is_reported_while_still_open(results, store):
    def start_query():
        return scheme_gaps.start_scheme_gaps(results.stream, store)

    results.deliver(
        [
            {"received_at": timestamp_at_day(0)},
            {"scheme": None, "received_at": timestamp_at_day(120)},
        ]
    )
    start_query().awaitTermination()
    assert scheme_gaps.read_scheme_gaps(store).isEmpty()
    results.deliver(
        [
            {
                "scheme": None,
                "received_at": timestamp_at_day(120) + timedelta(microseconds=1),
            }
        ]
    )
    run_with_restarts(start_query)
    assert to_sorted_tuples(scheme_gaps.read_scheme_gaps(store)) == [
        ("S", timestamp_at_day(0), None, 120)
    ]
    results.deliver([{"received_at": timestamp_at_day(200)}])
    start_query().awaitTermination()
    assert to_sorted_tuples(scheme_gaps.read_scheme_gaps(store)) == [
        ("S", timestamp_at_day(0), timestamp_at_day(200), 200)
    ]


def test_running_query_deduplicates_outlier_alerts_by_value(
    spark, results, exclusions, store
):
    mappings_df = make_df(
        spark, "mappings", [{"measurand": "m", "scheme": "S", "eqa_analyte": "X"}] * 2
    )
    query = alerts.start_outlier_alerts(
        results.stream, exclusions, mappings_df, store, every="100 milliseconds"
    )
    try:
        for values in (["180", "0", "101"], [" 1.8e2", "-0", "190"]):
            results.deliver([{"result_raw": value} for value in values])
            query.processAllAvailable()
    finally:
        query.stop()
    alert_rows = to_sorted_tuples(
        alerts.read_alerts(store), "result", "verdict", "n_assays"
    )
    assert alert_rows == [(0, "dropped", 1), (180, "kept", 1), (190, "kept", 1)]


def test_resent_lot_does_not_duplicate_alert_after_restart(spark, store, tmp_path):
    qc_source = InputStream(spark, tmp_path, "qc_report")
    mappings_df = make_df(spark, "mappings", [{"measurand": "m", "qc_name": "C"}])
    limit_history_df = build_limit_history(
        make_df(spark, "targets", [{"measurand": "m", "cv_minimal": 5}])
    )
    for batch in ([{"uom": 5}, {"uom": 6}], [{"uom": 6, "n": 99}, {"uom": 7}]):
        qc_source.deliver(batch)
        alerts.start_lot_alerts(
            qc_source.stream, mappings_df, limit_history_df, store
        ).awaitTermination()
    assert to_sorted_tuples(alerts.read_alerts(store), "cv_pct") == [(6,), (7,)]


def test_grades_update_from_two_interleaved_streams(spark, results, store, tmp_path):
    qc_source = InputStream(spark, tmp_path, "qc_report")
    static_dfs = [
        make_df(spark, name, example.TABLES[name])
        for name in ("eqa_exclusions", "mappings", "targets")
    ]

    def start_query():
        return grades.start_performance_grades(
            qc_source.stream, results.stream, *static_dfs, store
        )

    qc_source.deliver(example.TABLES["qc_report"][:1])
    start_query().awaitTermination()
    initial_grades = to_sorted_tuples(
        grades.read_performance_grades(store), "assay", "cv_pct", "total_error"
    )
    assert initial_grades == [("CSF", 3, None), ("Plasma", 3, None)]
    qc_source.deliver(example.TABLES["qc_report"][1:])
    results.deliver(example.TABLES["eqa_results"][1:])
    run_with_restarts(start_query)
    results.deliver(example.TABLES["eqa_results"][:1])
    start_query().awaitTermination()
    expected = [row for row in example.EXPECTED_PERFORMANCE if row[1] != "Gly"]
    assert_rows_equal(grades.read_performance_grades(store), expected)
