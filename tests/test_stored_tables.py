"""Tests that stores and the jobs that update them are atomic, idempotent and resumable."""

import os
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, input_file_name

from assaylens import storage
from assaylens.jobs import merges, performance_store
from assaylens.queries import data_quality, grading, loading
from assaylens.sinks import store as store_module
from assaylens.sinks.store import Revision, Store
from tests import example
from tests.files import RESULT_HEADER, make_inbox_rows
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    timestamp_at_day,
    settings,
    stopping,
    make_df,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = storage.locate(spark.sparkContext.getCheckpointDir())[1]
    assert all(
        storage.locate(path)[1].startswith(checkpoint_dir)
        for path in materialized_df.inputFiles()
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with storage.materialized(spark.range(3)) as materialized_df:
        files = materialized_df.inputFiles()
        assert materialized_df.count() == 3
    assert all(storage.file_size(path) is None for path in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    with settings(spark, {"fs.defaultFS": "hdfs://example:8020/"}):
        assert storage.qualify_path(spark, "/reviews") == "hdfs://example:8020/reviews"
        assert storage.qualify_path(spark, "file:/reviews") == "file:/reviews"
    assert storage.qualify_path(spark, "/reviews") == "/reviews"


def test_upserts_replace_all_rows_for_key_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_AFTER", 2)
    initial_df = store.replace(
        "t", make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1))
    )
    for upsert_rows in (
        [("a", 3)],
        [("b", 4), ("b", 5)],
        [("a", 6)],
        [("d", 0)],
        [("d", 7)],
    ):
        with store.revise() as revision:
            revision.upsert("t", make_key_value_df(spark, *upsert_rows), ["key"])
    assert to_sorted_tuples(store.read("t")) == [
        ("a", 6),
        ("b", 4),
        ("b", 5),
        ("c", 1),
        ("d", 7),
    ]
    assert len({os.path.dirname(path) for path in store.read("t").inputFiles()}) == 3
    assert initial_df.count() == 4


def test_appended_rows_stay_deduplicated_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_AFTER", 2)
    for value in range(6):
        batch_df = make_key_value_df(spark, (None, 0), ("a", value), ("a", value))
        with store.revise() as revision:
            revision.append_unseen("t", batch_df, batch_df.columns)
    assert to_sorted_tuples(store.read("t")) == [
        (None, 0),
        *(("a", value) for value in range(6)),
    ]


@pytest.mark.parametrize("keyed", [False, True])
def test_small_batch_read_uses_broadcast_join_and_prunes_buckets(
    spark, store, capsys, keyed
):
    history_df = spark.range(20_000).withColumn("scheme", col("id") % 500)
    for _ in range(2):
        with store.revise() as revision:
            revision.upsert("t", history_df, ["id"] if keyed else [], cluster="scheme")
    batch_df = storage.materialize(history_df.filter("id = 7"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        matched_df = store.snapshot().read("t", batch_df)
        # Corrupt every file outside the batch's bucket so the read fails unless they are pruned.
        bucket_id = batch_df.select(store_module.compute_bucket_id("scheme")).first()[0]
        for path in store.read("t").inputFiles():
            if f"={bucket_id}/" not in path:
                storage.write_bytes(path, b"not a Parquet file")
        assert matched_df.collect() == [(7, 7)] * (1 if keyed else 2)
    matched_df.explain()
    plan = capsys.readouterr().out
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plan)) == {"BroadcastHashJoin"}


def test_failed_revision_commits_no_changes(spark, store):
    store.replace("t", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(SimulatedCrash), store.revise() as revision:
        revision.replace("t", make_key_value_df(spark, ("a", 2)))
        revision.append("other", make_key_value_df(spark, ("a", 2)))
        raise SimulatedCrash
    assert to_sorted_tuples(store.read("t")) == [("a", 1)]
    assert "other" not in store.snapshot()


def test_concurrent_write_is_rejected(spark, store):
    with pytest.raises(RuntimeError, match="Another job"), store.revise():
        store.replace("t", make_key_value_df(spark, ("a", 1)))


@pytest.mark.parametrize("deliveries", [["ab"], ["b", "a", "ab"]])
def test_result_file_merge_is_order_independent_and_idempotent(
    spark, store, deliveries
):
    existing_rows = [
        {
            "specimen": "newer in table",
            "result_raw": "table",
            "received_at": timestamp_at_day(9),
        },
        {
            "specimen": "tie",
            "result_raw": "table",
            "received_at": timestamp_at_day(5),
            "source_file": "z",
        },
        {"specimen": "by id", "result_raw": "first", "source_file": "z"},
        {"specimen": "by id", "result_raw": "second", "std_uncertainty": float("nan")},
        {"specimen": None},
    ]
    csv_bodies = {
        "a": "S,X,newer in table,a\nS,X,tie,a\nS,X,new,a\nS,,no analyte,a",
        "b": "S,X,new,b1\nS,X,new,b2",
    }
    merges.build_latest_results(store, make_df(spark, "eqa_results", existing_rows))
    for file_names in deliveries:
        files = {
            f"eqa/{name}.csv": f"{RESULT_HEADER}\n{csv_bodies[name]}"
            for name in file_names
        }
        inbox_df = make_df(
            spark,
            "inbox_files",
            make_inbox_rows(files, received_at=timestamp_at_day(5)),
        )
        merges.merge_result_files(store, inbox_df)
    columns = "specimen", "result_raw", "std_uncertainty", "source_file", "n_versions"
    assert to_sorted_tuples(merges.read_latest_results(store), *columns) == [
        ("by id", "second", 0, "file", 2),
        ("new", "b2", 0, "eqa/b.csv", 3),
        ("newer in table", "table", 0, "file", 2),
        ("tie", "a", 0, "eqa/a.csv", 2),
    ]
    assert to_sorted_tuples(store.read("quarantine"), "specimen") == [
        (None,),
        ("no analyte",),
    ]


def test_interrupted_result_merge_leaves_table_unchanged_and_can_be_retried(
    spark, store, tmp_path
):
    inbox_rows = make_inbox_rows({"eqa/a.csv": f"{RESULT_HEADER}\nS,X,1,7"})
    data_dir = write_tables(
        tmp_path, eqa_results=[{"specimen": "1"}], inbox_files=inbox_rows
    )
    with stopping(Revision, "publish", after_calls=1):
        loading.eqa_results_upsert(spark, data_dir, store.folder)
    assert to_sorted_tuples(
        merges.read_latest_results(store), "result_raw", "n_versions"
    ) == [(None, 1)]
    merged_df = loading.eqa_results_upsert(spark, data_dir, store.folder)
    assert to_sorted_tuples(merged_df, "result_raw", "n_versions") == [("7", 2)]


LOT_LINES = [
    {"n": 20, "received_at": timestamp_at_day(0)},
    {"n": 30, "received_at": timestamp_at_day(1)},
    {"lot": None, "received_at": timestamp_at_day(1)},
    {"n": 20, "received_at": timestamp_at_day(400), "source_file": "again"},
]


def assert_lots_merged(store):
    assert to_sorted_tuples(
        merges.read_latest_lots(store), "n", "source_file", "n_versions"
    ) == [(20, "again", 2)]
    assert store.read("quarantine").count() == 1


def test_lot_merge_resumes_after_last_committed_batch(spark, store):
    report_df = make_df(spark, "qc_report", LOT_LINES)
    with stopping(Revision, "publish", after_calls=1):
        merges.merge_lot_reports(store, report_df)
    assert to_sorted_tuples(merges.read_latest_lots(store), "n") == [(30,)]
    merges.merge_lot_reports(store, report_df)
    assert_lots_merged(store)
    assert len(storage.list_files(f"{store.folder}/_revisions")) == 2


def test_new_delivery_with_same_row_count_is_merged(spark, store):
    for n, received_at in (
        (20, timestamp_at_day(0)),
        (99, timestamp_at_day(1)),
        (99, timestamp_at_day(1)),
    ):
        rows = [{"lot": lot, "n": n, "received_at": received_at} for lot in ("L", None)]
        merges.merge_lot_reports(store, make_df(spark, "qc_report", rows))
    assert to_sorted_tuples(merges.read_latest_lots(store), "n", "n_versions") == [
        (99, 2)
    ]
    assert to_sorted_tuples(store.read("quarantine"), "n") == [(20,), (99,)]


def test_lot_batch_merge_is_order_independent_and_idempotent(spark, store):
    early_batch = ("early", LOT_LINES[:2])
    late_batch = ("late", LOT_LINES[2:])
    for batch_id, rows in (late_batch, early_batch, late_batch):
        with store.revise() as revision:
            merges.merge_lot_batch(
                revision, batch_id, make_df(spark, "qc_report", rows)
            )
    assert_lots_merged(store)


def test_mappings_merge_replaces_all_rows_of_delivered_assays(spark, store, tmp_path):
    missing_values = {
        "is_ratio": None,
        "range_lower": float("nan"),
        "range_upper": None,
    }
    keys = [
        ("A", "same"),
        ("A", "same"),
        ("A", "moved"),
        ("A", "gone"),
        ("B", "m"),
        (None, "m"),
    ]
    existing_rows = [
        {"assay": a, "measurand": m, "sort_order": 1, **missing_values} for a, m in keys
    ]
    csv_lines = (
        "Assay,Measurand,Order",
        "A,same,1",
        "A,moved,2",
        "A,moved,1",
        "A,new,3",
        "B,,1",
    )
    files = {"mappings/a.csv": "\n".join(csv_lines)}
    data_dir = write_tables(
        tmp_path, mappings=existing_rows, inbox_files=make_inbox_rows(files)
    )
    assert to_sorted_tuples(loading.mappings_merge(spark, data_dir, store.folder)) == [
        ("A", "gone", "deleted", 1, 0),
        ("A", "moved", "updated", 1, 2),
        ("A", "new", "inserted", 0, 1),
        ("A", "same", "unchanged", 1, 1),
        ("B", "m", "kept", 1, 1),
    ]
    columns = "mapping_id", "assay", "measurand", "sort_order"
    merged_rows = to_sorted_tuples(store.read("mappings"), *columns)
    assert [row[2:] for row in merged_rows[-4:]] == [
        ("same", 1),
        ("moved", 2),
        ("moved", 1),
        ("new", 3),
    ]

    rerun_df = loading.mappings_merge(spark, data_dir, store.folder)
    assert {change for (change,) in to_sorted_tuples(rerun_df, "change")} == {
        "kept",
        "unchanged",
    }
    assert to_sorted_tuples(store.read("mappings"), *columns) == merged_rows


def test_incremental_refresh_rewrites_only_affected_assays(spark, store, tmp_path):
    late_row = {
        "qc_name": "TYR",
        "lot": "late",
        "uom": 7,
        "received_at": timestamp_at_day(100),
    }
    tables = example.TABLES | {"qc_report": [*example.TABLES["qc_report"], late_row]}
    data_dir = write_tables(tmp_path, **tables)
    refreshed_df = grading.performance_refresh(
        spark, data_dir, store.folder, late_from=timestamp_at_day(100)
    )
    assert to_sorted_tuples(
        refreshed_df.filter("changed"), "measurand", "old_total_error", "cv_pct"
    ) == [
        ("Phe/Tyr", 18.7, 6.4),
        ("Tyr", 8.9, 5),
    ]
    rewritten_df = spark.read.parquet(f"{store.folder}/performance/0000000002-*")
    assert set(to_sorted_tuples(rewritten_df, "assay")) == {("Plasma",)}

    rerun_df = grading.performance_refresh(
        spark, data_dir, store.folder, late_from=timestamp_at_day(100)
    )
    assert rerun_df.filter("changed").isEmpty()
    assert_rows_equal(
        store.read("performance"), grading.performance_table(spark, data_dir)
    )


def test_recomputing_one_year_preserves_other_partitions(
    spark, store, tmp_path_factory
):
    def review(uom_by_year, year=None):
        rows = [
            {"period_end": date(y, 12, 31), "uom": uom}
            for y, uom in uom_by_year.items()
        ]
        mappings = [{"measurand": "m", "qc_name": "C"}]
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"), mappings=mappings, qc_report=rows
        )
        performance_df = grading.performance_by_year(
            spark, data_dir, store.folder, year
        )
        return to_sorted_tuples(performance_df, "review_year", "cv_pct")

    assert review({2021: 1, 2022: 2, 2023: 3}) == [(2021, 1), (2022, 2), (2023, 3)]
    single_year_df = performance_store.read_yearly_performance(store, 2022)
    assert "review_year=2022" in single_year_df.select(input_file_name()).first()[0]
    assert review({2021: 7, 2022: 8}, year=2022) == [(2021, 1), (2022, 8), (2023, 3)]
    assert review({2021: 7, 2022: 8}, year=2023) == [(2021, 1), (2022, 8)]


def test_unused_rows_are_quarantined_with_their_reason(spark, store, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    data_quality.qc_row_accounting(spark, data_dir, store.folder)
    data_quality.eqa_row_accounting(spark, data_dir, store.folder)
    unused_lines = to_sorted_tuples(store.read("unused_lines"), "lot", "reason")
    assert unused_lines == [("L2", "low_count"), ("L3", "out_of_range")]
    assert to_sorted_tuples(store.read("unused_results"), "result_id", "reason") == [
        (4, "not_numeric"),
        (5, "outlier"),
        (8, "zero_target"),
        (9, "zero_target"),
        (10, "excluded"),
        (13, "unmapped"),
    ]
