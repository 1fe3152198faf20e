"""Tests that check the exported files directly on disk, without reading them through Spark."""

import csv
import itertools
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, desc, when

from assaylens.jobs import exports, loads, review
from assaylens.queries import publishing
from assaylens.queries.publishing_sql import PERFORMANCE_EXPORT_COMBINED
from assaylens.sinks.csv_files import read_csv_files, write_csv_files
from assaylens.sinks.store import Revision, Store
from assaylens.sinks.text_files import read_manifest
from assaylens.sinks.wide_files import read_wide_files, write_wide_files
from assaylens.sources.tables import LabTables
from tests import example
from tests.files import RESULT_HEADER, build_sheet_xml, build_workbook
from tests.support import (
    assert_rows_equal,
    run_sql,
    settings,
    stopping,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **example.TABLES)


def read_exported_csvs(folder):
    """Return the exported CSV paths, keyed by the human-readable prefix of each file name."""
    return {path.name.rsplit("-", 1)[0]: path for path in Path(folder).glob("*.csv")}


def test_qc_export_orders_lots_and_writes_nulls_as_empty_cells(
    spark, data_dir, tmp_path
):
    publishing.qc_summary_export(spark, data_dir, str(tmp_path))
    assert set(read_exported_csvs(tmp_path)) == {"Plasma", "Urine", "CSF"}
    assert read_exported_csvs(tmp_path)["Plasma"].read_text().splitlines()[1:] == [
        "Phe,AAA+,L1,2022-12-31,20,100.0,3.0,3.0,30,26.5,4.0,8.0",
        "Phe,MS1,L2,2022-12-31,10,1000.0,50.0,5.0,30,26.5,4.0,8.0",
        "Tyr,MS1,L1,2022-12-31,15,200.0,6.0,3.0,15,6.0,3.0,6.0",
        "Phe/Tyr,,,,,,,,,,5.0,10.0",
        "Met,,,,,,,,,,,",
    ]


def test_restart_rewrites_only_missing_or_outdated_files(spark, data_dir, tmp_path):
    expected = to_sorted_tuples(
        publishing.performance_export_by_assay(spark, data_dir, str(tmp_path))
    )
    files = read_exported_csvs(tmp_path)
    contents = {name: path.read_bytes() for name, path in files.items()}
    files["Urine"].unlink()
    files["CSF"].write_bytes(contents["CSF"].replace(b"5.5", b"9.9"))

    assert_rows_equal(
        publishing.performance_export_by_assay(spark, data_dir, str(tmp_path)), expected
    )
    assert {name: path.read_bytes() for name, path in files.items()} == contents
    rewritten = to_sorted_tuples(
        read_manifest(spark, str(tmp_path)), "assay", "rewritten"
    )
    assert rewritten == [("CSF", True), ("Plasma", False), ("Urine", True)]


def test_restart_recomputes_only_unfinished_assays(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **example.TABLES)
    folder = str(tmp_path / "out")
    with stopping(Revision, "publish"):
        publishing.performance_export_by_assay(spark, data_dir, folder)
    read_exported_csvs(folder)["Urine"].unlink()

    computed_assays = []

    def spy_write_csv_files(df, *args, **kwargs):
        computed_assays.append({assay for (assay,) in to_sorted_tuples(df, "assay")})
        return write_csv_files(df, *args, **kwargs)

    monkeypatch.setattr(exports, "write_csv_files", spy_write_csv_files)
    assert publishing.performance_export_by_assay(spark, data_dir, folder).count() == 3
    write_tables(tmp_path, **example.TABLES | {"targets": []})
    publishing.performance_export_by_assay(spark, data_dir, folder)
    assert computed_assays == [{"Urine"}, {"CSF", "Plasma", "Urine"}]


def test_manifest_reports_failed_and_stale_files(spark, tmp_path):
    def export(*keys):
        df = spark.createDataFrame(
            [(key, len(keys)) for key in keys], "key string, n int"
        )
        return write_csv_files(df, str(tmp_path), "n int", "key", ["n"])

    export("blocked", "dropped", "fine")
    blocked_path = read_exported_csvs(tmp_path)["blocked"]
    blocked_path.unlink()
    blocked_path.mkdir()
    statuses = to_sorted_tuples(export("blocked", "fine"), "key", "status")
    assert statuses == [
        ("blocked", "failed"),
        ("dropped", "stale"),
        ("fine", "exported"),
    ]
    assert to_sorted_tuples(read_csv_files(spark, str(tmp_path), "n int", "key")) == [
        ("fine", 1, 2)
    ]
    assert not list(tmp_path.glob(".draft*"))


def test_hot_key_file_preserves_sort_order_across_tasks(spark, tmp_path):
    key = when(col("id") % 10 > 0, "hot").otherwise("cold")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(20_000).withColumn("key", key)
        write_csv_files(df, str(tmp_path), "id bigint", "key", [desc("id")])
    expected = ["id", *(str(n) for n in reversed(range(20_000)) if n % 10)]
    assert read_exported_csvs(tmp_path)["hot"].read_text().splitlines() == expected


def test_failed_run_leaves_combined_file_unchanged(spark, data_dir, tmp_path):
    publishing.performance_export_combined(spark, data_dir, str(tmp_path / "out"))
    lines = (tmp_path / "out/combined.csv").read_text().splitlines()
    assert lines[:2] == [
        "measurand,cv_pct,cv_grade,bias_pct,bias_grade,total_error,te_grade,assay",
        "Phe,5.5,Not evaluated,,Not evaluated,,Not evaluated,CSF",
    ]
    corrupt_dir = write_tables(tmp_path, **example.TABLES)
    # Deliberately corrupted for the test.
    (tmp_path / "targets.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="targets.parquet"):
        publishing.performance_export_combined(
            spark, corrupt_dir, str(tmp_path / "out")
        )
    assert (tmp_path / "out/combined.csv").read_text().splitlines() == lines


def test_pivot_conflict_fails_only_the_affected_assay(spark, tmp_path):
    conflicting_row = {"qc_name": "TYR", "instrument": "MS1", "lot": "L1"}
    tables = example.TABLES | {
        "qc_report": [*example.TABLES["qc_report"], conflicting_row]
    }
    folder = str(tmp_path / "sheets")
    publishing.qc_lot_pivot(spark, write_tables(tmp_path, **tables), folder)
    statuses = to_sorted_tuples(read_manifest(spark, folder), "assay", "status")
    assert statuses == [
        ("CSF", "exported"),
        ("Plasma", "failed"),
        ("Urine", "exported"),
    ]
    header, line = read_exported_csvs(folder)["Urine"].read_text().splitlines()
    assert header.startswith("measurand,AAA+__AAU1__n,AAA+__AAU1__mean,")
    assert line == "Phe,12,50,4,8,12,4,8,16"


def test_wide_file_written_by_multiple_tasks_round_trips(spark, tmp_path, tiny_chunks):
    cells = spark.range(3 * 1001).selectExpr(
        "'hot' AS key",
        "id DIV 1001 AS line_no",
        "id % 1001 AS column_no",
        "if(id % 1001 < 1000, string(id), NULL) AS text",
    )
    sparse_cells = cells.filter("line_no = 0 OR column_no % 50 = 0")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_wide_files(sparse_cells, str(tmp_path), "key")
    expected = [
        [str(1001 * line + n) if line == 0 or n % 50 == 0 else "" for n in range(1000)]
        for line in range(3)
    ]
    assert list(csv.reader(read_exported_csvs(tmp_path)["hot"].open())) == expected
    read_back = to_sorted_tuples(read_wide_files(spark, str(tmp_path), "key", "label"))
    assert len(read_back) == 38 and ("hot", "2002", 50, "50", "2052") in read_back


def test_reviews_with_different_thresholds_or_assay_filter_are_isolated(
    spark, data_dir, tmp_path
):
    default_review = publishing.assay_review_sheets(spark, data_dir, str(tmp_path))
    strict_review = publishing.assay_review_sheets(
        spark, data_dir, str(tmp_path), 15, 10, "Plasma"
    )
    assert len(list(tmp_path.glob("limit-*_min-count-*"))) == 2
    for sheets, dropped, n_cells, bias in (
        (default_review, [5], 8, 6),
        (strict_review, [3, 5], 4, 4),
    ):
        rows = to_sorted_tuples(
            sheets.filter("assay = 'Plasma' AND measurand = 'Phe'").drop("assay")
        )
        assert [row[2] for row in rows if row[0] == "dropped"] == dropped
        assert sum(row[0] == "lots" for row in rows) == n_cells
        assert [row[4] for row in rows if row[3] == "bias"] == [bias]
    assert set(to_sorted_tuples(strict_review, "assay")) == {("Plasma",)}
    dropped = read_exported_csvs(tmp_path / "limit-75.0_min-count-10/dropped")
    assert set(dropped) == {"CSF", "Plasma", "Spot", "Urine"}
    assert (
        dropped["CSF"].read_text().splitlines()
        == dropped["Plasma"].read_text().splitlines()[:1]
    )


def test_reading_bias_points_for_one_assay_prunes_partitions(
    spark, data_dir, tmp_path, capsys
):
    publishing.assay_bias_points_export(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    points = exports.read_bias_points(store, "Spot")
    assert to_sorted_tuples(points, "measurand", "target", "bias_pct") == [
        ("C0", 20, 5)
    ]
    points.explain("formatted")
    assert "PartitionFilters: [isnotnull(bucket" in capsys.readouterr().out
    assert to_sorted_tuples(store.read("assays_without_eqa")) == [("CSF",), ("Urine",)]


def test_plots_show_every_point_on_shared_axes(spark, data_dir, tmp_path):
    manifest = publishing.assay_bias_plots_render(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(manifest, "assay", "n_lines") == [
        ("Plasma", 3),
        ("Spot", 1),
    ]
    panels = ElementTree.parse(next(tmp_path.glob("Plasma*.svg"))).findall("{*}g")
    labels = [[text.text for text in panel.findall(".//{*}text")] for panel in panels]
    assert labels[0] == ["Phe", "50.0", "200.0", "-5.0", "80.0"]
    assert [panel[0] for panel in labels] == ["Phe", "Tyr", "Met"]
    assert panels[0].findall("{*}path")[1].get("d") == "M0 165h0M200 174h0M67 184h0"


def test_plot_deduplicates_overlapping_points_in_large_series(spark, tmp_path):
    rows = [{"scheme": "<S&T>", "result_raw": str(100 + i % 3)} for i in range(5000)]
    data_dir = write_tables(tmp_path, eqa_results=rows)
    folder = tmp_path / "plots"
    publishing.scheme_bias_plots_render(spark, data_dir, str(folder))
    plot = ElementTree.parse(next(folder.glob("*.svg")))
    assert plot.findtext("{*}text") == "<S&T>"
    assert plot.findall(".//{*}path")[1].get("d") == "M100 0h0M100 100h0M100 200h0"


# Synthetic inbox with one duplicate result file and two corrupt files.
INBOX_FILES = {
    "mappings/m.csv": "Assay,Measurand,QC name,Scheme name,EQA analyte name,"
    "reportable_range_lower,reportable_range_upper\nA,m,C,S,X,0,999\nB,m,,S,X,0,999",
    "qc/lots.xlsx": build_workbook(
        build_sheet_xml(["Assay", "Count", "Mean", "UOM"], ["C", 10, 100, 3])
    ),
    "qc/damaged.xlsx": b"PK",
    "eqa/a.csv": f"{RESULT_HEADER}\nS,X,1,103,100",
    "eqa/a again.csv": f"{RESULT_HEADER}\nS,X,1,103,100",
    "eqa/b.csv": f"{RESULT_HEADER}\nS,X,2,106,100",
    "eqa/damaged.csv": b"\xff",
    "targets/t.xlsx": build_workbook(
        build_sheet_xml([], [], [], ["A", "m", 0, 0, *[3, 4, 5] * 3])
    ),
}


def test_full_review_of_sample_inbox_matches_reference_sql(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    output_dir = str(tmp_path / "output")
    graded_df = publishing.full_review_from_files(spark, data_dir, output_dir)
    table_names = "mappings", "qc_report", "eqa_results", "targets"
    loaded_tables = {
        name: loads.read_loaded_rows(
            kind, review.get_delivery_store(spark, output_dir, kind)
        )
        .orderBy("file_path", "row_no")
        .toArrow()
        .to_pylist()
        for name, kind in zip(table_names, review.DELIVERIES)
    }
    exclusions = LabTables(spark, data_dir).eqa_exclusions.toArrow().to_pylist()
    tables_dir = write_tables(tmp_path, eqa_exclusions=exclusions, **loaded_tables)
    assert_rows_equal(
        graded_df,
        run_sql(tables_dir, PERFORMANCE_EXPORT_COMBINED).drop_columns("line_no"),
    )

    paths_before = set(Path(output_dir).rglob("*"))
    assert_rows_equal(
        publishing.full_review_from_files(spark, data_dir, output_dir), graded_df
    )
    assert set(Path(output_dir).rglob("*")) == paths_before
