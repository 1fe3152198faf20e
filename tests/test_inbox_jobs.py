"""Tests for updating the store from an inbox and preserving extra columns. All files are synthetic."""

from datetime import date

import pytest

from assaylens.jobs import extra_columns, inbox_update, merges
from assaylens.queries import loading
from assaylens.sinks.store import Revision, Store
from tests.faults import faulty_storage, timeout_fault
from tests.files import (
    RESULT_HEADER,
    make_inbox_rows,
    build_sheet_xml,
    build_workbook,
    write_files,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at_day,
    stopping,
    make_df,
    to_sorted_tuples,
    write_tables,
)

MAPPING_HEADER = "Assay,Measurand,QC name,reportable_range_lower,reportable_range_upper"
LOT_HEADER = ["Assay", "Instrument", "Lot Name", "Count", "Mean", "UOM"]
MAPPING_JOIN_KEYS = {"qc_name": "C", "scheme": "S", "eqa_analyte": "X"}

STORED_TABLES = {
    "mappings": [
        {"measurand": "m", **MAPPING_JOIN_KEYS},
        {"assay": "B", "measurand": "gone", "qc_name": "C"},
        {"assay": "B", "measurand": "stays"},
    ],
    "qc_report": [{"uom": 9}, {"uom": 2, "received_at": timestamp_at_day(1)}],
    "eqa_results": [
        {"specimen": "1", "result_raw": "150"},
        {"specimen": "1", "result_raw": "102"},
        {"specimen": "2", "result_raw": "104", "received_at": timestamp_at_day(99)},
    ],
    "targets": [{"measurand": "m", "cv_optimal": 9, "issued_on": date(2030, 1, 1)}],
}
EARLY_FILES = {
    "eqa/z.csv": f"{RESULT_HEADER}\nS,X,1,190,100\nS,X,2,190,100\nS,,3,1,1",
    "qc/z.xlsx": build_workbook(
        build_sheet_xml(LOT_HEADER, ["C", "I", "L", 20, 100, 50], ["C", "I"])
    ),
}
LATE_FILES = {
    "eqa/a.csv": f"{RESULT_HEADER}\nS,X,1,108,100",
    "eqa/damaged.csv": b"\xff",
    "qc/a.xlsx": build_workbook(
        build_sheet_xml(LOT_HEADER, ["C", "I", "L", 20, 100, 6])
    ),
    "mappings/b.csv": f"{MAPPING_HEADER}\nB,stays\nB,new,C,0,999\nA,",
    "targets/a.xlsx": build_workbook(
        build_sheet_xml([], [], [], ["A", "m", 0, 0, 1, 2, 3])
    ),
    "targets/b.xlsx": build_workbook(
        build_sheet_xml([], [], [], ["A", "m", 0, 0, 3, 4, 5], ["A"])
    ),
}


def test_inbox_update_is_atomic_and_idempotent(spark, tmp_path):
    files = make_inbox_rows(
        EARLY_FILES, received_at=timestamp_at_day(5)
    ) + make_inbox_rows(LATE_FILES, received_at=timestamp_at_day(6))
    data_dir = write_tables(tmp_path, inbox_files=files, **STORED_TABLES)
    store = Store(spark, str(tmp_path / "store"))

    def apply_inbox():
        changes = loading.inbox_apply_and_regrade(spark, data_dir, store.folder)
        metric_cols = "cv_pct", "cv_grade", "bias_pct"
        return to_sorted_tuples(
            changes,
            "assay",
            "measurand",
            "change",
            *metric_cols,
            *(f"old_{n}" for n in metric_cols),
        )

    with stopping(Revision, "publish", after_calls=1):
        apply_inbox()
    with faulty_storage(tmp_path, "b.xlsx", timeout_fault()), pytest.raises(
        Exception, match="made-up"
    ):
        apply_inbox()
    assert set(to_sorted_tuples(inbox_update.review_changes(store), "change")) == {
        ("same",)
    }
    assert to_sorted_tuples(merges.read_latest_results(store), "result_raw") == [
        ("102",),
        ("104",),
    ]

    ungraded, nulls = "Not evaluated", (None,) * 3
    for _ in range(2):
        assert apply_inbox() == [
            ("A", "m", "regraded", 4, "Desirable", 6, 2, "Optimal", 3),
            ("B", "gone", "removed", *nulls, 2, ungraded, None),
            ("B", "new", "added", 4, ungraded, None, *nulls),
            ("B", "stays", "same", None, ungraded, None, None, ungraded, None),
        ]
        assert len(list((tmp_path / "store/_revisions").iterdir())) == 2
    assert to_sorted_tuples(
        inbox_update.inbox_quarantine(store), "file_path", "row_no", "reason"
    ) == [
        ("eqa/damaged.csv", 0, "undecodable"),
        ("eqa/z.csv", 3, "incomplete key"),
        ("mappings/b.csv", 3, "incomplete key"),
        ("qc/z.xlsx", 3, "incomplete key"),
        ("targets/b.xlsx", 5, "incomplete key"),
    ]


def test_preserves_all_columns_from_readable_files(spark, tmp_path):
    files = {
        "eqa/a.csv": f'Unit,{RESULT_HEADER},unit,,Unit,Result\nmg,S,X,1,105,100,2, g,?,"a\r\nb",9',
        "eqa/b.csv": f'{RESULT_HEADER},Unit,`é.b`\nS,X,2,ND,50,1,""\n'
        "S,X,out,99,100,,,x\n,,,,,,,,long",
        "eqa/header only.csv": "Comment",
        "eqa/damaged.csv": 'Lost\n"',
    }
    exclusions = [{"specimen": "out"}]
    data_dir = write_tables(
        tmp_path, inbox_files=make_inbox_rows(files), eqa_exclusions=exclusions
    )
    store = Store(spark, str(tmp_path / "store"))
    with faulty_storage(tmp_path, "a.csv", timeout_fault(), [0]):
        rows = sorted(
            loading.eqa_extra_columns_carry(spark, data_dir, store.folder).collect()
        )

    cells = [("", 1, "?"), ("Result", 2, "9"), ("Unit", 1, "mg"), ("Unit", 2, "a\r\nb")]
    assert rows == [
        (
            "eqa/a.csv",
            1,
            "S",
            "X",
            "1",
            "105",
            "100",
            2,
            5,
            2,
            True,
            [*cells, ("unit", 1, " g")],
        ),
        ("eqa/b.csv", 1, "S", "X", "2", "ND", "50", 1, None, None, False, []),
        (
            "eqa/b.csv",
            2,
            "S",
            "X",
            "out",
            "99",
            "100",
            0,
            -1,
            0,
            False,
            [("`é.b`", 1, "x")],
        ),
    ]
    extra_column_rows = store.read("extra_columns").collect()
    assert len(extra_column_rows) == 7 and "Comment" in [
        column.header for column in extra_column_rows
    ]
    for name, header, occurrence in extra_column_rows:
        metadata = store.read("results").schema[name].metadata
        assert metadata == {"header": header, "occurrence": occurrence}
    assert to_sorted_tuples(store.read("quarantine"), "file_path", "reason") == [
        ("eqa/b.csv", "more fields than the header"),
        ("eqa/damaged.csv", "misquoted"),
    ]


def test_load_accepts_zero_extra_columns_and_rejects_too_many(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    exclusions = make_df(spark, "eqa_exclusions")
    inbox = write_files(tmp_path / "inbox", {"eqa/a.csv": "Result\n1"})
    extra_columns.load_with_extra_columns(inbox, exclusions, store)
    monkeypatch.setattr(extra_columns, "MAX_EXTRA_COLUMNS", 2)
    write_files(tmp_path / "inbox", {"eqa/b.csv": "a,b,b\n1"})
    with pytest.raises(ValueError, match="different columns"):
        extra_columns.load_with_extra_columns(inbox, exclusions, store)
    stored_df = extra_columns.read_with_extra_cells(store)
    assert_rows_equal(stored_df.select("result_raw", "extra_cells"), [("1", [])])
