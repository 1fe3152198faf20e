"""Tests for reading delivered files. The malformed files used here are synthetic."""

import csv
import io
import os
import random
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from assaylens.jobs import loads
from assaylens.queries import loading
from assaylens.sinks.store import Store
from assaylens.sources import csv_records, folders
from tests.files import RESULT_HEADER, make_inbox_rows, write_files
from tests.support import assert_rows_equal, make_df, to_sorted_tuples, write_tables

parametrize_block_bytes = pytest.mark.parametrize("block_bytes", [10**9, 400, 7, 1])


def load(spark, tmp_path, kind, files):
    store = Store(spark, str(tmp_path / "store"))
    df = loads.load_delivery(kind, write_files(tmp_path / "in box [1]", files), store)
    return df, loads.read_quarantine(kind, store)


@parametrize_block_bytes
def test_csv_records_round_trip(spark, tmp_path, block_bytes):
    rng = random.Random(0)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", "\n\n", " ", "\\"]
    files, expected = {}, []
    for name, line_ending, bom in (
        ("unix", "\n", ""),
        ("windows", "\r\n\r\n", "\ufeff"),
    ):
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(3)]
            for _ in range(150)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(records)
        files[f"in/{name}.csv"] = (
            bom + line_ending + buffer.getvalue().removesuffix(line_ending)
        )
        expected += [
            (f"in/{name}.csv", n, records[0], row, None)
            for n, row in enumerate(records)
        ]
    folder = f"{write_files(tmp_path, files)}/in"
    assert_rows_equal(
        csv_records.read_csv_folder(spark, folder, block_bytes=block_bytes), expected
    )


@parametrize_block_bytes
def test_malformed_file_returns_error_and_no_records(spark, tmp_path, block_bytes):
    errors = {
        b"": "empty",
        b"\r\n\n": "empty",
        "a,b\n1,2\n".encode("utf-16"): "undecodable",
        b"a,b\n1,2\n\xe9,3\n": "undecodable",
        b'a,b\n1,"2\n3,4\n': "misquoted",
        b'a,b\n"1"x,2\n': "misquoted",
        b'a,b\n1"x",2\n': "misquoted",
    }
    folder = write_files(
        tmp_path / "in", {f"{i}.csv": raw for i, raw in enumerate(errors)}
    )
    actual = csv_records.read_csv_folder(spark, folder, block_bytes=block_bytes)
    expected = [(f"in/{i}.csv", 0, error) for i, error in enumerate(errors.values())]
    assert to_sorted_tuples(actual, "file_path", "row_no", "problem") == expected


@pytest.mark.parametrize("block_bytes", [10**9, 3])
def test_files_with_special_names_are_read_or_reported_unreadable(
    spark, tmp_path, block_bytes
):
    names = ["_a.csv", ".b.csv", "2025-07-01T10:30.csv", "d %41 [*]{}\\.csv"]
    non_utf8_name = os.fsdecode(b"\xe9.csv")
    write_files(
        tmp_path / "in", dict.fromkeys([*names, non_utf8_name, "gone.csv"], "x\n1\n")
    )
    listing = folders.Folder.listed(spark, str(tmp_path / "in"), ".csv")
    (tmp_path / "in/gone.csv").unlink()
    actual = csv_records.read_csv_records(listing, block_bytes=block_bytes)
    expected = [(f"in/{name}", row_no, None) for name in names for row_no in (0, 1)]
    expected += [(f"in/{name}.csv", 0, "unreadable file") for name in ("gone", "\\xe9")]
    assert_rows_equal(actual.select("file_path", "row_no", "problem"), expected)


def test_long_field_is_not_truncated(spark):
    long_field = 'say "x", then\n' * 50_000
    content = 'a,b\n1,"' + long_field.replace('"', '""') + '"\n'
    files = make_df(spark, "inbox_files", make_inbox_rows({"x.csv": content}))
    assert to_sorted_tuples(csv_records.parse_csv_files(files), "row_no", "fields")[
        1
    ] == (1, ["1", long_field])


def test_unpack_preserves_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "_a.csv",
        ".csv",
        "a:b.csv",
        "%%41.csv",
        "%41.csv",
        "é [*]+.csv",
        "a\\b.csv",
    ]
    files = {f"eqa/{name}": "x" for name in names}
    traversal_files = {"../escaped.csv": "x", "eqa/../../escaped.csv": "x"}
    root = tmp_path / "inbox"
    folders.unpack_files(
        make_df(spark, "inbox_files", make_inbox_rows(files | traversal_files)),
        str(root),
    )
    actual = folders.Folder.listed(spark, f"{root}/eqa", ".csv").read()
    assert_rows_equal(actual, [(name, b"x") for name in files])
    assert list(tmp_path.iterdir()) == [root]


def test_header_drift(spark, tmp_path):
    files = {
        "eqa/ok.csv": f"\ufeff{RESULT_HEADER}\n1,2,3,4,5,6\n1\n1,2,3,4,5,6,7\n",
        "eqa/reordered.csv": ",".join(reversed(RESULT_HEADER.split(","))),
        "eqa/repeated.csv": f"{RESULT_HEADER},Targ",
        "eqa/extra.csv": f"Note,{RESULT_HEADER},,Note",
        "eqa/missing.csv": "Scheme name,Analyte,Specimen,result,Targ",
        "eqa/unreadable.csv": '"',
    }
    data_dir = write_tables(
        tmp_path, inbox_files=make_inbox_rows(files | {"eqa/old/x.csv": "x"})
    )
    expected = [
        ("eqa/ok.csv", "ok", "", "", 3, 2),
        ("eqa/reordered.csv", "reordered", "", "", 0, 0),
        ("eqa/repeated.csv", "reordered", "", "", 0, 0),
        ("eqa/extra.csv", "extra", "", "Note||Note", 0, 0),
        ("eqa/missing.csv", "missing", "Result|Standard Uncertainty", "result", 0, 0),
        ("eqa/unreadable.csv", "unreadable", None, None, None, None),
    ]
    assert_rows_equal(loading.eqa_header_drift(spark, data_dir), expected)


def test_specimen_suffixes_cycle_across_each_file(spark, tmp_path):
    records = [("1", "7"), ("2", "7"), ("x", ""), ("4", "8")]
    body = "".join(
        f"SD,0,7\nStandard Uncertainty,{value},{number}\n" for value, number in records
    )
    files = {f"scrape/{name}.csv": f"Name,Value,Distribution\n{body}" for name in "ab"}
    data_dir = write_tables(tmp_path, inbox_files=make_inbox_rows(files))
    actual = loading.std_uncertainty_from_files(spark, data_dir)
    expected_per_file = [(2, "7A", 1), (4, "7B", 2), (6, None, None), (8, "8A", 4)]
    assert_rows_equal(
        actual.select("row_no", "specimen", "std_uncertainty"), expected_per_file * 2
    )


def test_requests_are_decoded_as_latin_1(spark, tmp_path):
    text = 'mu_doc_name,measurand\n007,multiple\n"Sé\r\nrum",µ\n,Multiple\nx,\n'
    inbox = write_files(tmp_path, {"requests/r.csv": text.encode("latin-1")})
    fields = loads.load_report_fields(inbox, Store(spark, str(tmp_path / "store")))
    assert to_sorted_tuples(
        fields, "row_no", "document_file", "measurand_sentence"
    ) == [
        (
            1,
            "007.docx",
            "The measurands for the procedure are described in the following table:",
        ),
        (2, "Sé\r\nrum.docx", "The measurand is the µ"),
        (3, None, "The measurand is the Multiple"),
        (4, "x.docx", None),
    ]


def load_sample_files(data_dir, kind):
    pattern = re.compile(f"{kind.folder_name}/[^/]*{re.escape(kind.suffix)}")
    files = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    return {
        f["file_path"]: f["content"] for f in files if pattern.fullmatch(f["file_path"])
    }
