"""Tests for rendering report documents. The requests and templates defined here are synthetic."""

import io
import zipfile
from xml.etree import ElementTree

from assaylens.queries import publishing
from assaylens.schemas import REQUEST_FIELDS
from assaylens.sinks.text_files import read_manifest
from assaylens.sinks.word import build_plain_template
from tests import example
from tests.files import build_workbook
from tests.support import to_sorted_tuples, write_tables

TABLE_INTRO_SENTENCE = (
    "The measurands for the procedure are described in the following table:"
)
REQUEST = {
    "mu_doc_no": "007",
    "mu_doc_name": "MU Sérum",
    "assay_name": "Plasma",
    "assay_sop_doc_no": "P1",
    "assay_sop_name": "Procédure",
    "measurand": "multiple",
    "qc_start_date": "01/01/2022",
    "qc_end_date": "31/12/2022",
}
EXPECTED_TABLE = [
    ("Phe", 30, 4, 8),
    ("Tyr", 15, 3, 6),
    ("Phe/Tyr", None, 5, 10),
    ("Met", None, None, None),
]


def read_paragraphs(path, part="word/document.xml"):
    with zipfile.ZipFile(path) as archive:
        root = ElementTree.fromstring(
            archive.read(part).replace(b"<w:br/>", b"<w:t>\n</w:t>")
        )
    return [
        "".join(t.text or "" for t in p.findall(".//{*}t"))
        for p in root.findall(".//{*}p")
    ]


def simple_field_xml(instruction):
    return f"<w:fldSimple w:instr='{instruction}'><w:r><w:t>shown</w:t></w:r></w:fldSimple>"


def complex_field_xml(*instruction_parts):
    begin, separator, end = (
        f'<w:r><w:fldChar w:fldCharType="{char_type}"/></w:r>'
        for char_type in ("begin", "separate", "end")
    )
    runs = "".join(
        f"<w:r><w:instrText>{part}</w:instrText></w:r>" for part in instruction_parts
    )
    return (
        f"{begin}{runs}{separator}<w:r><w:rPr><w:b/></w:rPr><w:t>shown</w:t></w:r>{end}"
    )


def template(body, header=""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "word/document.xml", f'<w:document xmlns:w="w">{body}</w:document>'
        )
        archive.writestr(
            "word/header1.xml", f'<w:hdr xmlns:w="w"><w:p>{header}</w:p></w:hdr>'
        )
        archive.writestr("word/media/logo.png", b"\x89PNG")
    return buffer.getvalue()


def test_renders_one_document_per_request(spark, tmp_path):
    requests = [
        {
            "mu_doc_no": "1",
            "mu_doc_name": "../Same",
            "measurand": "<a> & $1\\1\r\nb\x01",
        },
        {"mu_doc_no": "2", "mu_doc_name": "../Same", "measurand": "multiple"},
        {},
        {"mu_doc_name": "é" * 500},
    ]
    data_dir = write_tables(tmp_path, report_requests=requests)
    manifest_df = publishing.report_documents_render(spark, data_dir, str(tmp_path))
    assert (
        to_sorted_tuples(manifest_df, "status", "complete") == [("exported", False)] * 4
    )
    file_names = ["_._Same.1.docx", "_._Same.2.docx", "unnamed.3.docx"]
    first, second, _ = (read_paragraphs(tmp_path / name) for name in file_names)
    assert (first[0], first[3]) == ("1: ../Same", "The measurand is the <a> & $1\\1\nb")
    assert second[3:5] == [TABLE_INTRO_SENTENCE, "Measurand"]


def test_fills_all_merge_fields_and_reports_unknown_fields(spark, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES, report_requests=[REQUEST])
    for unknown_fields in ([], ["Measurand"]):
        fields = [f"{{{name}}}" for name in REQUEST_FIELDS + unknown_fields]
        (path := tmp_path / "template.docx").write_bytes(
            build_plain_template(["|".join(fields)])
        )
        manifest_df = publishing.report_documents_render(
            spark, data_dir, str(tmp_path), str(path)
        )
        assert to_sorted_tuples(manifest_df, "complete", "unknown_fields") == [
            (not unknown_fields, unknown_fields)
        ]
        text, *cells = read_paragraphs(tmp_path / "MU Sérum.1.docx")
        assert text.rstrip("|") == "|".join(
            (REQUEST | {"measurand": TABLE_INTRO_SENTENCE}).values()
        )
        assert cells[4:8] == ["Phe", "30", "4.0", "8.0"] and cells[12:14] == [
            "Phe/Tyr",
            "",
        ]


def test_uses_latest_template_per_assay_and_preserves_other_content(spark, tmp_path):
    measurand_field = complex_field_xml(" MERGEFIELD meas", r"urand \* MERGEFORMAT")
    table_xml = f"<w:tbl><w:tr><w:tc><w:p>{measurand_field}</w:p></w:tc></w:tr></w:tbl>"
    other_fields = (
        complex_field_xml("PAGE")
        + simple_field_xml('MERGEFIELD "mu_doc_no"')
        + complex_field_xml("MERGEFIELD zeta")
    )
    header = simple_field_xml("MERGEFIELD assay_name") + simple_field_xml(
        "MERGEFIELD Zeta"
    )
    body = f"{table_xml}<w:p/><w:p>{other_fields}</w:p>"
    templates = [
        {"content": template("<w:p><w:r><w:t>«measurand»</w:t></w:r></w:p>")},
        {"assay_name": "Plasma", "content": template("<w:p/>")},
        {"assay_name": "Plasma", "content": template(body, header)},
        # Deliberately invalid templates: a workbook and malformed XML.
        {"assay_name": "Urine", "content": build_workbook("")},
        {"assay_name": "CSF", "content": template("<w:p>")},
    ]
    requests = [
        REQUEST | {"assay_name": name} for name in ("Plasma", None, "Urine", "CSF")
    ]
    tables = example.TABLES | {
        "report_requests": requests,
        "report_templates": templates,
    }
    data_dir = write_tables(tmp_path, **tables)
    output_dir = tmp_path / "out"
    reports_df = publishing.report_documents_with_tables(
        spark, data_dir, str(output_dir)
    )
    assert sorted(reports_df.collect()) == [
        (
            1,
            3,
            True,
            "MU Sérum.1.docx",
            ["Zeta", "zeta"],
            f"{TABLE_INTRO_SENTENCE}\nshown007",
            EXPECTED_TABLE,
        ),
        (2, 1, True, "MU Sérum.2.docx", [], "«measurand»", None),
        (3, 4, False, None, None, None, None),
        (4, 5, False, None, None, None, None),
    ]
    errors = dict(
        to_sorted_tuples(read_manifest(spark, str(output_dir)), "request_id", "error")
    )
    assert errors[3] == "unreadable template: not a Word document"

    assert read_paragraphs(output_dir / "MU Sérum.1.docx", "word/header1.xml") == [
        "Plasma"
    ]
    with zipfile.ZipFile(output_dir / "MU Sérum.1.docx") as archive:
        assert archive.read("word/media/logo.png") == b"\x89PNG"
        body = ElementTree.fromstring(archive.read("word/document.xml"))
    assert [child.tag for child in body.find(".//{w}tc")] == ["{w}p", "{w}tbl", "{w}p"]
    assert body.findtext(".//{w}b/../../{w}t") == TABLE_INTRO_SENTENCE


def test_missing_template_is_reported_in_manifest(spark, tmp_path):
    data_dir = write_tables(tmp_path, report_requests=[REQUEST])
    reports_df = publishing.report_documents_with_tables(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(reports_df) == [(1, None, False, None, None, None, None)]
    assert to_sorted_tuples(read_manifest(spark, str(tmp_path)), "error") == [
        ("no template",)
    ]


def test_sample_documents_contain_tables_and_no_unfilled_fields(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    reports = publishing.report_documents_with_tables(
        spark, data_dir, str(tmp_path)
    ).collect()
    columns = "request_id", "seq_no", "measurand", "n", "cv_pct", "expanded_uncertainty"
    expected_rows = to_sorted_tuples(
        publishing.report_measurand_table(spark, data_dir), *columns
    )
    assert any(report.table_rows for report in reports)
    for report in (report for report in reports if report.written):
        with zipfile.ZipFile(tmp_path / report.document_file) as archive:
            parts = [
                ElementTree.fromstring(archive.read(name))
                for name in archive.namelist()
            ]
        fields = [field for part in parts for field in part.iterfind(".//{*}fldSimple")]
        assert not any("MERGEFIELD" in str(field.attrib) for field in fields)
        assert (report.table_rows is not None) == (
            TABLE_INTRO_SENTENCE in report.body_text
        )
        if report.table_rows is not None:
            assert report.table_rows == [
                row[2:] for row in expected_rows if row[0] == report.request_id
            ]
