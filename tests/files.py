"""Builders for synthetic input files, and a reference CSV parser to compare against."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

RESULT_HEADER = "Scheme name,Analyte,Specimen,Result,Targ,Standard Uncertainty"


def build_sheet_xml(*rows):
    """Build worksheet XML from rows of strings, numbers and None (empty cells)."""

    def build_cell(cell_ref, value):
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">{"".join(build_cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row))}</row>'
        for n, row in enumerate(rows, 1)
    )


def build_workbook(rows_xml, shared_strings_xml=""):
    """Build an XLSX workbook whose first sheet is not the first worksheet in the ZIP archive."""
    parts = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
    }
    for name, rows in (
        ("sheet1", build_sheet_xml(["notes"], ["notes"])),
        ("sheet2", rows_xml),
    ):
        sheet = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
        parts[f"xl/worksheets/{name}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def as_bytes(content):
    return content.encode() if isinstance(content, str) else content


def write_files(root, files):
    """Write a mapping of relative paths to file contents under `root`."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(as_bytes(content))
    return str(root)


def make_inbox_rows(files, **common_fields):
    """Convert a mapping of relative paths to file contents into `inbox_files` rows."""
    return [
        {"file_path": name, "content": as_bytes(text), **common_fields}
        for name, text in files.items()
    ]


def reference_csv_records(content, encoding="utf-8-sig"):
    """Parse records with Python's csv module, returning an empty list if the file is malformed."""
    try:
        lines = io.StringIO(content.decode(encoding), newline="")
        return [record for record in csv.reader(lines, strict=True) if record]
    except (UnicodeError, csv.Error):
        return []
