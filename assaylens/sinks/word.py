"""Parse and render the merge fields of Word templates, and read Word documents."""

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.dom import minidom
from xml.etree import ElementTree
from xml.sax.saxutils import escape

OPEN_TEXT = '<w:t xml:space="preserve">'
CLOSE_TEXT = "</w:t>"
# Distinguishes an inserted table from the template's own tables.
TABLE_CAPTION = "Merged table"

_BODY_PART = "word/document.xml"
_TEXT_PART_PATTERN = re.compile(
    r"word/(?:document|header\d*|footer\d*|footnotes|endnotes)\.xml"
)
_MERGE_FIELD_PATTERN = re.compile(r'\s*MERGEFIELD\s+(?:"([^"]*)"|(\S+))', re.IGNORECASE)
_PLACEHOLDER_PATTERN = re.compile(r"<\?merge-slot (\d+)\?>")
_WHITESPACE_BY_TAG = {"br": "\n", "cr": "\n", "tab": "\t"}

# The boilerplate parts and namespaces of a minimal valid document (ECMA-376).
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_CONTENT_TYPES = (
    f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
    '<Default Extension="rels"'
    ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Override PartName="/word/document.xml" ContentType='
    '"application/vnd.openxmlformats-officedocument.wordprocessingml.document.main+xml"/></Types>'
)
_RELATIONSHIPS = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships/officeDocument"'
    ' Target="word/document.xml"/></Relationships>'
)


def _build_zip(parts: Mapping[str, bytes | str]) -> bytes:
    """Build a zip archive with fixed timestamps, so that the output is deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_plain_template(paragraphs: Sequence[str]) -> bytes:
    """Build an unstyled .docx file in which every `{name}` becomes a merge field."""
    field_xml = (
        rf'{CLOSE_TEXT}</w:r><w:fldSimple w:instr="MERGEFIELD \1"/><w:r>{OPEN_TEXT}'
    )
    texts = [
        re.sub(r"\{(\w+)\}", field_xml, escape(paragraph)) for paragraph in paragraphs
    ]
    body = "".join(
        f"<w:p><w:r>{OPEN_TEXT}{text}{CLOSE_TEXT}</w:r></w:p>" for text in texts
    )
    parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": _RELATIONSHIPS,
        _BODY_PART: (
            f'<w:document xmlns:w="{_SCHEMA_BASE_URL}/wordprocessingml/2006/main">'
            f"<w:body>{body}</w:body></w:document>"
        ),
    }
    declaration = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    return _build_zip({name: declaration + xml for name, xml in parts.items()})


def _fields(part: minidom.Document) -> Iterator[tuple[str, list[minidom.Element]]]:
    """Yield each field's instruction with its `fldSimple` element or its run contents from begin to end."""
    namespace = part.documentElement.namespaceURI
    open_fields = []
    for element in part.getElementsByTagNameNS(namespace, "*"):
        if element.localName == "fldSimple":
            yield element.getAttributeNS(namespace, "instr"), [element]
        elif element.parentNode.localName == "r" and element.localName != "rPr":
            field_char_type = element.getAttributeNS(namespace, "fldCharType")
            if field_char_type == "begin":
                open_fields.append([])
            if open_fields:
                open_fields[-1].append(element)
            if open_fields and field_char_type == "end":
                fragments = (
                    e.childNodes for e in open_fields[-1] if e.localName == "instrText"
                )
                yield "".join(
                    text.data for fragment in fragments for text in fragment
                ), open_fields.pop()


def _replace_field(elements: list[minidom.Element], placeholder: minidom.Node) -> None:
    """Replace a field with `placeholder`, preserving the style of the field's displayed text."""
    first = elements[0]
    namespace = elements[0].namespaceURI
    if first.localName == "fldSimple":
        run = first.ownerDocument.createElementNS(namespace, "w:r")
        for content in [
            *first.getElementsByTagNameNS(namespace, "rPr")[:1],
            placeholder,
        ]:
            run.appendChild(content)
        placeholder = run
    anchor = next((element for element in elements if element.localName == "t"), first)
    anchor.parentNode.insertBefore(placeholder, anchor)
    for element in elements:
        element.parentNode.removeChild(element)


class Template:
    """A .docx file with its merge fields replaced by placeholders.

    A table placeholder follows the first body paragraph that contains `table_field`. Raises one of
    `CORRUPT_ARCHIVE_ERRORS` if the content is not a valid .docx file.
    """

    def __init__(self, content: bytes, table_field: str | None = None):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            self._parts = {name: archive.read(name) for name in archive.namelist()}
        if _BODY_PART not in self._parts:
            raise ValueError("not a Word document")
        # The field name of each placeholder, or None for the table placeholder.
        self._slots: list[str | None] = []
        self._texts = {
            name: self._cut(
                minidom.parseString(xml), table_field if name == _BODY_PART else None
            )
            for name, xml in self._parts.items()
            if _TEXT_PART_PATTERN.fullmatch(name)
        }
        self.fields = sorted(set(self._slots) - {None})

    def _cut(self, part: minidom.Document, table_field: str | None) -> str:
        def create_placeholder(name: str | None) -> minidom.Node:
            self._slots.append(name)
            return part.createProcessingInstruction(
                "merge-slot", str(len(self._slots) - 1)
            )

        for instruction, elements in list(_fields(part)):
            if match := _MERGE_FIELD_PATTERN.match(instruction):
                name, paragraph = match[match.lastindex], elements[0]
                while paragraph and paragraph.localName != "p":
                    paragraph = paragraph.parentNode
                if paragraph and name == table_field and None not in self._slots:
                    paragraph.parentNode.insertBefore(
                        create_placeholder(None), paragraph.nextSibling
                    )
                _replace_field(elements, create_placeholder(name))
        part.documentElement.setAttribute(
            "xmlns:w", part.documentElement.namespaceURI or _SCHEMA_BASE_URL
        )
        return part.toxml("UTF-8", standalone=True).decode()

    def filled(self, values: Mapping[str, str], table: str | None = None) -> bytes:
        """Render the document with XML `values` in its fields. Fields without a value are left empty."""
        xml_by_field = {**values, None: table}
        rendered_parts = {
            name: _PLACEHOLDER_PATTERN.sub(
                lambda match: xml_by_field.get(self._slots[int(match[1])]) or "", text
            )
            for name, text in self._texts.items()
        }
        return _build_zip(self._parts | rendered_parts)


def _extract_visible_text(holder: ElementTree.Element) -> str:
    contents = (
        (item.tag.rpartition("}")[2], item.text)
        for item in holder.iterfind(".//{*}r/*")
    )
    return "".join(
        text or "" if tag == "t" else _WHITESPACE_BY_TAG.get(tag, "")
        for tag, text in contents
    )


def read_document(content: bytes) -> tuple[list[str], list[list[str]] | None]:
    """Return a document's body paragraphs and, separately, the cells of the inserted table, if any."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        root, cells = ElementTree.fromstring(archive.read(_BODY_PART)), None
    for table in root.findall(".//{*}tbl"):
        captions = table.iterfind("{*}tblPr/{*}tblCaption")
        if any(TABLE_CAPTION in caption.attrib.values() for caption in captions):
            cells = [
                [*map(_extract_visible_text, row.findall("{*}tc"))]
                for row in table.findall("{*}tr")
            ]
            table.clear()
    return [
        _extract_visible_text(paragraph) for paragraph in root.iterfind(".//{*}p")
    ], cells
