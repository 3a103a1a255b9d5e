"""The cells of one Office Open XML workbook, read and written inside a task."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.sax.saxutils import escape

MAX_CELL_CHARACTERS = 32_767

# The format's namespaces and content types.
_SCHEMAS_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMAS_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMAS_BASE_URL}/officeDocument/2006/relationships"
_PACKAGE_NS = f"{_SCHEMAS_BASE_URL}/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"

# Characters that XML can't carry, or would change, are written as _xHHHH_.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(r"[\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4})")


def read_first_sheet_rows(workbook: bytes) -> Iterator[dict[int, str]]:
    """The rows of the first sheet that hold a cell, each as text by column number from 0.

    The sheet is streamed. A formula gives its stored result, and an error value is no cell.
    """
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        book = _read_relationships(archive, "")["officeDocument"]
        parts, strings = _read_relationships(archive, book), []
        if "sharedStrings" in parts:
            strings = list(
                map(
                    _extract_text, _iter_elements(archive, parts["sharedStrings"], "si")
                )
            )
        sheet = fromstring(archive.read(book)).findall("{*}sheets/{*}sheet")[0]
        relation = {_local_name(name): value for name, value in sheet.items()}["id"]
        for row in _iter_elements(archive, parts[relation], "row"):
            if cells := dict(_parse_cells(row, strings)):
                yield cells


def build_workbook(
    rows: Iterable[Sequence], shared_text: bool = True, comment: bytes = b""
) -> bytes:
    """A workbook of one sheet. Null and numbers that aren't finite get no cell."""
    strings: dict[str, int] = {}

    def cell(place: str, value: str | float | bool | None) -> str:
        if isinstance(value, str):
            if len(value) > MAX_CELL_CHARACTERS:
                raise ValueError(
                    f"a cell holds at most {MAX_CELL_CHARACTERS} characters"
                )
            if shared_text:
                return f'<c r="{place}" t="s"><v>{strings.setdefault(value, len(strings))}</v></c>'
            return f'<c r="{place}" t="inlineStr"><is>{_build_text_element(value)}</is></c>'
        if isinstance(value, bool):
            return f'<c r="{place}" t="b"><v>{int(value)}</v></c>'
        is_known = value is not None and math.isfinite(value)
        return f'<c r="{place}"><v>{value}</v></c>' if is_known else ""

    def line(number: int, values: Sequence) -> str:
        cells = (
            cell(f"{_column_letters(column)}{number}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    data = "".join(line(*numbered) for numbered in enumerate(rows, start=1))
    listed = "".join(f"<si>{_build_text_element(text)}</si>" for text in strings)
    sheets = '<sheets><sheet name="Sheet1" sheetId="1" r:id="worksheet"/></sheets>'
    kinds = {
        "workbook": "sheet.main",
        "worksheets/sheet1": "worksheet",
        "sharedStrings": "sharedStrings",
    }
    overrides = "".join(
        f'<Override PartName="/xl/{name}.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{kind}+xml"/>'
        for name, kind in kinds.items()
    )
    parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            f'ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            worksheet="worksheets/sheet1.xml", sharedStrings="sharedStrings.xml"
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{data}</sheetData></worksheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{listed}</sst>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.comment = comment
        for name, xml in parts.items():
            archive.writestr(name, f'<?xml version="1.0" encoding="UTF-8"?>{xml}')
    return content.getvalue()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The paths of the parts that a part refers to, both by the relation's id and by its kind."""
    folder, name = posixpath.split(part)
    paths = {}
    for relation in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join("/", folder, relation.get("Target")))[
            1:
        ]
        paths |= {
            relation.get("Id"): path,
            posixpath.basename(relation.get("Type")): path,
        }
    return paths


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _parse_cells(row: Element, strings: list[str]) -> Iterator[tuple[int, str]]:
    column = -1
    for cell in row.iterfind("{*}c"):
        letters, kind = cell.get("r", "").rstrip("0123456789"), cell.get("t")
        digits = (
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        column = sum(digits) - 1 if letters else column + 1
        if (inline := cell.find("{*}is")) is not None:
            yield column, _extract_text(inline)
        elif (value := cell.findtext("{*}v")) and kind != "e":
            yield column, strings[int(value)] if kind == "s" else value


def _extract_text(holder: Element) -> str:
    """Plain text, or the runs of formatted text without their phonetic hints."""
    runs = [*holder.iterfind("{*}t"), *holder.iterfind("{*}r/{*}t")]
    text = _ESCAPED_CHAR_PATTERN.sub(
        lambda code: chr(int(code[1], 16)), "".join(t.text or "" for t in runs)
    )
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _build_text_element(text: str) -> str:
    safe = _NEEDS_ESCAPE_PATTERN.sub(lambda found: f"_x{ord(found[0]):04X}_", text)
    return f'<t xml:space="preserve">{escape(safe)}</t>'


def _build_relationships_xml(**targets: str) -> str:
    entries = "".join(
        f'<Relationship Id="{kind}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for kind, target in targets.items()
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'
    )


def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        65 + column % 26
    )


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
