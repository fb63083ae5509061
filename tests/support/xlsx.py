"""A builder for small synthetic XLSX workbooks and a simple, unoptimized reference reader."""

import io
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(
    sheets: dict[str, list[list] | str], use_shared_strings: bool = False
) -> bytes:
    """Build a workbook from sheets in tab order, each given as a list of rows or raw row XML.

    Worksheet parts are numbered in reverse order, and cells set to None are omitted.
    """
    strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        strings.append(f"<t>{escape(value)}</t>")
        body = (
            f't="s"><v>{len(strings) - 1}</v>'
            if use_shared_strings
            else f't="inlineStr"><is>{strings[-1]}</is>'
        )
        return f'<c r="{address}" {body}</c>'

    def render_row(number: int, values: list) -> str:
        return f'<row r="{number}">{"".join(render_cell(f"{chr(65 + i)}{number}", v) for i, v in enumerate(values))}</row>'

    buffer = io.BytesIO()
    sheet_entries = ""
    relationships = ""
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(
                    render_row(*numbered_row)
                    for numbered_row in enumerate(rows, start=1)
                )
            )
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{part}.xml", sheet_xml)
            sheet_entries += f'<sheet name="{name}" r:id="link{part}"/>'
            relationships += f'<Relationship Id="link{part}" Target="/xl/worksheets/sheet{part}.xml"/>'
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        if use_shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{SPREADSHEET_NS}"><si>{"</si><si>".join(strings)}</si></sst>',
            )
    return buffer.getvalue()


def read_sheet_records(
    content: bytes | None, sheet_name: str | None, header_row: int
) -> dict[int, dict[str, str | float]]:
    """Return the non-empty rows below the header as header-to-value mappings, keyed by row number."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_paths = {
        e.getAttribute("name"): targets[e.getAttribute("r:id")]
        for e in find_elements("xl/workbook.xml", "sheet")
    }
    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "s": lambda index: shared_strings[int(index)],
        "inlineStr": str,
        "": float,
    }
    rows = {}
    for cell in find_elements(
        f"xl/{sheet_paths.get(sheet_name or next(iter(sheet_paths)))}", "c"
    ):
        if (value := parsers[cell.getAttribute("t")](get_text(cell))) != "":
            rows.setdefault(int(cell.getAttribute("r")[1:]), {})[
                cell.getAttribute("r")[0]
            ] = value
    header = rows.get(header_row, {})
    return {
        n: {header.get(c, "").strip(): v for c, v in row.items()}
        for n, row in rows.items()
        if n > header_row
    }
