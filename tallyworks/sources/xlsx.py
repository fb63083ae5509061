"""Read cell values from one XLSX sheet. Runs on executors and depends only on the standard library."""

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

_EMPTY_CELL = (None, False)


def _find_sheet_part(workbook: zipfile.ZipFile, sheet: str | None) -> str | None:
    sheet_elements = ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    sheet_element = next(
        (element for element in sheet_elements if sheet in (None, element.get("name"))),
        None,
    )
    if sheet_element is None:
        return None
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    attributes = {
        name.rpartition("}")[2]: value for name, value in sheet_element.items()
    }
    target = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}[
        attributes["id"]
    ]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[str, ElementTree.Element]]:
    """Yield ``(namespace, element)`` for each element with the given name, clearing it after use to free memory."""
    with workbook.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith("}" + name):
                yield element.tag.removesuffix(name), element
                element.clear()


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    return "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_non_empty_rows(
    workbook: zipfile.ZipFile, part: str
) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Yield each non-empty row's number and a mapping of column number to ``(text, is_numeric)``."""
    shared_strings = []
    if "xl/sharedStrings.xml" in workbook.namelist():
        shared_strings = [
            _extract_text(item, namespace)
            for namespace, item in _iter_elements(
                workbook, "xl/sharedStrings.xml", "si"
            )
        ]
    row_number = 0
    for namespace, row in _iter_elements(workbook, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row.findall(namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            inline_string = cell.find(namespace + "is")
            text = (
                cell.findtext(namespace + "v")
                if inline_string is None
                else _extract_text(inline_string, namespace)
            )
            if text and cell_type == "s":
                text = shared_strings[int(text)]
            if text:
                cells[column] = (text, cell_type == "n")
        if cells:
            yield row_number, cells


def read_sheet(
    content: bytes | None, sheet: str | None, header_row: int, headers: Sequence[str]
) -> tuple[list[tuple], str | None]:
    """Return ``(rows, error)``, with each row below the header as ``(row number, texts, numeric flags)``.

    Rows are buffered until the whole sheet is parsed, so a corrupt file returns an error and no partial results.
    The XLSX limit of about a million rows per sheet bounds the buffer.
    """
    if not content:
        return [], "empty file"
    rows, column_by_header = [], {}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as workbook:
            part = _find_sheet_part(workbook, sheet)
            if part is None:
                return [], "sheet not found"
            for row_number, cells in _iter_non_empty_rows(workbook, part):
                if row_number == header_row:
                    column_by_header = {
                        text.strip(): column
                        for column, (text, _) in reversed(cells.items())
                    }
                elif row_number > header_row:
                    texts, numeric_flags = zip(
                        *(
                            cells.get(column_by_header.get(header), _EMPTY_CELL)
                            for header in headers
                        )
                    )
                    rows.append((row_number, texts, numeric_flags))
    except MemoryError:
        raise
    except Exception as error:
        # The content is already in memory, so any other error indicates a bad file, not an infrastructure failure.
        return [], f"damaged file: {error}"
    return rows, None
