"""Parallel ingest of spreadsheet workbooks (.xlsx) into invoice lines.

Input is a binary-file listing (``path, modification_time, length,
content``), as produced by ``spark.read.format("binaryFile")``. Each task
parses its own files with the standard library (zip + XML) and emits one row
per worksheet data row; a file that cannot be parsed becomes one quarantine
row with the reason, so a bad file never fails the job. The worksheet named by
the caller is read, or the first one; its first row must name the columns. Rows
are passed on file by file.

Worksheets in the form that spreadsheet programs write are read with a pattern for
cells, several times faster than with an XML parser, which reads all others.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.sources.tables import BINARY_FILE_SCHEMA

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Worksheet header text -> output column, for the store invoice-line layout.
HEADER_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stockcode",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoicedate",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
TEXT_COLUMNS = {"invoice", "stockcode", "description", "country"}
#: Day numbers of 1970-01-01, 0001-01-01 and 10000-01-01 in a worksheet.
EPOCH_DAY, FIRST_DAY, END_DAY = 25_569, -693_593, 2_958_466

OUTPUT_SCHEMA = (
    "path string, row_number int, invoice string, stockcode string, description string, "
    "quantity bigint, invoicedate timestamp_ntz, price double, customer_id bigint, "
    "country string, error string")
_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("row_number", pa.int32())]
    + [(name, pa.string() if name in TEXT_COLUMNS else pa.timestamp("us") if name == "invoicedate"
        else pa.float64() if name == "price" else pa.int64()) for name in HEADER_COLUMNS.values()]
    + [("error", pa.string())])

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# The usual form of worksheets: UTF-8, no prefixes, and rows that consist of such cells only.
_TEXT = r"[^<%s\x00-\x08\x0b\x0c\x0e-\x1f]*"
_USUAL_HEAD = re.compile(
    rb'\s*(?:<\?xml version="1.0" encoding="(?:UTF|utf)-8"[^<>]*\?>\s*)?<worksheet xmlns="%b"[^<>]*>' % _NS["m"].encode())
_USUAL_CELL = re.compile(
    r'<c r="([A-Z]+)\d+"(?: s="\d+")?(?: t="(\w+)")?(?:/>|>(?:'
    rf'<v>({_TEXT % "&"})</v>|<is><t(?: xml:space="preserve")?>({_TEXT % ""})</t></is>)?</c>)')
_USUAL_ROW = re.compile(r'(?:</row>)?<row r="(\d+)"(?: [^<>]*[^<>/])?>')
#: Characters of a worksheet that are taken apart at once, up to the end of a row.
_PART = 1 << 20


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _sheet_path(z: zipfile.ZipFile, name: str | None) -> str:
    """Where the worksheet called ``name`` lies in the workbook; the first one for no name."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = next((s for s in wb.findall("m:sheets/m:sheet", _NS) if name in (None, s.get("name"))), None)
    if sheet is None:
        raise ValueError("workbook has no worksheet" + (f" named {name!r}" if name is not None else ""))
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("worksheet relationship not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _value(kind: str | None, text: str | None, shared: list[str]):
    """The value of a cell of that kind with that text."""
    if text is None or kind in ("inlineStr", "str", "e"):
        return text
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return text == "1"
    return float(text)


def _cell_value(c, shared: list[str]):
    if c.get("t") == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    return _value(c.get("t"), c.findtext("m:v", None, _NS) or None, shared)


def read_sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, dict]]:
    """(worksheet row number, {column index: value}) for every row."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    data = z.read(_sheet_path(z, sheet))
    return iter(_usual_rows(data, shared) or _any_rows(data, shared))


def _any_rows(data: bytes, shared: list[str]) -> Iterator[tuple[int, dict]]:
    for _, elem in ET.iterparse(io.BytesIO(data)):
        if elem.tag == f"{{{_NS['m']}}}row":
            cells = {}
            for c in elem.findall("m:c", _NS):
                val = _cell_value(c, shared)
                if val is not None and val != "":
                    cells[_column_index(c.get("r"))] = val
            yield int(elem.get("r")), cells
            elem.clear()


def _usual_rows(data: bytes, shared: list[str]) -> list[tuple[int, dict]] | None:
    """All rows of a worksheet in the usual form; None for another form."""
    if not _USUAL_HEAD.match(data) or b"<!" in data:
        return None
    text = data.decode()
    if "\r" in text:  # as XML has it
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    start, stop = text.find("<sheetData>") + len("<sheetData>"), text.rfind("</sheetData>")
    if stop < start or "<row" in text[stop:]:
        return None
    rows, index = [], {}
    while start < stop:
        end = text.find("</row>", min(start + _PART, stop - len("</row>")), stop) + len("</row>")
        if end < start:
            return None
        # What lies before, between and after the cells, each followed by a cell's column, kind, value and text.
        parts = _USUAL_CELL.split(text[start:end])
        between = parts[0]
        for column, kind, value, inline, after in zip(*(parts[k::5] for k in range(1, 6))):
            if between:
                row = _USUAL_ROW.fullmatch(between)
                if not row:
                    return None
                cells = {}
                rows.append((int(row[1]), cells))
            if kind == "inlineStr":
                value = ET.fromstring(f"<t>{inline}</t>").text if inline and "&" in inline else inline
            elif value:
                value = _value(kind, value, shared)
            if value is not None and value != "":
                if column not in index:
                    index[column] = _column_index(f"{column}1")
                cells[index[column]] = value
            between = after
        if between != "</row>":
            return None
        start = end
    return rows


def _text(v):
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return v if v is None else str(v)


def _numbers(values: list) -> pa.Array:
    return pa.array([None if v is None else float(v) for v in values], pa.float64())


def _times(values: list) -> pa.Array:
    """Day numbers as times, to the nearest second."""
    days = _numbers(values)
    if pc.any(pc.or_(pc.less(days, FIRST_DAY), pc.greater_equal(days, END_DAY))).as_py():
        raise ValueError("not a date")
    seconds = pc.round(pc.multiply(days, 86400.0), round_mode="half_to_even").cast(pa.int64())
    return pc.multiply(pc.subtract(seconds, EPOCH_DAY * 86400), 1_000_000).cast(pa.timestamp("us"))


def _lines(path: str, content: bytes, sheet: str | None = None) -> pa.RecordBatch:
    """Invoice-line rows of one worksheet; raises on an unreadable file."""
    rows = read_sheet_rows(content, sheet)
    try:
        _, header = next(rows)
    except StopIteration as exc:
        raise ValueError("empty worksheet") from exc
    positions = {}
    for idx, name in header.items():
        key = HEADER_COLUMNS.get(str(name).strip())
        if key:
            positions[key] = idx
    missing = [c for c in HEADER_COLUMNS.values() if c not in positions]
    if missing:
        raise ValueError(f"missing columns {missing}")
    rows = list(rows)
    columns = {"path": pa.array([path] * len(rows), pa.string()), "row_number": pa.array([number for number, _ in rows], pa.int32())}
    for name in HEADER_COLUMNS.values():
        values = [cells.get(positions[name]) for _, cells in rows]
        if name in TEXT_COLUMNS:
            columns[name] = pa.array([v if type(v) is str else _text(v) for v in values], pa.string())
        elif name == "invoicedate":
            columns[name] = _times(values)
        elif name == "price":
            columns[name] = pa.array([None if v is None else float(v) for v in values], pa.float64(), from_pandas=True)
        else:  # whole numbers
            columns[name] = _numbers(values).cast(pa.int64())
    return pa.RecordBatch.from_pydict(columns | {"error": pa.nulls(len(rows), pa.string())})


def parse_workbook(path: str, content: bytes, sheet: str | None = None) -> list[dict]:
    """Invoice-line rows of one worksheet; raises on an unreadable file."""
    return _lines(path, content, sheet).to_pylist()


def parse_workbooks(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Parsed rows (``error`` null) and quarantined files (``error`` set) of one
    worksheet of each workbook: the one named ``sheet``, or the first."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                try:
                    lines = _lines(path.as_py(), content.as_py(), sheet)
                except Exception as exc:  # a bad file is quarantined, not fatal
                    bad = {"path": path.as_py(), "error": f"{type(exc).__name__}: {exc}"}
                    lines = pa.RecordBatch.from_pylist([bad], _ARROW_SCHEMA)
                yield lines

    return files.select("path", "content").mapInArrow(parse, OUTPUT_SCHEMA)


def read_workbook_folder(spark, folder: str) -> DataFrame:
    """A folder of .xlsx files as a binary-file listing."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder)
            .withColumnRenamed("modificationTime", "modification_time")
            .select(*[F.col(f.name) for f in BINARY_FILE_SCHEMA.fields]))
