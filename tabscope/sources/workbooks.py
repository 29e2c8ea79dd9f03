"""Read a folder of Excel workbooks (.xlsx): first sheet, first row as header.

Each file is read whole by one task (a workbook is a zip archive and cannot
be split) with Spark's ``binaryFile`` source, and parsed with the standard
library's ``zipfile`` and ``xml.etree`` inside ``mapInPandas``. Every cell
comes back as text, one row per (file, data row, header position), so the
result has the same shape as parsed CSV uploads. Empty cells are null.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_SCHEMA = "path string, sheet_row int, col_pos int, column_name string, value string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> list[dict[int, str]]:
    """Rows of the first sheet as {column index: text}, in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(path))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            else:
                v = c.find("m:v", _NS)
                if v is None:
                    continue
                value = shared[int(v.text)] if kind == "s" else (v.text or "")
            if value != "":
                cells[_column_index(c.get("r"))] = value
        rows.append(cells)
    return rows


def _parse(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_sheet_rows(bytes(content))
            if not rows:
                continue
            header = rows[0]
            width = max(header) if header else 0
            names = [header.get(i) for i in range(1, width + 1)]
            for r, cells in enumerate(rows[1:], start=1):
                for i, name in enumerate(names, start=1):
                    out.append((path, r, i, name, cells.get(i)))
        yield pd.DataFrame(out, columns=["path", "sheet_row", "col_pos", "column_name", "value"])


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """(path, sheet_row 1-based data row, col_pos, column_name, value) of every workbook."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInPandas(_parse, CELL_SCHEMA)
