"""Read one named sheet from many ``.xlsx`` workbooks as a typed table.

A workbook is a zip of XML parts. Each workbook is one row of a
``binaryFile`` scan and is opened on an executor: the sheet named in
``xl/workbook.xml`` is found through its relationship, shared strings are
resolved, and each data row becomes one output row. Only stored cell values
are read (for a formula cell, its last saved result); nothing is
recalculated. Row 1 names the columns; values are cast to the declared
schema in Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

# XML namespaces of the Office Open XML spreadsheet parts.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_COLUMN = re.compile(r"[A-Z]+")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    index = 0
    for ch in _COLUMN.match(ref).group(0):
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    """All text runs of a string item (plain or rich text)."""
    return "".join(t.text or "" for t in node.iter(_q("t")))


def _sheet_part(archive: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for node in book.iter(_q("sheet")):
        if node.get("name") == sheet:
            rel_id = node.get(f"{{{DOC_REL_NS}}}id")
    if rel_id is None:
        return None
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    return None


def sheet_rows(content: bytes, sheet: str) -> tuple[list[str], list[list[str | None]]]:
    """Header and data rows (cell text, ``None`` for empty cells) of ``sheet``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part = _sheet_part(archive, sheet)
        if part is None:
            raise ValueError(f"workbook has no sheet named {sheet!r}")
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared = [_text(si) for si in
                      ET.fromstring(archive.read("xl/sharedStrings.xml")).iter(_q("si"))]
        grid: list[dict[int, str]] = []
        for row in ET.fromstring(archive.read(part)).iter(_q("row")):
            cells: dict[int, str] = {}
            for pos, cell in enumerate(row.iter(_q("c"))):
                ref = cell.get("r")
                col = _column_index(ref) if ref else pos
                kind = cell.get("t", "n")
                if kind == "inlineStr":
                    node = cell.find(_q("is"))
                    value = _text(node) if node is not None else None
                else:
                    v = cell.find(_q("v"))
                    value = v.text if v is not None else None
                    if value is not None and kind == "s":
                        value = shared[int(value)]
                if value is not None:
                    cells[col] = value
            grid.append(cells)
    if not grid:
        return [], []
    width = max(grid[0]) + 1 if grid[0] else 0
    header = [grid[0].get(i) for i in range(width)]
    body = [[cells.get(i) for i in range(width)] for cells in grid[1:] if cells]
    return header, body


def _rows_of(sheet: str, names: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                header, body = sheet_rows(content, sheet)
                missing = [n for n in names if n not in header]
                if missing:
                    raise ValueError(f"{path}: sheet {sheet!r} lacks columns {missing}")
                where = [header.index(n) for n in names]
                yield pd.DataFrame([[row[i] for i in where] for row in body], columns=names, dtype=object)

    return run


def read_sheets(spark: SparkSession, path: str, sheet: str, schema: str | StructType) -> DataFrame:
    """Rows of ``sheet`` in every ``.xlsx`` workbook under ``path``, typed by ``schema``.

    Cells come out as text and are cast in Spark: text columns keep ids
    exactly as stored; integral columns go through an exact decimal so a
    number cell saved as ``4.0`` still reads as 4.
    """
    cols = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = cols.fieldNames()
    books = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.xlsx")
             .load(path)
             .select("path", "content"))
    text = books.mapInPandas(_rows_of(sheet, names), ", ".join(f"`{n}` STRING" for n in names))
    typed = []
    for f in cols.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, IntegralType):
            c = c.cast("decimal(38,10)")
        typed.append(c.cast(f.dataType).alias(f.name))
    return text.select(*typed)
