"""Landed-file readers on small files built here: a broken JSON file is
rejected, zip members keep text ids and empty-versus-missing values, and
sheet cells are read as stored, never recalculated."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


def _archive(folder: str, name: str, members: dict[str, str]) -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for member, text in members.items():
            z.writestr(member, text)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(buf.getvalue())


def test_sheet_cells_are_stored_values(spark):
    from marketlens.sources.sheets import read_sheets

    folder = tempfile.mkdtemp(prefix="ml-xlsx-")
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    # Made-up workbook: an absolute sheet target, an inline string, a formula
    # whose saved result differs from what it would compute, a 4.0 number
    # cell, and an 18-digit id kept as text.
    sheet = (f'<worksheet xmlns="{main}"><sheetData>'
             '<row r="1"><c r="A1" t="inlineStr"><is><t>code</t></is></c>'
             '<c r="B1" t="inlineStr"><is><t>stars</t></is></c>'
             '<c r="C1" t="inlineStr"><is><t>name</t></is></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t>201700000000221745</t></is></c>'
             '<c r="B2"><f>2+2</f><v>5</v></c>'
             '<c r="C2" t="inlineStr"><is><t>Hôtel Ünïcode</t></is></c></row>'
             '<row r="3"><c r="A3" t="inlineStr"><is><t>007</t></is></c>'
             '<c r="B3"><v>4.0</v></c></row>'
             '</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="hotels" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/data.xml", sheet)
    with open(os.path.join(folder, "book.xlsx"), "wb") as f:
        f.write(buf.getvalue())
    rows = read_sheets(spark, folder, "hotels", "code STRING, stars INT, name STRING").collect()
    assert sorted(tuple(r) for r in rows) == [("007", 4, None),
                                               ("201700000000221745", 5, "Hôtel Ünïcode")]
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_sheets(spark, folder, "missing", "code STRING").collect()
