"""Reading spreadsheet workbooks (.xlsx) into a cell table, on the executors.

An .xlsx file is a zip of XML parts. Files are listed with Spark's ``binaryFile``
source and decoded in ``mapInPandas`` with the standard library (``zipfile`` and
``xml.etree``): the sheet is found by name through the workbook part and its
relationships, and every stored cell becomes one row (book, sheet, row_num, col_num,
kind, text, number) with kinds 's' text (shared or inline strings), 'n' number,
'b' boolean (as a number), 'f' formula (formula text and cached number) and 'e' error.
A file cannot be split, so the parallelism is across files.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = ("book string, sheet string, row_num int, col_num int, kind string, text string, number double")
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _sheet_parts(z: zipfile.ZipFile) -> dict:
    """Sheet name -> part path inside the archive."""
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = {}
    for s in wb.iter(f"{MAIN}sheet"):
        target = targets.get(s.get(f"{REL}id"), "")
        target = target.lstrip("/")
        out[s.get("name")] = target if target.startswith("xl/") else "xl/" + target
    return out


def decode_cells(name: str, content: bytes, sheet_match=None) -> list:
    """Cells of the sheets of one workbook; ``sheet_match(name)`` picks the sheets to read."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{MAIN}si")]
        for sheet, part in _sheet_parts(z).items():
            if sheet_match is not None and not sheet_match(sheet):
                continue
            root = ElementTree.fromstring(z.read(part))
            for c in root.iter(f"{MAIN}c"):
                m = CELL_REF.match(c.get("r", ""))
                if not m:
                    continue
                col, row = column_number(m.group(1)), int(m.group(2))
                t = c.get("t", "n")
                v = c.find(f"{MAIN}v")
                f = c.find(f"{MAIN}f")
                value = v.text if v is not None else None
                if f is not None:
                    rows.append((name, sheet, row, col, "f", f.text, _number(value)))
                elif t == "s":
                    rows.append((name, sheet, row, col, "s", shared[int(value)] if value is not None else None, None))
                elif t in ("inlineStr", "str"):
                    node = c.find(f"{MAIN}is")
                    rows.append((name, sheet, row, col, "s", _text(node) if node is not None else value, None))
                elif t == "e":
                    rows.append((name, sheet, row, col, "e", value, None))
                elif t == "b":
                    rows.append((name, sheet, row, col, "n", None, _number(value)))
                elif value is not None:
                    rows.append((name, sheet, row, col, "n", None, _number(value)))
    return rows


def _number(value):
    try:
        return float(value) if value is not None else None
    except ValueError:
        return None


def _decode_batches(batches, sheet_name):
    want = None if sheet_name is None else sheet_name.strip().casefold()
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            out.extend(decode_cells(path, bytes(content), None if want is None
                                    else (lambda s: s.strip().casefold() == want)))
        yield pd.DataFrame(out, columns=["book", "sheet", "row_num", "col_num", "kind", "text", "number"])


def read_workbook_cells(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """Cells of every ``.xlsx`` file below ``folder`` (recursively), optionally of one sheet name.

    The sheet name is compared after trimming and case-folding.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(lambda it: _decode_batches(it, sheet), CELL_SCHEMA).withColumn(
        "row_num", F.col("row_num").cast("int"))
