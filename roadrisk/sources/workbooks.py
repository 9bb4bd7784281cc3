"""Population workbooks (.xlsx) read into a cell grid, one task per file.

Spark has no spreadsheet source, so each file is loaded with the
``binaryFile`` source and parsed inside the task by ``mapInPandas`` with the
standard library (``zipfile`` and ``xml.etree``): shared strings, inline
strings and skipped cells are handled, and only cell texts are kept. The
result has one row per sheet row that holds a value: ``(file, row_idx,
cells)``, ``row_idx`` 0-based, trailing empty cells removed.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from roadrisk.sources.tables import POPULATION_CELL_SCHEMA

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'B3'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - ord("A") + 1)
    return n - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
        rid = sheet.get(f"{_REL_NS}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                path = target if target.startswith("xl/") else posixpath.join("xl", target)
                if path in names:
                    return path
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    if "xl/worksheets/sheet1.xml" in names:
        return "xl/worksheets/sheet1.xml"
    raise ValueError("no worksheet found")


def parse_workbook(data: bytes) -> list[tuple[int, list[str | None]]]:
    """(row_idx, cells) of every non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.iter(f"{_NS}si")]
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    next_row = 0
    for row in sheet.iter(f"{_NS}row"):
        r = row.get("r")
        row_idx = int(r) - 1 if r else next_row
        next_row = row_idx + 1
        values: dict[int, str] = {}
        next_col = 0
        for c in row.iter(f"{_NS}c"):
            ref = c.get("r")
            col = _column_index(ref) if ref else next_col
            next_col = col + 1
            kind = c.get("t")
            if kind == "inlineStr":
                is_elem = c.find(f"{_NS}is")
                value = _text_of(is_elem) if is_elem is not None else None
            else:
                v = c.find(f"{_NS}v")
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            if value is not None and value != "":
                values[col] = value
        if values:
            width = max(values) + 1
            rows.append((row_idx, [values.get(i) for i in range(width)]))
    return rows


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One output frame per workbook, so a task holds one parsed file at a
    time."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = posixpath.basename(path)
            try:
                rows = parse_workbook(bytes(content))
            except Exception as exc:
                raise ValueError(f"unreadable workbook {path}: {exc}") from exc
            yield pd.DataFrame(
                [(name, idx, cells) for idx, cells in rows], columns=["file", "row_idx", "cells"]
            )


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook in ``folder`` as a cell grid, parsed in parallel per file."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_parse_files, schema=POPULATION_CELL_SCHEMA)
