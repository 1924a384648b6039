"""Excel workbooks (.xlsx) as tables of text.

A workbook is a ZIP archive of XML files.  Spark reads the archive from any file system, and one task
takes the first sheet apart row by row: a sheet has at most 1,048,576 rows, whatever the data around it.
Every value comes as text: text cells as they are, number cells as plain digits.  Empty cells and texts,
and cells that show an error, are NULL.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.session import materialize

_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
ROWS_A_BATCH = 10_000


class WorkbookError(ValueError):
    """A file that is no readable workbook."""


def _name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """The text of a cell or shared string: plain or in formatted runs, without pronunciation hints."""
    parts = []
    for child in element:
        if _name(child) == "t":
            parts.append(child.text or "")
        elif _name(child) == "r":
            parts.extend(t.text or "" for t in child if _name(t) == "t")
    return _unescaped("".join(parts))


def _unescaped(text: str) -> str:
    """Characters that XML cannot hold are written by their code."""
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _first_sheet(book: zipfile.ZipFile) -> str:
    """Path of the sheet that the workbook lists first."""
    sheet = next(e for e in ElementTree.fromstring(book.read("xl/workbook.xml")).iter() if _name(e) == "sheet")
    link = next(value for key, value in sheet.attrib.items() if key.endswith("}id"))
    target = next(e.get("Target") for e in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")) if e.get("Id") == link)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _elements(book: zipfile.ZipFile, path: str, name: str) -> Iterator[ElementTree.Element]:
    """Elements of one name, each forgotten once it was used."""
    with book.open(path) as file:
        events = ElementTree.iterparse(file, events=("start", "end"))
        _, root = next(events)
        parent = root
        for event, element in events:
            if event == "start" and _name(element) == "sheetData":
                parent = element
            if event == "end" and _name(element) == name:
                yield element
                parent.clear()


def _column(reference: str) -> int:
    """Place of a cell in its row, from 0, by the letters of its reference."""
    place = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        place = place * 26 + ord(letter) - ord("A") + 1
    return place - 1


def _value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    parts = {_name(child): child for child in cell}
    if kind == "inlineStr":
        return _text(parts["is"]) or None if "is" in parts else None
    raw = parts["v"].text if "v" in parts else None
    if not raw or kind == "e":
        return None
    if kind == "s":
        return shared[int(raw)] or None
    if kind == "n":
        # Files hold up to 17 digits of a number; the shortest text that means the same is what a sheet shows.
        return format(Decimal(repr(float(raw))).normalize(), "f")
    return _unescaped(raw)


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of a workbook's first sheet; empty rows are left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = [_text(e) for e in _elements(book, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in book.namelist() else []
        for row in _elements(book, _first_sheet(book), "row"):
            cells: dict[int, str | None] = {}
            for cell in row:
                place = _column(cell.get("r")) if cell.get("r") else max(cells, default=-1) + 1
                cells[place] = _value(cell, shared)
            if any(value is not None for value in cells.values()):
                yield [cells.get(k) for k in range(max(cells) + 1)]


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet as text columns, named by its first row without outer blanks.

    Of several columns of one name the first stays; columns without a name are left out.
    Raises ``WorkbookError`` for a file that is no workbook or an empty one.
    """
    def run(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for batch in files for c in batch["content"]):
            rows, place = [], 0
            try:
                for row in sheet_rows(content):
                    rows.append((place, row, None))
                    place += 1
                    if len(rows) == ROWS_A_BATCH:
                        yield pd.DataFrame(rows, columns=["place", "cells", "fault"])
                        rows = []
            except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, StopIteration, ValueError, ArithmeticError, IndexError,
                    TypeError, EOFError, OSError, NotImplementedError, RuntimeError, zlib.error) as error:
                rows.append((-1, None, f"{type(error).__name__}: {error}"))
            if rows:
                yield pd.DataFrame(rows, columns=["place", "cells", "fault"])

    read = materialize(spark.read.format("binaryFile").load(path).select("content")
                       .mapInPandas(run, "place long, cells array<string>, fault string"), "workbook")
    head = read.where("place <= 0").orderBy("place").first()
    if head is None or head["fault"]:
        raise WorkbookError(f"{path} is no readable workbook: {head['fault'] if head else 'its first sheet is empty'}")
    names: dict[str, int] = {}
    for k, name in enumerate(head["cells"]):
        if name and name.strip():
            names.setdefault(name.strip(), k)
    return read.where("place > 0").select(*[F.get("cells", F.lit(k)).alias(name) for name, k in names.items()])
