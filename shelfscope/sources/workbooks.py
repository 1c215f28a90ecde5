"""Reading `.xlsx` workbooks into the cell grid, on the executors.

Spark has no spreadsheet source.  Workbooks are listed and read by Spark's
binary file source (one row per file, so files spread over tasks), and each
task decodes its files with the standard library: a workbook is a zip of XML
parts, read here by streaming each sheet's rows.  The output is the grid
that `shelfscope.sources.sheets` ingests: (file_path, sheet_name, row_no,
cells), with shared and inline strings resolved, cells placed by their
column letters, and trailing blanks cut.  A workbook cannot be split, so the
unit of parallelism is the file.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import islice
from typing import IO
from xml.etree import ElementTree
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PACKAGE_RELS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# The usual form of rows and their cells: (row tag, its number, column letters, kind, value, text).
PLAIN = re.compile(
    r'(<row)(?: r="([0-9]+)"[^>]*|(?![^>]*\sr=)[^>]*)>'
    r'|<c(?: r="([A-Z]+)[0-9]+")?(?: s="[0-9]+")?(?: t="([A-Za-z]+)")?'
    r'(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)?</c>)'
)
# A sheet up to its first row, in UTF-8 and without a prefix for its tags.
PLAIN_START = re.compile(rb'\s*(?:<\?xml version="1.0"(?: encoding="(?:UTF|utf)-8")?(?: standalone="\w+")?\?>\s*)?<worksheet\s(?:(?!<!).)*?<sheetData>', re.DOTALL)
QUOTES = {"&quot;": '"', "&apos;": "'"}
# Bytes of a sheet that are read at a time.
BYTES_AT_ONCE = 1 << 16
# Rows handed on at a time.
ROWS_AT_ONCE = 20_000

GRID_SCHEMA = "file_path string, sheet_name string, row_no bigint, cells array<string>"


@cache
def _index_of(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _column_index(ref: str) -> int:
    return _index_of(re.match(r"[A-Z]+", ref).group(0))


def _unescaped(text: str) -> str:
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _text(node) -> str:
    """Text of a string cell; characters that XML cannot hold are written _x000B_."""
    text = "".join(t.text or "" for t in node.iter(f"{MAIN}t"))
    return _unescaped(text) if "_x" in text else text


def _parsed_rows(stream: IO[bytes], shared: list[str]) -> Iterator[tuple[int | None, list[str | None]]]:
    """(number, cells) of every row of a sheet, by the XML parser; rows may lack their number."""
    for _, row in ElementTree.iterparse(stream):
        if row.tag != f"{MAIN}row":
            continue
        cells: dict[int, str | None] = {}
        for position, cell in enumerate(row.iter(f"{MAIN}c")):
            ref = cell.get("r")
            col = _column_index(ref) if ref else position
            kind = cell.get("t")
            value = cell.find(f"{MAIN}v")
            if kind == "s" and value is not None:
                cells[col] = shared[int(value.text)]
            elif kind == "inlineStr":
                cells[col] = _text(cell)
            elif kind == "b" and value is not None:
                cells[col] = "TRUE" if value.text == "1" else "FALSE"
            else:
                cells[col] = value.text if value is not None else None
        yield int(row.get("r") or 0) or None, [cells.get(i) for i in range(max(cells) + 1)] if cells else []
        row.clear()


def _plain_rows(rows: str, shared: list[str]) -> list[tuple[int | None, list[str | None]]] | None:
    """The same for XML of rows in its usual form, several times faster; None if anything in it is unusual."""
    if "&#" in rows or "<!" in rows or "<?" in rows or "\r" in rows:
        return None
    tags = PLAIN.findall(rows)
    if len(tags) != rows.count("<row") + rows.count("<c"):
        return None
    found: list[tuple[int | None, list[str | None]]] = []
    position = 0
    for row, number, letters, kind, value, text in tags:
        if row:
            cells: list[str | None] = []
            found.append((int(number) if number else None, cells))
            position = 0
            continue
        if kind == "inlineStr":
            value = unescape(text, QUOTES) if "&" in text else text
            value = _unescaped(value) if "_x" in value else value
        elif not value:
            value = None
        elif kind == "s":
            value = shared[int(value)]
        elif kind == "b":
            value = "TRUE" if value == "1" else "FALSE"
        elif "&" in value:
            value = unescape(value, QUOTES)
        col = _index_of(letters) if letters else position
        position += 1
        if col >= len(cells):
            cells += [None] * (col - len(cells))
            cells.append(value)
        else:
            cells[col] = value
    return found


def _sheet_rows(stream: IO[bytes], shared: list[str]) -> Iterator[tuple[int | None, list[str | None]]]:
    """(number, cells) of every row of a sheet, read some rows at a time."""
    data = stream.read(BYTES_AT_ONCE)
    start = PLAIN_START.match(data)
    if start is None:
        stream.seek(0)
        yield from _parsed_rows(stream, shared)
        return
    data = data[start.end():]
    while data:
        last = data.find(b"</sheetData>")
        end = last if last >= 0 else data.rfind(b"</row>") + len(b"</row>")
        if last >= 0 or end >= len(b"</row>"):
            rows = _plain_rows(data[:end].decode(), shared)
            yield from rows if rows is not None else _parsed_rows(io.BytesIO(start[0] + data[:end] + b"</sheetData></worksheet>"), shared)
            data = data[end:]
        more = b"" if last >= 0 else stream.read(BYTES_AT_ONCE)
        data = data + more if more else b""


def decode_workbook(data: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Yield (sheet_name, row_no, cells) for every row present in every sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        names = set(book.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PACKAGE_RELS}Relationship")}
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        for sheet in workbook.iter(f"{MAIN}sheet"):
            name, target = sheet.get("name"), targets[sheet.get(f"{RELS}id")]
            part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            with book.open(part) as stream:
                row_no = 0
                for number, values in _sheet_rows(stream, shared):
                    while values and (values[-1] is None or values[-1] == ""):
                        values.pop()
                    row_no = number or row_no + 1
                    yield name, row_no, values


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = decode_workbook(content.as_py())
            while part := list(islice(rows, ROWS_AT_ONCE)):
                sheets, numbers, cells = zip(*part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(part)), pa.array(sheets), pa.array(numbers, pa.int64()), pa.array(cells, pa.list_(pa.string()))],
                    ["file_path", "sheet_name", "row_no", "cells"])


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The cell grid of every workbook under `path` (recursively), one row per sheet row."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return files.mapInArrow(_decode_batches, schema=GRID_SCHEMA)
