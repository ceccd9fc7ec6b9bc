"""Raw provider files: discovery, text lines and workbook rows.

Files arrive as binary rows (path, bytes).  Text files become a table of
numbered lines with Spark's own string functions; ``.xlsx`` workbooks are
opened on the executors with the standard library (a workbook is a zip of
XML parts), one file per row, through ``mapInPandas``.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

DATA_SUFFIX = r"(?i)\.(csv|bin|xlsx|xls)$"
TEXT_SUFFIX = r"(?i)\.(csv|bin)$"
XLSX_SUFFIX = r"(?i)\.xlsx$"
SKIP_MARKER = r"(?i)download_log"

# The workbook reader runs in Python workers; ship it by value so that
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_raw_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every file below a folder as a fund_files-like table.

    ``run_date`` is taken from a ``yyyy-MM-dd`` folder in the path when
    there is one.  The file id is a stable hash of the path.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
           .load(root))
    date_txt = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})", 1)
    return raw.select(
        F.xxhash64("path").alias("file_id"), "path",
        F.when(date_txt != "", date_txt.cast("date")).alias("run_date"),
        F.col("modificationTime").alias("fetched_at"), "length", "content")


def kept_files(files: DataFrame) -> DataFrame:
    """Files to clean: data suffixes (any case), never the download log."""
    return files.filter(F.col("path").rlike(DATA_SUFFIX)
                        & ~F.col("path").rlike(SKIP_MARKER))


def file_list(files: DataFrame) -> DataFrame:
    return kept_files(files).select("file_id", "path", "run_date", "length")


def decode_text(content) -> "F.Column":
    """UTF-8 text with invalid bytes dropped and a leading BOM removed."""
    s = F.make_valid_utf8(F.col(content).cast("string") if isinstance(content, str)
                          else content.cast("string"))
    s = F.regexp_replace(s, "\ufffd", "")
    return F.regexp_replace(s, "^\ufeff", "")


def split_lines(text) -> "F.Column":
    """Lines at LF, CR LF or lone CR; no empty piece after the last break."""
    parts = F.split(text, "\r\n|\r|\n", -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)


def scan_raw_files(files: DataFrame) -> DataFrame:
    """One row per line of every kept text file: file_id, path, line_no, text."""
    text_files = kept_files(files).filter(F.col("path").rlike(TEXT_SUFFIX))
    lines = text_files.select("file_id", "path",
                              split_lines(decode_text("content")).alias("lines"))
    out = lines.select("file_id", "path", F.posexplode("lines").alias("line_no", "text"))
    return out.withColumn("line_no", F.col("line_no").cast("long"))


def scan(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept file list (workbooks included) and the text lines."""
    return file_list(files), scan_raw_files(files)


WORKBOOK_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("path", StringType()),
    StructField("line_no", LongType()), StructField("cells", ArrayType(StringType())),
    StructField("text", StringType()),
])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(_REL_NS) if sheet is not None else None
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                path = target if target.startswith("xl/") else f"xl/{target}"
                if path in names:
                    return path
    except (KeyError, ET.ParseError, AttributeError):
        pass
    sheets = sorted(n for n in names if re.match(r"xl/worksheets/sheet\d+\.xml$", n))
    if not sheets:
        raise KeyError("no worksheet")
    return sheets[0]


def read_first_sheet(data: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows (0-based row number, cells from column A) of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows = []
    next_row = 0
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        r_attr = row.get("r")
        r = int(r_attr) - 1 if r_attr else next_row
        next_row = r + 1
        cells: dict[int, str] = {}
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            m = _CELL_REF.match(ref or "")
            ci = _col_index(m.group(1)) if m else next_col
            next_col = ci + 1
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                val = _text_of(node) if node is not None else None
            elif kind == "s" and v is not None and v.text is not None:
                idx = int(v.text)
                val = shared[idx] if 0 <= idx < len(shared) else None
            else:
                val = v.text if v is not None else None
            if val is not None and val != "":
                cells[ci] = val
        if cells:
            width = max(cells) + 1
            rows.append((r, [cells.get(i) for i in range(width)]))
    return rows


def _workbook_batches(batches):
    """The rows of one workbook at a time, so memory does not grow with their number."""
    for pdf in batches:
        for fid, path, content in zip(pdf["file_id"], pdf["path"], pdf["content"]):
            try:
                rows = read_first_sheet(bytes(content))
            except Exception:
                # Not a readable workbook: it yields no rows and is reported
                # as read_failed by the freshness report.
                continue
            out = [(int(fid), path, int(r), cells, " ".join(c for c in cells if c is not None))
                   for r, cells in rows]
            yield pd.DataFrame(out, columns=["file_id", "path", "line_no", "cells", "text"])


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of every kept .xlsx workbook."""
    books = kept_files(files).filter(F.col("path").rlike(XLSX_SUFFIX))
    return books.select("file_id", "path", "content").mapInPandas(
        _workbook_batches, WORKBOOK_SCHEMA)
