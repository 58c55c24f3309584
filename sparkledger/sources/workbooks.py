"""Spreadsheet workbooks (.xlsx) read inside Spark tasks.

Each workbook is one binary file, read by one task: its first sheet's cells are parsed with the
standard library's zip and XML modules (no spreadsheet library is needed), the first row gives
the column names, and every value is kept as text. Only plain cell values are read; formulas
contribute their cached value.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet of a workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = workbook.find("m:sheets/m:sheet", _NS)
        rel_id = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst.findall("m:si", _NS)]
        data = ElementTree.fromstring(z.read(target))
    rows: list[list[str | None]] = []
    for row in data.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            idx = _column_index(cell.get("r")) if cell.get("r") else pos
            kind = cell.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            else:
                v = cell.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
                elif kind == "b" and value is not None:
                    value = "TRUE" if value == "1" else "FALSE"
            values[idx] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """First sheet of every workbook matching ``path`` as one table of text columns.

    The first row of each sheet names the columns; columns are matched to ``schema`` by name
    without regard to case, and missing ones are NULL. Adds ``source_path``.
    """
    names = [f.name for f in schema.fields]
    out_schema = ", ".join(f"`{n}` string" for n in names) + ", source_path string"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [(h or "").strip().lower() for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                for r in rows[1:]:
                    rec = [r[pos[n.lower()]] if n.lower() in pos and pos[n.lower()] < len(r) else None for n in names]
                    out.append(rec + [file_path])
            yield pd.DataFrame(out, columns=names + ["source_path"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    text = files.mapInPandas(parse, out_schema)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "source_path")
