"""File and database sources and sinks: delimited text, JSON lines, fixed-width rows, archives of CSV
files, labelled text folders, JDBC queries, and the matching writers.

Readers return DataFrames with the file each row came from where that matters; nothing is read on the
driver except small archive member lists inside tasks.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True, schema=None,
             names: Sequence[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Delimited text (comma, tab, semicolon); optional header, declared schema or column names.
    A byte-order mark and padding around header names are removed."""
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if names:
        df = df.toDF(*names)
    return df.toDF(*[c.replace("\ufeff", "").strip() for c in df.columns])


def scan_glob(spark: SparkSession, pattern: str, fmt: str = "csv", **options) -> DataFrame:
    """Many files as one table, with the source file name of each row."""
    df = spark.read.format(fmt).options(**options).load(pattern)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def scan_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """One JSON object per line."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def promote_header(df: DataFrame, header_row: int = 0, order_col: str = "row_no") -> DataFrame:
    """Use the values of one data row as column names and drop the rows up to it (a sheet whose
    header sits below a preamble). ``order_col`` orders the rows."""
    header = df.where(F.col(order_col) == header_row).drop(order_col).first()
    names = [str(v).strip() if v is not None else f"col_{i}" for i, v in enumerate(header)]
    body = df.where(F.col(order_col) > header_row).drop(order_col)
    return body.toDF(*names)


def scan_fixed_width(spark: SparkSession, path: str, widths: Sequence[int], names: Sequence[str],
                     types: Sequence[str] | None = None) -> DataFrame:
    """Fixed-width rows cut by column widths; text that does not parse becomes null."""
    lines = spark.read.text(path)
    cols, pos = [], 1
    for i, (w, n) in enumerate(zip(widths, names)):
        raw = F.trim(F.substring("value", pos, w))
        t = types[i] if types else "string"
        cols.append((raw if t == "string" else F.expr(f"try_cast(trim(substring(value, {pos}, {w})) AS {t})")).alias(n))
        pos += w
    return lines.select(*cols)


def scan_zip_csv(spark: SparkSession, pattern: str, sep: str = ",", header: bool = False) -> DataFrame:
    """All CSV members of many zip archives as one table of text lines split into fields.

    Archives are read as binary files, one per task; members are unpacked inside the task with the
    standard library and returned as (archive, member, line_no, fields) rows, without the first if it is a ``header``.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def unpack(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                    for member in z.namelist():
                        if not member.lower().endswith(".csv"):
                            continue
                        text = z.read(member).decode("utf-8-sig", errors="replace")
                        for i, fields in enumerate(csv.reader(io.StringIO(text), delimiter=sep)):
                            if fields and i >= header:
                                rows.append((path, member, i, fields))
            yield pd.DataFrame(rows, columns=["archive", "member", "line_no", "fields"])

    schema = "archive string, member string, line_no int, fields array<string>"
    return files.mapInPandas(unpack, schema)


def scan_labelled_text(spark: SparkSession, root: str) -> DataFrame:
    """One document per file under ``root``; the parent folder name is the label."""
    df = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root)
          .withColumn("path", F.col("_metadata.file_path")))
    parts = F.split("path", "/")
    return df.select(F.element_at(parts, -2).alias("label"), F.element_at(parts, -1).alias("file"),
                     F.col("value").alias("text"))


def scan_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """A query against a database as a table, read in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def sink_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", header).csv(path)


def sink_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).json(path)


def sink_report(frames: dict[str, DataFrame], root: str, fmt: str = "parquet") -> None:
    """Several named result tables, one dataset per name under ``root``."""
    for name, df in frames.items():
        df.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/{name}")


def sink_table(df: DataFrame, name: str, mode: str = "append", path: str | None = None) -> None:
    """Create the catalog table if missing, then insert (``append``) or replace (``overwrite``)."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        writer = df.limit(0).write.mode("overwrite")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)
    # insertInto goes by position
    df.select(spark.table(name).columns).write.insertInto(name, overwrite=(mode == "overwrite"))


def scan_workbooks(spark: SparkSession, pattern: str, sheet: str) -> DataFrame:
    """Rows of a named sheet from many .xlsx workbooks, one workbook per task, parsed with the standard
    library (a workbook is a zip of XML parts). Cells come back as text in an array per row."""
    import re
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
          "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def col_index(ref: str) -> int:
        letters = re.match(r"[A-Z]+", ref).group(0)
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        return n - 1

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                    shared = []
                    if "xl/sharedStrings.xml" in z.namelist():
                        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
                        shared = ["".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")) for si in root]
                    wb = ET.fromstring(z.read("xl/workbook.xml"))
                    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
                    targets = {r.get("Id"): r.get("Target") for r in rels}
                    target = None
                    for s in wb.iter(f"{{{ns['m']}}}sheet"):
                        if s.get("name") == sheet:
                            target = targets.get(s.get(f"{{{ns['r']}}}id"))
                    if target is None:
                        continue
                    part = target.lstrip("/") if target.startswith("/") else "xl/" + target
                    root = ET.fromstring(z.read(part))
                    for row in root.iter(f"{{{ns['m']}}}row"):
                        cells = {}
                        for c in row.iter(f"{{{ns['m']}}}c"):
                            v = c.find("m:v", ns)
                            text = None
                            if c.get("t") == "s" and v is not None:
                                text = shared[int(v.text)]
                            elif c.get("t") == "inlineStr":
                                text = "".join(t.text or "" for t in c.iter(f"{{{ns['m']}}}t"))
                            elif v is not None:
                                text = v.text
                            cells[col_index(c.get("r"))] = text
                        width = max(cells) + 1 if cells else 0
                        out.append((path, int(row.get("r")), [cells.get(i) for i in range(width)]))
            yield pd.DataFrame(out, columns=["workbook", "row_no", "cells"])

    return files.mapInPandas(parse, "workbook string, row_no int, cells array<string>")
