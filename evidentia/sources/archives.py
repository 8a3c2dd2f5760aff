"""Zip archives: read a named member of every archive of a folder as text lines.

Archives are listed with the ``binaryFile`` source, so each archive is one
row read by one task; the member is opened in ``mapInPandas`` and emitted as
lines (Arrow batches). A missing member is an error. Parsing of the lines
stays in Spark expressions (``from_json``), not in Python.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def zip_member_lines(spark: SparkSession, pattern: str, member: str | None = None, whole: bool = False) -> DataFrame:
    """(archive, line) for each line of ``member`` (default: the archive's own stem) in each matching zip.

    With ``whole`` the member is one row, for a document that runs over several lines.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    name = member or posixpath.splitext(posixpath.basename(path))[0]
                    if name not in zf.namelist():
                        raise FileNotFoundError(f"{name} not in {path}")
                    text = zf.read(name).decode("utf-8")
                lines = [text] if whole else text.splitlines()
                yield pd.DataFrame({"archive": [path] * len(lines), "line": lines})

    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return files.mapInPandas(read, "archive string, line string")


def adverse_event_reports(lines: DataFrame, report_schema: str) -> DataFrame:
    """One row per entry of each JSON document's ``results`` array, typed by ``report_schema``.

    ``lines`` holds one JSON document per row. A row that is no JSON document is
    an error, such as one line of a document that runs over several.
    """
    doc = F.from_json("line", f"struct<results: array<{report_schema}>>", {"mode": "FAILFAST"})
    return lines.select(F.inline(doc["results"]))
