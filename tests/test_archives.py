"""Zip member reading and adverse-event flattening on made-up archives written by the test."""

import json
import os
import tempfile
import zipfile

import pytest

from evidentia.sources.archives import adverse_event_reports, zip_member_lines


def _archive(folder, name, member, docs):
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(member, "\n".join(json.dumps(d) for d in docs))
    return path


def test_reads_default_member_and_flattens_results(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    # made-up adverse event reports for the test
    _archive(folder, "a.json.zip", "a.json", [{"results": [{"safetyreportid": "1", "serious": 1}, {"safetyreportid": "2", "serious": None}]}])
    _archive(folder, "b.json.zip", "b.json", [{"results": []}, {"results": [{"safetyreportid": "3", "serious": 2}]}])
    lines = zip_member_lines(spark, os.path.join(folder, "*.zip"))
    assert lines.count() == 3
    reports = adverse_event_reports(lines, "struct<safetyreportid: string, serious: int>")
    got = sorted((r.safetyreportid, r.serious) for r in reports.collect())
    assert got == [("1", 1), ("2", None), ("3", 2)]


def test_missing_member_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    _archive(folder, "c.json.zip", "other.json", [{"results": []}])
    with pytest.raises(Exception):
        zip_member_lines(spark, os.path.join(folder, "*.zip")).count()
