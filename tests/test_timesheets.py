"""Timesheet line parsing against a plain Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
from conftest import data_root

from chronodim.sources import timesheets as T
from chronodim.sources.tables import TIMESHEET_FILES_SCHEMA

NUM = re.compile(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$")
DMY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def python_parse(file_name, line_no, line):
    """The ingest rules, written out independently: a row tuple, or None for skipped/invalid."""
    if line_no <= 1:
        return None
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = text.split(";")
    if len(fields) != 4:
        return None
    ident = fields[0].strip()
    if not re.match(r"^[+-]?[0-9]+$", ident):
        return None
    m = DMY.match(fields[1])
    if not m:
        return None
    try:
        day = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None
    values = []
    for f in fields[2:]:
        t = f.strip()
        if t == "":
            values.append(None)
        elif NUM.match(t):
            values.append(float(t.replace(",", ".")))
        else:
            return None
    return (file_name, line_no, int(ident), day, values[0], values[1])


# Invented lines covering each rule (the ids and notes are made up for the test).
ODD_LINES = [
    ("f.csv", 1, "﻿Employee;Date;Avail;Worked"),
    ("f.csv", 2, "10;01/02/2024;8;7,5\r"),
    ("f.csv", 3, "10;31/02/2024;8;8"),
    ("f.csv", 4, "10;2024-02-01;8;8"),
    ("f.csv", 5, "10;1/2/2024; ;"),
    ("f.csv", 6, "M10;01/02/2024;8;8"),
    ("f.csv", 7, ";01/02/2024;8;8"),
    ("f.csv", 8, "10;01/02/2024;8"),
    ("f.csv", 9, "10;01/02/2024;8;7;nota: hora extra"),
    ("f.csv", 10, ""),
    ("f.csv", 11, "   "),
    ("f.csv", 12, "10;01/02/2024;8;abc"),
    ("f.csv", 13, "10;29/02/2024;8.8;.5"),
]


def test_odd_lines(spark):
    lines = spark.createDataFrame(ODD_LINES, TIMESHEET_FILES_SCHEMA)
    got = sorted(map(tuple, T.valid_rows(T.parse_timesheet_lines(lines)).collect()))
    want = sorted(r for r in (python_parse(*x) for x in ODD_LINES) if r is not None)
    assert got == want
    assert [r[1] for r in got] == [2, 5, 13]
    rejected = {r["line_no"]: r["reason"] for r in
                T.rejected_rows(T.parse_timesheet_lines(lines)).collect()}
    assert rejected == {3: "bad_date", 4: "bad_date", 6: "bad_employee_id", 7: "bad_employee_id",
                        8: "field_count", 9: "field_count", 11: "field_count",
                        12: "bad_hours_worked"}


def test_delivered_files(spark):
    path = f"{data_root()}/sf0.01/timesheet_files.parquet"
    rows = duckdb.connect().execute(f"SELECT file_name, line_no, line FROM '{path}'").fetchall()
    want = sorted(r for r in (python_parse(*x) for x in rows) if r is not None)
    lines = spark.read.parquet(path)
    got = sorted(map(tuple, T.valid_rows(T.parse_timesheet_lines(lines)).collect()))
    assert got == want


def test_reading_delivered_files_from_disk(spark, tmp_path):
    # Invented delivery files: a clean one and one with Windows line ends and a bad line.
    (tmp_path / "a.csv").write_text("employee_id;work_date;hours_available;hours_worked\n"
                                    "1;02/01/2024;8;7,5\n2;3/1/2024;8;8\n")
    (tmp_path / "b.csv").write_text("id;data;disp;trab\r\n3;04/01/2024;8;8\r\nx;04/01/2024;8;8\r\n")
    lines = T.read_timesheet_lines(spark, str(tmp_path))
    parsed = T.parse_timesheet_lines(lines)
    good = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["employee_id"], r["hours_worked"])
                  for r in T.valid_rows(parsed).collect())
    assert good == [("a.csv", 2, 1, 7.5), ("a.csv", 3, 2, 8.0), ("b.csv", 2, 3, 8.0)]
    bad = [(r["file_name"].rsplit("/", 1)[-1], r["line_no"]) for r in T.rejected_rows(parsed).collect()]
    assert bad == [("b.csv", 3)]
    clean = T.read_timesheet_csv(spark, str(tmp_path / "a.csv"))
    assert clean.count() == 2 and clean.schema == T.HOURS_CSV_SCHEMA
