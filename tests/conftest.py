"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison helper.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` (and ``odd``).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["hr_event_log", "work_hours", "timesheet_files", "branch_directory"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chronodim-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("chronodim-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None):
    """The Spark result and the SQL result hold the same multiset of rows (and column names)."""
    if columns is not None:
        assert df.columns == columns
    got = rows_of_spark(df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == df.columns, (names, df.columns)
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not diff, diff[:5]


def make_log(spark, events, batch_no: int = 1):
    """Build an HR log from ``(employee_id, op, logged_at, branch)`` tuples, in sequence order.

    An optional fifth item overrides ``hire_date``; ``hire_date`` defaults to the date of the
    key's HIRE among ``events``; ``termination_date`` is the log date on TERMINATE rows.
    Names, departments and titles are invented for the tests.
    """
    from chronodim.sources.tables import EVENT_LOG_SCHEMA

    hires = {}
    for e in events:
        if e[1] == "HIRE":
            hires.setdefault(e[0], dt.datetime.fromisoformat(e[2]).date())
    rows = []
    for i, e in enumerate(events, start=1):
        emp, op, ts, branch = e[:4]
        at = dt.datetime.fromisoformat(ts)
        hire = e[4] if len(e) > 4 else hires.get(emp)
        term = at.date() if op == "TERMINATE" else None
        batch = e[5] if len(e) > 5 else batch_no
        rows.append((i, emp, f"Pessoa {emp}", branch, "Dept", "Cargo", hire, term, op, at,
                     batch, at))
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


def make_hours(spark, rows):
    """Staged hours from ``(employee_id, 'dd/MM/yyyy', available, worked)`` tuples."""
    from chronodim.sources.tables import WORK_HOURS_SCHEMA

    out = []
    for emp, day, avail, worked in rows:
        d = dt.datetime.strptime(day, "%d/%m/%Y").date() if day else None
        out.append((emp, d, avail, worked, 1, dt.datetime(2025, 1, 1), "test.csv"))
    return spark.createDataFrame(out, WORK_HOURS_SCHEMA)
