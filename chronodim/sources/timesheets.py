"""Delivered timesheet files: ``employee_id;dd/MM/yyyy;hours_available;hours_worked``.

Files arrive dirty - decimal commas, impossible or ISO dates, blank hours, prefixed ids, notes
in extra fields, carriage returns, empty lines. Spark's CSV reader silently turns such values
into NULLs, so lines are validated explicitly with built-in string functions and every line
that fails is kept, with its file and line number, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

HOURS_CSV_SCHEMA = StructType([
    StructField("employee_id", LongType()), StructField("work_date", DateType()),
    StructField("hours_available", DoubleType()), StructField("hours_worked", DoubleType())])

_INT = r"^[+-]?[0-9]+$"
_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_NUM = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"


def _number(field):
    """NULL for blank, a double for '.'/',' decimals, and a flag telling whether it parsed."""
    t = F.trim(field)
    blank = t == ""
    ok = blank | t.rlike(_NUM)
    value = F.when(~blank & t.rlike(_NUM), F.regexp_replace(t, ",", ".").try_cast("double"))
    return value, ok


def parse_timesheet_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` rows; adds the typed fields, ``valid`` and ``reason``.

    Line 1 of each file is the header and is dropped, as are empty lines. A line is valid when it
    has exactly four ``;`` fields: an integer id, a real ``d/M/yyyy`` date (one or two digit day
    and month) and two numbers or blanks.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    body = (lines.where(F.col("line_no") > 1)
            .withColumn("_text", text)
            .where(F.col("_text") != "")
            .withColumn("_f", F.split(F.col("_text"), ";", -1)))
    f = [F.col("_f").getItem(i) for i in range(4)]
    n_fields = F.size("_f")
    id_ok = F.trim(f[0]).rlike(_INT)
    emp = F.when(id_ok, F.trim(f[0]).try_cast("bigint"))
    date_shape = f[1].rlike(_DMY)
    work_date = F.when(date_shape, F.try_to_date(f[1], "d/M/yyyy"))
    avail, avail_ok = _number(f[2])
    worked, worked_ok = _number(f[3])
    reason = (F.when(n_fields != 4, F.lit("field_count"))
              .when(emp.isNull(), F.lit("bad_employee_id"))
              .when(work_date.isNull(), F.lit("bad_date"))
              .when(~avail_ok, F.lit("bad_hours_available"))
              .when(~worked_ok, F.lit("bad_hours_worked")))
    return (body.select("file_name", "line_no", "line",
                        F.when(n_fields == 4, emp).alias("employee_id"),
                        F.when(n_fields == 4, work_date).alias("work_date"),
                        F.when(n_fields == 4, avail).alias("hours_available"),
                        F.when(n_fields == 4, worked).alias("hours_worked"),
                        reason.alias("reason"))
            .withColumn("valid", F.col("reason").isNull()))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").select("file_name", F.col("line_no").cast("int"), "employee_id",
                                        "work_date", "hours_available", "hours_worked")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("file_name", "line_no", "line", "reason")


def read_timesheet_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read clean ``;``-separated timesheet CSV files with a header and an explicit schema.

    Spark's reader is positional and lenient (a decimal comma becomes NULL under PERMISSIVE), so
    use ``mode="FAILFAST"`` for files that must be clean, or ``read_timesheet_lines`` plus
    ``parse_timesheet_lines`` for files that need quarantine.
    """
    return spark.read.csv(path, schema=HOURS_CSV_SCHEMA, sep=";", header=True,
                          dateFormat="dd/MM/yyyy", mode=mode)


def read_timesheet_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of delivered files as ``(file_name, line_no, line)``.

    Each file is read whole (``wholetext``) so line numbers are exact; delivery files are small.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    return files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
