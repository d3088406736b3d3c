"""Date expressions: pt-BR names, ISO-8601 weeks, Easter, period keys.

Everything here returns a ``Column`` built from Spark built-ins, so it stays inside whole-stage
code generation and works the same on one row or a billion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brazilian Portuguese month names, January first.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Brazilian Portuguese weekday names, Monday first.
WEEKDAY_NAMES_PT = [
    "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
    "Sexta-feira", "Sábado", "Domingo",
]

# The open end of a validity interval.
OPEN_END = dt.date(9999, 12, 31)

# Day 0 of the spreadsheet serial-date system, used by the legacy Easter rule.
SERIAL_EPOCH = dt.date(1899, 12, 30)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: int) -> Column:
    """Integer division rounding toward negative infinity for non-negative ``a``."""
    return F.floor(a / F.lit(b)).cast("int")


def month_name(month: str | Column) -> Column:
    """pt-BR month name for a month number 1..12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_PT]), col_(month).cast("int"))


def weekday_name(weekday: str | Column) -> Column:
    """pt-BR weekday name for a weekday number 1 = Monday .. 7 = Sunday."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_PT]), col_(weekday).cast("int"))


def abbreviation(name: Column) -> Column:
    """First three characters of a name (``Mar``, ``Sáb``)."""
    return F.substring(name, 1, 3)


def iso_weekday(d: str | Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(col_(d)) + 1).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number 1..53."""
    return F.weekofyear(col_(d)).cast("int")


def iso_year(d: str | Column) -> Column:
    """ISO-8601 week-based year: the year of the Thursday of the date's week."""
    dcol = col_(d)
    return F.year(F.date_add(dcol, F.lit(3) - F.weekday(dcol))).cast("int")


def month_index(d: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``); consecutive months differ by one."""
    dcol = col_(d)
    return (F.year(dcol) * 12 + F.month(dcol) - 1).cast("int")


def month_key(d: str | Column) -> Column:
    dcol = col_(d)
    return (F.year(dcol) * 100 + F.month(dcol)).cast("int")


def gregorian_easter(year: str | Column) -> Column:
    """Easter Sunday of a year by the anonymous Gregorian computus (Meeus/Jones/Butcher)."""
    y = col_(year).cast("int")
    a = F.pmod(y, F.lit(19))
    b = int_div(y, 100)
    c = F.pmod(y, F.lit(100))
    d = int_div(b, 4)
    e = F.pmod(b, F.lit(4))
    f = int_div(b + 8, 25)
    g = int_div(b - f + 1, 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = int_div(c, 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = int_div(a + 11 * h + 22 * l_, 451)
    n = h + l_ - 7 * m + 114
    return F.make_date(y, int_div(n, 31), F.pmod(n, F.lit(31)) + 1)


def legacy_easter(year: str | Column) -> Column:
    """The spreadsheet Easter rule of the legacy calendar; a week late in some years.

    With ``s`` the serial day of 1 April and ``m = (19 * (year mod 19) - 7) mod 30``, Easter is
    serial day ``7 * ceil(s / 7 + 0.14 * m) - 6``.
    """
    y = col_(year).cast("int")
    s = F.datediff(F.make_date(y, F.lit(4), F.lit(1)), F.lit(SERIAL_EPOCH))
    m = F.pmod(19 * F.pmod(y, F.lit(19)) - 7, F.lit(30))
    serial = 7 * F.ceil(s / F.lit(7.0) + F.lit(0.14) * m) - 6
    return F.date_add(F.lit(SERIAL_EPOCH), serial.cast("int"))


def absence_rate(available: Column, worked: Column) -> Column:
    """Share of available hours not worked; NULL when nothing was available."""
    return F.when(available != 0, F.try_divide(available - worked, available))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
