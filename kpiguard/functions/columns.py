"""Column expressions shared by the KPI, detector and job-run code.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Platform ids of the four monitored platforms and their names.
PLATFORM_NAMES = {1: "Desktop", 2: "Msite", 7: "iOS", 8: "Android"}
MAIN_PLATFORM_IDS = sorted(PLATFORM_NAMES)


def platform_name(platform_id: Column) -> Column:
    """Name of a monitored platform id; null for any other id."""
    expr = None
    for pid, name in PLATFORM_NAMES.items():
        expr = (F.when if expr is None else expr.when)(platform_id == F.lit(pid), F.lit(name))
    return expr


def label_concat(*parts: Column, sep: str = " - ") -> Column:
    """Joins variation parts with a spaced hyphen; a null part makes the label null."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.concat(*pieces)


def series_label(kpi: Column | str = "kpi", variation: Column | str = "variation") -> Column:
    """Display label of a series: KPI and variation joined by a bare hyphen."""
    return F.concat(F.col(kpi) if isinstance(kpi, str) else kpi, F.lit("-"),
                    F.col(variation) if isinstance(variation, str) else variation)


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accepts a date or an ISO text and returns a date."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def day_in_range(column: Column | str, first: dt.date | None, last: dt.date | None,
                 is_timestamp: bool) -> Column:
    """Rows whose day lies in the inclusive range; open ends are unbounded.

    Timestamps are compared on the raw column, as a half-open interval, so that
    the predicate reaches the Parquet scan instead of hiding behind ``to_date``.
    Null days drop out.
    """
    c = F.col(column) if isinstance(column, str) else column
    cond = c.isNotNull()
    if is_timestamp:
        if first is not None:
            cond = cond & (c >= F.lit(dt.datetime.combine(first, dt.time())))
        if last is not None:
            cond = cond & (c < F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())))
    else:
        if first is not None:
            cond = cond & (c >= F.lit(first))
        if last is not None:
            cond = cond & (c <= F.lit(last))
    return cond


def natural_id(text: Column) -> Column:
    """Integer read from an id stored as text; spaces and leading zeros are ignored.

    Text that is not an integer gives null, so it matches nothing.
    """
    return F.trim(text).try_cast("bigint")


def run_duration(start: Column, end: Column) -> Column:
    """End minus start in fractional seconds; null when either end is missing."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def calendar_columns(df: DataFrame, date_col: str = "report_day", delta: int = 0) -> DataFrame:
    """Adds calendar text columns derived from a date column.

    year, month, day: the date's parts as four and two digits; last_year: the
    previous year; shifted: the date plus ``delta`` days; last_year_start:
    1 January of the previous year plus ``delta`` days. All are strings.
    """
    d = F.col(date_col)
    return df.select(
        "*",
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
        F.lpad((F.year(d) - 1).cast("string"), 4, "0").alias("last_year"),
        F.date_format(F.date_add(d, delta), "yyyy-MM-dd").alias("shifted"),
        F.date_format(F.date_add(F.make_date(F.year(d) - 1, F.lit(1), F.lit(1)), delta),
                      "yyyy-MM-dd").alias("last_year_start"),
    )
