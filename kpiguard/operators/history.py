"""Operators over the KPI history table.

The history is a long table with one row per report day, KPI and variation.
``report_day`` is the day a run was for and drives the detection window;
``dt_day`` is the day the KPI query returned and only matters for the flag reset.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.functions.columns import series_label
from kpiguard.schemas import HISTORY_COLUMNS

# The detector looks back this many days before the check day (29 days in all).
LOOKBACK_DAYS = 28


def select_kpis(df: DataFrame, selected: Iterable[str] | None = None,
                ignored: Iterable[str] | None = None) -> DataFrame:
    """Keeps the selected KPIs, or all but the ignored ones; unknown names are ignored."""
    if selected is not None and ignored is not None:
        raise ValueError("give selected or ignored KPI names, not both")
    if selected is not None:
        return df.where(F.col("kpi").isin(sorted(set(selected))))
    if ignored is not None:
        names = sorted(set(ignored))
        return df.where(~F.col("kpi").isin(names)) if names else df
    return df


def history_window_scan(history: DataFrame, check_day: dt.date, selected: Iterable[str] | None = None,
                        ignored: Iterable[str] | None = None,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The detector's input window: rows with check_day - lookback <= report_day <= check_day.

    Repeated rows are kept as stored. ``anomaly`` reads false where ``dt_day``
    is the check day, so a flagged day can be checked again.
    """
    first = check_day - dt.timedelta(days=lookback_days)
    rows = select_kpis(history, selected, ignored).where(
        F.col("report_day").between(F.lit(first), F.lit(check_day)))
    return rows.select(
        "dt_day",
        "report_day",
        "kpi",
        "variation",
        series_label().alias("kpi_variation"),
        "value",
        F.when(F.col("dt_day") == F.lit(check_day), F.lit(False)).otherwise(F.col("anomaly")).alias("anomaly"),
    )


def history_cells(history: DataFrame, first_report_day: dt.date, last_report_day: dt.date) -> DataFrame:
    """One row per (kpi, variation, report_day) in a report-day range.

    Exact repeats collapse into one row; repeats of a key that differ in
    ``dt_day``, ``value`` or ``anomaly`` fail the job. The aggregate combines on
    the map side, so a key repeated many times never reaches one task whole.
    """
    rows = history.where(F.col("report_day").between(F.lit(first_report_day), F.lit(last_report_day)))
    cells = rows.groupBy("kpi", "variation", "report_day").agg(
        F.min("dt_day").alias("dt_day"),
        F.max("dt_day").alias("_dt_day_max"),
        F.min("value").alias("_value_min"),
        F.max("value").alias("value"),
        F.min("anomaly").alias("_anomaly_min"),
        F.max("anomaly").alias("anomaly"),
    )
    conflict = (
        (F.col("dt_day") != F.col("_dt_day_max"))
        | (F.col("_value_min") != F.col("value"))
        | (F.col("_anomaly_min") != F.col("anomaly"))
    )
    message = F.concat(
        F.lit("conflicting KPI history rows for kpi="), F.col("kpi"), F.lit(", variation="),
        F.col("variation"), F.lit(", report_day="), F.col("report_day").cast("string"))
    # Checked in both columns, because a reader may take only one of them.
    return cells.select(
        "kpi",
        "variation",
        "report_day",
        "dt_day",
        *[F.when(conflict, F.raise_error(message)).otherwise(F.col(c)).alias(c) for c in ("value", "anomaly")],
    )


def series_directory(history: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Every series in a span of report days with its first and last day and day counts."""
    rows = history
    if first is not None:
        rows = rows.where(F.col("report_day") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("report_day") <= F.lit(last))
    return rows.groupBy("kpi", "variation").agg(
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        F.count_distinct("report_day").alias("n_days"),
        F.count_distinct(F.when(F.col("anomaly"), F.col("report_day"))).alias("n_flagged"),
    ).select("kpi", "variation", series_label().alias("kpi_variation"),
             "first_day", "last_day", "n_days", "n_flagged")


def stale_series(history: DataFrame, check_day: dt.date, selected: Iterable[str] | None = None,
                 lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Series present in the detection window whose latest report day is before the check day."""
    window = select_kpis(history, selected).where(
        F.col("report_day").between(F.lit(check_day - dt.timedelta(days=lookback_days)), F.lit(check_day)))
    last = window.groupBy("kpi", "variation").agg(
        F.max_by(F.struct("report_day", "value"), F.struct("report_day", "value")).alias("_last"))
    return last.where(F.col("_last.report_day") < F.lit(check_day)).select(
        "kpi",
        "variation",
        F.col("_last.report_day").alias("last_day"),
        F.datediff(F.lit(check_day), F.col("_last.report_day")).alias("days_silent"),
        F.col("_last.value").alias("last_value"),
    )


# Problems the history audit reports.
PROBLEMS = ["repeated_row", "conflict", "negative_value", "day_mismatch", "missing_insert_time"]


def history_problems(history: DataFrame) -> DataFrame:
    """Audits the history: one row per key and problem with the rows showing it.

    repeated_row: rows identical in every column; conflict: a key whose rows
    differ in anything but insert_time; negative_value, day_mismatch (dt_day is
    not report_day) and missing_insert_time count the rows concerned.
    """
    key = ["report_day", "kpi", "variation"]
    exact = history.groupBy(*key, "dt_day", "value", "anomaly", "insert_time").agg(F.count("*").alias("n"))
    per_key = exact.groupBy(*key).agg(
        F.sum(F.when(F.col("n") >= 2, F.col("n"))).alias("repeated_row"),
        F.when(F.count_distinct(F.struct("dt_day", "value", "anomaly")) > 1,
               F.sum("n")).alias("conflict"),
        F.sum(F.when(F.col("value") < 0, F.col("n"))).alias("negative_value"),
        F.sum(F.when(F.col("dt_day") != F.col("report_day"), F.col("n"))).alias("day_mismatch"),
        F.sum(F.when(F.col("insert_time").isNull(), F.col("n"))).alias("missing_insert_time"),
    )
    stacked = per_key.select(
        *key,
        F.explode(F.array(*[F.struct(F.lit(p).alias("problem"), F.col(p).cast("bigint").alias("n_rows"))
                            for p in PROBLEMS])).alias("p"))
    return stacked.select(*key, "p.problem", "p.n_rows").where(F.col("n_rows") > 0)


def history_matrix(history: DataFrame, check_day: dt.date, column: str = "value",
                   selected: Iterable[str] | None = None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The detection window as a series-by-day matrix of values or of flags.

    One row per series (kpi, variation) and one column per day of the window,
    named by its date. Missing values are 0 and missing flags false; flags on
    the check day read false. Repeats of a cell that differ fail the job. The
    number of columns follows from the window, so there may be any number of
    series.
    """
    if column not in ("value", "anomaly"):
        raise ValueError("column must be 'value' or 'anomaly'")
    days = [check_day - dt.timedelta(days=n) for n in range(lookback_days, -1, -1)]
    cells = history_cells(select_kpis(history, selected), days[0], check_day)
    cells = cells.withColumn("anomaly", F.col("anomaly") & (F.col("dt_day") != F.lit(check_day)))
    fill = F.lit(0 if column == "value" else False)
    return cells.groupBy("kpi", "variation").agg(*[
        F.coalesce(F.max(F.when(F.col("report_day") == F.lit(d), F.col(column))), fill).alias(d.isoformat())
        for d in days])


def missing_report_days(history: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Report days inside each KPI's active span on which nothing was stored for it.

    The detector cannot see such a day: a day without any row drops out of the
    day axis. For each KPI the span runs from its first to its last report day
    (clipped to the given range); the expected days are generated per KPI, so
    the work grows with KPIs x days, not with rows.
    """
    rows = history
    if first is not None:
        rows = rows.where(F.col("report_day") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("report_day") <= F.lit(last))
    present = rows.select("kpi", "report_day").distinct()
    spans = present.groupBy("kpi").agg(F.min("report_day").alias("_first"), F.max("report_day").alias("_last"))
    expected = spans.select("kpi", F.explode(F.sequence("_first", "_last")).alias("report_day"))
    return expected.join(present, ["kpi", "report_day"], "left_anti")


def best_rows(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits a history with repeated or conflicting rows into the rows to keep and the others.

    Rows of one (report_day, kpi, variation) compete: the latest insert_time
    wins (null is earliest), because a rerun replaces what an earlier run
    stored; then the greatest value, the latest dt_day and a set flag. The kept
    rows carry ``n_removed``; the removed ones appear once per distinct row
    with their number in ``n_rows``.
    """
    key = ["report_day", "kpi", "variation"]
    row = F.struct("insert_time", "value", "dt_day", "anomaly")
    best = history.groupBy(*key).agg(F.max(row).alias("_best"), (F.count("*") - 1).alias("n_removed"))
    kept = best.select(*[F.col(f"_best.{c}" if c not in key else c).alias(c) for c in HISTORY_COLUMNS], "n_removed")
    # Only keys with something to remove are joined back; equal rows are counted before the join.
    distinct = history.groupBy(*HISTORY_COLUMNS).agg(F.count("*").alias("_n"))
    removed = distinct.join(best.where(F.col("n_removed") > 0), key) \
        .withColumn("n_rows", F.col("_n") - row.eqNullSafe(F.col("_best")).cast("int")) \
        .where(F.col("n_rows") > 0).select(*HISTORY_COLUMNS, "n_rows")
    return kept, removed
