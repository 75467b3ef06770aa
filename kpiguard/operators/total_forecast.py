"""Forecasts of a KPI's variations and of their total that add up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiguard.operators.detector import DEFAULTS, DetectorSettings, detect_range
from kpiguard.operators.history import history_cells, select_kpis
from kpiguard.operators.reports import FITTED


def reconcile(bases: DataFrame) -> DataFrame:
    """Adds ``forecast``: the values of least squared change from ``base`` for which a KPI's parts add up to its total.

    bases has one row per part and, with a null variation, one for the total; no base is negative. Without the
    bound at zero, every part would change by the same amount m = total - sum of the parts' forecasts. With it,
    the parts with the smallest bases become 0. Which ones follows from the running sums of the bases in
    descending order: with the k largest above zero, m = (total - their sum) / (k + 1).
    """
    part = F.col("variation").isNotNull()
    total = F.max(F.when(~part, F.col("base"))).over(Window.partitionBy("kpi"))
    # The total comes first, as row 1, so the k-th part is row k + 1.
    down = Window.partitionBy("kpi").orderBy(part, F.col("base").desc(), "variation").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum(F.when(part, F.col("base")).otherwise(0.0)).over(down)
    m = bases.withColumn("_m", (total - upto) / F.count("*").over(down))
    above = m.withColumn("_k", part & (F.col("base") + F.col("_m") > 0))
    whole = Window.partitionBy("kpi")
    # m falls as long as parts are above zero, so the smallest of these is the right one. Without any, all are 0.
    parts = above.withColumn("_change", F.min(F.when(F.col("_k"), F.col("_m"))).over(whole))
    value = F.greatest(F.col("base") + F.coalesce("_change", F.lit(float("-inf"))), F.lit(0.0))
    valued = parts.withColumn("forecast", F.when(part, value))
    return valued.withColumn("forecast", F.coalesce("forecast", F.sum("forecast").over(whole))).select(*bases.columns, "forecast")


def total_forecasts(history: DataFrame, day: dt.date, params: DataFrame | None = None, settings: DetectorSettings = DEFAULTS,
                    selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                    silenced: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Forecasts of every KPI's variations for a day together with their total.

    Parts are the series that the detector can forecast for this very day; KPIs with fewer than two, or whose
    total has no forecast, give no row. The total is forecast as a series of its own, from the parts' sum on
    every day that the check knows. One row per part, and one per KPI with a null variation for the total:
    its actual value, base (its own forecast) and forecast (adjusted so that they add up).
    """
    start = day - dt.timedelta(days=settings.lookback_days)
    rows = select_kpis(history, selected, ignored)
    found = detect_range(history, day, day, params, settings, selected, ignored, silenced) \
        .where(F.col("status").isin(FITTED) & (F.col("target_day") == F.col("check_day")))
    parts = found.select("kpi", "variation", "actual", F.col("expected").alias("base"), F.count("*").over(Window.partitionBy("kpi")).alias("_n")) \
        .where("_n > 1").drop("_n")
    cells = history_cells(rows, start, day).join(parts, ["kpi", "variation"], "left_semi")
    sums = cells.groupBy("kpi", "report_day").agg(F.sum("value").alias("value"))
    # Every day of the check counts for the total, with 0 where no part has a row; at most 29 days.
    axis = rows.where(F.col("report_day").between(F.lit(start), F.lit(day))).agg(F.collect_set("report_day").alias("days"))
    days = sorted(axis.first()["days"])
    every = parts.select("kpi").distinct().select("kpi", F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("report_day"))
    totals = every.join(sums, ["kpi", "report_day"], "left").select(
        "kpi", F.lit("total").alias("variation"), "report_day", F.col("report_day").alias("dt_day"),
        F.coalesce("value", F.lit(0).cast("bigint")).alias("value"), F.lit(False).alias("anomaly"))
    total = detect_range(totals, day, day, params, settings).where(F.col("expected").isNotNull())
    # The total's own last usable day is the check day: only leading zeros are left out, and its parts have values.
    total = total.select("kpi", F.lit(None).cast("string").alias("variation"), "actual", F.col("expected").alias("base"))
    both = parts.join(total, "kpi", "left_semi").unionByName(total)
    return reconcile(both).select(F.lit(day).alias("check_day"), "kpi", "variation", "actual", "base", "forecast")
