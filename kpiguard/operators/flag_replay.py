"""The detector replayed day by day, with each anomaly flagged before the next day is checked.

What a check day finds depends on the flags that earlier ones set, so check days cannot be judged side by
side as in ``detector.detect_range``. But flags never change the day axis, and a series only reads its own
flags: every series is one row holding its cells, and is folded over the check days on its own. A row is
bounded by the days of the range, and the work spreads over all series.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.functions.verdicts import COMPARE_DECIMALS
from kpiguard.operators.detector import DEFAULTS, DetectorSettings, series_cells
from kpiguard.operators.history import select_kpis

ALERTS = "array<struct<check_day: int, target_day: int, actual: bigint, expected: double, flagged: boolean>>"


def forecast(days: Sequence[tuple[int, int]], target: int, seasonality: int) -> float:
    """Least-squares value of the target day from (day, value) pairs, by season and trend.

    The same solution as ``detector.fit_forecasts``, for one series.
    """
    seasons: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for day, value in days:
        seasons[(day - target) % seasonality].append((day - target, value))

    def moments(rows: Sequence[tuple[int, int]]) -> tuple[float, float, float, float]:
        """Means of t and y, sum of squares of t and of products, around the means."""
        n, st, sy = len(rows), sum(t for t, _ in rows), sum(y for _, y in rows)
        return (st / n, sy / n, (n * sum(t * t for t, _ in rows) - st * st) / n,
                (n * sum(t * y for t, y in rows) - st * sy) / n)

    fits = {season: moments(rows) for season, rows in seasons.items()}
    if len(days) > len(seasons):
        slope = sum(f[3] for f in fits.values()) / sum(f[2] for f in fits.values())
    else:
        _, _, xx, xy = moments([row for rows in seasons.values() for row in rows])
        slope = xy / (xx + 1)
    levels = [y - slope * t for t, y, _, _ in ([fits[0]] if 0 in fits else fits.values())]
    return max(sum(levels) / len(levels), 0.0)


def breaches(actual: int, expected: float, tolerance: float) -> bool:
    """The alert rule of ``functions.verdicts.tolerance_breach``, for one value."""
    expected = round(expected, COMPARE_DECIMALS)
    if not actual or not expected:
        return bool(actual or expected)
    difference = abs(expected - actual)
    return difference / expected > tolerance or difference / actual > tolerance


def replay_series(cells: Sequence, axis: Sequence[int], checks: range, lookback: int, tolerance: float,
                  seasonality: int, history_length: int) -> list[tuple]:
    """Alerts of one series for all check days in turn, as rows of ALERTS.

    cells holds (report_day, dt_day, value, anomaly); axis the days on which any series has a row; days are numbers.
    """
    stored = {report_day: (value, dt_day) for report_day, dt_day, value, _ in cells}
    flagged = {report_day for report_day, _, _, anomaly in cells if anomaly}
    own = sorted(stored)
    alerts = []
    for check in checks:
        if bisect_left(own, check - lookback) == bisect_right(own, check):
            continue  # the series is unknown to this check
        usable, total = [], 0
        for day in axis[bisect_left(axis, check - lookback):bisect_right(axis, check)]:
            value, dt_day = stored.get(day, (0, None))
            total += value
            if total and (day not in flagged or dt_day == check):
                usable.append((day, value))
        kept = usable[-history_length - 1:]
        if len(kept) < 3:
            continue
        target, actual = kept[-1]
        expected = forecast(kept[:-1], target, seasonality)
        if breaches(actual, expected, tolerance):
            alerts.append((check, target, actual, expected, target in stored))
            if target in stored:
                flagged.add(target)
    return alerts


def replay_alerts(history: DataFrame, first: dt.date, last: dt.date, params: DataFrame | None = None,
                  settings: DetectorSettings = DEFAULTS, selected: Iterable[str] | None = None,
                  ignored: Iterable[str] | None = None, silenced: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Alerts of every check day of [first, last], each found with the flags of the days before it.

    One row per check day and alerting series: check_day, kpi, variation, target_day, actual, expected, and
    whether the history has a row of the series for the target day, which is then flagged.
    """
    if first > last:
        raise ValueError(f"empty range of check days: {first} > {last}")
    start = first - dt.timedelta(days=settings.lookback_days)
    rows = select_kpis(history, selected, ignored)
    number = lambda c: F.datediff(c, F.lit(start))
    # At most one number per day of the range.
    days = rows.where(F.col("report_day").between(F.lit(start), F.lit(last))).select(number("report_day")).distinct()
    axis = sorted(r[0] for r in days.collect())
    checks = range((first - start).days, (last - start).days + 1)
    lookback = settings.lookback_days

    @F.udf(returnType=ALERTS, useArrow=True)
    def replay(cells, tolerance, seasonality, history_length):
        return replay_series(cells, axis, checks, lookback, tolerance, seasonality, history_length)

    own = ["tolerance", "seasonality", "history_length"]
    # Few bytes per series but much work, so the partition count is fixed rather than left to Spark's coalescing.
    partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = series_cells(rows, start, last, params, settings, silenced).repartition(partitions, "kpi", "variation")
    series = cells.groupBy("kpi", "variation", *own).agg(
        F.collect_list(F.struct(number("report_day"), number("dt_day"), "value", "anomaly")).alias("cells"))
    alerts = series.select("kpi", "variation", F.explode(replay("cells", *own)).alias("a"))
    day = lambda c: F.date_add(F.lit(start), F.col(c))
    return alerts.select(day("a.check_day").alias("check_day"), "kpi", "variation", day("a.target_day").alias("target_day"),
                         "a.actual", "a.expected", "a.flagged")
