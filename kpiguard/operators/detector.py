"""The anomaly detector, written set-wise over any range of check days.

For a check day D the detector reads the selected KPIs' history with
D - 28 <= report_day <= D, fills a grid of every series against the report days
present for any selected series (missing cells are 0 and unflagged), masks
flagged days and days whose running sum is still 0, keeps the last
``history_length + 1`` usable rows, fits ``value = intercept + level[season] +
slope * t`` by minimum-norm least squares on all but the last usable row and
compares the clamped forecast with that row.

Plan shape. The history is deduplicated by one aggregate (map-side combine),
the per-KPI settings (one row per KPI) are joined before any fan-out, and the
cells are then hash-partitioned once by series ``(kpi, variation)``. Every
later step is keyed by a superset of the series, so Spark keeps that
partitioning: the up to 29-fold expansion of each cell to the check days whose
window holds it happens inside the task and never crosses the network. The
grid is filled from the cells themselves (each cell covers the calendar days
since its predecessor, kept where a broadcast of the day axis has them), so
there is no second branch over the history. The day axis has at most 29 rows
per check day, a bound known from the parameters. The regression is two
aggregates: per season, then per series (see ``fit_forecasts``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiguard.functions.columns import series_label
from kpiguard.functions.verdicts import tolerance_breach
from kpiguard.operators.history import LOOKBACK_DAYS, history_cells, select_kpis
from kpiguard.operators.sizing import broadcast_if_bounded

SERIES = ["check_day", "kpi", "variation"]


@dataclass(frozen=True)
class DetectorSettings:
    """Defaults used where the per-KPI settings leave a value null."""

    tolerance: float = 0.1
    seasonality: int = 7
    history_length: int = 28
    lookback_days: int = LOOKBACK_DAYS


DEFAULTS = DetectorSettings()


def kpi_settings(params: DataFrame | None) -> DataFrame | None:
    """Per-KPI settings (one row per KPI); Spark broadcasts them under the broadcast threshold."""
    if params is None:
        return None
    return params.select("kpi", "tolerance", "seasonality", "history_length")


def _attach_settings(cells: DataFrame, params: DataFrame | None, settings: DetectorSettings) -> DataFrame:
    """Gives each cell its KPI's tolerance, seasonality and history length; each falls back separately."""
    if params is None:
        joined = cells.select("*", F.lit(None).cast("double").alias("_tol"),
                              F.lit(None).cast("int").alias("_season"), F.lit(None).cast("int").alias("_hist"))
    else:
        p = params.select("kpi", F.col("tolerance").cast("double").alias("_tol"),
                          F.col("seasonality").cast("int").alias("_season"),
                          F.col("history_length").cast("int").alias("_hist"))
        joined = cells.join(p, "kpi", "left")
    return joined.select(
        *cells.columns,
        F.coalesce("_tol", F.lit(float(settings.tolerance))).alias("tolerance"),
        F.coalesce("_season", F.lit(int(settings.seasonality))).alias("seasonality"),
        F.coalesce("_hist", F.lit(int(settings.history_length))).alias("history_length"),
    )


def _check_days_of(report_day, first_check: dt.date, last_check: dt.date, lookback: int):
    """The check days whose window holds a report day, as a sequence of dates."""
    return F.sequence(F.greatest(report_day, F.lit(first_check)),
                      F.least(F.date_add(report_day, lookback), F.lit(last_check)))


def day_axis(rows: DataFrame, first_check: dt.date, last_check: dt.date, lookback: int) -> DataFrame:
    """For every check day, the report days present for any selected series in its window.

    ``axis_pos`` counts from the end: 1 is the last axis day. At most
    ``lookback + 1`` rows per check day. ``rows`` are the selected history
    rows; repeats do not matter here.
    """
    days = rows.where(F.col("report_day").between(F.lit(first_check - dt.timedelta(days=lookback)),
                                                  F.lit(last_check))).select("report_day").distinct()
    axis = days.select(F.explode(_check_days_of(F.col("report_day"), first_check, last_check, lookback))
                       .alias("check_day"), "report_day")
    pos = Window.partitionBy("check_day").orderBy(F.col("report_day").desc())
    return axis.withColumn("axis_pos", F.row_number().over(pos))


def _pairs_frame(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    rows = sorted({(str(k), str(v)) for k, v in pairs})
    return spark.createDataFrame(rows, "kpi string, variation string")


def series_cells(rows: DataFrame, first_day: dt.date, last_day: dt.date, params: DataFrame | None,
                 settings: DetectorSettings, silenced: Iterable[tuple[str, str]] = (),
                 keep_silenced: bool = False) -> DataFrame:
    """History cells of a range of report days with their KPI's settings.

    Silenced series are left out or, with ``keep_silenced``, marked in a column ``silenced``.
    """
    cells = _attach_settings(history_cells(rows, first_day, last_day), kpi_settings(params), settings)
    pairs = list(silenced)
    if pairs:
        quiet = broadcast_if_bounded(_pairs_frame(rows.sparkSession, pairs), row_bound=len(pairs))
        if keep_silenced:
            return cells.join(quiet.withColumn("silenced", F.lit(True)), ["kpi", "variation"], "left") \
                .withColumn("silenced", F.coalesce("silenced", F.lit(False)))
        return cells.join(quiet, ["kpi", "variation"], "left_anti")
    return cells.withColumn("silenced", F.lit(False)) if keep_silenced else cells


def detection_grid(
    history: DataFrame,
    first_check: dt.date,
    last_check: dt.date,
    params: DataFrame | None = None,
    settings: DetectorSettings = DEFAULTS,
    selected: Iterable[str] | None = None,
    ignored: Iterable[str] | None = None,
    silenced: Iterable[tuple[str, str]] = (),
    keep_silenced: bool = False,
) -> DataFrame:
    """The filled grid of every series against its check day's axis, with masks and ranks.

    One row per (check_day, kpi, variation, report_day on the axis). Columns:
    value (0 where missing), anomaly (after the reset where dt_day is the check
    day), usable, n_usable, target_day, kept, is_target, t (days from the
    target, at most 0), axis_pos, the KPI's settings and, with
    ``keep_silenced``, a ``silenced`` flag; otherwise silenced series are left out.
    """
    if first_check > last_check:
        raise ValueError(f"empty range of check days: {first_check} > {last_check}")
    spark = history.sparkSession
    lookback = settings.lookback_days
    first_day = first_check - dt.timedelta(days=lookback)

    rows = select_kpis(history.select("kpi", "variation", "report_day", "dt_day", "value", "anomaly"),
                       selected, ignored)
    n_checks = (last_check - first_check).days + 1
    # The axis comes from every selected row, silenced series included.
    axis = broadcast_if_bounded(day_axis(rows, first_check, last_check, lookback),
                                row_bound=n_checks * (lookback + 1))

    cells = series_cells(rows, first_day, last_check, params, settings, silenced, keep_silenced)
    carried = ["tolerance", "seasonality", "history_length"] + (["silenced"] if keep_silenced else [])

    # The one shuffle of the detector: all later steps are keyed by the series.
    # Each cell fans out to up to lookback + 1 check days after this exchange,
    # so its partition count is fixed at the session's shuffle partitions
    # rather than left to adaptive coalescing, which sizes partitions by the
    # bytes before the fan-out.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = cells.repartition(partitions, "kpi", "variation")
    # Neighbouring cells of the same series, found once per cell before the
    # fan-out (a window over the cells, in the same partitioning).
    by_series = Window.partitionBy("kpi", "variation").orderBy("report_day")
    cells = cells.select("*", F.lag("report_day").over(by_series).alias("_previous"),
                         F.lead("report_day").over(by_series).alias("_next"))
    real = cells.select(
        "*", F.explode(_check_days_of(F.col("report_day"), first_check, last_check, lookback)).alias("check_day")
    ).select(
        *SERIES, "report_day", "value",
        (F.col("anomaly") & (F.col("dt_day") != F.col("check_day"))).alias("anomaly"),
        *carried, "_previous", "_next",
    )
    # Fill the grid from the cells themselves: each cell stands for the
    # calendar days since the previous cell of its series in the window (from
    # the window start for the first one) and, for the last cell of the
    # window, the days after it up to the check day. A broadcast join with the
    # axis keeps the axis days; the ones that are not the cell's own day are
    # zero rows. The join keeps the series partitioning, so no row is shuffled
    # again.
    window_start = F.date_sub("check_day", lookback)
    span_start = F.greatest(F.coalesce(F.date_add("_previous", 1), window_start), window_start)
    span_end = F.when(F.col("_next").isNull() | (F.col("_next") > F.col("check_day")), F.col("check_day")) \
        .otherwise(F.col("report_day"))
    spans = real.select("*", span_start.alias("_from"), span_end.alias("_to")) \
        .select("*", F.explode(F.sequence("_from", "_to")).alias("_day"))
    own = F.col("_day") == F.col("report_day")
    axis_days = axis.select("check_day", F.col("report_day").alias("_day"), "axis_pos")
    grid = spans.join(axis_days, ["check_day", "_day"])
    grid = grid.select(*SERIES, *carried, F.col("_day").alias("report_day"),
                       F.when(own, F.col("value")).otherwise(F.lit(0).cast("bigint")).alias("value"),
                       F.when(own, F.col("anomaly")).otherwise(F.lit(False)).alias("anomaly"),
                       "axis_pos")

    ordered = Window.partitionBy(*SERIES).orderBy("report_day")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grid = grid.withColumn("_running_sum", F.sum("value").over(upto))
    grid = grid.withColumn("usable", ~F.col("anomaly") & (F.col("_running_sum") != 0))
    usable_int = F.col("usable").cast("int")
    grid = grid.select(
        "*",
        F.sum(usable_int).over(upto).alias("_usable_upto"),
        F.sum(usable_int).over(whole).alias("n_usable"),
        F.max(F.when(F.col("usable"), F.col("report_day"))).over(whole).alias("target_day"),
    )
    rank_from_end = F.col("n_usable") - F.col("_usable_upto") + 1
    return grid.select(
        *[c for c in grid.columns if not c.startswith("_")],
        (F.col("usable") & (rank_from_end <= F.col("history_length") + 1)).alias("kept"),
        (F.col("usable") & (rank_from_end == 1)).alias("is_target"),
        F.datediff("report_day", "target_day").alias("t"),
    )


def fit_forecasts(grid: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """Minimum-norm least squares of value on season and trend, per series and check day.

    With t measured from the target day (so the target has t = 0 and season
    0) and per-season sums over the training rows, the minimum-norm solution
    of the rank-deficient intercept + one-hot + trend design is:

    * some season has two or more rows: slope = within-season covariance /
      within-season variance of t;
    * every season has at most one row: slope = overall covariance /
      (overall variance + 1);
    * level of season s = mean(y_s) - slope * mean(t_s); the forecast is the
      level of season 0, or the mean level of the seen seasons when season 0
      has no training row; it is clamped at 0.

    Products that need exactness (n * sum(t*y) - sum(t) * sum(y)) are formed in
    64-bit integers before the one division.
    """
    keys = [*SERIES, *extra_keys]
    train = F.col("kept") & ~F.col("is_target")
    t = F.col("t").cast("long")
    per_season = grid.groupBy(*keys, F.when(train, F.pmod(F.col("t"), F.col("seasonality"))).alias("season")).agg(
        F.count(F.when(train, 1)).alias("n"),
        F.sum(F.when(train, t)).alias("st"),
        F.sum(F.when(train, t * t)).alias("stt"),
        F.sum(F.when(train, F.col("value"))).alias("sy"),
        F.sum(F.when(train, t * F.col("value"))).alias("sty"),
        F.max(F.when(F.col("is_target"), F.col("value"))).alias("actual"),
        F.count(F.when(F.col("kept"), 1)).alias("n_kept"),
        F.max("target_day").alias("target_day"),
        F.max("n_usable").alias("n_usable"),
        F.max("history_length").alias("history_length"),
        F.max("tolerance").alias("tolerance"),
        F.max("seasonality").alias("seasonality"),
        *[F.max(c).alias(c) for c in ("silenced",) if c in grid.columns],
    )
    n = F.col("n").cast("double")
    seen = F.col("n") > 0
    # n * within-season sums of squares / cross-products, exact in integers.
    n_sxx = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    n_sxy = F.col("n") * F.col("sty") - F.col("st") * F.col("sy")
    per_series = per_season.groupBy(*keys).agg(
        F.sum("n").alias("n_train"),
        F.count(F.when(seen, 1)).alias("n_seasons"),
        F.sum("st").alias("st"),
        F.sum("stt").alias("stt"),
        F.sum("sy").alias("sy"),
        F.sum("sty").alias("sty"),
        F.sum(F.when(seen, F.try_divide(n_sxx, n))).alias("w_xx"),
        F.sum(F.when(seen, F.try_divide(n_sxy, n))).alias("w_xy"),
        F.sum(F.when(seen, F.try_divide(F.col("sy"), n))).alias("sum_mean_y"),
        F.sum(F.when(seen, F.try_divide(F.col("st"), n))).alias("sum_mean_t"),
        F.max(F.when(seen & (F.col("season") == 0), F.try_divide(F.col("sy"), n))).alias("mean_y0"),
        F.max(F.when(seen & (F.col("season") == 0), F.try_divide(F.col("st"), n))).alias("mean_t0"),
        F.max("actual").alias("actual"),
        F.sum("n_kept").alias("n_kept"),
        F.max("target_day").alias("target_day"),
        F.max("n_usable").alias("n_usable"),
        F.max("history_length").alias("history_length"),
        F.max("tolerance").alias("tolerance"),
        F.max("seasonality").alias("seasonality"),
        *[F.max(c).alias(c) for c in ("silenced",) if c in grid.columns],
    )
    nt = F.col("n_train")
    overall_xy = F.try_divide(nt * F.col("sty") - F.col("st") * F.col("sy"), nt.cast("double"))
    overall_xx = F.try_divide(nt * F.col("stt") - F.col("st") * F.col("st"), nt.cast("double"))
    slope = F.when(nt > F.col("n_seasons"), F.try_divide(F.col("w_xy"), F.col("w_xx"))) \
        .otherwise(F.try_divide(overall_xy, overall_xx + F.lit(1.0)))
    level = F.when(F.col("mean_y0").isNotNull(), F.col("mean_y0") - F.col("slope") * F.col("mean_t0")) \
        .otherwise(F.try_divide(F.col("sum_mean_y") - F.col("slope") * F.col("sum_mean_t"),
                                F.col("n_seasons").cast("double")))
    fitted = F.col("n_kept") >= 3
    out = per_series.withColumn("slope", F.when(fitted, slope))
    return out.select(
        *keys,
        "target_day",
        "actual",
        F.when(fitted, F.greatest(level, F.lit(0.0))).alias("expected"),
        F.when(F.col("n_usable") > 0, (F.col("n_kept") - 1).cast("int")).alias("n_train"),
        "n_usable",
        "tolerance",
        *[c for c in ("silenced",) if c in grid.columns],
    )


def verdict_rows(forecasts: DataFrame) -> DataFrame:
    """Turns forecasts into verdicts: status, staleness and the alert flag."""
    breach = tolerance_breach(F.col("actual"), F.col("expected"), F.col("tolerance"))
    status = (
        F.when(F.col("n_usable") == 0, F.lit("no_data"))
        .when(F.col("expected").isNull(), F.lit("not_enough_data"))
        .when(breach, F.lit("anomaly"))
        .otherwise(F.lit("ok"))
    )
    extra = [c for c in ("silenced",) if c in forecasts.columns]
    return forecasts.select(
        "check_day",
        "kpi",
        "variation",
        series_label().alias("kpi_variation"),
        "target_day",
        F.col("actual").cast("bigint").alias("actual"),
        F.col("expected").cast("double").alias("expected"),
        "n_train",
        status.alias("status"),
        (F.col("target_day") < F.col("check_day")).alias("stale"),
        (status == F.lit("anomaly")).alias("is_anomaly"),
        *extra,
    )


def detect_range(
    history: DataFrame,
    first_check: dt.date,
    last_check: dt.date,
    params: DataFrame | None = None,
    settings: DetectorSettings = DEFAULTS,
    selected: Iterable[str] | None = None,
    ignored: Iterable[str] | None = None,
    silenced: Iterable[tuple[str, str]] = (),
    keep_silenced: bool = False,
) -> DataFrame:
    """Detector verdicts for every check day of an inclusive range, as one table.

    Each check day uses its own window, day axis and zero mask; nothing carries
    over between days and no flag is written back.
    """
    grid = detection_grid(history, first_check, last_check, params, settings, selected, ignored,
                          silenced, keep_silenced)
    return verdict_rows(fit_forecasts(grid))


def detect_anomalies(
    history: DataFrame,
    check_day: dt.date,
    params: DataFrame | None = None,
    settings: DetectorSettings = DEFAULTS,
    selected: Iterable[str] | None = None,
    ignored: Iterable[str] | None = None,
    silenced: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Verdicts of every non-silenced series for one check day."""
    return detect_range(history, check_day, check_day, params, settings, selected, ignored, silenced)
