"""Reports over detector verdicts: chart series, digests, rankings and backtest
summaries (accuracy, tolerance calibration and seasonality selection).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiguard.functions.verdicts import COMPARE_DECIMALS
from kpiguard.operators.detector import SERIES, fit_forecasts
from kpiguard.sinks.tables import stage

FITTED = ["ok", "anomaly"]


def anomaly_report_series(grid: DataFrame, verdicts: DataFrame) -> DataFrame:
    """For each alerting series, every day of its check's axis beside the forecast.

    ``expected`` is the forecast on the last axis day, that day's value on the
    axis day before it and null elsewhere; missing values are 0.
    """
    alerts = verdicts.where(F.col("is_anomaly")).select(*SERIES, F.col("expected").alias("_forecast"))
    rows = grid.select(*SERIES, "report_day", "value", "axis_pos").join(alerts, SERIES)
    expected = F.when(F.col("axis_pos") == 1, F.col("_forecast")) \
        .when(F.col("axis_pos") == 2, F.col("value").cast("double"))
    return rows.select(*SERIES, "report_day", "value", expected.alias("expected"))


def alert_ranking(verdicts: DataFrame) -> DataFrame:
    """Counts alerting days per series and ranks the series.

    Active series come before silenced ones, then by times descending, first
    alert day, kpi and variation. Series that never alert are absent. The rows
    are range-partitioned by that whole order, so any number of series that tie
    on all but their names still spread over many tasks; each row's position is
    its place in its partition plus the rows of the partitions before.
    """
    order = ["silenced", F.col("times").desc(), "first_alert_day", "kpi", "variation"]
    alerts = verdicts.where(F.col("is_anomaly")).groupBy("kpi", "variation").agg(
        F.first("kpi_variation").alias("kpi_variation"),
        F.max("silenced").alias("silenced"),
        F.count("*").alias("times"),
        F.min("check_day").alias("first_alert_day"),
    )
    # Staged, so that the partition numbers below are the same for every reader.
    placed = stage(alerts.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_id", F.monotonically_increasing_id()))
    # The id holds the partition number above its low 33 bits and the place in the partition within them.
    placed = placed.withColumns({"_part": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(F.lit(2**33 - 1))})
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per shuffle partition.
    return placed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_place") + 1).cast("int").alias("position"),
        "kpi", "variation", "kpi_variation", "silenced", "times", "first_alert_day",
    )


def new_alerts(verdicts: DataFrame, stored_verdicts: DataFrame) -> DataFrame:
    """Every alert of ``verdicts``, with what earlier runs had stored about its series.

    ``is_new``: no alert is stored for the series on that check day;
    ``previous_alert_day``: the latest earlier check day with a stored alert.
    Repeated stored rows count once, and one stored alert outweighs stored
    rows of the same key without one.
    """
    days = verdicts.where(F.col("is_anomaly")).select(*SERIES, "actual", "expected", F.lit(True).alias("_fresh")).unionByName(
        stored_verdicts.where(F.col("is_anomaly")).select(*SERIES, F.lit(False).alias("_fresh")), allowMissingColumns=True)
    days = days.groupBy(*SERIES).agg(F.max("actual").alias("actual"), F.max("expected").alias("expected"),
                                     F.max("_fresh").alias("_fresh"), F.min("_fresh").alias("is_new"))
    earlier = Window.partitionBy("kpi", "variation").orderBy("check_day").rowsBetween(Window.unboundedPreceding, -1)
    stored_day = F.when(~F.col("is_new"), F.col("check_day"))
    return days.withColumn("previous_alert_day", F.max(stored_day).over(earlier)).where(F.col("_fresh")).select(
        *SERIES, "actual", "expected", "is_new", "previous_alert_day")


def alert_incidents(stored_verdicts: DataFrame) -> DataFrame:
    """Merges the daily alerts of each series into incidents.

    An incident is a longest run of alerting check days of one series that no verdict without an alert
    interrupts; days without a verdict neither end it nor count. ``ongoing``: the series has no later
    verdict. ``n_series``: series with an incident that covers first_day, this one included. Repeated
    verdicts count once, and one with an alert outweighs others of its day.
    """
    days = stored_verdicts.groupBy(*SERIES).agg(F.max("is_anomaly").alias("alert"))
    own = Window.partitionBy("kpi", "variation")
    calm = F.count(F.when(~F.col("alert"), 1)).over(own.orderBy("check_day"))
    runs = days.select("*", calm.alias("_calm"), F.max("check_day").over(own).alias("_last")).where("alert")
    incidents = runs.groupBy("kpi", "variation", "_calm").agg(
        F.min("check_day").alias("first_day"), F.max("check_day").alias("last_day"), F.count("*").alias("n_alerts"),
        (F.max("check_day") == F.max("_last")).alias("ongoing"))
    # A series has one incident at a time at most: those begun by a day less those ended before it. One row per day.
    steps = incidents.select(F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("step")), F.struct(
        F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("step")))).alias("s")).groupBy("s.day").agg(F.sum("s.step").alias("step"))
    open_on = steps.select(F.col("day").alias("first_day"), F.sum("step").over(Window.orderBy("day")).alias("n_series"))
    return incidents.join(open_on, "first_day").select(
        "kpi", "variation", "first_day", "last_day", "n_alerts", "ongoing", "n_series")


def alert_quality(verdicts: DataFrame, history: DataFrame) -> DataFrame:
    """Per KPI, how well the alerts agree with the days that people flagged in the history.

    Counted are fitted verdicts on the check day's own value. ``precision`` is the share of alerts on flagged
    days, ``recall`` the share of flagged days with an alert; null without any.
    """
    counted = verdicts.where(F.col("status").isin(FITTED) & (F.col("target_day") == F.col("check_day")))
    marks = history.where("anomaly").select(F.col("report_day").alias("check_day"), "kpi", "variation").distinct()
    judged = counted.select(*SERIES, "is_anomaly").join(marks.withColumn("marked", F.lit(True)), SERIES, "left")
    marked = F.col("marked").isNotNull()
    number = lambda condition: F.count(F.when(condition, 1))
    sums = judged.groupBy("kpi").agg(
        F.count("*").alias("n_checks"), number(marked & F.col("is_anomaly")).alias("hits"),
        number(marked & ~F.col("is_anomaly")).alias("missed"), number(~marked & F.col("is_anomaly")).alias("false_alerts"))
    return sums.select("*", F.try_divide("hits", F.col("hits") + F.col("false_alerts")).alias("precision"),
                       F.try_divide("hits", F.col("hits") + F.col("missed")).alias("recall"))


def alert_digest(verdicts: DataFrame, stale_suffix: bool = False) -> DataFrame:
    """One alert message per check day with alerts.

    Labels are the alerting ``kpi_variation`` values sorted by code point,
    repeats kept. Up to five are named in the subject; beyond five the first
    three and the count of the others. The body lists every label.
    """
    alerts = verdicts.where(F.col("is_anomaly"))
    per_day = alerts.groupBy("check_day").agg(
        F.sort_array(F.collect_list("kpi_variation")).alias("labels"),
        F.bool_or("stale").alias("any_stale"),
    )
    n = F.size("labels")
    subject = F.when(
        n <= 5,
        F.concat(F.lit("The "), F.array_join("labels", ", "), F.lit(" KPI"),
                 F.when(n > 1, F.lit("s")).otherwise(F.lit("")), F.lit(" fluctuated too much")),
    ).otherwise(
        F.concat(F.lit("The "), F.array_join(F.slice("labels", 1, 3), ", "), F.lit(" KPIs and "),
                 (n - 3).cast("string"), F.lit(" others fluctuated too much")))
    if stale_suffix:
        subject = F.when(F.col("any_stale"), F.concat(subject, F.lit(" (stale data)"))).otherwise(subject)
    body = F.concat(F.lit("These KPIs fluctuated too much:"),
                    F.array_join(F.transform("labels", lambda x: F.concat(F.lit("\n- "), x)), ""))
    return per_day.select("check_day", subject.alias("subject"), body.alias("body"), n.cast("bigint").alias("n_alerts"))


def ok_digest(verdicts: DataFrame, stale_suffix: bool = False) -> DataFrame:
    """One all-clear message per check day that has verdicts but no alert."""
    per_day = verdicts.groupBy("check_day").agg(
        F.bool_or("is_anomaly").alias("any_alert"),
        F.sort_array(F.collect_set("kpi")).alias("kpis"),
        F.bool_or("stale").alias("any_stale"),
    ).where(~F.col("any_alert"))
    n = F.size("kpis")
    subject = F.when(n > 3, F.concat(F.lit("All KPIs ("), n.cast("string"), F.lit(") look OK"))) \
        .when(n == 1, F.concat(F.array_join("kpis", ", "), F.lit(" KPI looks OK"))) \
        .otherwise(F.concat(F.array_join("kpis", ", "), F.lit(" KPIs look OK")))
    if stale_suffix:
        subject = F.when(F.col("any_stale"), F.concat(subject, F.lit(" (stale data)"))).otherwise(subject)
    body = F.concat(F.lit("KPIs checked:\n"), F.array_join("kpis", "\n"))
    return per_day.select("check_day", subject.alias("subject"), body.alias("body"), n.cast("bigint").alias("n_kpis"))


def forecast_accuracy(verdicts: DataFrame) -> DataFrame:
    """Per series, how close the forecasts came to the actual values over fitted check days."""
    fitted = verdicts.where(F.col("status").isin(FITTED))
    err = F.abs(F.col("actual") - F.col("expected"))
    return fitted.groupBy("kpi", "variation").agg(
        F.count("*").alias("n_checks"),
        F.count(F.when(F.col("is_anomaly"), 1)).alias("n_alerts"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, err / F.abs(F.col("actual")))).alias("mape"),
    )


# Candidate tolerances 0.05, 0.10, ..., 2.00, written as i / 20.
CANDIDATE_TOLERANCES = [i / 20 for i in range(1, 41)]


def tolerance_calibration(verdicts: DataFrame, budget: int = 3,
                          candidates: Sequence[float] = CANDIDATE_TOLERANCES) -> DataFrame:
    """Per KPI, the smallest candidate tolerance whose backtest alerts stay within a budget.

    The forecast does not depend on the tolerance, so one backtest serves every
    candidate. For each fitted verdict the number of candidates it alerts under
    is counted exactly (a one-sided zero alerts under all of them, two zeros
    under none); the per-KPI histogram of those counts is tiny, and
    alerts(t) is read from it.
    """
    cands = sorted(float(c) for c in candidates)
    e = F.round(F.greatest(F.col("expected"), F.lit(0.0)), COMPARE_DECIMALS)
    r = F.col("actual").cast("double")
    fitted = F.col("status").isin(FITTED)
    rows = verdicts.select(
        "kpi", "is_anomaly", fitted.alias("_fitted"), e.alias("_e"), r.alias("_r"),
        F.greatest(F.try_divide(F.abs(e - r), e), F.try_divide(F.abs(e - r), r)).alias("_ratio"))
    under = F.size(F.filter(F.array(*[F.lit(c) for c in cands]), lambda c: c < F.col("_ratio")))
    k = (F.when(~F.col("_fitted"), F.lit(None).cast("int"))
         .when((F.col("_e") == 0) & (F.col("_r") == 0), F.lit(0))
         .when((F.col("_e") == 0) | (F.col("_r") == 0), F.lit(len(cands)))
         .otherwise(under))
    # One small table per KPI and candidate count, staged once: the detector
    # behind it runs a single time.
    counts = stage(rows.groupBy("kpi", k.alias("k")).agg(
        F.count(F.when(F.col("_fitted"), 1)).alias("n"),
        F.count(F.when(F.col("is_anomaly"), 1)).alias("n_alerting")))
    histogram = counts.where(F.col("k").isNotNull()).select("kpi", "k", "n")
    current = counts.groupBy("kpi").agg(F.sum("n_alerting").alias("current_alerts"))
    # Every KPI of the window gets every candidate (a KPI without fitted
    # verdicts has no alert under any of them); #KPIs x #candidates rows.
    grid = current.select("kpi", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("i"), F.lit(c).alias("tolerance")) for i, c in enumerate(cands)])).alias("_c")
    ).select("kpi", F.col("_c.i").alias("i"), F.col("_c.tolerance").alias("tolerance"))
    per_candidate = grid.join(histogram, "kpi", "left").groupBy("kpi", "i", "tolerance").agg(
        F.sum(F.when(F.col("k") >= F.col("i"), F.col("n")).otherwise(0)).alias("alerts"))
    chosen = per_candidate.where(F.col("alerts") <= budget).groupBy("kpi").agg(
        F.min(F.struct("i", "tolerance", "alerts")).alias("_best"))
    return current.join(chosen, "kpi", "left").select(
        "kpi",
        F.col("_best.tolerance").alias("tolerance"),
        F.col("_best.alerts").cast("bigint").alias("alerts"),
        F.col("current_alerts").cast("bigint").alias("current_alerts"),
    )


# Candidate seasonalities compared by seasonality_selection.
CANDIDATE_SEASONALITIES = [1, 7, 14, 28]
# Relative difference under which two mean errors count as a tie.
TIE_TOLERANCE = 1e-9


def seasonality_selection(grid: DataFrame, candidates: Sequence[int] = CANDIDATE_SEASONALITIES) -> DataFrame:
    """Per series, the candidate seasonality whose backtest forecasts erred least.

    The grid's masks and kept rows do not depend on the seasonality, so each
    kept row is fitted once per candidate, inside the series partitioning.
    Ties go to the smallest seasonality.
    """
    kept = grid.where(F.col("kept")).drop("seasonality").select(
        "*", F.explode(F.array(*[F.lit(int(s)) for s in candidates])).alias("seasonality"))
    forecasts = fit_forecasts(kept.withColumn("candidate", F.col("seasonality")), extra_keys=["candidate"])
    # A fitted series has a forecast under every candidate, so the check days compared are the same.
    fitted = forecasts.where(F.col("expected").isNotNull())
    mae = fitted.groupBy("kpi", "variation", "candidate").agg(
        F.avg(F.abs(F.col("actual") - F.col("expected"))).alias("mae"),
        F.count("*").alias("n_checks"),
    )
    # Candidates whose fits coincide (short histories) tie up to float noise in
    # the order of summation; errors within TIE_TOLERANCE of the least count as
    # equal and the smallest seasonality among them wins.
    # A window over the series (already the partitioning) rather than a join
    # with a separate minimum, so the backtest behind ``mae`` runs once.
    least = F.min("mae").over(Window.partitionBy("kpi", "variation"))
    near = mae.withColumn("_least", least).where(
        F.col("mae") <= F.col("_least") * (1 + TIE_TOLERANCE) + TIE_TOLERANCE)
    best = near.groupBy("kpi", "variation").agg(F.min(F.struct("candidate", "mae", "n_checks")).alias("_b"))
    return best.select("kpi", "variation", F.col("_b.candidate").cast("int").alias("seasonality"),
                       F.col("_b.mae").alias("mae"), F.col("_b.n_checks").alias("n_checks"))


# Mean errors this close to the least one count as equal when a KPI's seasonality is chosen.
EQUAL_ERROR = 0.000001


def seasonality_per_kpi(grid: DataFrame, candidates: Sequence[int] = CANDIDATE_SEASONALITIES) -> DataFrame:
    """Per KPI, the candidate seasonality whose backtest forecasts erred least over all its series.

    The seasonality now in force is fitted beside the candidates, so that its
    error can be compared even when it is none of them. Ties go to the
    smallest candidate.
    """
    kept = grid.where(F.col("kept")).withColumnRenamed("seasonality", "current") \
        .withColumn("seasonality", F.explode(F.array_distinct(
            F.array(*[F.lit(int(c)) for c in candidates], F.col("current")))))
    forecasts = fit_forecasts(kept.withColumn("tried", F.col("seasonality")), extra_keys=["current", "tried"])
    fitted = forecasts.where(F.col("expected").isNotNull())
    # Per series first: a KPI with very many series reaches the second step as partial sums.
    per_series = fitted.groupBy("kpi", "variation", "current", "tried").agg(
        F.sum(F.abs(F.col("actual") - F.col("expected"))).alias("error"), F.count("*").alias("n"))
    per_kpi = per_series.groupBy("kpi", "current", "tried").agg(
        (F.sum("error") / F.sum("n")).alias("mae"), F.count("*").alias("n_series"), F.sum("n").alias("n_checks"))
    # At most one entry per candidate and one for the present seasonality.
    errors = per_kpi.groupBy("kpi", "current").agg(
        F.sort_array(F.collect_list(F.struct("tried", "mae"))).alias("errors"),
        F.max("n_series").alias("n_series"), F.max("n_checks").alias("n_checks"))
    offered = F.filter("errors", lambda e: e["tried"].isin([int(c) for c in candidates]))
    least = F.array_min(F.transform(offered, lambda e: e["mae"]))
    best = F.filter("_offered", lambda e: e["mae"] <= F.col("_least") + EQUAL_ERROR)[0]
    now = F.filter("errors", lambda e: e["tried"] == F.col("current"))[0]
    return errors.withColumns({"_offered": offered, "_least": least}).select(
        "kpi", best["tried"].alias("seasonality"), best["mae"].alias("mae"),
        F.col("current").alias("current_seasonality"), now["mae"].alias("current_mae"), "n_series", "n_checks")
