"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame. Parameters default to the whole
data: KPI queries run over every day of their tables, detector checks run for
the latest report day in the history, and backtests replay every report day
the history holds. Jobs that write take their output folders as arguments in
the modules they call (``populate``, ``monitoring``, ``job_runs_load``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiguard.functions.columns import calendar_columns as add_calendar_columns
from kpiguard.operators import catalog, job_runs as runs, kpis, reports, text_tables
from kpiguard.operators.detector import DEFAULTS, DetectorSettings, detect_range, detection_grid, fit_forecasts, verdict_rows
from kpiguard.operators import job_trends
from kpiguard.operators import level_shifts as shifts
from kpiguard.operators.listing_reach import listing_reach as reach
from kpiguard.operators.total_forecast import total_forecasts
from kpiguard.operators.history import history_matrix, history_problems, missing_report_days as missing_days
from kpiguard.operators.history import stale_series
from kpiguard.operators.history import history_window_scan as window_scan
from kpiguard.operators.history import series_directory as directory
from kpiguard.plans.populate import recompute_drift
from kpiguard.sinks.tables import stage
from kpiguard.sources.tables import Tables

def _latest_day(df: DataFrame, column: str) -> dt.date:
    day = df.agg(F.max(F.to_date(column))).first()[0]
    if day is None:
        raise ValueError(f"no {column} to derive a default day from")
    return day


def _span(df: DataFrame, column: str) -> tuple[dt.date, dt.date]:
    row = df.agg(F.min(F.to_date(column)), F.max(F.to_date(column))).first()
    if row[0] is None:
        raise ValueError(f"no {column} to derive a default range from")
    return row[0], row[1]


def _check_day(t: Tables, check_day: dt.date | None) -> dt.date:
    return check_day or _latest_day(t.kpi_history, "report_day")


def _check_range(t: Tables, first: dt.date | None, last: dt.date | None) -> tuple[dt.date, dt.date]:
    if first is not None and last is not None:
        return first, last
    lo, hi = _span(t.kpi_history, "report_day")
    return first or lo, last or hi


# KPI queries: inclusive day range, the whole table by default.

def kpi_naa(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
    """Daily count of ads approved on the four main platforms."""
    return catalog.kpi_result(Tables(spark, tables_dir), "NAA", first, last)


def kpi_nia(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
    """Daily count of ads created on the four main platforms."""
    return catalog.kpi_result(Tables(spark, tables_dir), "NIA", first, last)


def kpi_dau(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
    """Daily total of visitors over the four main sites."""
    return catalog.kpi_result(Tables(spark, tables_dir), "DAU", first, last)


def kpi_visits(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
    """Daily total of visits over the four main sites."""
    return catalog.kpi_result(Tables(spark, tables_dir), "VISITS", first, last)


def kpi_leads(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
    """Daily total of leads over the four main sites."""
    return catalog.kpi_result(Tables(spark, tables_dir), "LEADS", first, last)


def _content(name: str):
    def job(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
        return catalog.kpi_result(Tables(spark, tables_dir), name, first, last)
    prefix, measure = kpis.CONTENT_MEASURES[name]
    job.__doc__ = f"Daily sum of {measure} per platform from the content table, labelled '{prefix} - platform'."
    job.__name__ = "kpi_" + name.lower()
    return job


kpi_naa_by_platform = _content("NAA_BY_PLATFORM")
kpi_naa_pri_by_platform = _content("NAA_PRI_BY_PLATFORM")
kpi_naa_pro_by_platform = _content("NAA_PRO_BY_PLATFORM")
kpi_sellers_by_platform = _content("SELLERS_BY_PLATFORM")
kpi_sellers_pri_by_platform = _content("SELLERS_PRI_BY_PLATFORM")
kpi_sellers_pro_by_platform = _content("SELLERS_PRO_BY_PLATFORM")
kpi_nia_by_platform = _content("NIA_BY_PLATFORM")
kpi_nia_pri_by_platform = _content("NIA_PRI_BY_PLATFORM")
kpi_nia_pro_by_platform = _content("NIA_PRO_BY_PLATFORM")


def _events(name: str):
    def job(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
        return catalog.kpi_result(Tables(spark, tables_dir), name, first, last)
    job.__doc__ = f"Daily event totals per type and name for the {name} event family."
    job.__name__ = "kpi_" + name.lower()
    return job


kpi_events_leads = _events("EVENTS_LEADS")
kpi_events_ads = _events("EVENTS_ADS")
kpi_events_messaging_center = _events("EVENTS_MESSAGING_CENTER")
kpi_events_recommendations = _events("EVENTS_RECOMMENDATIONS")
kpi_events_views = _events("EVENTS_VIEWS")
kpi_events_listing = _events("EVENTS_LISTING")


def kpi_new_adspripro(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                      last: dt.date | None = None):
    """Daily new ads per platform: approved ads by seller class plus distinct bulk-listed ads."""
    return catalog.kpi_result(Tables(spark, tables_dir), "new_adspripro", first, last)


def ads_class_counts(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                     last: dt.date | None = None):
    """Daily approved ads per platform, split into private and professional sellers."""
    t = Tables(spark, tables_dir)
    return kpis.ads_class_counts(t.ads, t.pro_sellers, first, last)


def bulk_listed_ads(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                    last: dt.date | None = None):
    """Exact number of distinct ads bulk-listed per day and platform."""
    t = Tables(spark, tables_dir)
    return kpis.bulk_listed_ads(t.ads, t.bulk_listings, first, last)


def approx_distinct_bulk_listed(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                                last: dt.date | None = None):
    """Approximate (HyperLogLog++) number of distinct bulk-listed ads per day and platform."""
    t = Tables(spark, tables_dir)
    return kpis.bulk_listed_ads(t.ads, t.bulk_listings, first, last, approximate=True) \
        .withColumnRenamed("n_ads", "n_ads_approx")


def listing_reach(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
    """Different ads and sellers bulk-listed within the last 1, 7 and 28 days, for every day and platform."""
    t = Tables(spark, tables_dir)
    lo, hi = _span(t.bulk_listings, "list_time")
    return reach(t.ads, t.bulk_listings, first or lo, last or hi)


# Detector checks and backtests.

def detect_anomalies(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None,
                     selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                     silenced: Iterable[tuple[str, str]] = ()):
    """Verdicts of every KPI series for one check day (the latest report day by default)."""
    t = Tables(spark, tables_dir)
    day = _check_day(t, check_day)
    return detect_range(t.kpi_history, day, day, t.kpi_params, DEFAULTS, selected, ignored, silenced)


def backtest_verdicts(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                      last: dt.date | None = None, selected: Iterable[str] | None = None,
                      silenced: Iterable[tuple[str, str]] = ()):
    """Detector verdicts for every check day of a range (every report day by default)."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return detect_range(t.kpi_history, lo, hi, t.kpi_params, DEFAULTS, selected, None, silenced)


def alert_backtest(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                   selected: Iterable[str] | None = None, silenced: Iterable[tuple[str, str]] = ()):
    """Replays the detector over a range, silenced series included, and ranks series by alerts."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    verdicts = detect_range(t.kpi_history, lo, hi, t.kpi_params, DEFAULTS, selected, None, silenced,
                            keep_silenced=True)
    return reports.alert_ranking(verdicts)


def seasonal_forecast(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None,
                      selected: Iterable[str] | None = None, silenced: Iterable[tuple[str, str]] = ()):
    """Each fitted series' forecast for its latest usable day, without judging it."""
    t = Tables(spark, tables_dir)
    day = _check_day(t, check_day)
    verdicts = detect_range(t.kpi_history, day, day, t.kpi_params, DEFAULTS, selected, None, silenced)
    return verdicts.where(F.col("status").isin(reports.FITTED)).select(
        "check_day", "kpi", "variation", "target_day", "n_train", "expected")


def anomaly_report_series(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None,
                          selected: Iterable[str] | None = None, silenced: Iterable[tuple[str, str]] = ()):
    """Chart data of every alerting series: its window's daily values beside the forecast."""
    t = Tables(spark, tables_dir)
    day = _check_day(t, check_day)
    # The one-day grid is staged because both the verdicts and the chart rows read it.
    grid = stage(detection_grid(t.kpi_history, day, day, t.kpi_params, DEFAULTS, selected, None, silenced))
    verdicts = verdict_rows(fit_forecasts(grid))
    return reports.anomaly_report_series(grid, verdicts)


def alert_digest(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                 stale_suffix: bool = False,
                 selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                 silenced: Iterable[tuple[str, str]] = (), settings: DetectorSettings = DEFAULTS):
    """One alert message per check day with alerts, over a range of check days."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return reports.alert_digest(detect_range(t.kpi_history, lo, hi, t.kpi_params, settings, selected, ignored, silenced), stale_suffix)


def ok_digest(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None,
              stale_suffix: bool = False,
              selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
              silenced: Iterable[tuple[str, str]] = (), settings: DetectorSettings = DEFAULTS):
    """One all-clear message per check day without alerts, over a range of check days."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return reports.ok_digest(detect_range(t.kpi_history, lo, hi, t.kpi_params, settings, selected, ignored, silenced), stale_suffix)


def forecast_accuracy(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                      last: dt.date | None = None,
                      selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                      silenced: Iterable[tuple[str, str]] = (), settings: DetectorSettings = DEFAULTS):
    """Per series, how close the backtest forecasts came to the actual values."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return reports.forecast_accuracy(detect_range(t.kpi_history, lo, hi, t.kpi_params, settings, selected, ignored, silenced))


def tolerance_calibration(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                          last: dt.date | None = None, budget: int = 3,
                          selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                          silenced: Iterable[tuple[str, str]] = (), settings: DetectorSettings = DEFAULTS):
    """Per KPI, the smallest tolerance keeping backtest alerts within a budget."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    verdicts = detect_range(t.kpi_history, lo, hi, t.kpi_params, settings, selected, ignored, silenced,
                            keep_silenced=True)
    return reports.tolerance_calibration(verdicts, budget)


def seasonality_selection(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                          last: dt.date | None = None,
                          selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                          silenced: Iterable[tuple[str, str]] = (), settings: DetectorSettings = DEFAULTS):
    """Per series, the seasonality (1, 7, 14 or 28) whose backtest forecasts erred least."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return reports.seasonality_selection(detection_grid(t.kpi_history, lo, hi, t.kpi_params, settings, selected, ignored, silenced))


def seasonality_per_kpi(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                        last: dt.date | None = None, selected: Iterable[str] | None = None,
                        ignored: Iterable[str] | None = None, silenced: Iterable[tuple[str, str]] = (),
                        settings: DetectorSettings = DEFAULTS):
    """Per KPI, the seasonality to put in its settings: the one whose backtest forecasts erred least."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return reports.seasonality_per_kpi(detection_grid(t.kpi_history, lo, hi, t.kpi_params, settings, selected, ignored,
                                                      silenced))


def new_alerts(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None,
               selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
               silenced: Iterable[tuple[str, str]] = (), settings: DetectorSettings = DEFAULTS):
    """The alerts of a range, marked as new or already among the verdicts that earlier runs stored."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    verdicts = detect_range(t.kpi_history, lo, hi, t.kpi_params, settings, selected, ignored, silenced)
    return reports.new_alerts(verdicts, t.stored_verdicts)


def alert_incidents(spark: SparkSession, tables_dir: str):
    """The daily alerts that earlier runs stored, merged into incidents per series."""
    return reports.alert_incidents(Tables(spark, tables_dir).stored_verdicts)


def alert_quality(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                  selected: Iterable[str] | None = None, settings: DetectorSettings = DEFAULTS):
    """Per KPI, how well the alerts of a backtest agree with the days that people flagged."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return reports.alert_quality(detect_range(t.kpi_history, lo, hi, t.kpi_params, settings, selected), t.kpi_history)


def kpi_total_forecast(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None,
                       selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                       silenced: Iterable[tuple[str, str]] = (), settings: DetectorSettings = DEFAULTS):
    """Forecasts of each KPI's variations and of their total that add up."""
    t = Tables(spark, tables_dir)
    return total_forecasts(t.kpi_history, _check_day(t, check_day), t.kpi_params, settings, selected, ignored, silenced)


def alert_drilldown(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None):
    """The platforms, categories and sellers behind a change in the daily count of approved ads."""
    ads = Tables(spark, tables_dir).ads
    return kpis.approved_ads_drilldown(ads, check_day or _latest_day(ads, "approval_date"))


def job_failure_anomalies(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None):
    """Daily failed-run counts per project, judged by the KPI detector."""
    t = Tables(spark, tables_dir)
    history = runs.failure_history(runs.distinct_runs(t.job_history))
    day = check_day or _latest_day(t.job_history, "date_started")
    return detect_range(history, day, day, t.kpi_params)


def job_failure_backtest(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                         last: dt.date | None = None):
    """Failed-run counts replayed through the detector for every day of the job history, projects ranked
    by how often they would have alerted."""
    t = Tables(spark, tables_dir)
    records = runs.distinct_runs(t.job_history)
    lo, hi = _span(t.job_history, "date_started")
    lo, hi = first or lo, last or hi
    verdicts = detect_range(runs.failure_history(records), lo, hi, t.kpi_params, keep_silenced=True)
    return reports.alert_ranking(verdicts)


# History table queries.

def history_window_scan(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None,
                        selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None):
    """The 29-day detection window of the history for the chosen KPIs."""
    t = Tables(spark, tables_dir)
    return window_scan(t.kpi_history, _check_day(t, check_day), selected, ignored)


def series_directory(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                     last: dt.date | None = None):
    """Every series with its first and last report day and day counts."""
    return directory(Tables(spark, tables_dir).kpi_history, first, last)


def stale_series_report(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None,
                        selected: Iterable[str] | None = None):
    """Series in the detection window that stopped reporting before the check day."""
    t = Tables(spark, tables_dir)
    return stale_series(t.kpi_history, _check_day(t, check_day), selected)


def kpi_level_shifts(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                     selected: Iterable[str] | None = None, tolerance: float = DEFAULTS.tolerance):
    """Days on which a KPI series moved to a new level for good."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return shifts.level_shifts(t.kpi_history, t.kpi_params, lo, hi, selected, tolerance)


def missing_report_days(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                        last: dt.date | None = None):
    """Report days inside each KPI's active span on which nothing was stored for it."""
    return missing_days(Tables(spark, tables_dir).kpi_history, first, last)


def kpi_history_validation(spark: SparkSession, tables_dir: str):
    """Audit of the history: repeated rows, conflicts, negative values, date mismatches, missing times."""
    return history_problems(Tables(spark, tables_dir).kpi_history)


def history_pivot(spark: SparkSession, tables_dir: str, check_day: dt.date | None = None, column: str = "value"):
    """The detection window as a day-by-series matrix of values (0 filled) or flags (false filled)."""
    t = Tables(spark, tables_dir)
    return history_matrix(t.kpi_history, _check_day(t, check_day), column)


def kpi_recompute_drift(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                        last: dt.date | None = None, selected: Iterable[str] | None = None):
    """Stored KPI values against a fresh computation, one row per mismatch."""
    t = Tables(spark, tables_dir)
    lo, hi = _check_range(t, first, last)
    return recompute_drift(t, t.kpi_history, lo, hi, selected)


def calendar_columns(spark: SparkSession, tables_dir: str, delta: int = 0):
    """Calendar text columns for every distinct report day of the history."""
    days = Tables(spark, tables_dir).kpi_history.select("report_day").distinct()
    return add_calendar_columns(days, "report_day", delta)


# Job runs.

def job_runs_latest(spark: SparkSession, tables_dir: str, n: int = 10_000, first: dt.date | None = None,
                    last: dt.date | None = None):
    """The newest n execution records per project, as job-run rows."""
    records = runs.distinct_records(runs.started_in_range(Tables(spark, tables_dir).job_history, first, last))
    return runs.flatten_runs(runs.latest_runs(records, n))


def job_slowdowns(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None):
    """Run durations of each job in the last week beside those of the four weeks before, for every day."""
    records = Tables(spark, tables_dir).job_history
    lo, hi = _span(records, "date_started")
    return job_trends.job_slowdowns(runs.distinct_runs(records), first or lo, last or hi)


def missing_day_causes(spark: SparkSession, tables_dir: str):
    """The scheduler jobs that had failed or were unfinished when the values of a missing KPI day were due."""
    t = Tables(spark, tables_dir)
    return job_trends.missing_day_causes(t.kpi_history, t.job_history)


def job_run_stats(spark: SparkSession, tables_dir: str):
    """Daily runs, failures and duration totals per project and job."""
    return runs.run_stats(runs.distinct_runs(Tables(spark, tables_dir).job_history))


def job_duration_percentiles(spark: SparkSession, tables_dir: str):
    """Approximate median and 95th percentile of run duration per project and job."""
    return runs.duration_percentiles(runs.distinct_runs(Tables(spark, tables_dir).job_history))


def job_concurrency(spark: SparkSession, tables_dir: str):
    """Per day, the most runs going on at once, by project and over all projects."""
    return runs.concurrency(runs.distinct_runs(Tables(spark, tables_dir).job_history))


# Text tables.

def search_dump_records(spark: SparkSession, tables_dir: str):
    """One record per result line of every search dump."""
    return text_tables.search_dump_records(Tables(spark, tables_dir).search_dumps)


def lookup_catalog(spark: SparkSession, tables_dir: str):
    """The code-lookup dimension built from the configuration lines."""
    return text_tables.lookup_catalog(Tables(spark, tables_dir).config_lines)


def category_lookup(spark: SparkSession, tables_dir: str):
    """Category code to name."""
    return text_tables.category_lookup(Tables(spark, tables_dir).config_lines)


def city_lookup(spark: SparkSession, tables_dir: str):
    """City names by region and code."""
    return text_tables.city_lookup(Tables(spark, tables_dir).config_lines)


def decoded_search_records(spark: SparkSession, tables_dir: str):
    """Search records with category and region codes decoded to names."""
    t = Tables(spark, tables_dir)
    return text_tables.decoded_search_records(text_tables.search_dump_records(t.search_dumps),
                                              text_tables.lookup_catalog(t.config_lines))
