"""Detector runs that write: persisted verdicts and the daily monitor run."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiguard.operators.detector import DEFAULTS, DetectorSettings, detect_anomalies, detect_range
from kpiguard.operators.flag_replay import replay_alerts
from kpiguard.operators.reports import alert_digest
from kpiguard.plans.populate import populate_kpi_day
from kpiguard.schemas import VERDICT_COLUMNS
from kpiguard.sinks.history_store import read_history, store_run
from kpiguard.sinks.tables import day_range, replace_days, stage, table_exists
from kpiguard.sources.tables import Tables

log = logging.getLogger(__name__)


def write_verdict_history(history: DataFrame, params: DataFrame | None, first: dt.date, last: dt.date,
                          table_path: str, settings: DetectorSettings = DEFAULTS,
                          selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                          silenced: Iterable[tuple[str, str]] = (), chunk_days: int = 60,
                          resume: bool = False) -> DataFrame:
    """Persists detector verdicts for [first, last] into a table partitioned by check day.

    The range is processed in chunks of ``chunk_days`` check days; each chunk
    replaces its days' partitions as a whole, so a run stopped midway and
    started again leaves exactly the rows of one clean run. With ``resume``,
    days whose partition already exists are not recomputed. Returns the
    stored rows of the range.
    """
    spark = history.sparkSession
    days = day_range(first, last)
    done: set[dt.date] = set()
    if resume and table_exists(spark, table_path):
        done = {r[0] for r in spark.read.parquet(table_path).where(
            F.col("check_day").between(F.lit(first), F.lit(last))).select("check_day").distinct().collect()}
    todo = [d for d in days if d not in done]
    silenced = list(silenced)
    for start in range(0, len(todo), chunk_days):
        chunk = todo[start:start + chunk_days]
        verdicts = detect_range(history, chunk[0], chunk[-1], params, settings, selected, ignored, silenced)
        replace_days(verdicts.where(F.col("check_day").isin(chunk)), table_path, "check_day", chunk)
    # The schema is given, so a range without any verdict reads back as an empty table.
    schema = detect_range(history, first, first, params, settings).select(*VERDICT_COLUMNS).schema
    stored = spark.read.schema(schema).parquet(table_path).select(*VERDICT_COLUMNS)
    return stored.where(F.col("check_day").between(F.lit(first), F.lit(last)))


def daily_monitor_run(tables: Tables, history_path: str, run_date: dt.date | None = None,
                      params: DataFrame | None = None, settings: DetectorSettings = DEFAULTS,
                      selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                      silenced: Iterable[tuple[str, str]] = (), digest_path: str | None = None) -> DataFrame:
    """The daily run: populate yesterday's KPIs, then check yesterday for anomalies.

    If populating fails the history is left unchanged (nothing is written
    before every check passed) and the detection still runs on it. With
    ``digest_path`` the day's alert digest is written there as Parquet.
    Returns the detector's verdicts for yesterday.
    """
    spark: SparkSession = tables.spark
    run_date = run_date or dt.date.today()
    day = run_date - dt.timedelta(days=1)
    try:
        populate_kpi_day(tables, history_path, day, selected, ignored)
    except Exception as err:  # the check still runs on the stored history
        log.error("populating %s failed, checking the stored history: %s", day, err)
    history = read_history(spark, history_path)
    verdicts = detect_anomalies(history, day, params, settings, selected, ignored, silenced)
    if digest_path is not None:
        # One row per series: staged so the digest and the caller share one detector run.
        verdicts = stage(verdicts)
        alert_digest(verdicts).write.mode("overwrite").parquet(digest_path)
    return verdicts


def backfill_flags(history_path: str, first: dt.date, last: dt.date, params: DataFrame,
                   settings: DetectorSettings = DEFAULTS, selected: Iterable[str] | None = None,
                   ignored: Iterable[str] | None = None, silenced: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Replays the checks of [first, last] and flags every anomaly in the stored history.

    Later checks, in this replay and in the future, no longer train on the flagged days. Only the slices
    that get a new flag are written again, with all their rows and values; flags already set stay.
    Returns the alerts (see ``replay_alerts``).
    """
    history = read_history(params.sparkSession, history_path)
    # Staged, because flags are set by the same alerts that are returned.
    alerts = stage(replay_alerts(history, first, last, params, settings, selected, ignored, silenced))
    found = alerts.where("flagged").select("kpi", "variation", F.col("target_day").alias("report_day")).distinct()
    slices = found.select("report_day", "kpi").distinct()
    rows = history.join(slices, ["report_day", "kpi"], "left_semi") \
        .join(found.withColumn("found", F.lit(True)), ["report_day", "kpi", "variation"], "left") \
        .withColumn("anomaly", F.col("anomaly") | F.coalesce("found", F.lit(False)))
    store_run(rows, history_path, slices)
    return alerts
