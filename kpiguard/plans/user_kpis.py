"""KPIs that users define in SQL, stored in the KPI history beside the built-in ones."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.operators.catalog import KPI_NAMES, compute_kpis
from kpiguard.operators.detector import DEFAULTS, DetectorSettings, detect_anomalies
from kpiguard.operators.reports import alert_digest
from kpiguard.plans.populate import OUTPUT_COLUMNS, conform_history_rows, run_timestamp
from kpiguard.schemas import KPI_HISTORY, KPI_PARAMS
from kpiguard.sinks.history_store import read_history, slices_of, store_run
from kpiguard.sinks.tables import day_range, stage
from kpiguard.sources.external import jdbc_query_source, sql_kpi_source
from kpiguard.sources.tables import Tables

log = logging.getLogger(__name__)

# Days computed in one Spark job; a longer range runs as several, so that no plan grows with the range.
DAYS_PER_JOB = 10


@dataclass(frozen=True)
class KpiDefinition:
    """A KPI as SQL text with ``:day`` for the day, returning day, variation and value in this order.

    Without ``url`` the text is Spark SQL over the input tables named in
    ``reads``; with it, the text is sent to that database over JDBC. The last
    three settings are the detector's for this KPI; without them it uses those of
    the settings table or its defaults.
    """

    name: str
    query: str
    reads: Sequence[str] = ()
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    tolerance: float | None = None
    seasonality: int | None = None
    history_length: int | None = None


# The texts bound the day by timestamps, so that the filter reaches the scan.
EVENTS_BY_DEVICE = KpiDefinition("EVENTS_BY_DEVICE", """
SELECT :day, device, sum(amount_events)
FROM event_counts
WHERE event_date >= CAST(:day AS TIMESTAMP_NTZ)
  AND event_date < CAST(date_add(:day, 1) AS TIMESTAMP_NTZ)
GROUP BY device
""", reads=["event_counts"])

APPROVAL_HOURS = KpiDefinition("APPROVAL_HOURS", """
SELECT :day, platform_id_fk,
       sum(timestampdiff(MICROSECOND, creation_date, approval_date))
         / count(timestampdiff(MICROSECOND, creation_date, approval_date)) / 3600000000
FROM ads
WHERE approval_date >= CAST(:day AS TIMESTAMP_NTZ)
  AND approval_date < CAST(date_add(:day, 1) AS TIMESTAMP_NTZ)
GROUP BY platform_id_fk
""", reads=["ads"])

EXAMPLES = (EVENTS_BY_DEVICE, APPROVAL_HOURS)


def user_kpi_result(tables: Tables, definition: KpiDefinition, day: dt.date) -> DataFrame:
    """The definition's result for one day as ``dt_day, variation, value``."""
    if definition.url is None:
        for name in definition.reads:
            tables.read(name).createOrReplaceTempView(name)
        return sql_kpi_source(tables.spark, definition.query, day)
    # The JDBC escape for a date, which every driver translates; "::day" is a cast, not the parameter.
    query = re.sub(r"(?<!:):day\b", f"{{d '{day.isoformat()}'}}", definition.query)
    result = jdbc_query_source(tables.spark, definition.url, query, definition.properties)
    day_column, variation, value = result.columns[:3]
    return result.select(F.col(day_column).cast("date").alias("dt_day"),
                         F.col(variation).cast("string").alias("variation"), F.col(value).alias("value"))


def user_kpi_rows(tables: Tables, definitions: Sequence[KpiDefinition], first: dt.date, last: dt.date,
                  run_time: dt.datetime) -> DataFrame:
    """History rows of the given definitions for every day of [first, last]."""
    def rows(definition: KpiDefinition, day: dt.date) -> DataFrame:
        result = user_kpi_result(tables, definition, day).withColumn("kpi", F.lit(definition.name))
        return conform_history_rows(result, run_time, report_day=day, check=False)

    days = day_range(first, last)
    parts = [reduce(DataFrame.unionByName, [rows(d, day) for day in days[i:i + DAYS_PER_JOB] for d in definitions])
             for i in range(0, len(days), DAYS_PER_JOB)]
    return reduce(DataFrame.unionByName, [stage(part) for part in parts] if len(parts) > 1 else parts)


def populate_user_kpis(tables: Tables, history_path: str, first: dt.date, last: dt.date,
                       definitions: Sequence[KpiDefinition] = EXAMPLES, selected: Iterable[str] | None = None,
                       ignored: Iterable[str] | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Runs the chosen definitions for every day of [first, last] and replaces their history slices.

    Names are chosen as for the built-in KPIs: ``selected`` or ``ignored``, not
    both. ``report_day`` is the day a definition ran for, whatever day its rows
    carry. A failing text fails the run before anything is written. Returns the
    rows written; see ``store_run`` for empty results and rows with nulls.
    """
    if selected is not None and ignored is not None:
        raise ValueError("give selected or ignored KPI names, not both")
    names = [d.name for d in definitions]
    if len(set(names)) < len(names):
        raise ValueError("KPI names must be unique")
    kept = set(names if selected is None else selected) - set(ignored or ())
    chosen = [d for d in definitions if d.name in kept]
    if not chosen:
        return tables.spark.createDataFrame([], KPI_HISTORY).select(*OUTPUT_COLUMNS)
    rows = user_kpi_rows(tables, chosen, first, last, run_time or run_timestamp())
    slices = slices_of(tables.spark, first, last, [d.name for d in chosen])
    return store_run(rows, history_path, slices).select(*OUTPUT_COLUMNS)


def with_own_settings(params: DataFrame, definitions: Sequence[KpiDefinition]) -> DataFrame:
    """The detector's settings table with the definitions' own settings in front of it."""
    own = params.sparkSession.createDataFrame([(d.name, d.tolerance, d.seasonality, d.history_length) for d in definitions], KPI_PARAMS)
    first = lambda c: F.coalesce(f"o.{c}", f"p.{c}").alias(c)
    return params.alias("p").join(F.broadcast(own).alias("o"), "kpi", "full_outer").select(
        "kpi", *map(first, ["tolerance", "seasonality", "history_length"]))


def monitor_user_kpis(tables: Tables, history_path: str, run_date: dt.date, params: DataFrame,
                      definitions: Sequence[KpiDefinition] = EXAMPLES, settings: DetectorSettings = DEFAULTS,
                      selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None,
                      silenced: Iterable[tuple[str, str]] = (), digest_path: str | None = None) -> DataFrame:
    """The daily run for built-in and user-defined KPIs: store yesterday's values together, then check them all.

    All KPIs are stored in one run, so a failing one leaves the history as it was; the check then runs on the
    stored history. A user KPI without any row in the 28 days before is stored for these days too, so that it can
    be judged at once. ``selected`` or ``ignored`` choose among the built-in KPIs and all definitions, for both
    steps. With ``digest_path`` the day's alert digest is written there as Parquet. Returns the day's verdicts.
    """
    if clash := {d.name for d in definitions} & set(KPI_NAMES):
        raise ValueError(f"named like built-in KPIs: {sorted(clash)}")
    if selected is not None and ignored is not None:
        raise ValueError("give selected or ignored KPI names, not both")
    every = [*KPI_NAMES, *sorted(d.name for d in definitions)]
    names = [n for n in every if n in set(every if selected is None else selected) - set(ignored or ())]
    chosen = [d for d in definitions if d.name in names]
    day = run_date - dt.timedelta(days=1)
    try:
        _store_day(tables, history_path, day, [n for n in names if n in KPI_NAMES], chosen, settings.lookback_days)
    except Exception as err:  # the check still runs on the stored history
        log.error("populating %s failed, checking the stored history: %s", day, err)
    verdicts = detect_anomalies(read_history(tables.spark, history_path), day, with_own_settings(params, chosen), settings,
                                names, None, silenced)
    if digest_path is not None:
        verdicts = stage(verdicts)
        alert_digest(verdicts).write.mode("overwrite").parquet(digest_path)
    return verdicts


def _store_day(tables: Tables, history_path: str, day: dt.date, built_in: list[str], chosen: list[KpiDefinition], lookback: int) -> None:
    run_time, spark = run_timestamp(), tables.spark
    before, eve = day - dt.timedelta(days=lookback), day - dt.timedelta(days=1)
    stored = read_history(spark, history_path).where(
        F.col("report_day").between(F.lit(before), F.lit(eve)) & F.col("kpi").isin([d.name for d in chosen]))
    known = {r[0] for r in stored.select("kpi").distinct().collect()}
    new = [d for d in chosen if d.name not in known]
    parts, slices = [], [slices_of(spark, day, day, [*built_in, *[d.name for d in chosen]])]
    if built_in:
        parts.append(conform_history_rows(compute_kpis(tables, built_in, day, day), run_time, check=False))
    if chosen:
        parts.append(user_kpi_rows(tables, chosen, day, day, run_time))
    if new:
        parts.append(user_kpi_rows(tables, new, before, eve, run_time))
        slices.append(slices_of(spark, before, eve, [d.name for d in new]))
    if parts:
        store_run(reduce(DataFrame.unionByName, parts), history_path, reduce(DataFrame.unionByName, slices))
