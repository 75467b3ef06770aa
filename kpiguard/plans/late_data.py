"""Repair the KPI history after source rows arrived late.

Beside the history lies a digest of every source and day as it was when the KPIs were stored. Comparing
it with the sources of today tells which days changed, at the cost of one scan and no join. Only KPIs
that read a changed day are computed again, and only slices whose rows differ are replaced.

An ad that arrives late also changes the days on which it was bulk-listed. These are found by joining the
listings with the ads of the changed days alone. A change of the professional sellers, who have no day,
affects every day of the KPI that reads them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiguard.functions.columns import MAIN_PLATFORM_IDS, day_in_range, natural_id
from kpiguard.operators import kpis
from kpiguard.operators.catalog import compute_kpis, resolve_kpis
from kpiguard.plans.populate import backfill_kpi_period, conform_history_rows, run_timestamp
from kpiguard.sinks.history_store import SLICE, read_history, store_run
from kpiguard.sinks.tables import read_table, stage
from kpiguard.sources.tables import Tables

# What is watched: its table, the column that gives the day, the columns that KPIs read, and these KPIs.
_ADS = ["ad_id_pk", "ad_id_nk", "platform_id_fk", "seller_id_fk", "category_id_fk"]
SOURCES = {
    "created ads": ("ads", "creation_date", _ADS, ["NIA", "new_adspripro"]),
    "approved ads": ("ads", "approval_date", _ADS, ["NAA", "new_adspripro"]),
    "bulk listings": ("bulk_listings", "list_time", ["ad_id_nk"], ["new_adspripro"]),
    "professional sellers": ("pro_sellers", None, ["seller_id_fk", "category_id_fk"], ["new_adspripro"]),
    "traffic": ("site_traffic", "fecha", ["site_name", "visitors", "visits"], ["DAU", "VISITS"]),
    "leads": ("site_leads", "fecha", ["site", "leads"], ["LEADS"]),
    "content": ("content_daily", "timedate", ["platform", *[m for _, m in kpis.CONTENT_MEASURES.values()]],
                list(kpis.CONTENT_MEASURES)),
    "events": ("event_counts", "event_date", ["event_type", "event_name", "object_type", "amount_events"],
               list(kpis.EVENT_FAMILIES)),
}
STATE = ["kpi", "source", "day"]
_STATE = "kpi string, source string, day date, digest decimal(38,0), taken_at timestamp_ntz"


def rows_digest(*columns: str) -> Column:
    """Aggregate that is equal for equal rows in any order; repeated rows count."""
    marked = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.sum(F.xxhash64(*marked).cast("decimal(20,0)")).cast("decimal(38,0)")


def source_digests(tables: Tables, names: Iterable[str], first: dt.date, last: dt.date) -> DataFrame:
    """One digest per named KPI, source and day that it reads for [first, last]; a source without days has a null day.

    Ads are watched on all days of their creation, because older ones may be listed within the range.
    """
    parts = []
    for source, (table, day, columns, readers) in SOURCES.items():
        wanted = [F.lit(n) for n in names if n in readers]
        if not wanted:
            continue
        rows = tables.read(table)
        if day is not None and source != "created ads":
            rows = rows.where(day_in_range(day, first, last, is_timestamp=rows.schema[day].dataType.typeName() != "date"))
        day_of = F.lit(None).cast("date") if day is None else F.to_date(day)
        parts.append(rows.groupBy(day_of.alias("day")).agg(rows_digest(*columns).alias("digest")).where("digest is not null")
                     .select(F.explode(F.array(*wanted)).alias("kpi"), F.lit(source).alias("source"), "day", "digest"))
    return reduce(DataFrame.unionByName, parts)


def _store_state(digests: DataFrame, history_path: str, run_time: dt.datetime) -> None:
    digests.withColumn("taken_at", F.lit(run_time).cast("timestamp_ntz")).select(*STATE, "digest", "taken_at") \
        .coalesce(1).write.mode("append").parquet(f"{history_path}/sources")


def backfill_with_state(tables: Tables, history_path: str, first: dt.date, last: dt.date,
                        selected: Iterable[str] | None = None) -> DataFrame:
    """As ``backfill_kpi_period``, and remembers the state of the sources for later repairs."""
    # Taken before the KPIs are computed: rows that arrive in between show up as a change, not as known.
    digests = stage(source_digests(tables, resolve_kpis(selected), first, last))
    stored = backfill_kpi_period(tables, history_path, first, last, selected)
    _store_state(digests, history_path, run_timestamp())
    return stored


def _changed_days(now: DataFrame, history_path: str, names: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Rows of ``source_digests`` that differ from the latest remembered ones; without a digest if all source rows are gone."""
    spark = now.sparkSession
    known = read_table(spark, f"{history_path}/sources")
    known = spark.createDataFrame([], _STATE) if known is None else known
    in_range = F.col("day").isNull() | (F.col("source") == "created ads") | F.col("day").between(F.lit(first), F.lit(last))
    before = known.where(F.col("kpi").isin(names) & in_range).groupBy(*STATE).agg(F.max_by("digest", "taken_at").alias("digest"))
    n, b = now.alias("n"), before.alias("b")
    same = reduce(Column.__and__, [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in STATE])
    changed = n.join(b, same, "full_outer").where(~F.col("n.digest").eqNullSafe(F.col("b.digest")))
    return changed.select(*[F.coalesce(f"n.{c}", f"b.{c}").alias(c) for c in STATE], "n.digest")


def affected_slices(tables: Tables, changed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The (report_day, kpi) slices of [first, last] that read a changed source day."""
    by_listing = (F.col("kpi") == "new_adspripro") & (F.col("source") == "created ads")
    every_day = F.sequence(F.lit(first), F.lit(last))
    direct = changed.where(~by_listing).select(
        F.explode(F.when(F.col("day").isNull(), every_day).otherwise(F.array("day"))).alias("report_day"), "kpi")
    ad_days = changed.where(by_listing).select(F.col("day").alias("created"))
    ads = tables.ads.where(F.col("platform_id_fk").isin(MAIN_PLATFORM_IDS)).select("ad_id_nk", F.to_date("creation_date").alias("created"))
    late = ads.join(ad_days, "created", "left_semi").select("ad_id_nk").distinct()
    listings = tables.bulk_listings.where(day_in_range("list_time", first, last, is_timestamp=True)) \
        .select(natural_id(F.col("ad_id_nk")).alias("ad_id_nk"), F.to_date("list_time").alias("report_day")).distinct()
    listed = listings.join(late, "ad_id_nk", "left_semi").select("report_day", F.lit("new_adspripro").alias("kpi"))
    found = direct.unionByName(listed) if ad_days.take(1) else direct
    return found.where(F.col("report_day").between(F.lit(first), F.lit(last))).distinct()


def _summary(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.groupBy(*SLICE).agg(F.count("*").alias(f"rows_{suffix}"), F.sum("value").alias(f"total_{suffix}"),
                                    rows_digest("dt_day", "variation", "value").alias(f"digest_{suffix}"))


def repair_late_data(tables: Tables, history_path: str, first: dt.date, last: dt.date,
                     selected: Iterable[str] | None = None) -> DataFrame:
    """Recomputes what late source rows changed within [first, last] and replaces exactly the slices that differ.

    Afterwards the history equals a new ``backfill_kpi_period`` of the range; untouched slices keep their
    insert time. Without a remembered state every day counts as changed. One row per replaced slice with its
    number of rows and the sum of their values, before and after. Rejected rows are renewed with their slice only.
    A repair that stops is completed by the next one.
    """
    names = resolve_kpis(selected)
    run_time = run_timestamp()
    now = stage(source_digests(tables, names, first, last))
    changed = stage(_changed_days(now, history_path, names, first, last))
    affected = stage(affected_slices(tables, changed, first, last))
    # Bounded by the days of the range.
    days = sorted(r[0] for r in affected.select("report_day").distinct().collect())
    redone = [n for n in names if n in {r[0] for r in affected.select("kpi").distinct().collect()}]
    results = compute_kpis(tables, redone, days[0] if days else first, days[-1] if days else last)
    fresh = stage(conform_history_rows(results.where(F.col("dt_day").isin(days)), run_time, check=False)
                  .join(affected, SLICE, "left_semi"))
    after = _summary(fresh.where("variation is not null and value is not null"), "after")
    before = _summary(read_history(tables.spark, history_path).join(affected, SLICE, "left_semi"), "before")
    differing = stage(before.join(after, SLICE, "full_outer").where(~F.col("digest_before").eqNullSafe(F.col("digest_after"))))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    if differing.take(1):
        store_run(fresh.join(differing, SLICE, "left_semi"), history_path, differing.select(*SLICE))
    _store_state(changed, history_path, run_time)
    return differing.select(*SLICE, *map(zero, ["rows_before", "rows_after", "total_before", "total_after"]))
