"""The catalog of KPI definitions.

Each definition names the shape that computes it. ``compute_kpis`` groups the
requested names by shape so that KPIs sharing a table share one scan and one
aggregate, and returns ``kpi, dt_day, variation, value`` for an inclusive range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from kpiguard.operators import kpis
from kpiguard.sources.tables import Tables

# The catalog, in definition order. Names are case-sensitive.
KPI_NAMES = [
    "NAA",
    "NIA",
    "DAU",
    "VISITS",
    "LEADS",
    *kpis.CONTENT_MEASURES,
    *kpis.EVENT_FAMILIES,
    "new_adspripro",
]

# Which tables each KPI reads.
KPI_TABLES = {
    "NAA": ["ads"],
    "NIA": ["ads"],
    "DAU": ["site_traffic"],
    "VISITS": ["site_traffic"],
    "LEADS": ["site_leads"],
    **{name: ["content_daily"] for name in kpis.CONTENT_MEASURES},
    **{name: ["event_counts"] for name in kpis.EVENT_FAMILIES},
    "new_adspripro": ["ads", "pro_sellers", "bulk_listings"],
}


def resolve_kpis(selected: Iterable[str] | None = None, ignored: Iterable[str] | None = None) -> list[str]:
    """The catalog names to compute: the selected ones, or all but the ignored ones.

    Unknown names are ignored; giving both lists is an error.
    """
    if selected is not None and ignored is not None:
        raise ValueError("give selected or ignored KPI names, not both")
    if selected is not None:
        chosen = set(selected)
        return [n for n in KPI_NAMES if n in chosen]
    skipped = set(ignored or ())
    return [n for n in KPI_NAMES if n not in skipped]


def compute_kpis(tables: Tables, names: Iterable[str], first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Computes the named catalog KPIs over an inclusive day range, one scan per table family."""
    wanted = set(names)
    parts: list[DataFrame] = []
    if wanted & {"NAA", "NIA"}:
        parts.append(kpis.ad_counts(tables.ads, wanted, first, last))
    if wanted & {"DAU", "VISITS"}:
        parts.append(kpis.traffic_sums(tables.site_traffic, wanted, first, last))
    if "LEADS" in wanted:
        parts.append(kpis.leads_sum(tables.site_leads, first, last))
    if wanted & set(kpis.CONTENT_MEASURES):
        parts.append(kpis.content_sums(tables.content_daily, wanted, first, last))
    if wanted & set(kpis.EVENT_FAMILIES):
        parts.append(kpis.event_sums(tables.event_counts, wanted, first, last))
    if "new_adspripro" in wanted:
        parts.append(kpis.new_ads_total(tables.ads, tables.pro_sellers, tables.bulk_listings, first, last))
    if not parts:
        return tables.spark.createDataFrame([], "kpi string, dt_day date, variation string, value bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kpi", "dt_day", "variation", out["value"].cast("bigint").alias("value"))


def kpi_result(tables: Tables, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One catalog KPI as its query returns it: ``dt_day, variation, value``."""
    if name not in KPI_TABLES:
        raise KeyError(f"unknown KPI {name!r}")
    return compute_kpis(tables, [name], first, last).select("dt_day", "variation", "value")
