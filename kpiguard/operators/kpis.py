"""KPI computation shapes: daily counts, sums, sums by dimension, event families
and the approved-plus-bulk-listed ads total.

Every shape takes an inclusive day range (open ends are unbounded) and returns
``kpi, dt_day, variation, value``. A day without qualifying rows gives no row,
not a zero. Shapes that feed several KPIs scan their table once: the nine
content KPIs are one aggregate unpivoted, the six event families one aggregate
over a name-to-family lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiguard.functions.columns import (
    MAIN_PLATFORM_IDS,
    day_in_range,
    label_concat,
    natural_id,
    platform_name,
)

OUTPUT = ["kpi", "dt_day", "variation", "value"]


def _stack(df: DataFrame, keys: Sequence[str], items: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Unpivots one row of several measures into one row per (kpi, variation, value)."""
    return df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(kpi).alias("kpi"), variation.alias("variation"),
                                     value.cast("bigint").alias("value"))
                            for kpi, variation, value in items])).alias("_m"),
    ).select(*keys, "_m.kpi", "_m.variation", "_m.value")


def ad_counts(ads: DataFrame, names: Iterable[str], first: dt.date | None, last: dt.date | None) -> DataFrame:
    """NAA and NIA: ads on the four main platforms counted by approval or creation day.

    Rows sharing a natural id count separately. One scan serves both KPIs.
    """
    wanted = [n for n in ("NAA", "NIA") if n in set(names)]
    day_columns = {"NAA": "approval_date", "NIA": "creation_date"}
    in_range = None
    for name in wanted:
        cond = day_in_range(day_columns[name], first, last, is_timestamp=True)
        in_range = cond if in_range is None else in_range | cond
    rows = ads.where(F.col("platform_id_fk").isin(MAIN_PLATFORM_IDS) & in_range)
    tagged = rows.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("kpi"),
                 F.when(day_in_range(day_columns[name], first, last, is_timestamp=True),
                        F.to_date(day_columns[name])).alias("dt_day"))
        for name in wanted])).alias("_d")).select("_d.kpi", "_d.dt_day").where(F.col("dt_day").isNotNull())
    return tagged.groupBy("kpi", "dt_day").agg(F.count("*").alias("value")).select(
        "kpi", "dt_day", F.col("kpi").alias("variation"), "value")


# Sites whose traffic and leads are monitored (exact text).
MAIN_SITES = ["Desktop v2", "Mobile v2", "NGA Android App", "NGA Ios App"]


def traffic_sums(site_traffic: DataFrame, names: Iterable[str], first: dt.date | None,
                 last: dt.date | None) -> DataFrame:
    """DAU and VISITS: daily sums of visitors and visits over the main sites.

    A sum of per-row counts (sections and repeated rows included), not a
    distinct count; null when every value of the day is null.
    """
    measures = {"DAU": "visitors", "VISITS": "visits"}
    wanted = [n for n in measures if n in set(names)]
    daily = site_traffic.where(day_in_range("fecha", first, last, is_timestamp=False)
                               & F.col("site_name").isin(MAIN_SITES)) \
        .groupBy(F.col("fecha").alias("dt_day")).agg(*[F.sum(measures[n]).alias(n) for n in wanted])
    return _stack(daily, ["dt_day"], [(n, F.lit(n), F.col(n)) for n in wanted]).select(OUTPUT)


# The leads KPI is defined as a weighted sum whose weights add up to one.
LEADS_WEIGHTS = (Decimal("0.79"), Decimal("0.21"))


def leads_sum(site_leads: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """LEADS: daily leads over the main sites, as sum*0.79 + sum*0.21 in exact decimals."""
    daily = site_leads.where(day_in_range("fecha", first, last, is_timestamp=False)
                             & F.col("site").isin(MAIN_SITES)) \
        .groupBy(F.col("fecha").alias("dt_day")).agg(F.sum("leads").alias("_s"))
    weighted = F.col("_s") * F.lit(LEADS_WEIGHTS[0]) + F.col("_s") * F.lit(LEADS_WEIGHTS[1])
    return daily.select(F.lit("LEADS").alias("kpi"), "dt_day", F.lit("LEADS").alias("variation"),
                        F.round(weighted, 0).cast("bigint").alias("value"))


# Content KPIs: name -> (variation prefix, measure column).
CONTENT_MEASURES = {
    "NAA_BY_PLATFORM": ("NAA", "new_ads"),
    "NAA_PRI_BY_PLATFORM": ("NAA_PRI", "naa_pri"),
    "NAA_PRO_BY_PLATFORM": ("NAA_PRO", "naa_pro"),
    "SELLERS_BY_PLATFORM": ("SELLERS", "sellers"),
    "SELLERS_PRI_BY_PLATFORM": ("SELLERS_PRI", "sellers_pri"),
    "SELLERS_PRO_BY_PLATFORM": ("SELLERS_PRO", "sellers_pro"),
    "NIA_BY_PLATFORM": ("NIA", "new_inserted_ads"),
    "NIA_PRI_BY_PLATFORM": ("NIA_PRI", "nia_pri"),
    "NIA_PRO_BY_PLATFORM": ("NIA_PRO", "nia_pro"),
}


def content_sums(content_daily: DataFrame, names: Iterable[str], first: dt.date | None,
                 last: dt.date | None) -> DataFrame:
    """The nine content KPIs: daily sums per platform, labelled ``PREFIX - platform``.

    One aggregate computes every measure; the result is unpivoted. Platform
    text is used as stored; a null platform gives a null variation.
    """
    wanted = [n for n in CONTENT_MEASURES if n in set(names)]
    daily = content_daily.where(day_in_range("timedate", first, last, is_timestamp=False)) \
        .groupBy(F.col("timedate").alias("dt_day"), "platform") \
        .agg(*[F.sum(CONTENT_MEASURES[n][1]).alias(n) for n in wanted])
    items = [(n, label_concat(F.lit(CONTENT_MEASURES[n][0]), F.col("platform")), F.col(n)) for n in wanted]
    return _stack(daily, ["dt_day"], items).select(OUTPUT)


# Event families: KPI -> monitored event names (exact text; case and spaces matter).
EVENT_FAMILIES = {
    "EVENTS_LEADS": ["Ad phone number displayed", "Ad phone number called", "Ad reply submitted",
                     "View AdReplyForm"],
    "EVENTS_ADS": ["Ad insertion confirmed", "Ad detail viewed", "Ad insertion error", "Ad insertion form",
                   "Ad saved", "Ad unsaved"],
    "EVENTS_MESSAGING_CENTER": ["Ad sms app opened", "Bulk conversation delete", "Click system message link",
                                "Conversation Close", "Conversation View", "Message sent",
                                "User click in send button reply conversation", "User sends a message",
                                "Block user", "Unblock user"],
    "EVENTS_RECOMMENDATIONS": ["Recommendation widget viewable impression", "Recommendation widget impression",
                               "Recommendation widget clicked"],
    "EVENTS_VIEWS": ["Inbox View", "Page viewed", "Inbox view"],
    "EVENTS_LISTING": ["Listing viewed", "Listing unsaved", "Listing saved"],
}

# Families whose variation also carries the object type.
FAMILIES_WITH_OBJECT_TYPE = {"EVENTS_VIEWS"}


def event_family_of(names: Iterable[str]) -> Column:
    """Family of an event name among the given families, as a literal map lookup (null if none)."""
    pairs = []
    for kpi in names:
        for event in EVENT_FAMILIES[kpi]:
            pairs += [F.lit(event), F.lit(kpi)]
    return F.try_element_at(F.create_map(*pairs), F.col("event_name"))


def event_rows(event_counts: DataFrame, names: Iterable[str], first: dt.date | None,
               last: dt.date | None) -> DataFrame:
    """Event rows of the wanted families in the range, tagged with their family and day."""
    wanted = [n for n in EVENT_FAMILIES if n in set(names)]
    all_events = sorted({e for n in wanted for e in EVENT_FAMILIES[n]})
    rows = event_counts.where(day_in_range("event_date", first, last, is_timestamp=True)
                              & F.col("event_name").isin(all_events))
    tagged = rows.select(
        event_family_of(wanted).alias("kpi"),
        F.to_date("event_date").alias("dt_day"),
        "event_type",
        "event_name",
        "object_type",
        "amount_events",
    )
    # Only the families that label by object type keep it as a grouping key.
    return tagged.withColumn(
        "object_type",
        F.when(F.col("kpi").isin(sorted(FAMILIES_WITH_OBJECT_TYPE)), F.col("object_type")))


def event_variation() -> Column:
    """``type - name`` for most families, ``type - name - object type`` for the views family."""
    return F.when(F.col("kpi").isin(sorted(FAMILIES_WITH_OBJECT_TYPE)),
                  label_concat(F.col("event_type"), F.col("event_name"), F.col("object_type"))) \
        .otherwise(label_concat(F.col("event_type"), F.col("event_name")))


def event_sums(event_counts: DataFrame, names: Iterable[str], first: dt.date | None,
               last: dt.date | None) -> DataFrame:
    """The six event-family KPIs: daily sums of amount_events per type and name.

    All hours of a day add up. For the views family a null object type gives a
    null variation and forms its own group.
    """
    rows = event_rows(event_counts, names, first, last)
    sums = rows.groupBy("kpi", "dt_day", "event_type", "event_name", "object_type") \
        .agg(F.sum("amount_events").alias("value"))
    return sums.select("kpi", "dt_day", event_variation().alias("variation"), "value")


def _main_platform_ads(ads: DataFrame) -> DataFrame:
    return ads.where(F.col("platform_id_fk").isin(MAIN_PLATFORM_IDS))


def approved_by_seller_class(ads: DataFrame, pro_sellers: DataFrame, first: dt.date | None,
                             last: dt.date | None) -> DataFrame:
    """Approved ads per day and platform, split into private and professional.

    An ad joins every pro_sellers row with its seller and category (repeats
    multiply it); one without a match is private. Null keys never match. Ads
    are first counted per (day, platform, seller, category), so a seller that
    owns a large share of all ads reaches the join as a handful of rows, and the
    professional table is pre-counted per key; Spark broadcasts it when its
    measured size is under the broadcast threshold.

    Returns ``dt_day, platform, new_ads_pri, new_ads_pro``.
    """
    approved = _main_platform_ads(ads).where(day_in_range("approval_date", first, last, is_timestamp=True)) \
        .groupBy(F.to_date("approval_date").alias("dt_day"), "platform_id_fk", "seller_id_fk", "category_id_fk") \
        .agg(F.count("*").alias("n_ads"))
    pro = pro_sellers.where(F.col("seller_id_fk").isNotNull() & F.col("category_id_fk").isNotNull()) \
        .groupBy("seller_id_fk", "category_id_fk").agg(F.count("*").alias("n_pro_rows"))
    joined = approved.join(pro, ["seller_id_fk", "category_id_fk"], "left")
    return joined.groupBy("dt_day", platform_name(F.col("platform_id_fk")).alias("platform")).agg(
        F.coalesce(F.sum(F.when(F.col("n_pro_rows").isNull(), F.col("n_ads"))), F.lit(0)).alias("new_ads_pri"),
        F.coalesce(F.sum(F.col("n_ads") * F.col("n_pro_rows")), F.lit(0)).alias("new_ads_pro"),
    )


def ads_class_counts(ads: DataFrame, pro_sellers: DataFrame, first: dt.date | None,
                     last: dt.date | None) -> DataFrame:
    """Approved ads per day, platform and class (NaPri unmatched, NaPro matched)."""
    counts = approved_by_seller_class(ads, pro_sellers, first, last)
    rows = counts.select("dt_day", "platform", F.explode(F.array(
        F.struct(F.lit("NaPri").alias("type_new_ads"), F.col("new_ads_pri").alias("new_ads_pri"),
                 F.lit(0).cast("bigint").alias("new_ads_pro")),
        F.struct(F.lit("NaPro").alias("type_new_ads"), F.lit(0).cast("bigint").alias("new_ads_pri"),
                 F.col("new_ads_pro").alias("new_ads_pro")),
    )).alias("_c"))
    return rows.select("dt_day", "platform", "_c.type_new_ads", "_c.new_ads_pri", "_c.new_ads_pro") \
        .where((F.col("new_ads_pri") > 0) | (F.col("new_ads_pro") > 0))


def bulk_listed_ads(ads: DataFrame, bulk_listings: DataFrame, first: dt.date | None, last: dt.date | None,
                    approximate: bool = False, sketch_log_k: int = 14) -> DataFrame:
    """Distinct ads bulk-listed per listing day and platform.

    A listing matches the ads whose natural id equals the integer read from its
    text. Listings are reduced to distinct (natural id, day) before the join,
    so repeated listings add nothing and never skew it; Spark broadcasts the
    reduced side when its measured size is under the broadcast threshold.
    ``approximate`` replaces the exact distinct with a mergeable HLL sketch of
    2^sketch_log_k buckets: exact at small counts, about 0.8% relative
    standard error at the default beyond them.

    Returns ``dt_day, platform, n_ads``.
    """
    listings = bulk_listings.where(day_in_range("list_time", first, last, is_timestamp=True)) \
        .select(natural_id(F.col("ad_id_nk")).alias("ad_id_nk"), F.to_date("list_time").alias("dt_day")) \
        .where(F.col("ad_id_nk").isNotNull()).distinct()
    main_ads = _main_platform_ads(ads).select("ad_id_nk", "ad_id_pk", "platform_id_fk")
    joined = main_ads.join(listings, "ad_id_nk")
    distinct_ads = F.hll_sketch_estimate(F.hll_sketch_agg("ad_id_pk", sketch_log_k)) if approximate \
        else F.count_distinct("ad_id_pk")
    return joined.groupBy("dt_day", platform_name(F.col("platform_id_fk")).alias("platform")) \
        .agg(distinct_ads.alias("n_ads"))


def new_ads_total(ads: DataFrame, pro_sellers: DataFrame, bulk_listings: DataFrame, first: dt.date | None,
                  last: dt.date | None) -> DataFrame:
    """new_adspripro: approved ads (private plus professional, with the join's fan-out)
    plus distinct bulk-listed ads, per day and platform. An ad both approved and
    listed counts in both parts."""
    approved = approved_by_seller_class(ads, pro_sellers, first, last) \
        .select("dt_day", "platform", (F.col("new_ads_pri") + F.col("new_ads_pro")).alias("n"))
    listed = bulk_listed_ads(ads, bulk_listings, first, last).select("dt_day", "platform",
                                                                     F.col("n_ads").alias("n"))
    return approved.unionByName(listed).groupBy("dt_day", "platform").agg(F.sum("n").alias("value")) \
        .select(F.lit("new_adspripro").alias("kpi"), "dt_day", F.col("platform").alias("variation"), "value")


# An alert is explained by comparing its day with the same weekday of this many weeks before.
COMPARED_WEEKS = 4


def approved_ads_drilldown(ads: DataFrame, check_day: dt.date) -> DataFrame:
    """Which platforms, categories and sellers account for a change in the daily count of approved ads.

    The day is compared with the mean of the same weekday in the four weeks
    before; days without ads count as 0. Ads are counted once per combination
    of the three ids, then added up per dimension; a null id is a segment of
    its own.
    """
    ids = {"platform": "platform_id_fk", "category": "category_id_fk", "seller": "seller_id_fk"}
    earlier = [check_day - dt.timedelta(weeks=w) for w in range(1, COMPARED_WEEKS + 1)]
    day = F.to_date("approval_date")
    counted = ads.where(day_in_range("approval_date", earlier[-1], check_day, is_timestamp=True)
                        & day.isin([check_day, *earlier]) & F.col("platform_id_fk").isin(MAIN_PLATFORM_IDS))
    now = F.count(F.when(day == F.lit(check_day), 1))
    sums = counted.groupBy(*ids.values()).agg(now.alias("now"), (F.count("*") - now).alias("before"))
    segments = sums.select("now", "before", F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("segment")) for name, c in ids.items()
    ])).alias("_s")).groupBy("_s.dimension", "_s.segment").agg(F.sum("now").alias("actual"), F.sum("before").alias("before"))
    change = F.col("actual") - F.col("before") / COMPARED_WEEKS
    totals = segments.groupBy("dimension").agg(F.sum(change).alias("_total"))  # three rows
    return segments.join(F.broadcast(totals), "dimension").select(
        F.lit(check_day).alias("check_day"), "dimension", "segment", "actual",
        (F.col("before") / COMPARED_WEEKS).alias("expected"), change.alias("change"),
        F.when(F.col("_total") != 0, change / F.col("_total")).alias("share"))
