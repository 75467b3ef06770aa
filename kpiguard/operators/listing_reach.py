"""How many different ads and sellers were bulk-listed within the last day, week and four weeks.

An ad listed on day t counts in the n-day windows that end on t to t + n - 1. Its next listing takes over from
the day it happens, so every listing adds one to the count on its own day and takes one off when its window or
its turn ends, whichever comes first. The counts are running totals of these steps: exact, for any window
length, with work in proportion to the listings, however long the windows are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiguard.functions.columns import MAIN_PLATFORM_IDS, day_in_range, natural_id, platform_name

WINDOWS = (1, 7, 28)


def _steps(listed: DataFrame, who: str, name: str, windows: Sequence[int]) -> DataFrame:
    """Changes per platform and day (``day``) of the number of different ``who`` within each window."""
    own = Window.partitionBy("platform", who).orderBy("listed")
    turns = listed.select("platform", who, "listed").where(F.col(who).isNotNull()).distinct() \
        .withColumn("next", F.lead("listed").over(own))
    # least() skips a missing next listing.
    steps = [F.struct(F.lit(n).alias("window"), day.alias("day"), F.lit(step).alias("step")) for n in windows
             for day, step in ((F.col("listed"), 1), (F.least(F.date_add("listed", n), F.col("next")), -1))]
    changes = turns.select("platform", F.explode(F.array(*steps)).alias("s"))
    return changes.groupBy("platform", F.col("s.day").alias("day")).agg(*[
        F.sum(F.when(F.col("s.window") == n, F.col("s.step")).otherwise(0)).alias(f"{name}_{n}") for n in windows])


def listing_reach(ads: DataFrame, bulk_listings: DataFrame, first: dt.date, last: dt.date,
                  windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Different ads and sellers listed within the days that end with each day of [first, last].

    One row per report_day and main platform with a listing in the longest window, and one for all of them
    together with a null platform, in which a seller on several platforms counts once. Columns: report_day,
    platform, ads_N for every window, sellers_N for every window. Null sellers do not count.
    """
    start = first - dt.timedelta(days=max(windows) - 1)
    days = bulk_listings.where(day_in_range("list_time", start, last, is_timestamp=True)).select(
        natural_id(F.col("ad_id_nk")).alias("ad_id_nk"), F.to_date("list_time").alias("listed")) \
        .where(F.col("ad_id_nk").isNotNull()).distinct()
    listed = ads.where(F.col("platform_id_fk").isin(MAIN_PLATFORM_IDS)).join(days, "ad_id_nk").select(
        platform_name(F.col("platform_id_fk")).alias("platform"), "ad_id_pk", "seller_id_fk", "listed")
    everywhere = listed.withColumn("platform", F.lit(None).cast("string"))
    # Sellers are reduced to one row a day before the platforms are put together, so a large one stays small.
    sellers = listed.unionByName(everywhere).select("platform", "seller_id_fk", "listed")
    by_ad = _steps(listed, "ad_id_pk", "ads", windows)
    steps = by_ad.unionByName(by_ad.withColumn("platform", F.lit(None).cast("string"))).unionByName(
        _steps(sellers, "seller_id_fk", "sellers", windows), allowMissingColumns=True)
    counts = [f"{name}_{n}" for name in ("ads", "sellers") for n in windows]
    # A row without a change for every day, so that each day gets a total; at most five platforms.
    calendar = steps.select("platform").distinct().select(
        "platform", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    daily = steps.unionByName(calendar, allowMissingColumns=True).groupBy("platform", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    upto = Window.partitionBy("platform").orderBy("day")
    totals = daily.select("platform", F.col("day").alias("report_day"), *[F.sum(c).over(upto).alias(c) for c in counts])
    return totals.where(F.col("report_day").between(F.lit(first), F.lit(last)) & (F.col(f"ads_{max(windows)}") > 0)) \
        .select("report_day", "platform", *counts)
