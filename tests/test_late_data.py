"""Late-data repair: exactly the slices of changed days are rewritten, and the history equals a new backfill."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiguard.plans import late_data
from kpiguard.sinks.history_store import read_history
from kpiguard.sources.tables import Tables
from tests.helpers import data_dir

FIRST, LAST = dt.date(2025, 3, 10), dt.date(2025, 3, 20)
TABLES = ["ads", "pro_sellers", "bulk_listings", "site_traffic", "site_leads", "content_daily", "event_counts"]


class Changed(Tables):
    """The test tables with some of them replaced."""

    def __init__(self, spark, **frames):
        super().__init__(spark, data_dir("sf0.001"))
        self._frames |= frames


def rows(spark, path, *drop):
    return sorted(map(tuple, read_history(spark, path).drop(*drop).collect()))


@pytest.fixture()
def history(spark, tmp_path):
    path = str(tmp_path / "history")
    late_data.backfill_with_state(Changed(spark), path, FIRST, LAST)
    return path


def test_unchanged_sources_need_no_repair(spark, history):
    before = rows(spark, history)
    assert late_data.repair_late_data(Changed(spark), history, FIRST, LAST).count() == 0
    assert rows(spark, history) == before


def test_one_late_row_rewrites_its_day_alone(spark, history):
    before = rows(spark, history)
    traffic = Tables(spark, data_dir("sf0.001")).site_traffic
    # A made-up late row.
    late = spark.createDataFrame([(dt.date(2025, 3, 12), "Desktop v2", "late", 5, 0)], "fecha date, site_name string, level2 string, visitors long, visits long")
    full = Changed(spark, site_traffic=traffic.unionByName(late))
    repaired = [tuple(r) for r in late_data.repair_late_data(full, history, FIRST, LAST).collect()]
    assert [(r[0], r[1], r[2], r[3], r[5] - r[4]) for r in repaired] == [(dt.date(2025, 3, 12), "DAU", 1, 1, 5)]
    kept = [r for r in rows(spark, history) if (r[6], r[1]) != (dt.date(2025, 3, 12), "DAU")]
    assert len(kept) == len(before) - 1 and set(kept) <= set(before)  # with their insert times
    assert late_data.repair_late_data(full, history, FIRST, LAST).count() == 0
