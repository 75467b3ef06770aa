"""History matrix, drift, the daily run's failure path and calendar columns."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiguard.functions.columns import calendar_columns
from kpiguard.plans.exports import export_history_window
from kpiguard.sources.tables import Tables

D = dt.date(2025, 4, 10)
T0 = dt.datetime(2025, 4, 1, 6, 0)
CONTENT = ("timedate date, platform string, category_id_fk int, new_ads bigint, naa_pri bigint, naa_pro bigint, "
           "sellers bigint, sellers_pri bigint, sellers_pro bigint, new_inserted_ads bigint, nia_pri bigint, "
           "nia_pro bigint")


def day(offset: int) -> dt.date:
    return D - dt.timedelta(days=offset)


def make_tables(spark, folder, rows):
    spark.createDataFrame(rows, CONTENT).write.mode("overwrite").parquet(f"{folder}/content_daily.parquet")
    return Tables(spark, folder)


def content(d, platform, new_ads):
    return (d, platform, 1, new_ads, 0, 0, 0, 0, 0, 0, 0, 0)


@pytest.mark.parametrize("delta,shifted,start", [(0, "2024-03-01", "2023-01-01"), (-1, "2024-02-29", "2022-12-31")])
def test_calendar_columns(spark, delta, shifted, start):
    row = calendar_columns(spark.createDataFrame([(dt.date(2024, 3, 1),)], "report_day date"), delta=delta).first()
    assert (row.year, row.month, row.day, row.last_year) == ("2024", "03", "01", "2023")
    assert (row.shifted, row.last_year_start) == (shifted, start)
