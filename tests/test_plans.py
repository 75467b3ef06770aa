"""Physical plans: pushed filters, pruned columns, no Python in the hot path, few shuffles."""

from __future__ import annotations

import datetime as dt
import re

from kpiguard.operators.catalog import compute_kpis
from kpiguard.operators.detector import detect_range
from kpiguard.sources.tables import Tables
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_detector_plan(spark, capsys):
    t = Tables(spark, data_dir("sf0.01"))
    text = plan_text(detect_range(t.kpi_history, dt.date(2025, 3, 1), dt.date(2025, 4, 30), t.kpi_params), capsys)
    assert not any(node in text for node in PYTHON_NODES)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(report_day,2025-02-01\)", text)
    shuffles = re.findall(r"^\(\d+\) Exchange\n", text, flags=re.M)
    # History deduplication, the series repartition and the two small day-axis steps.
    assert len(shuffles) <= 4, text
    windows = re.findall(r"Window \[.*\], \[(.*?)\]", text)
    assert all(keys for keys in windows), "a window without partition keys"


def test_kpi_scans_push_filters_and_prune_columns(spark, capsys):
    t = Tables(spark, data_dir("sf0.01"))
    day = dt.date(2025, 4, 2)
    text = plan_text(compute_kpis(t, ["NAA", "EVENTS_ADS", "NAA_BY_PLATFORM"], day, day), capsys)
    assert not any(node in text for node in PYTHON_NODES)
    assert "GreaterThanOrEqual(approval_date,2025-04-02T00:00)" in text
    assert "GreaterThanOrEqual(event_date,2025-04-02T00:00)" in text
    assert "EqualTo(timedate,2025-04-02)" in text or "GreaterThanOrEqual(timedate,2025-04-02)" in text
    read = re.findall(r"ReadSchema: struct<(.*?)>", text)
    assert any(schema.startswith("event_date") and "device" not in schema for schema in read)
    assert all("ad_id_pk" not in schema for schema in read)
