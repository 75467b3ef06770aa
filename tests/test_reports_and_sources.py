"""Digest texts, the alert ranking, and the SQL and JDBC sources."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from kpiguard.operators.reports import alert_digest, alert_ranking, ok_digest

DAY = dt.date(2025, 4, 1)
VERDICTS = ("check_day date, kpi string, variation string, kpi_variation string, target_day date, actual bigint, "
            "expected double, n_train int, status string, stale boolean, is_anomaly boolean, silenced boolean")


def verdicts(spark, rows):
    """rows: (day, kpi, variation, is_anomaly, stale, silenced)."""
    return spark.createDataFrame(
        [(d, k, v, f"{k}-{v}", d, 1, 1.0, 3, "anomaly" if a else "ok", s, a, q) for d, k, v, a, s, q in rows],
        VERDICTS)


def alerts(n):
    return [(DAY, name, "x", True, False, False) for name in "abcdefgh"[:n]]


@pytest.mark.parametrize("n,subject", [
    (1, "The a-x KPI fluctuated too much"),
    (5, "The a-x, b-x, c-x, d-x, e-x KPIs fluctuated too much"),
    (6, "The a-x, b-x, c-x KPIs and 3 others fluctuated too much"),
])
def test_alert_subjects(spark, n, subject):
    row = alert_digest(verdicts(spark, alerts(n))).first()
    assert row.subject == subject
    assert row.body == "These KPIs fluctuated too much:" + "".join(f"\n- {c}-x" for c in "abcdefgh"[:n])
    assert row.n_alerts == n


def test_stale_suffix_is_opt_in(spark):
    rows = [(DAY, "b", "x", True, True, False), (DAY, "a", "x", True, False, False)]
    assert alert_digest(verdicts(spark, rows)).first().subject == "The a-x, b-x KPIs fluctuated too much"
    assert alert_digest(verdicts(spark, rows), stale_suffix=True).first().subject == \
        "The a-x, b-x KPIs fluctuated too much (stale data)"


@pytest.mark.parametrize("kpis,subject", [
    ("a", "a KPI looks OK"),
    ("abc", "a, b, c KPIs look OK"),
    ("abcd", "All KPIs (4) look OK"),
])
def test_ok_subjects(spark, kpis, subject):
    rows = [(DAY, k, v, False, False, False) for k in kpis for v in ("x", "y")]
    row = ok_digest(verdicts(spark, rows)).first()
    assert row.subject == subject
    assert row.body == "KPIs checked:\n" + "\n".join(kpis)
    assert row.n_kpis == len(kpis)


def test_days_with_an_alert_get_no_all_clear(spark):
    rows = [(DAY, "a", "x", True, False, False), (DAY + dt.timedelta(days=1), "a", "x", False, False, False)]
    assert [r.check_day for r in ok_digest(verdicts(spark, rows)).collect()] == [DAY + dt.timedelta(days=1)]
    assert [r.check_day for r in alert_digest(verdicts(spark, rows)).collect()] == [DAY]


def test_ranking_orders_active_before_silenced(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [(DAY, "a", "x", True, False, True), (later, "a", "x", True, False, True),
            (DAY, "b", "x", True, False, False), (later, "c", "x", True, False, False),
            (DAY, "d", "x", True, False, False), (later, "d", "x", True, False, False),
            (DAY, "e", "x", False, False, False)]
    ranked = sorted((r.position, r.kpi, r.times, r.silenced) for r in alert_ranking(verdicts(spark, rows)).collect())
    assert ranked == [(1, "d", 2, False), (2, "b", 1, False), (3, "c", 1, False), (4, "a", 2, True)]
