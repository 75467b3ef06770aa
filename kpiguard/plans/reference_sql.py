"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs`` return.

Each constant is a complete query over the input tables registered as views
under their names, with the same default parameters as the job of the same
name. They serve as an independent check of the Spark plans: the detector SQL
below fits the trend on days counted from the first kept row with window
averages, while the Spark plan uses per-season sums on days counted from the
target day.

Dialect notes: ``||`` propagates nulls (DuckDB's ``concat`` skips them),
``sum`` of BIGINT is HUGEINT and is cast back, and ``date - integer`` is a date.
"""

from __future__ import annotations

from kpiguard.operators.kpis import CONTENT_MEASURES, EVENT_FAMILIES, MAIN_SITES

PLATFORM_CASE = ("CASE {c} WHEN 1 THEN 'Desktop' WHEN 2 THEN 'Msite' WHEN 7 THEN 'iOS' "
                 "WHEN 8 THEN 'Android' END")
SITES = ", ".join(f"'{s}'" for s in MAIN_SITES)


def _quoted(names: list[str]) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


# One query per catalog KPI: dt_day, variation, value over the whole tables.
KPI_SQL = {
    "NAA": """SELECT CAST(approval_date AS DATE) AS dt_day, 'NAA' AS variation, CAST(count(*) AS BIGINT) AS value
FROM ads WHERE platform_id_fk IN (1, 2, 7, 8) AND approval_date IS NOT NULL
GROUP BY CAST(approval_date AS DATE)""",
    "NIA": """SELECT CAST(creation_date AS DATE) AS dt_day, 'NIA' AS variation, CAST(count(*) AS BIGINT) AS value
FROM ads WHERE platform_id_fk IN (1, 2, 7, 8) AND creation_date IS NOT NULL
GROUP BY CAST(creation_date AS DATE)""",
    "DAU": f"""SELECT fecha AS dt_day, 'DAU' AS variation, CAST(sum(visitors) AS BIGINT) AS value
FROM site_traffic WHERE site_name IN ({SITES}) AND fecha IS NOT NULL GROUP BY fecha""",
    "VISITS": f"""SELECT fecha AS dt_day, 'VISITS' AS variation, CAST(sum(visits) AS BIGINT) AS value
FROM site_traffic WHERE site_name IN ({SITES}) AND fecha IS NOT NULL GROUP BY fecha""",
    "LEADS": f"""SELECT fecha AS dt_day, 'LEADS' AS variation,
  CAST(round(sum(leads) * 0.79 + sum(leads) * 0.21) AS BIGINT) AS value
FROM site_leads WHERE site IN ({SITES}) AND fecha IS NOT NULL GROUP BY fecha""",
}
for _name, (_prefix, _measure) in CONTENT_MEASURES.items():
    KPI_SQL[_name] = f"""SELECT timedate AS dt_day, '{_prefix} - ' || platform AS variation,
  CAST(sum({_measure}) AS BIGINT) AS value
FROM content_daily WHERE timedate IS NOT NULL GROUP BY timedate, platform"""
for _name, _events in EVENT_FAMILIES.items():
    if _name == "EVENTS_VIEWS":
        KPI_SQL[_name] = f"""SELECT CAST(event_date AS DATE) AS dt_day,
  event_type || ' - ' || event_name || ' - ' || object_type AS variation, CAST(sum(amount_events) AS BIGINT) AS value
FROM event_counts WHERE event_name IN ({_quoted(_events)}) AND event_date IS NOT NULL
GROUP BY CAST(event_date AS DATE), event_type, event_name, object_type"""
    else:
        KPI_SQL[_name] = f"""SELECT CAST(event_date AS DATE) AS dt_day,
  event_type || ' - ' || event_name AS variation, CAST(sum(amount_events) AS BIGINT) AS value
FROM event_counts WHERE event_name IN ({_quoted(_events)}) AND event_date IS NOT NULL
GROUP BY CAST(event_date AS DATE), event_type, event_name"""

ADS_CLASS_COUNTS_SQL = f"""SELECT CAST(ad.approval_date AS DATE) AS dt_day, {PLATFORM_CASE.format(c='ad.platform_id_fk')} AS platform,
  CASE WHEN p.seller_id_fk IS NULL THEN 'NaPri' ELSE 'NaPro' END AS type_new_ads,
  CAST(sum(CASE WHEN p.seller_id_fk IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS new_ads_pri,
  CAST(sum(CASE WHEN p.seller_id_fk IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS new_ads_pro
FROM ads ad LEFT JOIN pro_sellers p
  ON ad.seller_id_fk = p.seller_id_fk AND ad.category_id_fk = p.category_id_fk
WHERE ad.platform_id_fk IN (1, 2, 7, 8) AND ad.approval_date IS NOT NULL
GROUP BY 1, 2, 3"""

BULK_LISTED_ADS_SQL = f"""SELECT CAST(bl.list_time AS DATE) AS dt_day, {PLATFORM_CASE.format(c='ad.platform_id_fk')} AS platform,
  CAST(count(DISTINCT ad.ad_id_pk) AS BIGINT) AS n_ads
FROM bulk_listings bl JOIN ads ad ON TRY_CAST(trim(bl.ad_id_nk) AS BIGINT) = ad.ad_id_nk
WHERE ad.platform_id_fk IN (1, 2, 7, 8) AND bl.list_time IS NOT NULL
GROUP BY 1, 2"""

KPI_SQL["new_adspripro"] = f"""WITH approved AS (
  SELECT dt_day, platform, new_ads_pri + new_ads_pro AS n FROM ({ADS_CLASS_COUNTS_SQL})
), listed AS (
  SELECT dt_day, platform, n_ads AS n FROM ({BULK_LISTED_ADS_SQL})
)
SELECT dt_day, platform AS variation, CAST(sum(n) AS BIGINT) AS value
FROM (SELECT * FROM approved UNION ALL SELECT * FROM listed) GROUP BY dt_day, platform"""


def _all_kpis(names: list[str]) -> str:
    """kpi, dt_day, variation, value of the named catalog KPIs."""
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS kpi, dt_day, variation, value FROM ({KPI_SQL[n]})" for n in names)


LATEST_REPORT_DAY = "(SELECT max(report_day) FROM kpi_history)"
ALL_REPORT_DAYS = ("SELECT CAST(unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY)) AS DATE) "
                   "AS check_day FROM kpi_history")


def detector_ctes(history: str, checks: str, candidates: list[int] | None = None) -> str:
    """The detector as CTEs ending in ``verdicts`` (and ``marked``, the filled grid).

    ``history`` is a query of history rows, ``checks`` a query of check days.
    With ``candidates`` every series is fitted once per candidate seasonality,
    which becomes part of the series key as ``cand``.
    """
    cand_join = "" if candidates is None else \
        "CROSS JOIN (VALUES " + ", ".join(f"({c})" for c in candidates) + ") cands(cand)"
    seas = "coalesce(p.seasonality, 7)" if candidates is None else "cands.cand"
    cand_col = "NULL::INTEGER AS cand" if candidates is None else "cands.cand AS cand"
    key = "check_day, kpi, variation, cand"
    return f"""WITH hist AS ({history}),
checks AS ({checks}),
cells AS (
  SELECT kpi, variation, report_day, min(dt_day) AS dt_day, max(value) AS value, bool_or(anomaly) AS anomaly
  FROM hist
  WHERE report_day BETWEEN (SELECT min(check_day) FROM checks) - 28 AND (SELECT max(check_day) FROM checks)
  GROUP BY kpi, variation, report_day
),
per_check AS (
  SELECT c.check_day, x.kpi, x.variation, x.report_day, x.value, (x.anomaly AND x.dt_day <> c.check_day) AS anomaly
  FROM cells x JOIN checks c ON x.report_day BETWEEN c.check_day - 28 AND c.check_day
),
axis AS (SELECT DISTINCT check_day, report_day FROM per_check),
series AS (
  SELECT s.check_day, s.kpi, s.variation, {cand_col},
    coalesce(p.tolerance, 0.1) AS tol, {seas} AS seas, coalesce(p.history_length, 28) AS hist_len
  FROM (SELECT DISTINCT check_day, kpi, variation FROM per_check) s
  LEFT JOIN kpi_params p ON p.kpi = s.kpi {cand_join}
),
grid AS (
  SELECT s.*, a.report_day, coalesce(v.value, 0) AS value, coalesce(v.anomaly, false) AS anomaly
  FROM series s JOIN axis a ON a.check_day = s.check_day
  LEFT JOIN per_check v ON v.check_day = s.check_day AND v.kpi = s.kpi AND v.variation = s.variation
    AND v.report_day = a.report_day
),
marked AS (
  SELECT *,
    (NOT anomaly) AND (sum(value) OVER (PARTITION BY {key} ORDER BY report_day
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <> 0) AS usable,
    row_number() OVER (PARTITION BY {key} ORDER BY report_day DESC) AS axis_pos
  FROM grid
),
usable_rows AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY report_day DESC) AS rn
  FROM marked WHERE usable
),
kept AS (
  SELECT *, min(report_day) OVER (PARTITION BY {key}) AS first_kept, count(*) OVER (PARTITION BY {key}) AS n_kept
  FROM usable_rows WHERE rn <= hist_len + 1
),
feats AS (
  SELECT *, CAST(report_day - first_kept AS BIGINT) AS t, CAST(report_day - first_kept AS BIGINT) % seas AS season
  FROM kept
),
train AS (
  SELECT *,
    avg(t) OVER (PARTITION BY {key}, season) AS mt_s, avg(value) OVER (PARTITION BY {key}, season) AS my_s,
    avg(t) OVER (PARTITION BY {key}) AS mt, avg(value) OVER (PARTITION BY {key}) AS my
  FROM feats WHERE rn > 1 AND n_kept >= 3
),
slopes AS (
  SELECT check_day, kpi, variation, cand,
    CASE WHEN count(*) > count(DISTINCT season)
      THEN sum((t - mt_s) * (value - my_s)) / sum((t - mt_s) * (t - mt_s))
      ELSE sum((t - mt) * (value - my)) / (sum((t - mt) * (t - mt)) + 1) END AS slope
  FROM train GROUP BY check_day, kpi, variation, cand
),
levels AS (
  SELECT tr.check_day, tr.kpi, tr.variation, tr.cand, tr.season, avg(tr.value) - any_value(s.slope) * avg(tr.t) AS lvl
  FROM train tr JOIN slopes s ON s.check_day = tr.check_day AND s.kpi = tr.kpi AND s.variation = tr.variation
    AND s.cand IS NOT DISTINCT FROM tr.cand
  GROUP BY tr.check_day, tr.kpi, tr.variation, tr.cand, tr.season
),
targets AS (SELECT * FROM feats WHERE rn = 1),
forecasts AS (
  SELECT tg.check_day, tg.kpi, tg.variation, tg.cand,
    greatest(coalesce(max(l.lvl) FILTER (WHERE l.season = tg.season), avg(l.lvl)) + any_value(s.slope) * tg.t, 0)
      AS expected
  FROM targets tg
  JOIN slopes s ON s.check_day = tg.check_day AND s.kpi = tg.kpi AND s.variation = tg.variation
    AND s.cand IS NOT DISTINCT FROM tg.cand
  JOIN levels l ON l.check_day = tg.check_day AND l.kpi = tg.kpi AND l.variation = tg.variation
    AND l.cand IS NOT DISTINCT FROM tg.cand
  GROUP BY tg.check_day, tg.kpi, tg.variation, tg.cand, tg.t, tg.season
),
judged AS (
  SELECT s.check_day, s.kpi, s.variation, s.cand, s.tol, tg.report_day AS target_day, tg.value AS actual,
    f.expected, tg.n_kept, round(f.expected, 6) AS e
  FROM series s
  LEFT JOIN targets tg ON tg.check_day = s.check_day AND tg.kpi = s.kpi AND tg.variation = s.variation
    AND tg.cand IS NOT DISTINCT FROM s.cand
  LEFT JOIN forecasts f ON f.check_day = s.check_day AND f.kpi = s.kpi AND f.variation = s.variation
    AND f.cand IS NOT DISTINCT FROM s.cand
),
verdicts AS (
  SELECT check_day, kpi, variation, kpi || '-' || variation AS kpi_variation, target_day, actual, expected,
    CAST(n_kept - 1 AS INTEGER) AS n_train,
    CASE WHEN target_day IS NULL THEN 'no_data'
         WHEN expected IS NULL THEN 'not_enough_data'
         WHEN e = 0 AND actual = 0 THEN 'ok'
         WHEN e = 0 OR actual = 0 THEN 'anomaly'
         WHEN abs(e - actual) / e > tol OR abs(e - actual) / actual > tol THEN 'anomaly'
         ELSE 'ok' END AS status,
    target_day < check_day AS stale, cand
  FROM judged
)
"""


VERDICT_SELECT = """SELECT check_day, kpi, variation, kpi_variation, target_day, actual, expected, n_train, status,
  stale, status = 'anomaly' AS is_anomaly FROM verdicts"""

DETECT_ANOMALIES_SQL = detector_ctes("SELECT * FROM kpi_history", f"SELECT {LATEST_REPORT_DAY} AS check_day") \
    + VERDICT_SELECT
BACKTEST_VERDICTS_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS) + VERDICT_SELECT

ALERT_BACKTEST_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS) + """,
counts AS (
  SELECT kpi, variation, any_value(kpi_variation) AS kpi_variation, false AS silenced,
    CAST(count(*) AS BIGINT) AS times, min(check_day) AS first_alert_day
  FROM verdicts WHERE status = 'anomaly' GROUP BY kpi, variation
)
SELECT CAST(row_number() OVER (ORDER BY silenced, times DESC, first_alert_day, kpi, variation) AS INTEGER) AS position,
  kpi, variation, kpi_variation, silenced, times, first_alert_day FROM counts"""

SEASONAL_FORECAST_SQL = detector_ctes("SELECT * FROM kpi_history", f"SELECT {LATEST_REPORT_DAY} AS check_day") + """
SELECT check_day, kpi, variation, target_day, n_train, expected FROM verdicts WHERE status IN ('ok', 'anomaly')"""

ANOMALY_REPORT_SERIES_SQL = detector_ctes("SELECT * FROM kpi_history",
                                          f"SELECT {LATEST_REPORT_DAY} AS check_day") + """
SELECT m.check_day, m.kpi, m.variation, m.report_day, m.value,
  CASE m.axis_pos WHEN 1 THEN v.expected WHEN 2 THEN CAST(m.value AS DOUBLE) END AS expected
FROM marked m JOIN verdicts v ON v.check_day = m.check_day AND v.kpi = m.kpi AND v.variation = m.variation
WHERE v.status = 'anomaly'"""

ALERT_DIGEST_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS) + """,
days AS (
  SELECT check_day, list_sort(list(kpi_variation)) AS labels FROM verdicts WHERE status = 'anomaly' GROUP BY check_day
)
SELECT check_day,
  CASE WHEN len(labels) <= 5
    THEN 'The ' || array_to_string(labels, ', ') || ' KPI' || CASE WHEN len(labels) > 1 THEN 's' ELSE '' END
         || ' fluctuated too much'
    ELSE 'The ' || array_to_string(labels[1:3], ', ') || ' KPIs and ' || CAST(len(labels) - 3 AS VARCHAR)
         || ' others fluctuated too much' END AS subject,
  'These KPIs fluctuated too much:' || array_to_string(list_transform(labels, lambda x: chr(10) || '- ' || x), '')
    AS body,
  CAST(len(labels) AS BIGINT) AS n_alerts
FROM days"""

OK_DIGEST_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS) + """,
days AS (
  SELECT check_day, list_sort(list(DISTINCT kpi)) AS kpis FROM verdicts GROUP BY check_day
  HAVING NOT bool_or(status = 'anomaly')
)
SELECT check_day,
  CASE WHEN len(kpis) > 3 THEN 'All KPIs (' || CAST(len(kpis) AS VARCHAR) || ') look OK'
       WHEN len(kpis) = 1 THEN kpis[1] || ' KPI looks OK'
       ELSE array_to_string(kpis, ', ') || ' KPIs look OK' END AS subject,
  'KPIs checked:' || chr(10) || array_to_string(kpis, chr(10)) AS body,
  CAST(len(kpis) AS BIGINT) AS n_kpis
FROM days"""

FORECAST_ACCURACY_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS) + """
SELECT kpi, variation, CAST(count(*) AS BIGINT) AS n_checks,
  CAST(count(*) FILTER (WHERE status = 'anomaly') AS BIGINT) AS n_alerts,
  avg(abs(actual - expected)) AS mae,
  avg(CASE WHEN actual <> 0 THEN abs(actual - expected) / abs(actual) END) AS mape
FROM verdicts WHERE status IN ('ok', 'anomaly') GROUP BY kpi, variation"""

TOLERANCE_CALIBRATION_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS) + """,
fitted AS (SELECT kpi, round(expected, 6) AS e, actual AS r FROM verdicts WHERE status IN ('ok', 'anomaly')),
kpis AS (SELECT kpi, CAST(count(*) FILTER (WHERE status = 'anomaly') AS BIGINT) AS current_alerts
         FROM verdicts GROUP BY kpi),
cands AS (SELECT i, i / 20 AS tolerance FROM range(1, 41) r(i)),
per_candidate AS (
  SELECT k.kpi, c.i, c.tolerance,
    (SELECT count(*) FROM fitted f WHERE f.kpi = k.kpi AND (
       ((f.e = 0) <> (f.r = 0))
       OR (f.e <> 0 AND f.r <> 0 AND (abs(f.e - f.r) / f.e > c.tolerance OR abs(f.e - f.r) / f.r > c.tolerance))
    )) AS alerts
  FROM kpis k, cands c
),
best AS (
  SELECT kpi, arg_min(tolerance, i) AS tolerance, arg_min(alerts, i) AS alerts
  FROM per_candidate WHERE alerts <= 3 GROUP BY kpi
)
SELECT k.kpi, b.tolerance, CAST(b.alerts AS BIGINT) AS alerts, k.current_alerts
FROM kpis k LEFT JOIN best b ON b.kpi = k.kpi"""

SEASONALITY_SELECTION_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS, [1, 7, 14, 28]) + """,
errors AS (
  SELECT kpi, variation, cand, avg(abs(actual - expected)) AS mae, CAST(count(*) AS BIGINT) AS n_checks
  FROM verdicts WHERE status IN ('ok', 'anomaly') GROUP BY kpi, variation, cand
),
near AS (
  SELECT e.* FROM errors e JOIN (SELECT kpi, variation, min(mae) AS least FROM errors GROUP BY kpi, variation) m
    ON m.kpi = e.kpi AND m.variation = e.variation
  WHERE e.mae <= m.least * (1 + 1e-9) + 1e-9
)
SELECT kpi, variation, CAST(min(cand) AS INTEGER) AS seasonality, arg_min(mae, cand) AS mae,
  arg_min(n_checks, cand) AS n_checks
FROM near GROUP BY kpi, variation"""

FAILURE_HISTORY = """SELECT CAST(date_started AS DATE) AS dt_day, 'JOB_FAILURES' AS kpi, project_name AS variation,
  CAST(count(*) FILTER (WHERE status IN ('failed', 'timedout', 'failed-with-retry')) AS BIGINT) AS value,
  false AS anomaly, CAST(date_started AS DATE) AS report_day
FROM (SELECT DISTINCT * FROM job_history) GROUP BY project_name, CAST(date_started AS DATE)"""

JOB_FAILURE_ANOMALIES_SQL = detector_ctes(
    FAILURE_HISTORY, "SELECT max(CAST(date_started AS DATE)) AS check_day FROM job_history") + VERDICT_SELECT

JOB_FAILURE_BACKTEST_SQL = detector_ctes(
    FAILURE_HISTORY, "SELECT CAST(unnest(generate_series(min(CAST(date_started AS DATE)), "
    "max(CAST(date_started AS DATE)), INTERVAL 1 DAY)) AS DATE) AS check_day FROM job_history") + """,
counts AS (
  SELECT kpi, variation, any_value(kpi_variation) AS kpi_variation, false AS silenced,
    CAST(count(*) AS BIGINT) AS times, min(check_day) AS first_alert_day
  FROM verdicts WHERE status = 'anomaly' GROUP BY kpi, variation
)
SELECT CAST(row_number() OVER (ORDER BY silenced, times DESC, first_alert_day, kpi, variation) AS INTEGER) AS position,
  kpi, variation, kpi_variation, silenced, times, first_alert_day FROM counts"""

HISTORY_WINDOW_SCAN_SQL = f"""SELECT dt_day, report_day, kpi, variation, kpi || '-' || variation AS kpi_variation, value,
  CASE WHEN dt_day = d.day THEN false ELSE anomaly END AS anomaly
FROM kpi_history, (SELECT {LATEST_REPORT_DAY} AS day) d
WHERE report_day BETWEEN d.day - 28 AND d.day"""

HISTORY_WINDOW_EXPORT_SQL = f"""SELECT dt_day, report_day, kpi, kpi_variation, variation, value, anomaly
FROM ({HISTORY_WINDOW_SCAN_SQL})"""

SERIES_DIRECTORY_SQL = """SELECT kpi, variation, kpi || '-' || variation AS kpi_variation,
  min(report_day) AS first_day, max(report_day) AS last_day,
  CAST(count(DISTINCT report_day) AS BIGINT) AS n_days,
  CAST(count(DISTINCT CASE WHEN anomaly THEN report_day END) AS BIGINT) AS n_flagged
FROM kpi_history GROUP BY kpi, variation"""

STALE_SERIES_REPORT_SQL = f"""WITH d AS (SELECT {LATEST_REPORT_DAY} AS day),
w AS (SELECT h.* FROM kpi_history h, d WHERE h.report_day BETWEEN d.day - 28 AND d.day),
last AS (SELECT kpi, variation, max(report_day) AS last_day FROM w GROUP BY kpi, variation)
SELECT l.kpi, l.variation, l.last_day, CAST(d.day - l.last_day AS INTEGER) AS days_silent,
  max(w.value) AS last_value
FROM last l, d, w
WHERE w.kpi = l.kpi AND w.variation = l.variation AND w.report_day = l.last_day AND l.last_day < d.day
GROUP BY l.kpi, l.variation, l.last_day, d.day"""

KPI_HISTORY_VALIDATION_SQL = """WITH exact AS (
  SELECT report_day, kpi, variation, dt_day, value, anomaly, insert_time, count(*) AS n
  FROM kpi_history GROUP BY ALL
), per_key AS (
  SELECT report_day, kpi, variation,
    sum(CASE WHEN n >= 2 THEN n END) AS repeated_row,
    CASE WHEN count(DISTINCT (dt_day, value, anomaly)) > 1 THEN sum(n) END AS conflict,
    sum(CASE WHEN value < 0 THEN n END) AS negative_value,
    sum(CASE WHEN dt_day <> report_day THEN n END) AS day_mismatch,
    sum(CASE WHEN insert_time IS NULL THEN n END) AS missing_insert_time
  FROM exact GROUP BY report_day, kpi, variation
)
SELECT report_day, kpi, variation, problem, CAST(n_rows AS BIGINT) AS n_rows FROM (
  UNPIVOT per_key ON repeated_row, conflict, negative_value, day_mismatch, missing_insert_time
  INTO NAME problem VALUE n_rows
) WHERE n_rows > 0"""

MISSING_REPORT_DAYS_SQL = """WITH present AS (SELECT DISTINCT kpi, report_day FROM kpi_history),
spans AS (SELECT kpi, min(report_day) AS lo, max(report_day) AS hi FROM present GROUP BY kpi),
expected AS (
  SELECT kpi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_day FROM spans
)
SELECT e.kpi, e.report_day FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.kpi = e.kpi AND p.report_day = e.report_day)"""

CALENDAR_COLUMNS_SQL = """SELECT report_day, strftime(report_day, '%Y') AS year, strftime(report_day, '%m') AS month,
  strftime(report_day, '%d') AS day, lpad(CAST(year(report_day) - 1 AS VARCHAR), 4, '0') AS last_year,
  strftime(report_day, '%Y-%m-%d') AS shifted,
  strftime(make_date(year(report_day) - 1, 1, 1), '%Y-%m-%d') AS last_year_start
FROM (SELECT DISTINCT report_day FROM kpi_history)"""

_JOB_RUN_COLUMNS = """project_name, status, title AS job_name, date_started AS date_init, date_ended AS date_end,
  summary, execution.id AS id_execution, execution.permalink AS permalink,
  (epoch_us(date_ended) - epoch_us(date_started)) / 1e6 AS time_execution"""

LOAD_JOB_RUNS_SQL = f"SELECT {_JOB_RUN_COLUMNS} FROM (SELECT DISTINCT * FROM job_history)"
STREAMING_JOB_RUNS_SQL = LOAD_JOB_RUNS_SQL

JOB_RUNS_LATEST_SQL = f"""SELECT {_JOB_RUN_COLUMNS} FROM (SELECT DISTINCT * FROM job_history)
QUALIFY row_number() OVER (PARTITION BY project_name ORDER BY date_started DESC, execution.id DESC) <= 10000"""

JOB_RUN_STATS_SQL = """SELECT project_name, title AS job_name, CAST(date_started AS DATE) AS run_day,
  CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status NOT IN ('succeeded', 'running')) AS BIGINT) AS failed,
  CAST(count(date_ended) AS BIGINT) AS finished,
  sum((epoch_us(date_ended) - epoch_us(date_started)) / 1e6) AS total_seconds,
  max((epoch_us(date_ended) - epoch_us(date_started)) / 1e6) AS max_seconds
FROM (SELECT DISTINCT * FROM job_history) GROUP BY 1, 2, 3"""


def _text(c: str) -> str:
    return f"replace({c}, chr(10), '\\n')"


JOB_RUNS_TEXT_EXPORT_SQL = f"""SELECT concat_ws(chr(9),
  coalesce({_text('project_name')}, '\\N'), coalesce({_text('status')}, '\\N'), coalesce({_text('job_name')}, '\\N'),
  coalesce(strftime(date_init, '%Y-%m-%d %H:%M:%S.%g'), '\\N'), coalesce(strftime(date_end, '%Y-%m-%d %H:%M:%S.%g'), '\\N'),
  coalesce({_text('summary')}, '\\N'), coalesce(CAST(id_execution AS VARCHAR), '\\N'),
  coalesce({_text('permalink')}, '\\N'), coalesce(printf('%.3f', time_execution), '\\N')) AS line
FROM ({LOAD_JOB_RUNS_SQL})"""

CONF = r"(?s)^conf:common\."
CATEGORY_LOOKUP_SQL = f"""SELECT regexp_extract(line, '{CONF}category\\.([0-9]*)\\.name=(.*)$', 1) AS code,
  arg_max(regexp_extract(line, '{CONF}category\\.([0-9]*)\\.name=(.*)$', 2), line_no) AS label
FROM config_lines WHERE regexp_matches(line, '{CONF}category\\.([0-9]*)\\.name=(.*)$') GROUP BY 1"""

CITY_LOOKUP_SQL = f"""SELECT regexp_extract(line, '{CONF}region\\.([0-9]*)\\.cities\\.([0-9]*)=(.*)$', 1) AS region,
  regexp_extract(line, '{CONF}region\\.([0-9]*)\\.cities\\.([0-9]*)=(.*)$', 2) AS code,
  arg_max(regexp_extract(line, '{CONF}region\\.([0-9]*)\\.cities\\.([0-9]*)=(.*)$', 3), line_no) AS label
FROM config_lines WHERE regexp_matches(line, '{CONF}region\\.([0-9]*)\\.cities\\.([0-9]*)=(.*)$') GROUP BY 1, 2"""

_ONE_LEVEL = {
    "category": "category\\.([0-9]*)\\.name=(.*)$",
    "region": "region\\.([0-9]*)\\.name=(.*)$",
    "carmodel": "carmodel\\.[0-9]*\\.([0-9]*)=(.*)$",
    "bikemodel": "bikemodel\\.[0-9]*\\.([0-9]*)=(.*)$",
    "type": "type\\.list\\.([a-z])=(.*)$",
    "town": "town\\.[0-9]*\\.[0-9]*\\.([0-9]*)=(.*)$",
}
_TWO_LEVEL = {
    "city": "region\\.([0-9]*)\\.cities\\.([0-9]*)=(.*)$",
    "servicename": "servicename\\.([0-9]*)\\.([0-9]*)=(.*)$",
    "townzone": "townzone\\.([0-9]*)\\.([0-9]*)=(.*)$",
    "zone": "zone\\.([0-9]*)\\.([0-9]*)=(.*)$",
}
_GENERIC = "([^.]*)\\.([^.]*)=(.*)$"
_parts = [f"""SELECT regexp_extract(line, '{CONF}{_GENERIC}', 1) AS domain, NULL::VARCHAR AS parent,
  regexp_extract(line, '{CONF}{_GENERIC}', 2) AS code, regexp_extract(line, '{CONF}{_GENERIC}', 3) AS label, line_no
FROM config_lines WHERE regexp_matches(line, '{CONF}{_GENERIC}')
  AND regexp_extract(line, '{CONF}{_GENERIC}', 1) NOT IN ({_quoted(list(_ONE_LEVEL))})"""]
_parts += [f"""SELECT '{d}', NULL::VARCHAR, regexp_extract(line, '{CONF}{p}', 1), regexp_extract(line, '{CONF}{p}', 2),
  line_no FROM config_lines WHERE regexp_matches(line, '{CONF}{p}')""" for d, p in _ONE_LEVEL.items()]
_parts += [f"""SELECT '{d}', regexp_extract(line, '{CONF}{p}', 1), regexp_extract(line, '{CONF}{p}', 2),
  regexp_extract(line, '{CONF}{p}', 3), line_no FROM config_lines WHERE regexp_matches(line, '{CONF}{p}')"""
           for d, p in _TWO_LEVEL.items()]
LOOKUP_CATALOG_SQL = ("SELECT domain, parent, code, arg_max(label, line_no) AS label FROM (\n"
                      + "\nUNION ALL\n".join(_parts) + "\n) GROUP BY domain, parent, code")

_NAMES = list(KPI_SQL)

RECOMPUTE_RANGE = "(SELECT min(report_day) AS lo, max(report_day) AS hi FROM kpi_history)"
KPI_RECOMPUTE_DRIFT_SQL = f"""WITH r AS ({RECOMPUTE_RANGE}),
fresh AS (
  SELECT DISTINCT dt_day AS report_day, kpi, variation, value AS recomputed_value
  FROM ({_all_kpis(_NAMES)}), r WHERE dt_day BETWEEN r.lo AND r.hi
),
stored AS (
  SELECT DISTINCT report_day, kpi, variation, value AS stored_value FROM kpi_history, r
  WHERE report_day BETWEEN r.lo AND r.hi AND kpi IN ({_quoted(_NAMES)})
)
SELECT coalesce(s.report_day, f.report_day) AS report_day, coalesce(s.kpi, f.kpi) AS kpi,
  CASE WHEN s.kpi IS NOT NULL THEN s.variation ELSE f.variation END AS variation,
  CASE WHEN s.kpi IS NULL THEN 'missing_stored' WHEN f.kpi IS NULL THEN 'missing_recomputed' ELSE 'different' END
    AS status,
  s.stored_value, f.recomputed_value
FROM stored s FULL OUTER JOIN fresh f
  ON s.report_day = f.report_day AND s.kpi = f.kpi AND s.variation IS NOT DISTINCT FROM f.variation
WHERE s.kpi IS NULL OR f.kpi IS NULL OR s.stored_value IS DISTINCT FROM f.recomputed_value"""


def _populated_rows(first: str, last: str) -> str:
    return f"""SELECT dt_day, kpi, variation, value, false AS anomaly, dt_day AS report_day
FROM ({_all_kpis(_NAMES)}) WHERE dt_day BETWEEN {first} AND {last} AND variation IS NOT NULL AND value IS NOT NULL"""


POPULATE_KPI_DAY_SQL = _populated_rows(LATEST_REPORT_DAY, LATEST_REPORT_DAY)
BACKFILL_KPI_PERIOD_SQL = _populated_rows(f"{LATEST_REPORT_DAY} - 2", LATEST_REPORT_DAY)

_DAILY_HISTORY = f"""SELECT dt_day, kpi, variation, value, anomaly, report_day FROM kpi_history
WHERE NOT (report_day = {LATEST_REPORT_DAY} AND kpi IN ({_quoted(_NAMES)}))
UNION ALL
{_populated_rows(LATEST_REPORT_DAY, LATEST_REPORT_DAY)}"""
DAILY_MONITOR_RUN_SQL = detector_ctes(_DAILY_HISTORY, f"SELECT {LATEST_REPORT_DAY} AS check_day") + VERDICT_SELECT

HISTORY_APPEND_SQL = f"""SELECT dt_day, 'NAA' AS kpi, variation, value, false AS anomaly, {LATEST_REPORT_DAY} AS report_day
FROM ({KPI_SQL['NAA']})"""

VERDICT_HISTORY_WRITE_SQL = BACKTEST_VERDICTS_SQL

STREAMING_EVENT_KPIS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS kpi, dt_day, variation, CAST(sum(value) AS BIGINT) AS value FROM ({KPI_SQL[n]}) "
    "GROUP BY dt_day, variation" for n in EVENT_FAMILIES)

SQL_KPI_SOURCE_SQL = f"SELECT * FROM ({KPI_SQL['NAA']}) WHERE dt_day = {LATEST_REPORT_DAY}"

JDBC_QUERY_SOURCE_SQL = "SELECT kpi, tolerance, seasonality, history_length FROM kpi_params"

LISTING_REACH_SQL = f"""WITH listed AS (
  SELECT DISTINCT CAST(bl.list_time AS DATE) AS day, {PLATFORM_CASE.format(c='ad.platform_id_fk')} AS platform, ad.ad_id_pk,
    ad.seller_id_fk
  FROM bulk_listings bl JOIN ads ad ON TRY_CAST(trim(bl.ad_id_nk) AS BIGINT) = ad.ad_id_nk
  WHERE ad.platform_id_fk IN (1, 2, 7, 8) AND bl.list_time IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(list_time)::DATE, max(list_time)::DATE, INTERVAL 1 DAY)) AS DATE) AS report_day FROM bulk_listings
), both_ways AS (SELECT * FROM listed UNION ALL SELECT day, NULL, ad_id_pk, seller_id_fk FROM listed)
SELECT report_day, platform, """ + ", ".join(
    f"CAST(count(DISTINCT {c}) FILTER (WHERE day > report_day - {n}) AS BIGINT) AS {name}_{n}"
    for name, c in (("ads", "ad_id_pk"), ("sellers", "seller_id_fk")) for n in (1, 7, 28)) + """
FROM days JOIN both_ways ON day BETWEEN report_day - 27 AND report_day GROUP BY report_day, platform"""

MISSING_DAY_CAUSES_SQL = f"""WITH missing AS ({MISSING_REPORT_DAYS_SQL}),
due AS (SELECT kpi, report_day, CAST(report_day + 1 AS TIMESTAMP) + INTERVAL '10 hours 30 minutes' AS due FROM missing),
last_runs AS (
  SELECT d.kpi, d.report_day, d.due, j.*, rank() OVER (PARTITION BY d.kpi, d.report_day, j.project_name, j.title ORDER BY date_started DESC) AS r
  FROM due d JOIN job_history j ON j.date_started BETWEEN d.due - INTERVAL 24 HOURS AND d.due
), causes AS (
  SELECT kpi, report_day, project_name, title, max(date_started) AS last_start,
    bool_or(status NOT IN ('succeeded', 'running')) AS failed, bool_or(date_ended IS NULL OR date_ended > due) AS unfinished
  FROM last_runs WHERE r = 1 GROUP BY kpi, report_day, project_name, title
)
SELECT m.kpi, m.report_day, c.project_name, c.title AS job_name, c.last_start,
  CASE WHEN failed THEN 'failed' WHEN unfinished THEN 'unfinished' END AS problem
FROM missing m LEFT JOIN causes c ON c.kpi = m.kpi AND c.report_day = m.report_day AND (failed OR unfinished)"""

_DAILY_VERDICTS = """WITH days AS (
  SELECT check_day, kpi, variation, bool_or(is_anomaly) AS alert FROM stored_verdicts GROUP BY check_day, kpi, variation
)"""
ALERT_INCIDENTS_SQL = _DAILY_VERDICTS + """, incidents AS (
  SELECT a.kpi, a.variation, min(a.check_day) AS first_day, max(a.check_day) AS last_day, count(*) AS n_alerts
  FROM days a WHERE a.alert
  GROUP BY a.kpi, a.variation, (SELECT count(*) FROM days c WHERE c.kpi = a.kpi AND c.variation = a.variation
                                AND NOT c.alert AND c.check_day < a.check_day)
)
SELECT i.*, NOT EXISTS (SELECT 1 FROM days d WHERE d.kpi = i.kpi AND d.variation = i.variation AND d.check_day > i.last_day) AS ongoing,
  (SELECT count(*) FROM incidents o WHERE i.first_day BETWEEN o.first_day AND o.last_day) AS n_series
FROM incidents i"""

ALERT_QUALITY_SQL = detector_ctes("SELECT * FROM kpi_history", ALL_REPORT_DAYS) + """, compared AS (
  SELECT v.kpi, v.status = 'anomaly' AS is_anomaly, EXISTS (SELECT 1 FROM kpi_history h WHERE h.kpi = v.kpi AND h.variation = v.variation
    AND h.report_day = v.check_day AND h.anomaly) AS marked
  FROM verdicts v WHERE status IN ('ok', 'anomaly') AND target_day = check_day
), sums AS (
  SELECT kpi, count(*) AS n_checks, count(*) FILTER (WHERE marked AND is_anomaly) AS hits,
    count(*) FILTER (WHERE marked AND NOT is_anomaly) AS missed, count(*) FILTER (WHERE NOT marked AND is_anomaly) AS false_alerts
  FROM compared GROUP BY kpi
)
SELECT *, hits / nullif(hits + false_alerts, 0) AS precision, hits / nullif(hits + missed, 0) AS recall FROM sums"""

STREAMING_EVENT_VERDICTS_SQL = detector_ctes(
    f"SELECT kpi, variation, dt_day AS report_day, dt_day, value, false AS anomaly FROM ({STREAMING_EVENT_KPIS_SQL}) "
    "WHERE variation IS NOT NULL AND value IS NOT NULL",
    "SELECT CAST(unnest(generate_series(min(event_date)::DATE, max(event_date)::DATE, INTERVAL 1 DAY)) AS DATE) AS check_day FROM event_counts",
) + " SELECT check_day, kpi, variation, target_day, actual, expected, status, status = 'anomaly' AS is_anomaly FROM verdicts"

# Query name -> reference SQL.
REFERENCE_SQL = {
    "alert_incidents": ALERT_INCIDENTS_SQL,
    "alert_quality": ALERT_QUALITY_SQL,
    "listing_reach": LISTING_REACH_SQL,
    "missing_day_causes": MISSING_DAY_CAUSES_SQL,
    **{f"kpi_{n.lower()}": sql for n, sql in KPI_SQL.items()},
    "ads_class_counts": ADS_CLASS_COUNTS_SQL,
    "bulk_listed_ads": BULK_LISTED_ADS_SQL,
    "detect_anomalies": DETECT_ANOMALIES_SQL,
    "backtest_verdicts": BACKTEST_VERDICTS_SQL,
    "alert_backtest": ALERT_BACKTEST_SQL,
    "seasonal_forecast": SEASONAL_FORECAST_SQL,
    "anomaly_report_series": ANOMALY_REPORT_SERIES_SQL,
    "alert_digest": ALERT_DIGEST_SQL,
    "ok_digest": OK_DIGEST_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "tolerance_calibration": TOLERANCE_CALIBRATION_SQL,
    "seasonality_selection": SEASONALITY_SELECTION_SQL,
    "job_failure_anomalies": JOB_FAILURE_ANOMALIES_SQL,
    "job_failure_backtest": JOB_FAILURE_BACKTEST_SQL,
    "history_window_scan": HISTORY_WINDOW_SCAN_SQL,
    "history_window_export": HISTORY_WINDOW_EXPORT_SQL,
    "series_directory": SERIES_DIRECTORY_SQL,
    "stale_series_report": STALE_SERIES_REPORT_SQL,
    "kpi_history_validation": KPI_HISTORY_VALIDATION_SQL,
    "calendar_columns": CALENDAR_COLUMNS_SQL,
    "missing_report_days": MISSING_REPORT_DAYS_SQL,
    "streaming_job_runs": STREAMING_JOB_RUNS_SQL,
    "job_runs_latest": JOB_RUNS_LATEST_SQL,
    "job_run_stats": JOB_RUN_STATS_SQL,
    "category_lookup": CATEGORY_LOOKUP_SQL,
    "city_lookup": CITY_LOOKUP_SQL,
    "lookup_catalog": LOOKUP_CATALOG_SQL,
    "kpi_recompute_drift": KPI_RECOMPUTE_DRIFT_SQL,
    "daily_monitor_run": DAILY_MONITOR_RUN_SQL,
    "verdict_history_write": VERDICT_HISTORY_WRITE_SQL,
}
