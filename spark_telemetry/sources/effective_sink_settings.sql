-- Latest value of each known option per application, defaults, and the checks the sink applies.
WITH latest AS (
  SELECT app_key, option, arg_max(value, (updated_ts, setting_id)) AS value
  FROM sink_settings WHERE option IN ('host', 'port', 'period', 'unit', 'prefix', 'tags')
  GROUP BY app_key, option),
apps AS (SELECT DISTINCT app_key FROM sink_settings),
raw AS (
  SELECT a.app_key,
    coalesce((SELECT value FROM latest l WHERE l.app_key = a.app_key AND option = 'host'), '127.0.0.1') AS host,
    coalesce((SELECT value FROM latest l WHERE l.app_key = a.app_key AND option = 'port'), '1988') AS port_t,
    coalesce((SELECT value FROM latest l WHERE l.app_key = a.app_key AND option = 'period'), '60') AS period_t,
    upper(coalesce((SELECT value FROM latest l WHERE l.app_key = a.app_key AND option = 'unit'), 'SECONDS')) AS unit,
    coalesce((SELECT value FROM latest l WHERE l.app_key = a.app_key AND option = 'prefix'), '') AS prefix,
    coalesce((SELECT value FROM latest l WHERE l.app_key = a.app_key AND option = 'tags'), '') AS tags
  FROM apps a),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(port_t, '[+-]?[0-9]+')
          AND TRY_CAST(port_t AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(port_t AS INTEGER) END AS port,
    CASE WHEN regexp_full_match(period_t, '[+-]?[0-9]+')
          AND TRY_CAST(period_t AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(period_t AS INTEGER) END AS period,
    unit IN ('NANOSECONDS', 'MICROSECONDS', 'MILLISECONDS', 'SECONDS', 'MINUTES', 'HOURS', 'DAYS') AS unit_ok
  FROM raw),
secs AS (
  SELECT *, CASE WHEN unit_ok AND period IS NOT NULL THEN CAST(CASE unit
      WHEN 'NANOSECONDS' THEN trunc(period / 1e9) WHEN 'MICROSECONDS' THEN trunc(period / 1e6)
      WHEN 'MILLISECONDS' THEN trunc(period / 1e3) WHEN 'SECONDS' THEN period
      WHEN 'MINUTES' THEN period * 60 WHEN 'HOURS' THEN period * 3600 ELSE period * 86400 END AS BIGINT) END AS period_seconds
  FROM parsed)
SELECT app_key, host, port, period, unit, period_seconds, prefix, tags,
  (port IS NOT NULL AND period IS NOT NULL AND unit_ok AND period_seconds >= 1) AS valid,
  CASE WHEN port IS NULL THEN 'bad_port' WHEN period IS NULL THEN 'bad_period'
       WHEN NOT unit_ok THEN 'bad_unit' WHEN period_seconds < 1 THEN 'period_below_one_second' END AS error
FROM secs
