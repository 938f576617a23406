-- Running processes with no clean row in the fifteen minutes before 18:00.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
per AS (SELECT source, max(ts) AS last_ts,
               max((ts >= TIMESTAMPTZ '2026-11-02 17:45:00+00')::INT) AS recent
        FROM clean WHERE ts < TIMESTAMPTZ '2026-11-02 18:00:00+00' GROUP BY source)
SELECT p.source, p.app_key, p.role, per.last_ts
FROM processes p LEFT JOIN per USING (source)
WHERE p.started_ts < TIMESTAMPTZ '2026-11-02 17:45:00+00'
  AND (p.stopped_ts IS NULL OR p.stopped_ts >= TIMESTAMPTZ '2026-11-02 18:00:00+00')
  AND coalesce(per.recent, 0) = 0
