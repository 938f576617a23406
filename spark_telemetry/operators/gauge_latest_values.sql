-- Latest gauge_json of every gauge by (ts, seq, obs_id) before the end of the day, SQL null included.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
ranked AS (
  SELECT source, name, gauge_json, ts,
         row_number() OVER (PARTITION BY source, name ORDER BY ts DESC, seq DESC, obs_id DESC) AS rn
  FROM clean WHERE kind = 'gauge' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00')
SELECT source, name, gauge_json, ts AS last_ts FROM ranked WHERE rn = 1
