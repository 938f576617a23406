-- Series of running processes without an update in the fifteen minutes before 18:00.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
last AS (SELECT source, name, kind, max(ts) AS last_ts FROM clean
         WHERE ts < TIMESTAMPTZ '2026-11-02 18:00:00+00' GROUP BY ALL)
SELECT l.source, l.name, l.kind, l.last_ts,
  floor((epoch_us(TIMESTAMPTZ '2026-11-02 18:00:00+00') - epoch_us(l.last_ts)) / 1000000)::BIGINT AS silent_seconds
FROM last l JOIN processes p USING (source)
WHERE l.last_ts < TIMESTAMPTZ '2026-11-02 17:45:00+00'
  AND p.started_ts < TIMESTAMPTZ '2026-11-02 18:00:00+00'
  AND (p.stopped_ts IS NULL OR p.stopped_ts >= TIMESTAMPTZ '2026-11-02 18:00:00+00')
