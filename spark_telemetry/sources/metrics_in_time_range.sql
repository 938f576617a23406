-- Counter, meter and timer updates with 06:00 <= ts < 12:00.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL)
SELECT obs_id, source, name, kind, ts, seq, amount FROM clean
WHERE kind IN ('counter', 'meter', 'timer')
  AND ts >= TIMESTAMPTZ '2026-11-02 06:00:00+00' AND ts < TIMESTAMPTZ '2026-11-02 12:00:00+00'
