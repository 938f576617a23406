-- Sum of signed counter deltas before the end of the day.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL)
SELECT source, name, coalesce(sum(amount), 0)::BIGINT AS count
FROM clean WHERE kind = 'counter' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00'
GROUP BY source, name
