-- Lifetime marks and mean rate per second of each meter at the end of the day.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
rows AS (SELECT * FROM clean WHERE kind = 'meter' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00'),
agg AS (
  SELECT source, name, coalesce(sum(amount), 0) AS count,
         floor(min(epoch_us(ts)) / 5000000) * 5 AS start_s
  FROM rows GROUP BY source, name)
SELECT source, name, count::BIGINT AS count,
  CASE WHEN count = 0 THEN 0 ELSE count / (epoch_us(TIMESTAMPTZ '2026-11-03 00:00:00+00') / 1e6 - start_s) END AS mean_rate
FROM agg
