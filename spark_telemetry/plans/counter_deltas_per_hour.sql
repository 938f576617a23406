-- Net change of every counter per UTC hour.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL)
SELECT source, name, make_timestamptz(floor(epoch_us(ts) / 3600000000)::BIGINT * 3600000000) AS hour,
  coalesce(sum(amount), 0)::BIGINT AS delta, count(*) AS n_updates
FROM clean WHERE kind = 'counter' GROUP BY ALL
