-- Per source: clean rows, rows over ten minutes late and the largest lag in seconds.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL)
SELECT source, count(*) AS n_rows,
  count(*) FILTER (epoch_us(received_ts) - epoch_us(ts) > 600000000) AS n_late,
  max((epoch_us(received_ts) - epoch_us(ts)) / 1e6) AS max_lag_seconds
FROM clean GROUP BY source
