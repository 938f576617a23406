-- Every series with span, updates, registrations and late arrivals.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL)
SELECT source, name, kind, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_updates,
  count(*) FILTER (CASE WHEN kind = 'gauge' THEN gauge_json IS NULL ELSE amount IS NULL END) AS n_null_amount,
  count(*) FILTER (epoch_us(received_ts) - epoch_us(ts) > 600000000) AS n_late
FROM clean GROUP BY source, name, kind
