-- Clean observations: one row per obs_id of a valid row, columns unchanged.
SELECT DISTINCT ON (obs_id) obs_id, source, name, kind, ts, seq, amount, gauge_json, received_ts
FROM observations
WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
  AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer')
  AND ts IS NOT NULL AND seq IS NOT NULL
