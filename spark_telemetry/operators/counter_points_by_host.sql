-- Counter totals as COUNTER points keyed by the host part of the source, point defaults elsewhere.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
totals AS (SELECT source, name, coalesce(sum(amount), 0)::BIGINT AS count FROM clean
           WHERE kind = 'counter' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00' GROUP BY ALL)
SELECT source, split_part(source, ':', 1) AS endpoint, name AS metric, 1793664000::BIGINT AS timestamp, 0 AS step,
  count::DOUBLE AS value, count::VARCHAR AS value_json, 'COUNTER' AS counterType, '' AS tags
FROM totals
