-- One point per counter with its lifetime total, tagged idc=lg and typed GAUGE.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
firsts AS (SELECT source, min(name COLLATE "binary") AS first_name FROM clean GROUP BY source),
ids AS (
  SELECT source, CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
    THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+\.([0-9]+|driver)\.)', 1) END AS remove
  FROM firsts),
totals AS (SELECT source, name, coalesce(sum(amount), 0)::BIGINT AS count FROM clean
           WHERE kind = 'counter' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00' GROUP BY ALL),
named AS (SELECT t.*, CASE WHEN i.remove IS NULL THEN t.name ELSE replace(t.name, i.remove, '') END AS stripped
          FROM totals t JOIN ids i USING (source))
SELECT source, split_part(concat_ws('.', nullif(stripped, ''), 'value'), '.', 1) AS endpoint,
  concat_ws('.', nullif(stripped, ''), 'count') AS metric, 1793664000::BIGINT AS timestamp, 60 AS step,
  count::DOUBLE AS value, count::VARCHAR AS value_json, 'GAUGE' AS counterType, 'idc=lg' AS tags
FROM named
