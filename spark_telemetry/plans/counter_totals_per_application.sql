-- Counter totals summed per application and stripped name.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
firsts AS (SELECT source, min(name COLLATE "binary") AS first_name FROM clean GROUP BY source),
ids AS (
  SELECT source, CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
    THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+\.([0-9]+|driver)\.)', 1) END AS remove
  FROM firsts),
totals AS (SELECT source, name, coalesce(sum(amount), 0) AS count FROM clean
           WHERE kind = 'counter' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00' GROUP BY ALL)
SELECT p.app_key, CASE WHEN i.remove IS NULL THEN t.name ELSE replace(t.name, i.remove, '') END AS stripped,
       sum(t.count)::BIGINT AS total, count(DISTINCT t.source) AS n_sources
FROM totals t JOIN processes p USING (source) JOIN ids i USING (source)
WHERE p.app_key IS NOT NULL GROUP BY ALL
