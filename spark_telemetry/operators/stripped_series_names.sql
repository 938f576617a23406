-- Every series with its process identity text removed from the name.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
firsts AS (SELECT source, min(name COLLATE "binary") AS first_name FROM clean GROUP BY source),
ids AS (
  SELECT source, CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
    THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+\.([0-9]+|driver)\.)', 1) END AS remove
  FROM firsts),
series AS (SELECT DISTINCT source, name, kind FROM clean)
SELECT s.source, s.name, s.kind, i.remove,
       CASE WHEN i.remove IS NULL THEN s.name ELSE replace(s.name, i.remove, '') END AS stripped
FROM series s JOIN ids i USING (source)
