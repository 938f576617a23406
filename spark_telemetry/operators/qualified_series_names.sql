-- Published value or count name of every series under the prefix prod.etl, empty parts left out.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
firsts AS (SELECT source, min(name COLLATE "binary") AS first_name FROM clean GROUP BY source),
ids AS (
  SELECT source, CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
    THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+\.([0-9]+|driver)\.)', 1) END AS remove
  FROM firsts),
series AS (
  SELECT DISTINCT c.source, c.name, c.kind,
         CASE WHEN i.remove IS NULL THEN c.name ELSE replace(c.name, i.remove, '') END AS stripped
  FROM clean c JOIN ids i USING (source))
SELECT source, name, kind,
  concat_ws('.', 'prod.etl', nullif(stripped, ''), CASE WHEN kind = 'gauge' THEN 'value' ELSE 'count' END) AS metric
FROM series
