-- Processes whose name-derived ids differ from the cluster manager's.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
firsts AS (SELECT source, min(name COLLATE "binary") AS first_name FROM clean GROUP BY source),
ids AS (
  SELECT source,
    CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
         THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\.', 1) END AS derived_app_id,
    CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
         THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\.', 2) END AS derived_executor_id
  FROM firsts)
SELECT p.source, p.app_key, p.executor_id, i.derived_app_id, i.derived_executor_id
FROM ids i JOIN processes p USING (source)
WHERE p.app_key IS NOT NULL
  AND (i.derived_app_id IS DISTINCT FROM p.app_key OR i.derived_executor_id IS DISTINCT FROM p.executor_id)
