-- First name of every process in binary order and the ids it yields.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
firsts AS (SELECT source, min(name COLLATE "binary") AS first_name FROM clean GROUP BY source)
SELECT source, first_name,
  CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
       THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\.', 1) END AS app_id,
  CASE WHEN regexp_full_match(first_name, '(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+', 's')
       THEN regexp_extract(first_name, '^(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\.', 2) END AS executor_id
FROM firsts
