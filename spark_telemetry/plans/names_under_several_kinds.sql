-- Names a process reported under two or more kinds.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL)
SELECT source, name, list_sort(list(DISTINCT kind)) AS kinds, count(*) AS n_updates
FROM clean GROUP BY source, name HAVING count(DISTINCT kind) >= 2
