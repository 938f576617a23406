-- The twenty series with the most updates and their share of all clean rows.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
inv AS (SELECT source, name, kind, count(*) AS n_updates FROM clean GROUP BY ALL),
total AS (SELECT count(*) AS t FROM clean)
SELECT CAST(row_number() OVER (ORDER BY n_updates DESC, source COLLATE "binary", name COLLATE "binary",
       kind COLLATE "binary") AS INTEGER) AS rank, source, name, kind, n_updates, n_updates / t AS share
FROM inv, total
ORDER BY rank LIMIT 20
