-- Rejected observation rows (one per obs_id) per source and first failing check.
WITH once AS (SELECT DISTINCT ON (obs_id) * FROM observations),
r AS (
  SELECT source, CASE WHEN source IS NULL THEN 'null_source' WHEN name IS NULL THEN 'null_name'
    WHEN NOT regexp_matches(name, '[^ ]') THEN 'blank_name'
    WHEN kind IS NULL OR kind NOT IN ('gauge', 'counter', 'histogram', 'meter', 'timer') THEN 'bad_kind'
    WHEN ts IS NULL THEN 'null_ts' WHEN seq IS NULL THEN 'null_seq' END AS reason
  FROM once)
SELECT source, reason, count(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY source, reason
