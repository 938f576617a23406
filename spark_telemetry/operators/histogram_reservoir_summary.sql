-- Lifetime count and distribution of the latest 1028 samples of each histogram.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
rows AS (SELECT * FROM clean WHERE kind = 'histogram' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00'),
ranked AS (
  SELECT source, name, amount,
         row_number() OVER (PARTITION BY source, name ORDER BY ts DESC, seq DESC, obs_id DESC) AS rn
  FROM rows WHERE amount IS NOT NULL),
sample AS (
  SELECT source, name, list_sort(list(amount::DOUBLE)) AS xs, count(*) AS n, max(amount)::DOUBLE AS mx,
         min(amount)::DOUBLE AS mn, avg(amount::DOUBLE) AS mean, coalesce(stddev_samp(amount::DOUBLE), 0) AS sd
  FROM ranked WHERE rn <= 1028 GROUP BY source, name),
counts AS (SELECT source, name, count(amount) AS count FROM rows GROUP BY source, name),
q AS (
  SELECT s.*, p.qn, p.q, p.q * (n + 1) AS pos FROM sample s,
    (VALUES ('median', 0.5::DOUBLE), ('p75', 0.75::DOUBLE), ('p95', 0.95::DOUBLE), ('p98', 0.98::DOUBLE), ('p99', 0.99::DOUBLE), ('p999', 0.999::DOUBLE)) p(qn, q)),
qv AS (
  SELECT source, name, qn,
    CASE WHEN pos < 1 THEN xs[1] WHEN pos >= n THEN xs[n]
         ELSE xs[floor(pos)::INT] + (pos - floor(pos)) * (xs[floor(pos)::INT + 1] - xs[floor(pos)::INT]) END AS v
  FROM q),
wide AS (
  SELECT source, name, max(v) FILTER (qn = 'median') AS median, max(v) FILTER (qn = 'p75') AS p75,
    max(v) FILTER (qn = 'p95') AS p95, max(v) FILTER (qn = 'p98') AS p98,
    max(v) FILTER (qn = 'p99') AS p99, max(v) FILTER (qn = 'p999') AS p999
  FROM qv GROUP BY source, name)
SELECT c.source, c.name, c.count, coalesce(s.mx, 0) AS max, coalesce(s.mn, 0) AS min, coalesce(s.mean, 0) AS mean,
  CASE WHEN s.n IS NULL OR s.n <= 1 THEN 0 ELSE s.sd END AS stddev,
  coalesce(w.median, 0) AS median, coalesce(w.p75, 0) AS p75, coalesce(w.p95, 0) AS p95,
  coalesce(w.p98, 0) AS p98, coalesce(w.p99, 0) AS p99, coalesce(w.p999, 0) AS p999
FROM counts c LEFT JOIN sample s USING (source, name) LEFT JOIN wide w USING (source, name)
