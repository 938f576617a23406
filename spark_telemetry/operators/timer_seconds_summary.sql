-- Each timer's count, mean and moving rates per second and the distribution of its
-- latest 1028 durations (interpolated in nanoseconds) in seconds, at the end of the day.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
rows AS (SELECT *, floor(epoch_us(ts) / 5000000)::BIGINT AS b FROM clean
         WHERE kind = 'timer' AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00'),
series AS (SELECT source, name, count(amount) AS count, min(b) AS s FROM rows GROUP BY ALL),
buckets AS (SELECT source, name, b, count(amount) AS n FROM rows GROUP BY ALL),
t AS (SELECT floor(epoch_us(TIMESTAMPTZ '2026-11-03 00:00:00+00') / 5000000)::BIGINT AS r),
w AS (SELECT * FROM (VALUES (1), (5), (15)) v(m)),
terms AS (
  SELECT bk.source, bk.name, w.m, (t.r - se.s) AS k, bk.b - se.s AS j, bk.n, exp(-5.0 / (60 * w.m)) AS d
  FROM buckets bk JOIN series se USING (source, name), t, w),
rates AS (
  SELECT source, name, m,
    sum(CASE WHEN k = 0 OR j >= k THEN 0 WHEN j = 0 THEN pow(d, k - 1) * n / 5.0
             ELSE (1 - d) * pow(d, k - 1 - j) * n / 5.0 END) AS rate
  FROM terms GROUP BY ALL),
ranked AS (
  SELECT source, name, amount::DOUBLE AS x,
         row_number() OVER (PARTITION BY source, name ORDER BY ts DESC, seq DESC, obs_id DESC) AS rn
  FROM rows WHERE amount IS NOT NULL),
sample AS (
  SELECT source, name, list_sort(list(x)) AS xs, count(*) AS n, max(x) AS mx, min(x) AS mn, avg(x) AS mean,
         coalesce(stddev_samp(x), 0) AS sd
  FROM ranked WHERE rn <= 1028 GROUP BY ALL),
q AS (
  SELECT s.*, p.qn, p.q * (n + 1) AS pos FROM sample s,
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
  FROM qv GROUP BY ALL),
rw AS (SELECT source, name, max(rate) FILTER (m = 1) AS m1, max(rate) FILTER (m = 5) AS m5,
              max(rate) FILTER (m = 15) AS m15 FROM rates GROUP BY ALL)
SELECT se.source, se.name, se.count,
  CASE WHEN se.count = 0 THEN 0 ELSE se.count / (epoch_us(TIMESTAMPTZ '2026-11-03 00:00:00+00') / 1e6 - se.s * 5) END AS mean_rate,
  rw.m1, rw.m5, rw.m15,
  coalesce(sa.mx, 0) / 1e9 AS max, coalesce(sa.mn, 0) / 1e9 AS min, coalesce(sa.mean, 0) / 1e9 AS mean,
  CASE WHEN sa.n IS NULL OR sa.n <= 1 THEN 0 ELSE sa.sd / 1e9 END AS stddev,
  coalesce(wd.median, 0) / 1e9 AS median, coalesce(wd.p75, 0) / 1e9 AS p75, coalesce(wd.p95, 0) / 1e9 AS p95,
  coalesce(wd.p98, 0) / 1e9 AS p98, coalesce(wd.p99, 0) / 1e9 AS p99, coalesce(wd.p999, 0) / 1e9 AS p999
FROM series se JOIN rw USING (source, name) LEFT JOIN sample sa USING (source, name)
LEFT JOIN wide wd USING (source, name)
