-- One, five and fifteen minute exponentially weighted rates at the end of the day, per second.
WITH clean AS (
  SELECT DISTINCT ON (obs_id) * FROM observations
  WHERE source IS NOT NULL AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AND ts IS NOT NULL AND seq IS NOT NULL),
rows AS (
  SELECT *, CASE WHEN kind = 'meter' THEN coalesce(amount, 0) ELSE (amount IS NOT NULL)::INT END AS marks,
         floor(epoch_us(ts) / 5000000)::BIGINT AS b
  FROM clean WHERE kind IN ('meter', 'timer') AND ts < TIMESTAMPTZ '2026-11-03 00:00:00+00'),
series AS (SELECT source, name, kind, min(b) AS s FROM rows GROUP BY ALL),
buckets AS (SELECT source, name, kind, b, sum(marks) AS n FROM rows GROUP BY ALL),
t AS (SELECT floor(epoch_us(TIMESTAMPTZ '2026-11-03 00:00:00+00') / 5000000)::BIGINT AS r),
w AS (SELECT * FROM (VALUES (1), (5), (15)) v(m)),
terms AS (
  SELECT bk.source, bk.name, bk.kind, w.m, (t.r - se.s) AS k, bk.b - se.s AS j, bk.n,
         exp(-5.0 / (60 * w.m)) AS d
  FROM buckets bk JOIN series se USING (source, name, kind), t, w),
rates AS (
  SELECT source, name, kind, m,
    sum(CASE WHEN k = 0 OR j >= k THEN 0
             WHEN j = 0 THEN pow(d, k - 1) * n / 5.0
             ELSE (1 - d) * pow(d, k - 1 - j) * n / 5.0 END) AS rate
  FROM terms GROUP BY ALL)
SELECT source, name, kind, max(rate) FILTER (m = 1) AS m1, max(rate) FILTER (m = 5) AS m5,
       max(rate) FILTER (m = 15) AS m15
FROM rates GROUP BY source, name, kind
