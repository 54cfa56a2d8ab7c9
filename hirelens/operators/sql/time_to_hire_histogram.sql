-- Twenty equal-width bins of signed-hire time to hire, with mean and median markers.
WITH j AS (
  SELECT sign(us) * ((abs(us) + 18000000) // 36000000) AS v
  FROM (SELECT epoch_us(e.offer_signed_time) - epoch_us(e.application_time) AS us
        FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
        WHERE e.application_time IS NOT NULL AND e.offer_signed_time IS NOT NULL)),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, avg(v) AS mean, median(v) AS med FROM j),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(((j.v - s.lo) * 20) // (s.hi - s.lo), 19) END AS bin
      FROM j, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, (s.lo + g.bin * (s.hi - s.lo) / 20.0) / 100.0 AS lower,
       (s.lo + (g.bin + 1) * (s.hi - s.lo) / 20.0) / 100.0 AS upper,
       coalesce(c.cnt, 0)::BIGINT AS count, s.mean / 100.0 AS mean_hours, s.med::DOUBLE / 100.0 AS median_hours
FROM range(20) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
WHERE s.n > 0
