-- Box-plot statistics per stage over signed hires with all four durations.
WITH u AS (
  SELECT epoch_us(shortlist_time) - epoch_us(application_time) AS a,
         epoch_us(interview_time) - epoch_us(shortlist_time) AS b,
         epoch_us(offer_generated_time) - epoch_us(interview_time) AS cc,
         epoch_us(offer_signed_time) - epoch_us(offer_generated_time) AS d
  FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
  WHERE e.offer_signed_time IS NOT NULL),
w AS (SELECT * FROM u WHERE a IS NOT NULL AND b IS NOT NULL AND cc IS NOT NULL AND d IS NOT NULL),
l AS (
  SELECT 'shortlist' AS stage, a AS us FROM w UNION ALL SELECT 'interview', b FROM w UNION ALL
  SELECT 'offer', cc FROM w UNION ALL SELECT 'sign', d FROM w),
h AS (SELECT stage, sign(us) * ((abs(us) + 18000000) // 36000000) AS v FROM l),
s AS (SELECT stage, count(*) AS n, min(v) AS mn, max(v) AS mx, avg(v) AS mean,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
      FROM h GROUP BY stage),
f AS (SELECT h.stage, h.v, s.q1 - 1.5 * (s.q3 - s.q1) AS lo, s.q3 + 1.5 * (s.q3 - s.q1) AS hi FROM h JOIN s USING (stage)),
x AS (SELECT stage, min(v) FILTER (WHERE v BETWEEN lo AND hi) AS lw, max(v) FILTER (WHERE v BETWEEN lo AND hi) AS uw,
             count(*) FILTER (WHERE NOT (v BETWEEN lo AND hi)) AS outliers FROM f GROUP BY stage)
SELECT s.stage, n::BIGINT AS n, mn / 100.0 AS min, q1 / 100.0 AS q1, med / 100.0 AS median, q3 / 100.0 AS q3,
       mx / 100.0 AS max, mean / 100.0 AS mean, lw / 100.0 AS lower_whisker, uw / 100.0 AS upper_whisker,
       outliers::BIGINT AS outliers
FROM s JOIN x USING (stage)
