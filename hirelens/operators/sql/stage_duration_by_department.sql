-- Count, mean and exact median of each stage duration per department.
WITH u AS (
  SELECT c.department,
         epoch_us(shortlist_time) - epoch_us(application_time) AS a,
         epoch_us(interview_time) - epoch_us(shortlist_time) AS b,
         epoch_us(offer_generated_time) - epoch_us(interview_time) AS cc,
         epoch_us(offer_signed_time) - epoch_us(offer_generated_time) AS d
  FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id),
l AS (
  SELECT department, 'shortlist' AS stage, a AS us FROM u UNION ALL
  SELECT department, 'interview', b FROM u UNION ALL
  SELECT department, 'offer', cc FROM u UNION ALL
  SELECT department, 'sign', d FROM u),
h AS (SELECT department, stage, sign(us) * ((abs(us) + 18000000) // 36000000) AS hund FROM l WHERE us IS NOT NULL)
SELECT department, stage, count(*)::BIGINT AS n, avg(hund) / 100.0 AS mean_hours,
       median(hund)::DOUBLE / 100.0 AS median_hours
FROM h GROUP BY department, stage
