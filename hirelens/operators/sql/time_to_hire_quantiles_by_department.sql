-- Exact time-to-hire quantiles per candidate department.
WITH h AS (
  SELECT c.department, sign(us) * ((abs(us) + 18000000) // 36000000) AS hund
  FROM (SELECT *, epoch_us(offer_signed_time) - epoch_us(application_time) AS us FROM hiring_events
        WHERE application_time IS NOT NULL AND offer_signed_time IS NOT NULL) e
  JOIN candidates c ON e.candidate_id = c.candidate_id)
SELECT department, count(*)::BIGINT AS n, quantile_cont(hund, 0.5) / 100.0 AS p50,
       quantile_cont(hund, 0.9) / 100.0 AS p90, quantile_cont(hund, 0.95) / 100.0 AS p95
FROM h GROUP BY department
