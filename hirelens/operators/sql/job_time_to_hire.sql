-- Per job requisition: counts and statistics of per-row 2 dp time to hire.
WITH r AS (
  SELECT job_id, offer_signed_time,
         sign(us) * ((abs(us) + 18000000) // 36000000) AS hund
  FROM (SELECT *, epoch_us(offer_signed_time) - epoch_us(application_time) AS us FROM hiring_events))
SELECT job_id, count(*)::BIGINT AS applications, count(offer_signed_time)::BIGINT AS signed,
       avg(hund) / 100.0 AS avg_tth_hours, median(hund)::DOUBLE / 100.0 AS median_tth_hours,
       max(hund) / 100.0 AS max_tth_hours
FROM r GROUP BY job_id
