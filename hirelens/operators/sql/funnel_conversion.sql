-- Funnel stages with their share of all applications, 1 dp, halves to even.
WITH c AS (
  SELECT count(*) AS applied, count(shortlist_time) AS shortlisted, count(interview_time) AS interviewed,
         count(offer_generated_time) AS offer_generated, count(offer_signed_time) AS offer_signed,
         count(*) FILTER (WHERE verification_status = 'verified') AS offer_verified
  FROM hiring_events),
s AS (
  SELECT 'Applied' AS stage, 1 AS stage_order, applied AS cnt, applied AS total FROM c UNION ALL
  SELECT 'Shortlisted', 2, shortlisted, applied FROM c UNION ALL
  SELECT 'Interviewed', 3, interviewed, applied FROM c UNION ALL
  SELECT 'Offer Generated', 4, offer_generated, applied FROM c UNION ALL
  SELECT 'Offer Signed', 5, offer_signed, applied FROM c UNION ALL
  SELECT 'Offer Verified', 6, offer_verified, applied FROM c)
SELECT stage, stage_order::INTEGER AS stage_order, cnt::BIGINT AS count,
       round_even(100 * cnt::DECIMAL(38,10) / nullif(total, 0), 1)::DOUBLE AS pct_of_applied
FROM s
